"""Gold tables and marts over Silver and the current answers.

Aggregates group by (template, question) or (template, section): few groups, one
of them hot (a popular template).  Spark's partial aggregation combines rows on
the map side before the shuffle, so a hot group costs one row per map task, not
one task full of rows.  The question catalogue joins as a broadcast behind a size
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import answered, utc_date

GROUP_KEY = ["template_id", "question_key"]

# Trino's approx_distinct targets a 2.3% standard error; Spark's default is 5%.
OVERVIEW_RSD = 0.023


def question_response_summary(silver_responses: DataFrame) -> DataFrame:
    """Per template and question: every Silver row counts, and the mean numeric
    answer (null when none).  Nulls form their own group."""
    return silver_responses.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("response_count"),
        F.avg("answer_numeric").alias("avg_numeric_answer"),
    )


def approx_respondents(col: str = "respondent_id", rsd: float = OVERVIEW_RSD):
    """Approximate distinct count with HyperLogLog++ at the given relative error."""
    return F.approx_count_distinct(col, rsd)


def assessment_overview(staged: DataFrame, exact: bool = False) -> DataFrame:
    """The overview mart: per template and question, all staged rows, the mean
    numeric answer and the distinct respondents (approximate unless ``exact``)."""
    respondents = F.count_distinct("respondent_id") if exact else approx_respondents()
    return staged.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("answer_numeric").alias("avg_score"),
        respondents.alias("unique_respondents"),
    )


OVERVIEW_VIEW_SQL = """
SELECT template_id,
       question_key,
       count(*) AS responses,
       avg(answer_numeric) AS avg_score,
       approx_count_distinct(respondent_id, {rsd}) AS unique_respondents
FROM {staging}
GROUP BY template_id, question_key
"""


def register_views(staged: DataFrame, staging_view: str = "stg_fact_assessment_response",
                   mart_view: str = "mart_assessment_overview") -> DataFrame:
    """Expose staging as a view and the overview mart as a live view on top of it.
    Returns the mart view."""
    spark = staged.sparkSession
    staged.createOrReplaceTempView(staging_view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {mart_view} AS "
        + OVERVIEW_VIEW_SQL.format(rsd=OVERVIEW_RSD, staging=staging_view)
    )
    return spark.table(mart_view)


def fact_question_metric(events: DataFrame) -> DataFrame:
    """Daily re-aggregable metrics per template, question and UTC event date over
    distinct response events: rows, answered rows, numeric count, sum, min, max."""
    return (
        events.withColumn("event_date", utc_date("event_ts"))
        .groupBy("template_id", "question_key", "event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(answered("answer_text", "answer_numeric", "answer_json")).alias("answered"),
            F.count("answer_numeric").alias("numeric_count"),
            F.sum(F.col("answer_numeric").cast("long")).alias("numeric_sum"),
            F.min("answer_numeric").alias("numeric_min"),
            F.max("answer_numeric").alias("numeric_max"),
        )
    )


def submissions_once(valid_submissions: DataFrame) -> DataFrame:
    """One row per submission_id: its first valid event by (event_ts, partition,
    offset).  Redeliveries collapse; retries keep their own ids."""
    first = valid_submissions.groupBy("submission_id").agg(
        F.min_by(
            F.struct("template_id", "respondent_id", "event_ts", "channel", "answer_count", "partition", "offset"),
            F.struct("event_ts", "partition", "offset"),
        ).alias("s")
    )
    return first.select("submission_id", "s.*")


def rating_answers(current: DataFrame, questions: DataFrame) -> DataFrame:
    """Current answers to rating questions of their template whose value is 1 to 5,
    with the question's section."""
    ratings = (
        questions.filter(F.col("question_type") == "rating").select("template_id", "question_key", "section_key")
    )
    return current.join(ratings, GROUP_KEY).filter(F.col("answer_numeric").between(1, 5))


def score_events(scores: DataFrame) -> DataFrame:
    """One submission_scored event per scored submission, as (key, value) records."""
    event = F.struct(F.lit("submission_scored").alias("event_type"), *scores.columns)
    return scores.select(F.encode("submission_id", "UTF-8").alias("key"),
                         F.encode(F.to_json(event, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def submission_scores(current: DataFrame, valid_submissions: DataFrame, questions: DataFrame,
                      weights: DataFrame | None = None) -> DataFrame:
    """Per submission: the mean of its 1-5 rating answers scaled to 0-100, null
    without ratings.  ``weights`` (template_id, question_key, weight) weighs the
    mean; questions without a weight count 1."""
    ratings = rating_answers(current, questions)
    if weights is not None:
        ratings = ratings.join(weights.select(*GROUP_KEY, "weight"), GROUP_KEY, "left")
        weight = F.coalesce(F.col("weight").cast("double"), F.lit(1.0))
    else:
        weight = F.lit(1.0)
    per_submission = ratings.withColumn("_w", weight).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.try_divide(F.sum(F.col("answer_numeric") * F.col("_w")), F.sum("_w")).alias("_mean"),
    )
    subs = submissions_once(valid_submissions).select("submission_id", "template_id", "respondent_id")
    return subs.join(per_submission, "submission_id", "left").select(
        "submission_id",
        "template_id",
        "respondent_id",
        F.coalesce(F.col("rating_count"), F.lit(0)).alias("rating_count"),
        (F.lit(100.0) * (F.col("_mean") - 1) / 4).alias("score"),
    )


def question_completion_rates(current: DataFrame, valid_submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question: the share of its template's submissions that answered it."""
    subs = submissions_once(valid_submissions).select("submission_id", "template_id")
    per_template = subs.groupBy("template_id").agg(F.count(F.lit(1)).alias("submissions"))
    answered_rows = (
        current.filter("answered")
        .select("submission_id", "question_key")
        .join(subs, "submission_id")
        .groupBy("template_id", "question_key")
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    q = questions.select("template_id", "question_key")
    return (
        q.join(per_template, "template_id", "left")
        .join(answered_rows, GROUP_KEY, "left")
        .select(
            "template_id",
            "question_key",
            F.coalesce(F.col("submissions"), F.lit(0)).alias("submissions"),
            F.coalesce(F.col("answered"), F.lit(0)).alias("answered"),
        )
        .withColumn("completion_rate", F.try_divide(F.col("answered").cast("double"), F.col("submissions")))
    )


def section_maturity(current: DataFrame, questions: DataFrame) -> DataFrame:
    """Mean 1-5 rating answer per template and section that has a rating question."""
    sections = questions.filter(F.col("question_type") == "rating").select("template_id", "section_key").distinct()
    agg = rating_answers(current, questions).groupBy("template_id", "section_key").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("answer_numeric").alias("avg_rating")
    )
    return sections.join(agg, ["template_id", "section_key"], "left").select(
        "template_id", "section_key", F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"), "avg_rating"
    )


def respondent_section_maturity(current: DataFrame, questions: DataFrame) -> DataFrame:
    """Mean 1-5 rating answer per respondent, template and section."""
    return rating_answers(current, questions).groupBy("respondent_id", "template_id", "section_key").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("answer_numeric").alias("avg_rating")
    )


def answer_list(answer_json: str = "answer_json"):
    """The list inside answer JSON, bare or under ``value``, as array<variant>."""
    v = F.try_parse_json(F.col(answer_json))
    inner = F.try_variant_get(v, "$.value", "variant")
    as_list = F.when(F.schema_of_variant(v).startswith("ARRAY"), v).when(
        F.schema_of_variant(inner).startswith("ARRAY"), inner
    )
    return F.try_variant_get(as_list, "$", "array<variant>")


def multi_select_entropy(current: DataFrame, questions: DataFrame) -> DataFrame:
    """Shannon entropy in bits of the option shares of all selections, per
    multi-select question."""
    multi = (
        questions.filter(F.col("question_type") == "multi_select").select(*GROUP_KEY)
    )
    selections = (
        current.join(multi, GROUP_KEY)
        .select(*GROUP_KEY, F.explode(answer_list()).alias("item"))
        .filter(F.schema_of_variant("item") == "STRING")
        .select(*GROUP_KEY, F.try_variant_get("item", "$", "string").alias("label"))
    )
    per_label = selections.groupBy(*GROUP_KEY, "label").agg(F.count(F.lit(1)).alias("n"))
    # The per-label counts are few per question, so a window gives each label its
    # question's total and the entropy is summed directly as -sum(p * log2 p).
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*GROUP_KEY))
    stats = per_label.withColumn("_p", share).groupBy(*GROUP_KEY).agg(
        F.sum("n").alias("selections"),
        F.count(F.lit(1)).alias("options"),
        (-F.sum(F.col("_p") * F.log2("_p")) + F.lit(0.0)).alias("entropy"),
    )
    return multi.join(stats, GROUP_KEY, "left").select(
        *GROUP_KEY,
        F.coalesce(F.col("selections"), F.lit(0)).alias("selections"),
        F.coalesce(F.col("options"), F.lit(0)).alias("options"),
        F.when(F.col("selections") > 0, F.col("entropy")).alias("entropy"),
    )
