"""Answers over time: which answer stood when, and what followed from it.

Every answer has a short list of revisions.  Instead of reading all answers again for each
moment of interest, a revision counts as a difference: what it adds to a total when it
starts to stand, less what the answer added before.  Running sums of the differences then
give the total at every moment, in one pass over the revisions.  Events are dealt by
submission once; what follows keeps that distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import answered, utc_month
from formlake.operators.features import horizon_labels
from formlake.operators.history import ANSWER_KEY
from formlake.operators.marts import submissions_once

DAY_MICROS = 86_400_000_000


def standing_answers(valid_responses: DataFrame) -> DataFrame:
    """One event per (submission, question) and event time: the one at the greatest
    (partition, offset).  It stands from then on until the next one."""
    members = ("answer_text", "answer_numeric", "answer_json")
    last = valid_responses.repartition("submission_id").groupBy(*ANSWER_KEY, "event_ts").agg(
        F.max_by(F.struct("template_id", *members), F.struct("partition", "offset")).alias("a"))
    return last.select(*ANSWER_KEY, "event_ts", "a.*")


def scoring_history(valid_responses: DataFrame, valid_submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Every score that a submission has had: one row when it arrives, even without a
    score, and one at each moment at which a revised answer changes the score.

    A score is the mean 1-5 rating scaled to 0-100.  First answers count from the
    submission's own time, whenever they were stamped; revisions count from theirs.  Columns:
    submission_id, scored_at, rating_count, score and previous_score.
    """
    ratings = questions.where("question_type = 'rating'").select("template_id", "question_key").distinct()
    subs = submissions_once(valid_submissions).select("submission_id", F.col("event_ts").alias("submitted_at"))
    # Only keys that are a rating in some template can carry one; their other events may replace it.
    events = standing_answers(valid_responses.join(ratings.select("question_key").distinct(), "question_key", "left_semi"))
    rated = events.join(ratings.withColumn("is_rating", F.lit(True)), ["template_id", "question_key"], "left")
    value = F.when(F.col("is_rating") & F.col("answer_numeric").between(1, 5), F.col("answer_numeric").cast("long"))

    first = F.row_number().over(Window.partitionBy(*ANSWER_KEY).orderBy("event_ts")) == 1
    placed = rated.join(subs, "submission_id").select(
        *ANSWER_KEY, "event_ts", value.alias("value"),
        F.when(first, F.col("submitted_at")).otherwise(F.greatest("event_ts", "submitted_at")).alias("moment"))
    held = placed.groupBy(*ANSWER_KEY, "moment").agg(F.max(F.struct("event_ts", "value"))["value"].alias("value"))
    before = F.lag("value").over(Window.partitionBy(*ANSWER_KEY).orderBy("moment"))
    steps = held.select("submission_id", "moment", (F.coalesce("value", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("total"),
                        (F.col("value").isNotNull().cast("long") - before.isNotNull().cast("long")).alias("ratings"))

    moments = subs.join(steps, "submission_id", "left").groupBy("submission_id", F.coalesce("moment", "submitted_at").alias("scored_at")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"))
    order = Window.partitionBy("submission_id").orderBy("scored_at")
    sums = moments.select("submission_id", "scored_at", F.sum("total").over(order).alias("total"), F.sum("ratings").over(order).alias("rating_count"))
    mean = F.try_divide(F.col("total").cast("double"), F.col("rating_count"))
    scores = sums.select("submission_id", "scored_at", "rating_count", (F.lit(100.0) * (mean - 1) / 4).alias("score"))
    with_before = scores.select("*", F.lag("score").over(order).alias("previous_score"), F.row_number().over(order).alias("place"))
    return with_before.where((F.col("place") == 1) | ~F.col("score").eqNullSafe(F.col("previous_score"))).drop("place")


def _first_cutoff(ts: Column) -> Column:
    """The first month start after a moment."""
    return F.add_months(utc_month(ts), 1)


def _month_start(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS)


def monthly_features(valid_responses: DataFrame, valid_submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """What was known of each respondent at every UTC month start after its first submission
    and up to the last submission of all.

    Only events before ``as_of`` count: the number of submissions, those of the last 30
    days, full days since the latest, the share of questions answered and the mean rating,
    from the answers as they stood then.
    """
    subs = submissions_once(valid_submissions).select("submission_id", "respondent_id", "template_id", "event_ts")
    asked = questions.select("template_id", "question_key", (F.col("question_type") == "rating").alias("is_rating"))
    pairs = asked.groupBy("template_id").agg(F.count("*").alias("asked"))

    events = standing_answers(valid_responses).drop("template_id").withColumnRenamed("event_ts", "answered_at")
    known = events.join(subs, "submission_id").join(asked, ["template_id", "question_key"])
    cutoff = _first_cutoff(F.greatest("answered_at", "event_ts"))
    last = known.groupBy(*ANSWER_KEY, "respondent_id", cutoff.alias("month")).agg(F.max_by(
        F.struct(answered("answer_text", "answer_numeric", "answer_json").cast("long").alias("answered"),
                 F.when(F.col("is_rating") & F.col("answer_numeric").between(1, 5), F.col("answer_numeric").cast("long")).alias("rating")),
        "answered_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy(*ANSWER_KEY).orderBy("month"))
    steps = last.select("respondent_id", "month", F.col("now").alias("now"), before.alias("before"))

    def step(value) -> Column:
        return F.sum(F.coalesce(value(F.col("now")), F.lit(0)) - F.coalesce(value(F.col("before")), F.lit(0)))

    answers = steps.groupBy("respondent_id", "month").agg(
        step(lambda a: a["answered"]).alias("answered"), step(lambda a: a["rating"]).alias("rating_sum"),
        step(lambda a: a["rating"].isNotNull().cast("long")).alias("ratings"))

    sent = subs.join(pairs, "template_id", "left").withColumn("month", _first_cutoff("event_ts"))
    arrived = sent.groupBy("respondent_id", "month").agg(
        F.count("*").alias("submissions"), F.max("event_ts").alias("latest"), F.coalesce(F.sum("asked"), F.lit(0)).alias("asked"))
    # 30 days may reach over two month starts, around February.
    recent = sent.select("respondent_id", "event_ts", F.explode(F.array("month", F.add_months("month", 1))).alias("month")).where(
        F.unix_micros(_month_start("month")) <= F.unix_micros("event_ts") + 30 * DAY_MICROS)
    recent = recent.groupBy("respondent_id", "month").agg(F.count("*").alias("submissions_30d"))

    final = valid_submissions.agg(F.max("event_ts")).scalar()
    grid = arrived.groupBy("respondent_id").agg(F.min("month").alias("first")).select(
        "respondent_id", "first", utc_month(final).alias("end")).where("first <= end").select(
        "respondent_id", F.explode(F.sequence("first", "end", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("respondent_id").orderBy("month")
    key = ["respondent_id", "month"]
    joined = grid.join(arrived, key, "left").join(answers, key, "left").join(recent, key, "left")
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("submissions", "asked", "answered", "ratings", "rating_sum")}
    as_of = _month_start("month")
    idle = F.unix_micros(as_of) - F.unix_micros(F.max("latest").over(so_far))
    return joined.select(
        "respondent_id", as_of.alias("as_of"), total["submissions"].alias("submissions"), F.coalesce("submissions_30d", F.lit(0)).alias("submissions_30d"),
        F.floor(idle / DAY_MICROS).cast("int").alias("days_since_last"), F.try_divide(total["answered"].cast("double"), total["asked"]).alias("answered_share"),
        F.try_divide(total["rating_sum"].cast("double"), total["ratings"]).alias("avg_rating"))


def labelled_features(features: DataFrame, valid_submissions: DataFrame, scores: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each row of ``monthly_features`` with what happened in the ``horizon_days`` after it;
    the outcomes are null while that time is not over."""
    targets = features.select("respondent_id", F.col("as_of").alias("cutoff"), F.lit(horizon_days).alias("horizon_days"))
    outcomes = horizon_labels(valid_submissions, scores, targets).select(
        "respondent_id", F.col("cutoff").alias("as_of"), "churn", "ready", "at_risk")
    return features.join(outcomes, ["respondent_id", "as_of"], "left")
