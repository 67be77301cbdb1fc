"""Model features, labels and monitoring.

Windows here run over per-respondent *aggregates* (one row per active day or
month), never over raw events, so a large organisation adds rows in proportion
to its active days, not its events.  The as-of join attaches the latest known
feature row with a union and a last-non-null window instead of a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import utc_date, utc_month
from formlake.operators.marts import submissions_once

SECONDS_PER_DAY = 86_400


def submission_velocity(valid_subs: DataFrame, days: int = 30) -> DataFrame:
    """Per respondent and active UTC day: submissions that day and over the
    trailing ``days`` days (day-days+1 through day)."""
    per_day = submissions_once(valid_subs).groupBy(
        "respondent_id", utc_date("event_ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("submissions_day"))
    trailing = (
        Window.partitionBy("respondent_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return per_day.withColumn("submissions_30d", F.sum("submissions_day").over(trailing))


def cohort_adoption(valid_subs: DataFrame) -> DataFrame:
    """Per first-submission cohort month and month offset (0 up to the last month
    with any submission): cohort size, active members, share and its change."""
    months = submissions_once(valid_subs).select("respondent_id", utc_month("event_ts").alias("month")).distinct()
    first = months.groupBy("respondent_id").agg(F.min("month").alias("cohort_month"))
    last_month = months.agg(F.max("month")).scalar()
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        months.join(first, "respondent_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Every offset from 0 to the last month, so months without activity show zero.
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("month_offset"),
    )
    w = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        grid.join(activity, ["cohort_month", "month_offset"], "left")
        .select("cohort_month", "month_offset", "cohort_size",
                F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"))
        .withColumn("share", F.col("active") / F.col("cohort_size"))
        .withColumn("share_change", F.col("share") - F.lag("share").over(w))
    )


def feature_view_asof(predictions: DataFrame, velocity: DataFrame) -> DataFrame:
    """Attach to each prediction the respondent's latest velocity row known at or
    before its as_of time; a row for day d is known from the start of day d+1.

    As-of join without a range join: features and predictions are unioned per
    respondent, ordered by availability time (features first on ties), and each
    prediction takes the last feature row before it.
    """
    feats = velocity.select(
        "respondent_id",
        F.timestamp_micros((F.unix_date("day") + 1).cast("long") * F.lit(SECONDS_PER_DAY * 1_000_000)).alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast("long").alias("prediction_id"),
        F.lit(None).cast("timestamp").alias("as_of"),
        F.struct("day", "submissions_day", "submissions_30d").alias("_f"),
    )
    preds = predictions.select(
        "respondent_id", F.col("as_of").alias("_t"), F.lit(1).alias("_side"), "prediction_id", "as_of",
        F.lit(None).cast("struct<day:date,submissions_day:bigint,submissions_30d:bigint>").alias("_f"),
    )
    w = Window.partitionBy("respondent_id").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = feats.unionByName(preds).withColumn("_known", F.last("_f", ignorenulls=True).over(w))
    return both.filter(F.col("_side") == 1).select(
        "prediction_id", "respondent_id", "as_of",
        F.col("_known.day").alias("feature_day"),
        F.col("_known.submissions_day").alias("submissions_day"),
        F.col("_known.submissions_30d").alias("submissions_30d"),
    )


def _scored_submissions(valid_subs: DataFrame, scores: DataFrame) -> DataFrame:
    subs = submissions_once(valid_subs).select("submission_id", "respondent_id", "event_ts")
    return subs.join(scores.select("submission_id", "score"), "submission_id", "left")


def outcome_labels(valid_subs: DataFrame, scores: DataFrame, cutoff: dt.datetime,
                   horizon_days: int = 90, ready_at: float = 70.0, risk_below: float = 40.0) -> DataFrame:
    """Churn, readiness and risk per respondent with a submission before ``cutoff``,
    over the horizon [cutoff, cutoff + horizon_days).  All three are null while the
    horizon is still open (it ends after the last submission event)."""
    targets = valid_subs.select("respondent_id", F.lit(cutoff).cast("timestamp").alias("cutoff"), F.lit(horizon_days).alias("horizon_days"))
    labelled = horizon_labels(valid_subs, scores, targets, ready_at, risk_below)
    return labelled.select("respondent_id", "cutoff", "churn", "latest_score", "ready", "at_risk")


def horizon_labels(valid_subs: DataFrame, scores: DataFrame, targets: DataFrame,
                   ready_at: float = 70.0, risk_below: float = 40.0) -> DataFrame:
    """Outcome labels for each (respondent_id, cutoff, horizon_days) in ``targets``
    whose respondent has a submission before the cutoff.

    A submission counts once, towards the first of its respondent's horizon ends after
    it.  Running figures over those few ends then give the first, the last and the last
    scored submission before each; one that lies before the cutoff means an empty horizon.
    """
    last_event_ts = valid_subs.agg(F.max("event_ts")).scalar()
    horizon_end = F.timestamp_micros(
        F.unix_micros("cutoff") + F.col("horizon_days").cast("long") * F.lit(SECONDS_PER_DAY * 1_000_000)
    )
    wanted = targets.select("respondent_id", "cutoff", "horizon_days").distinct().withColumn("_end", horizon_end)
    ends = wanted.groupBy("respondent_id").agg(F.array_sort(F.collect_set("_end")).alias("_ends"))
    per_end = (
        _scored_submissions(valid_subs, scores).join(ends, "respondent_id")
        .withColumn("_end", F.get(F.filter("_ends", lambda e: e > F.col("event_ts")), F.lit(0)))
        .filter(F.col("_end").isNotNull())
        .groupBy("respondent_id", "_end").agg(
            F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
            F.max(F.when(F.col("score").isNotNull(), F.struct("event_ts", "submission_id", "score"))).alias("_scored"))
    )
    so_far = Window.partitionBy("respondent_id").orderBy("_end")
    known = wanted.join(per_end, ["respondent_id", "_end"], "left").select(
        "respondent_id", "cutoff", "horizon_days", (F.col("_end") <= last_event_ts).alias("_closed"),
        F.min("_first").over(so_far).alias("_first"), F.max("_last").over(so_far).alias("_last"),
        F.max("_scored").over(so_far).alias("_scored"),
    ).filter(F.col("_first") < F.col("cutoff"))
    latest = F.when(F.col("_closed") & (F.col("_scored.event_ts") >= F.col("cutoff")), F.col("_scored.score"))
    return known.select(
        "respondent_id", "cutoff", "horizon_days",
        F.when(F.col("_closed"), F.col("_last") < F.col("cutoff")).alias("churn"),
        latest.alias("latest_score"), (latest >= ready_at).alias("ready"), (latest < risk_below).alias("at_risk"),
    )


def answer_drift(current: DataFrame, questions: DataFrame, baseline_year: int = 2025,
                 current_year: int = 2026, floor: float = 1e-6) -> DataFrame:
    """Population stability index per question between two years of answered
    current answers, over rating, single-select and boolean questions."""
    q = (
        questions.filter(F.col("question_type").isin("rating", "single_select", "boolean"))
        .select("template_id", "question_key", "question_type")
    )
    bool_value = F.try_variant_get(F.try_parse_json(F.col("answer_json")), "$.value", "variant")
    bin_value = (
        F.when(F.col("question_type") == "rating", F.col("answer_numeric").cast("string"))
        .when(F.col("question_type") == "single_select", F.col("answer_text"))
        .when((F.col("question_type") == "boolean") & (F.schema_of_variant(bool_value) == "BOOLEAN"),
              F.try_variant_get(bool_value, "$", "boolean").cast("string"))
    )
    year = F.year(utc_date("event_ts"))
    period = F.when(year == baseline_year, F.lit("b")).when(year == current_year, F.lit("c"))
    binned = (
        current.filter("answered").join(q, ["template_id", "question_key"])
        .select("template_id", "question_key", bin_value.alias("bin"), period.alias("period"))
        .filter(F.col("bin").isNotNull() & F.col("period").isNotNull())
    )
    per_bin = binned.groupBy("template_id", "question_key", "bin").agg(
        F.count_if(F.col("period") == "b").alias("nb"), F.count_if(F.col("period") == "c").alias("nc")
    )
    totals = Window.partitionBy("template_id", "question_key")
    shares = per_bin.select(
        "template_id", "question_key", "nb", "nc",
        F.sum("nb").over(totals).alias("baseline_n"), F.sum("nc").over(totals).alias("current_n"),
    ).filter((F.col("baseline_n") > 0) & (F.col("current_n") > 0))
    pb = F.greatest(F.col("nb") / F.col("baseline_n"), F.lit(floor))
    pc = F.greatest(F.col("nc") / F.col("current_n"), F.lit(floor))
    return shares.groupBy("template_id", "question_key").agg(
        F.first("baseline_n").cast("long").alias("baseline_n"),
        F.first("current_n").cast("long").alias("current_n"),
        F.count(F.lit(1)).alias("bins"),
        F.sum((pc - pb) * F.log(pc / pb)).alias("psi"),
    )


def prediction_feedback(predictions: DataFrame, valid_subs: DataFrame, scores: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall per model version against the
    outcome each prediction's target names, at its as_of and horizon."""
    latest = Window.partitionBy("model_version", "respondent_id", "as_of").orderBy(
        F.col("scored_at").desc(), F.col("prediction_id").desc()
    )
    preds = (
        predictions.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1")
        .filter(F.col("predicted").isNotNull())
    )
    cutoffs = preds.select("respondent_id", F.col("as_of").alias("cutoff"), "horizon_days").distinct()
    labels = horizon_labels(valid_subs, scores, cutoffs)
    joined = preds.join(
        labels, (preds.respondent_id == labels.respondent_id) & (preds.as_of == labels.cutoff)
        & (preds.horizon_days == labels.horizon_days)
    )
    actual = (
        F.when(F.col("target") == "churn", F.col("churn"))
        .when(F.col("target") == "ready", F.col("ready"))
        .when(F.col("target") == "at_risk", F.col("at_risk"))
    )
    scored = joined.select("model_version", F.col("predicted"), actual.alias("actual")).filter(
        F.col("actual").isNotNull()
    )
    counts = scored.groupBy("model_version").agg(
        F.count_if(F.col("predicted") & F.col("actual")).alias("tp"),
        F.count_if(F.col("predicted") & ~F.col("actual")).alias("fp"),
        F.count_if(~F.col("predicted") & ~F.col("actual")).alias("tn"),
        F.count_if(~F.col("predicted") & F.col("actual")).alias("fn"),
    )
    return counts.select(
        "model_version", "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def publish_to_first_completion(templates: DataFrame, completeness: DataFrame) -> DataFrame:
    """Seconds from each published template's creation to its first complete
    submission at or after that time."""
    published = templates.filter(F.col("status") == "published").select("template_id", "created_at")
    complete = completeness.filter("complete").select("template_id", "submitted_at")
    first = (
        complete.join(published, "template_id")
        .filter(F.col("submitted_at") >= F.col("created_at"))
        .groupBy("template_id", "created_at")
        .agg(F.min("submitted_at").alias("first_complete_at"))
    )
    out = published.join(first.drop("created_at"), "template_id", "left")
    return out.select(
        "template_id", "created_at", "first_complete_at",
        ((F.unix_micros("first_complete_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("seconds"),
    )
