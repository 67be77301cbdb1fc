"""Marts for dashboards: figures per questionnaire and month, peers, revisions and channels.

A questionnaire is a template name with all its versions.  Each mart first combines rows
to one per respondent, score or channel, which Spark does before it shuffles, so a
questionnaire with a third of all submissions is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import trimmed, utc_date, utc_month
from formlake.operators.history import ANSWER_KEY, distinct_events
from formlake.operators.marts import GROUP_KEY, submissions_once
from formlake.operators.percentiles import exact_percentiles

#: Scores this close are the same score, summed up in another order.
SAME_SCORE = 1e-9
PERCENTS = (50, 90, 99)


def monthly_template_kpis(completeness: DataFrame, scores: DataFrame, templates: DataFrame) -> DataFrame:
    """Per questionnaire and UTC month of submission, and over all months (``month``
    null): submissions, distinct respondents, the share of complete submissions and the
    mean score.  Submissions of unknown templates have a null name."""
    rows = (completeness.select("submission_id", "template_id", utc_month("submitted_at").alias("month"), "complete")
            .join(scores.select("submission_id", "respondent_id", "score"), "submission_id")
            .join(templates.select("template_id", "name"), "template_id", "left"))
    each = rows.groupBy("name", "month", "respondent_id").agg(
        F.count("*").alias("n"), F.count_if("complete").alias("complete"), F.sum("score").alias("score"), F.count("score").alias("scored"))
    name, month = F.col("name"), F.col("month")
    return each.groupingSets([[name, month], [name]], name, month).agg(
        F.sum("n").alias("submissions"), F.count_distinct("respondent_id").alias("respondents"),
        (F.sum("complete") / F.sum("n")).alias("complete_share"), F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_score"))


def latest_scores(scores: DataFrame, valid_submissions: DataFrame, templates: DataFrame) -> DataFrame:
    """Each organisation's latest scored submission of each questionnaire."""
    sent = submissions_once(valid_submissions).select("submission_id", "event_ts")
    rows = scores.where("score IS NOT NULL").join(sent, "submission_id").join(templates.select("template_id", "name"), "template_id")
    last = rows.groupBy("name", "respondent_id").agg(F.max(F.struct("event_ts", "submission_id", "score")).alias("last"))
    return last.select("name", "respondent_id", "last.submission_id", "last.score")


def organisation_benchmark(latest: DataFrame) -> DataFrame:
    """Where each organisation's latest score stands among all of the questionnaire: its
    rank (equal scores share one), the share of the others below it, and the median.

    Organisations are counted per distinct score first.  A mean of whole ratings takes few
    values, as many as the questionnaire's length allows, so the running counts that give
    ranks and median stay short however many organisations there are.
    """
    counts = latest.groupBy("name", "score").agg(F.count("*").alias("n"))
    down, up = (Window.partitionBy("name").orderBy(o) for o in (F.desc("score"), F.asc("score")))
    whole = Window.partitionBy("name")

    def beyond(order) -> Column:
        """Organisations before the first score that equals this one."""
        gap = F.abs(F.col("score") - F.lag("score").over(order))
        return F.when(F.coalesce(gap > SAME_SCORE, F.lit(True)), F.sum("n").over(order) - F.col("n"))

    steps = counts.select("*", beyond(down).alias("above"), beyond(up).alias("below"),
                          F.sum("n").over(up).alias("upto"), F.sum("n").over(whole).alias("organisations"))

    def at(place: str) -> Column:
        return F.min(F.when(F.col("upto") >= F.expr(place), F.col("score"))).over(whole)

    placed = steps.select(
        "name", "score", "organisations", (F.max("above").over(down) + 1).alias("rank"),
        F.try_divide(F.max("below").over(up).cast("double"), F.col("organisations") - 1).alias("share_below"),
        ((at("(organisations + 1) DIV 2") + at("organisations DIV 2 + 1")) / 2).alias("median_score"))
    return latest.join(placed, ["name", "score"]).select(
        "name", "respondent_id", "submission_id", "score", "organisations", "rank", "share_below", "median_score")


def revision_latencies(valid_responses: DataFrame) -> DataFrame:
    """Every distinct answer event with its revision number and, from the second on, the
    microseconds since the first.  ``template_id`` is that of the first."""
    order = Window.partitionBy(*ANSWER_KEY).orderBy("event_ts", "first_pos")
    number = F.row_number().over(order)
    waited = F.unix_micros("event_ts") - F.unix_micros(F.first("event_ts").over(order))
    return distinct_events(valid_responses).select(
        F.first("template_id").over(order).alias("template_id"), "question_key", number.alias("revision"), F.when(number > 1, waited).alias("micros"))


def answer_revision_latency(latencies: DataFrame) -> DataFrame:
    """Per template and question, how many answers were revised and how long after the
    first answer, with exact percentiles; times are null where nothing was revised.
    ``latencies`` has the columns of ``revision_latencies`` and is read several times."""
    figures = latencies.groupBy(*GROUP_KEY).agg(
        F.count_if(F.col("revision") == 1).alias("answers"), F.count_if(F.col("revision") == 2).alias("revised"), F.count("micros").alias("revisions"),
        F.min("micros").alias("least"), F.sum("micros").alias("total"), F.max("micros").alias("most"))
    joined = figures.join(exact_percentiles(latencies, GROUP_KEY, "micros", PERCENTS), GROUP_KEY, "left")
    return joined.select(
        *GROUP_KEY, "answers", "revised", "revisions", (F.col("least") / 1e6).alias("min_seconds"),
        (F.try_divide(F.col("total").cast("double"), F.col("revisions")) / 1e6).alias("avg_seconds"),
        *((F.col(f"p{p}") / 1e6).alias(f"p{p}_seconds") for p in PERCENTS), (F.col("most") / 1e6).alias("max_seconds"))


def channel_mix(valid_submissions: DataFrame) -> DataFrame:
    """Submissions per template, UTC month and channel in lower case without outer white
    space; how many were sent otherwise, and every value as it was sent."""
    sent = submissions_once(valid_submissions).select("template_id", utc_month("event_ts").alias("month"), F.col("channel").alias("raw"))
    each = sent.groupBy("template_id", "month", "raw").agg(F.count("*").alias("n")).withColumn("channel", F.lower(trimmed("raw")))
    return each.groupBy("template_id", "month", "channel").agg(
        F.sum("n").alias("submissions"), F.coalesce(F.sum(F.when(F.col("raw") != F.col("channel"), F.col("n"))), F.lit(0)).alias("dirty"),
        F.array_sort(F.collect_list("raw")).alias("raw_values"))


def sliding_template_metrics(valid_submissions: DataFrame, valid_responses: DataFrame, size_hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """Submissions and distinct answer events per template in windows of ``size_hours``
    that start every ``slide_hours`` (UTC).

    Events are counted once, per pane of ``slide_hours``; a window adds up its panes.  So
    overlapping windows cost a few small rows, not another pass over the events."""
    if slide_hours < 1 or size_hours % slide_hours:
        raise ValueError("the size must be a multiple of the slide")
    slide = slide_hours * 3_600_000_000
    subs = submissions_once(valid_submissions).select("template_id", "event_ts", F.lit(1).alias("submission"))
    answers = valid_responses.select("template_id", *ANSWER_KEY, "event_ts").distinct().select("template_id", "event_ts", F.lit(0).alias("submission"))
    micros = F.unix_micros("event_ts")
    panes = subs.union(answers).groupBy("template_id", (micros - F.pmod(micros, F.lit(slide))).alias("pane")).agg(
        F.sum("submission").alias("submissions"), F.count_if(F.col("submission") == 0).alias("answers"))
    starts = F.sequence(F.col("pane") - (size_hours // slide_hours - 1) * slide, F.col("pane"), F.lit(slide))
    return panes.select("template_id", F.explode(starts).alias("start"), "submissions", "answers").groupBy("template_id", "start").agg(
        F.sum("submissions").alias("submissions"), F.sum("answers").alias("answers")).select(
        "template_id", F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + size_hours * 3_600_000_000).alias("window_end"), "submissions", "answers")


#: Sketches of 2**12 registers miss the count of distinct respondents by 1.6% on average.
SKETCH_BITS = 12


def daily_respondents(valid_responses: DataFrame) -> DataFrame:
    """One mergeable sketch of the respondents per template, question and UTC day."""
    return valid_responses.groupBy(*GROUP_KEY, utc_date("event_ts").alias("day")).agg(
        F.hll_sketch_agg("respondent_id", SKETCH_BITS).alias("respondents"))


def respondent_reach(daily: DataFrame) -> DataFrame:
    """Distinct respondents of each question per month and over all months (``month`` null),
    merged from the daily sketches without the events."""
    month, key = F.trunc("day", "MM"), [F.col(c) for c in GROUP_KEY]
    days = daily.select(*GROUP_KEY, month.alias("month"), "respondents")
    return days.groupingSets([[*key, F.col("month")], key], *key, F.col("month")).agg(
        F.count("*").alias("active_days"), F.hll_sketch_estimate(F.hll_union_agg("respondents")).alias("respondents"))
