"""Jobs that write the marts behind dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import dashboards, marts, quality
from formlake.plans import inputs
from formlake.session import lake_dir
from formlake.sources.lakehouse import Lakehouse
from formlake.streaming.stateful import metrics_events


def _write(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return Lakehouse(spark, lake_dir(spark, "dashboards")).materialize(df, table, mode="overwrite")


def monthly_template_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and all-time submissions, respondents, completion and score per questionnaire."""
    staged, questions = inputs.Staged(spark, data_dir, "kpi-inputs"), inputs.questions(spark, data_dir)
    current, subs = staged.current_answers(), staged.valid_submissions()
    return _write(spark, dashboards.monthly_template_kpis(
        quality.submission_completeness(subs, current, questions), marts.submission_scores(current, subs, questions),
        inputs.templates(spark, data_dir)), "gold.monthly_template_kpis")


def organisation_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's latest score on a questionnaire among those of its peers."""
    staged = inputs.Staged(spark, data_dir, "benchmark-inputs")
    subs = staged.valid_submissions()
    scores = marts.submission_scores(inputs.current_answers(spark, data_dir), subs, inputs.questions(spark, data_dir))
    latest = _write(spark, dashboards.latest_scores(scores, subs, inputs.templates(spark, data_dir)), "gold.latest_scores")
    return dashboards.organisation_benchmark(latest)


def answer_revision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the first answer each question's revisions come."""
    latencies = dashboards.revision_latencies(inputs.valid_responses(spark, data_dir))
    return dashboards.answer_revision_latency(_write(spark, latencies, "silver.revision_latencies"))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions per template, month and channel, with the channel values as sent."""
    return dashboards.channel_mix(inputs.valid_submissions(spark, data_dir))


def sliding_template_metrics(spark: SparkSession, data_dir: str, size_hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """Each template's submissions and answers over the trailing day, every hour, written
    as a table and as events of the metrics topic."""
    rows = dashboards.sliding_template_metrics(inputs.valid_submissions(spark, data_dir), inputs.valid_responses(spark, data_dir),
                                               size_hours, slide_hours)
    written = _write(spark, rows, "gold.sliding_template_metrics")
    _write(spark, metrics_events(written), "topics.assessment_metrics")
    return written


def respondent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many organisations each question reached per month and overall, from stored
    daily sketches."""
    daily = dashboards.daily_respondents(inputs.valid_responses(spark, data_dir))
    return dashboards.respondent_reach(_write(spark, daily, "gold.daily_respondents"))
