"""Jobs over answer history and the marts built on current answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import history, marts, timeline
from formlake.plans import inputs
from formlake.session import lake_dir
from formlake.sources.lakehouse import Lakehouse


def _lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, lake_dir(spark, "answers"))


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct response event numbered as a revision, with the previous answer."""
    return history.answer_history(inputs.valid_responses(spark, data_dir))


def current_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every submission and question, with an answered flag,
    written as the snapshot table."""
    return _lake(spark).materialize(inputs.current_answers(spark, data_dir), "silver.current_answers", mode="overwrite")


def respondent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's answer activity split into sessions by 30 minutes of inactivity."""
    # The sessions join a per-hour summary back to the events it summarises, so
    # the events are written once and both sides read them.
    staged = inputs.Staged(spark, data_dir, "sessions-inputs")
    return history.respondent_sessions(staged.distinct_response_events(), gap_minutes=30)


def fact_question_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily re-aggregable metrics per template and question, in a table partitioned by day."""
    metrics = marts.fact_question_metric(inputs.distinct_response_events(spark, data_dir))
    written = _lake(spark).materialize(metrics.repartition("event_date"), "gold.fact_question_metric", mode="overwrite",
                                       partition_by=["event_date"])
    return written.select(*metrics.columns)


def submission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission, the mean 1-5 rating scaled to 0-100; one scoring event for each
    goes to the scores topic."""
    scores = _lake(spark).materialize(marts.submission_scores(
        inputs.current_answers(spark, data_dir),
        inputs.valid_submissions(spark, data_dir),
        inputs.questions(spark, data_dir),
    ), "gold.submission_scores", mode="overwrite")
    _lake(spark).materialize(marts.score_events(scores), "topics.assessment_scores", mode="overwrite")
    return scores


def scoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score that a submission has had, appended to a lasting log as scores change."""
    scored = timeline.scoring_history(inputs.valid_responses(spark, data_dir), inputs.valid_submissions(spark, data_dir),
                                      inputs.questions(spark, data_dir))
    return _lake(spark).record_changes(scored, "gold.scoring_history", ["submission_id", "scored_at"])


def question_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template question, the share of the template's submissions that answered it."""
    staged = inputs.Staged(spark, data_dir, "completion-rate-inputs")
    return marts.question_completion_rates(
        inputs.current_answers(spark, data_dir),
        staged.valid_submissions(),
        inputs.questions(spark, data_dir),
    )


def section_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating answer per template and section."""
    return marts.section_maturity(inputs.current_answers(spark, data_dir), inputs.questions(spark, data_dir))


def respondent_section_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating answer per respondent, template and section."""
    return marts.respondent_section_maturity(inputs.current_answers(spark, data_dir), inputs.questions(spark, data_dir))


def question_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each question's definition across the versions of a template name."""
    return history.question_scd2(inputs.templates(spark, data_dir), inputs.questions(spark, data_dir))
