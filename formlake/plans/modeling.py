"""Feature, label and model-monitoring jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import features, marts, model, quality, timeline
from formlake.plans import inputs
from formlake.session import lake_dir
from formlake.sources import read_table
from formlake.sources.lakehouse import Lakehouse

LABEL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LABEL_HORIZON_DAYS = 90


def submission_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation and active day, submissions that day and over 30 days."""
    return features.submission_velocity(inputs.valid_submissions(spark, data_dir), days=30)


def multi_select_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the option shares per multi-select question."""
    return marts.multi_select_entropy(inputs.current_answers(spark, data_dir), inputs.questions(spark, data_dir))


def cohort_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort adoption of organisations."""
    staged = inputs.Staged(spark, data_dir, "cohort-inputs")
    return features.cohort_adoption(staged.valid_submissions())


def feature_view_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction with the velocity features known before its as-of time."""
    velocity = submission_velocity(spark, data_dir)
    return features.feature_view_asof(read_table(spark, data_dir, "predictions"), velocity)


def _scores(staged: inputs.Staged) -> DataFrame:
    return marts.submission_scores(staged.current_answers(), staged.valid_submissions(),
                                   inputs.questions(staged.spark, staged.data_dir))


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, readiness and risk labels over 90 days after 2026-01-01, written as a table."""
    staged = inputs.Staged(spark, data_dir, "labels-inputs")
    labels = features.outcome_labels(staged.valid_submissions(), _scores(staged), LABEL_CUTOFF, LABEL_HORIZON_DAYS)
    lake = Lakehouse(spark, lake_dir(spark, "labels"))
    return lake.materialize(labels, "gold.outcome_labels", mode="overwrite")


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation and month start, what was known by then and what followed in 90
    days, written as the table that models learn from."""
    staged = inputs.Staged(spark, data_dir, "labelled-feature-inputs")
    valid_subs = staged.valid_submissions()
    known = timeline.monthly_features(staged.valid_responses(), valid_subs, inputs.questions(spark, data_dir))
    table = timeline.labelled_features(known, valid_subs, _scores(staged), LABEL_HORIZON_DAYS)
    return Lakehouse(spark, lake_dir(spark, "labels")).materialize(table, "gold.labelled_features", mode="overwrite")


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index per question, 2025 against 2026."""
    return features.answer_drift(inputs.current_answers(spark, data_dir), inputs.questions(spark, data_dir))


def prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per model version."""
    staged = inputs.Staged(spark, data_dir, "feedback-inputs")
    return features.prediction_feedback(read_table(spark, data_dir, "predictions"), staged.valid_submissions(),
                                        _scores(staged))


def publish_to_first_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a published template's creation to its first complete submission."""
    staged = inputs.Staged(spark, data_dir, "completion-inputs")
    completeness = quality.submission_completeness(staged.valid_submissions(), staged.current_answers(),
                                                   inputs.questions(spark, data_dir))
    return features.publish_to_first_completion(inputs.templates(spark, data_dir), completeness)


MODEL_VERSION = "formlake-logreg-v1"
TRAIN_UNTIL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train churn, readiness and risk classifiers on the as-of feature view and the
    outcome labels of each prediction's (respondent, as_of), then score every
    example.  The examples are written once and training reads them back, so the
    optimiser's passes do not recompute the feature lineage; the scored rows are
    written in the predictions layout for feedback."""
    predictions = read_table(spark, data_dir, "predictions")
    staged = inputs.Staged(spark, data_dir, "model-inputs")
    valid_subs = staged.valid_submissions()
    velocity = features.submission_velocity(valid_subs, days=30)
    feature_view = features.feature_view_asof(predictions, velocity)
    targets = predictions.select("respondent_id", F.col("as_of").alias("cutoff"), "horizon_days").distinct()
    labels = features.horizon_labels(valid_subs, _scores(staged), targets).select(
        "respondent_id", "cutoff", "churn", "ready", "at_risk"
    )
    lake = Lakehouse(spark, lake_dir(spark, "model"))
    examples = lake.materialize(model.training_examples(feature_view, labels), "gold.model_examples",
                                mode="overwrite")
    scored = model.train_and_score(examples, TRAIN_UNTIL, MODEL_VERSION)
    return lake.materialize(scored, "gold.model_predictions", mode="overwrite")
