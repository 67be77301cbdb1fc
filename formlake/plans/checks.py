"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import quality
from formlake.plans import inputs
from formlake.session import lake_dir
from formlake.sources.lakehouse import Lakehouse


def required_field_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose Silver row is null in a field the contract requires."""
    return quality.required_field_nulls(inputs.submission_records(spark, data_dir),
                                        inputs.response_records(spark, data_dir))


def key_uniqueness_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once among templates, questions and events."""
    keyed = quality.key_inputs(
        inputs.templates(spark, data_dir), inputs.questions(spark, data_dir),
        inputs.valid_submissions(spark, data_dir), inputs.valid_responses(spark, data_dir),
    )
    return quality.check_unique(keyed)


def length_and_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlong strings and out-of-range integers in submission documents."""
    return quality.check_bounds(quality.object_requests(inputs.requests(spark, data_dir, "submission_requests")))


def question_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions, in the catalogue and in template documents, with a type outside the six."""
    return quality.check_question_types(
        inputs.questions(spark, data_dir), quality.object_requests(inputs.requests(spark, data_dir, "template_requests"))
    )


def reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and events pointing to a parent that does not exist."""
    staged = inputs.Staged(spark, data_dir, "references")
    return quality.check_references(
        inputs.templates(spark, data_dir), inputs.questions(spark, data_dir),
        staged.valid_submissions(), staged.valid_responses(),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and failed rows per data-quality rule.  The checked response
    events, used by several rules, are written once; the much smaller submission
    events are cheaper to check again than to write."""
    staged = inputs.Staged(spark, data_dir, "quality-inputs")
    return quality.quality_report(
        inputs.submission_records(spark, data_dir), inputs.response_records(spark, data_dir),
        inputs.templates(spark, data_dir), inputs.questions(spark, data_dir),
        inputs.valid_submissions(spark, data_dir), staged.valid_responses(),
        quality.object_requests(inputs.requests(spark, data_dir, "submission_requests")),
        quality.object_requests(inputs.requests(spark, data_dir, "template_requests")),
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report, written as a table stamped with the run time."""
    lake = Lakehouse(spark, lake_dir(spark, "quality"))
    report = quality_report(spark, data_dir).withColumn("run_time", F.current_timestamp())
    written = lake.materialize(report, "gold.data_quality_report", mode="append")
    latest = written.agg(F.max("run_time").alias("run_time"))
    return written.join(latest, "run_time").select("rule", "checked", "failed", "passed")


def answer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answers that do not fit their template."""
    staged = inputs.Staged(spark, data_dir, "answer-checks")
    return quality.check_answers(staged.current_answers(), staged.valid_submissions(),
                                 inputs.questions(spark, data_dir))


def submission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced answer counts against the questions seen in response events."""
    return quality.reconcile(inputs.valid_submissions(spark, data_dir), inputs.valid_responses(spark, data_dir))


def submission_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each submission answered every required question of its template."""
    staged = inputs.Staged(spark, data_dir, "completeness-inputs")
    return quality.submission_completeness(staged.valid_submissions(), inputs.current_answers(spark, data_dir),
                                           inputs.questions(spark, data_dir))
