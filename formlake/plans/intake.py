"""Intake jobs: from raw request documents to the operational tables, the two
topics and the overview mart.

``run_submission_intake`` is the job a deployment schedules.  It decides every
document once and persists the decisions; the core rows and the events are then
all derived from that one persisted copy, so a recomputed task can never give a
child row a different id than its parent.  Core rows are written before events
are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import forms, intake, layers, marts
from formlake.plans import inputs
from formlake.schemas import RESPONSES_TOPIC, SUBMISSIONS_TOPIC
from formlake.session import lake_dir
from formlake.sources import read_table
from formlake.sources.lakehouse import BRONZE_RESPONSES, BRONZE_SUBMISSIONS, SILVER_RESPONSES, SILVER_SUBMISSIONS, Lakehouse
from formlake.sources.tables import kafka_servers, send_to_kafka

SUBMISSION_DECISIONS = "intake.submission_decisions"
TEMPLATE_DECISIONS = "intake.template_decisions"
SUBMISSION_TOPIC_TABLE = "topics.assessment_submissions"
RESPONSE_TOPIC_TABLE = "topics.assessment_responses"


@dataclass
class IntakeRun:
    """The persisted decisions of one intake run and the lakehouse holding its outputs."""

    lake: Lakehouse
    decisions: DataFrame

    @property
    def admitted(self) -> DataFrame:
        return intake.accepted(self.decisions)


def missing_from(rows: DataFrame, lake: Lakehouse, table: str, key: str) -> DataFrame:
    """The rows whose ``key`` the table does not hold yet.  All rows of a key are written
    in one commit, so a run that is repeated, or resumed after a failure between two
    tables, adds exactly what is missing."""
    if not lake.exists(table):
        return rows
    held = lake.read(table).select(F.col(key).alias("_held")).distinct()
    return rows.join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")


def publish_events(events: DataFrame, lake: Lakehouse, table: str, *, bootstrap_servers: str | None = None,
                   topic: str | None = None) -> None:
    """Publish the (key, value) events that the topic table does not hold yet: to Kafka
    when servers are given, then to the table, which records what was published."""
    new = missing_from(events, lake, table, "key")
    if servers := bootstrap_servers or kafka_servers(lake.spark):
        send_to_kafka(new, servers, topic)
    lake.append(new, table)


def run_submission_intake(requests: DataFrame, templates: DataFrame, lake: Lakehouse, *,
                          bootstrap_servers: str | None = None) -> IntakeRun:
    """Decide the submission documents not decided before, persist the decisions once,
    write the core rows, then publish both event kinds.  Running it again is harmless."""
    new = missing_from(requests, lake, SUBMISSION_DECISIONS, "request_id")
    lake.append(intake.admit_submissions(new, templates), SUBMISSION_DECISIONS)
    run = IntakeRun(lake, lake.read(SUBMISSION_DECISIONS))
    admitted = run.admitted
    lake.create_core_tables()
    for rows, table in ((intake.submission_rows(admitted), "core.submissions"), (intake.response_rows(admitted), "core.responses")):
        lake.append(missing_from(rows, lake, table, "submission_id"), table)
    publish_events(intake.submission_events(admitted), lake, SUBMISSION_TOPIC_TABLE,
                   bootstrap_servers=bootstrap_servers, topic=SUBMISSIONS_TOPIC)
    publish_events(intake.response_events(admitted), lake, RESPONSE_TOPIC_TABLE,
                   bootstrap_servers=bootstrap_servers, topic=RESPONSES_TOPIC)
    return run


def run_template_intake(requests: DataFrame, lake: Lakehouse) -> IntakeRun:
    """Decide the template documents not decided before, persist the decisions once and
    append the accepted templates and their questions to the catalogue."""
    new = missing_from(requests, lake, TEMPLATE_DECISIONS, "request_id")
    lake.append(intake.admit_templates(new), TEMPLATE_DECISIONS)
    run = IntakeRun(lake, lake.read(TEMPLATE_DECISIONS))
    lake.create_core_tables()
    for rows, table in ((intake.template_rows(run.admitted), "core.assessment_templates"), (intake.question_rows(run.admitted), "core.questions")):
        lake.append(missing_from(rows, lake, table, "template_id"), table)
    return run


def _submission_run(spark: SparkSession, data_dir: str) -> IntakeRun:
    lake = Lakehouse(spark, lake_dir(spark, "intake"))
    return run_submission_intake(inputs.requests(spark, data_dir, "submission_requests"),
                                 inputs.templates(spark, data_dir), lake)


def _template_run(spark: SparkSession, data_dir: str) -> IntakeRun:
    lake = Lakehouse(spark, lake_dir(spark, "template-intake"))
    return run_template_intake(inputs.requests(spark, data_dir, "template_requests"), lake)


def submission_intake_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receipt per submission request: accepted with its id, or rejected with errors."""
    return intake.receipts(_submission_run(spark, data_dir).decisions)


def intake_submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows appended for the accepted documents."""
    return _submission_run(spark, data_dir).lake.read("core.submissions")


def intake_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rows appended for the answers of accepted documents."""
    return _submission_run(spark, data_dir).lake.read("core.responses")


def intake_submission_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assessment_submitted events published for accepted documents."""
    return _submission_run(spark, data_dir).lake.read(SUBMISSION_TOPIC_TABLE)


def intake_response_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response_recorded events published for the answers of accepted documents."""
    return _submission_run(spark, data_dir).lake.read(RESPONSE_TOPIC_TABLE)


def template_intake_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receipt per template request."""
    return intake.receipts(_template_run(spark, data_dir).decisions, "template_id")


def intake_template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template rows appended for accepted template documents."""
    return _template_run(spark, data_dir).lake.read("core.assessment_templates")


def intake_question_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows appended for accepted template documents."""
    return _template_run(spark, data_dir).lake.read("core.questions")


def retried_submission_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission bodies sent under more than one request id."""
    return intake.retried_requests(inputs.requests(spark, data_dir, "submission_requests"))


def overview_of_events(response_events: DataFrame) -> DataFrame:
    """The exact overview mart over published response events, parsed and staged
    exactly as the topic is."""
    silver = layers.to_silver_responses(response_events)
    return marts.assessment_overview(layers.stage_responses(silver), exact=True)


def intake_to_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw submission documents through intake, published events, Silver and
    staging to the exact overview mart."""
    run = _submission_run(spark, data_dir)
    events = run.lake.read(RESPONSE_TOPIC_TABLE)
    submitted = run.lake.read(SUBMISSION_TOPIC_TABLE)
    run.lake.materialize(layers.to_bronze(submitted), BRONZE_SUBMISSIONS, mode="overwrite")
    run.lake.materialize(layers.to_bronze(events), BRONZE_RESPONSES, mode="overwrite")
    run.lake.materialize(layers.to_silver_submissions(submitted), SILVER_SUBMISSIONS, mode="overwrite")
    silver = run.lake.materialize(layers.to_silver_responses(events), SILVER_RESPONSES, mode="overwrite")
    mart = marts.assessment_overview(layers.stage_responses(silver), exact=True)
    return run.lake.materialize(mart, "gold.mart_assessment_overview", mode="overwrite")


def draft_documents(assembled: DataFrame) -> DataFrame:
    """Assembled drafts as submission request documents; the draft id is the
    request id and the last edit time the receipt time."""
    answers = F.transform(
        "answers",
        lambda a: F.struct(
            a["question_key"].alias("question_key"),
            a["answer_text"].alias("answer_text"),
            a["answer_numeric"].alias("answer_numeric"),
            F.try_parse_json(a["answer_json"]).alias("answer_json"),
        ),
    )
    body = F.to_json(F.struct("template_id", "respondent_id", "channel", answers.alias("answers")),
                     {"ignoreNullFields": "false"})
    return assembled.select(
        F.col("draft_id").alias("request_id"), F.col("last_edited_at").alias("received_at"), body.alias("body")
    )


def drafts_to_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form edits to drafts, drafts validated as submissions, and the accepted
    drafts' answers aggregated into the exact overview mart, with accepted and
    rejected draft counts per template."""
    edits = read_table(spark, data_dir, "form_edits")
    encoded = forms.encode_answers(forms.latest_form_values(edits), forms.fold_selections(edits))
    assembled = forms.assemble_submissions(edits, encoded, inputs.questions(spark, data_dir))
    decided = intake.admit_submissions(draft_documents(assembled), inputs.templates(spark, data_dir))
    admitted = intake.accepted(decided)
    mart = overview_of_events(intake.response_events(admitted))
    per_template = (
        decided.groupBy("template_id")
        .agg(F.count_if(F.col("status") == "accepted").alias("accepted_drafts"),
             F.count_if(F.col("status") == "rejected").alias("rejected_drafts"))
    )
    return mart.join(per_template, "template_id", "left").select(
        "template_id", "question_key", "responses", "avg_score", "unique_respondents",
        F.coalesce(F.col("accepted_drafts"), F.lit(0)).cast("long").alias("accepted_drafts"),
        F.coalesce(F.col("rejected_drafts"), F.lit(0)).cast("long").alias("rejected_drafts"),
    )
