"""Shared inputs of the jobs: the input tables and the layers derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import contract, history, layers
from formlake.sources import read_table


def templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessment_templates")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def submission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_messages")


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_messages")


def requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Request documents (``submission_requests`` or ``template_requests``)."""
    return read_table(spark, data_dir, name)


def silver_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.to_silver_responses(response_records(spark, data_dir))


def silver_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.to_silver_submissions(submission_records(spark, data_dir))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.stage_responses(silver_responses(spark, data_dir))


def valid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.valid_submissions(submission_records(spark, data_dir))


def valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.valid_responses(response_records(spark, data_dir))


def current_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_answers(valid_responses(spark, data_dir))


def distinct_response_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-valid response events with redeliveries collapsed (no positions)."""
    return history.distinct_events(valid_responses(spark, data_dir), partition_by_answer=False, positions=False)


class Staged:
    """Intermediate results that one job run uses several times, each written once
    to the run's folder under ``spark.checkpoint.dir`` and read back.

    Reading the written table instead of recomputing it means the topics are
    parsed and checked once per run, and the lineage is cut: a lost executor
    re-reads the table rather than re-running the contract check.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        from formlake.session import work_dir
        from formlake.sources.lakehouse import Lakehouse

        self.spark = spark
        self.data_dir = data_dir
        self.lake = Lakehouse(spark, work_dir(spark, job), register=False)
        self._done: dict[str, DataFrame] = {}

    def _once(self, table: str, build) -> DataFrame:
        if table not in self._done:
            self._done[table] = self.lake.materialize(build(), table, mode="overwrite")
        return self._done[table]

    def valid_submissions(self) -> DataFrame:
        return self._once("silver.valid_submissions", lambda: valid_submissions(self.spark, self.data_dir))

    def valid_responses(self) -> DataFrame:
        return self._once("silver.valid_responses", lambda: valid_responses(self.spark, self.data_dir))

    def current_answers(self) -> DataFrame:
        return self._once("silver.current_answers", lambda: history.current_answers(self.valid_responses()))

    def distinct_response_events(self) -> DataFrame:
        return self._once("silver.distinct_response_events",
                          lambda: distinct_response_events(self.spark, self.data_dir))
