"""Refresh of a lasting lakehouse: from new records in both topics to the Gold summary.

Every step resumes where its checkpoint says, so a refresh costs what its new records cost
and a repeated one adds nothing.  Counts and sums add up: each batch of new Silver rows
leaves one row of them per question, and Gold is the sum over all batches.  A batch that
runs again after a failure replaces its own figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import contract
from formlake.operators.marts import GROUP_KEY
from formlake.schemas import DEADLETTER_TOPIC, SILVER_RESPONSE
from formlake.sources.lakehouse import DEAD_LETTER_TOPIC_TABLE, DEAD_LETTERS, GOLD_SUMMARY, SILVER_RESPONSES, Lakehouse
from formlake.sources.tables import kafka_servers, send_to_kafka
from formlake.streaming.ingestion import SINKS, TopicSources, await_all, start_ingestion

QUESTION_TOTALS = "gold.question_response_totals"


def publish_dead_letters(lake: Lakehouse):
    """A foreachBatch function: write a batch of dead letters to their table, then to the
    dead-letter topic; the topic's table records what was published."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(batch, DEAD_LETTERS, batch_id)
        written = lake.read_batches(DEAD_LETTERS).where(F.col("batch_id") == batch_id).drop("batch_id")
        events = contract.deadletter_events(written)
        if servers := kafka_servers(batch.sparkSession):
            send_to_kafka(events, servers, DEADLETTER_TOPIC)
        lake.write_batch(events, DEAD_LETTER_TOPIC_TABLE, batch_id)

    return publish


def add_question_totals(lake: Lakehouse):
    """A foreachBatch function: the counts and sums of a batch of new Silver responses."""

    def add(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(batch.groupBy(*GROUP_KEY).agg(
            F.count("*").alias("responses"), F.count("answer_numeric").alias("numbers"),
            F.sum(F.col("answer_numeric").cast("long")).alias("total")), QUESTION_TOTALS, batch_id)

    return add


def _start(stream: DataFrame, batches, lake: Lakehouse, table: str):
    return (stream.writeStream.foreachBatch(batches).option("checkpointLocation", lake.checkpoint(table))
            .trigger(availableNow=True).start())


def refresh_lakehouse(spark: SparkSession, sources: TopicSources, lake: Lakehouse) -> DataFrame:
    """Bring Bronze, Silver, the dead letters and Gold up to date with the topics.

    Returns Gold, one row per template and question, with ``previous_count`` and
    ``previous_avg``, its values before this refresh: 0 and null for a new question."""
    known = -1
    if lake.exists(QUESTION_TOTALS):
        known = lake.read_batches(QUESTION_TOTALS).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    invalid = contract.route_events(sources.read(spark, "submissions"), sources.read(spark, "responses"))
    await_all([*start_ingestion(spark, sources, lake), _start(invalid, publish_dead_letters(lake), lake, DEAD_LETTERS)])
    for table in SINKS:
        lake.register(table)

    silver = spark.readStream.schema(SILVER_RESPONSE).parquet(lake.path(SILVER_RESPONSES))
    await_all([_start(silver, add_question_totals(lake), lake, QUESTION_TOTALS)])

    def sums(rows) -> list:
        count, numbers, total = (F.sum(F.when(rows, F.col(c))) for c in ("responses", "numbers", "total"))
        return [F.coalesce(count, F.lit(0)), F.try_divide(total.cast("double"), numbers)]

    now, before = sums(F.lit(True)), sums(F.col("batch_id") <= known)
    gold = lake.read_batches(QUESTION_TOTALS).groupBy(*GROUP_KEY).agg(
        now[0].alias("response_count"), now[1].alias("avg_numeric_answer"), before[0].alias("previous_count"), before[1].alias("previous_avg"))
    lake.materialize(gold.drop("previous_count", "previous_avg"), GOLD_SUMMARY, mode="overwrite")
    return gold
