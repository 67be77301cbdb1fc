"""Readers for the input tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.

The two topics can be read three ways: as a batch table, as a file stream over the
same layout (offline and in tests), or from Kafka when the connector is on the
class path.  All three give the columns of a Kafka source record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.schemas import REQUEST, TOPIC_RECORD

#: Session setting with the brokers of the topics; without it topics are read from files.
KAFKA_SERVERS_KEY = "spark.formlake.kafka.servers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a glob that
    matches only itself."""
    path = path.rstrip("/")
    if path.endswith(".parquet") or path.endswith(".json") or path.endswith(".jsonl"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, path: str, *, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic stored in Kafka source layout (key, value, topic,
    partition, offset, timestamp, timestampType).

    ``path`` is a Parquet file or folder.  With ``streaming`` the records are read as
    a file stream from the earliest file; a checkpoint then resumes where the last
    run stopped.
    """
    if not streaming:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset.  Needs the Kafka
    connector on the class path; the result has the same columns as ``read_topic``."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def kafka_servers(spark: SparkSession) -> str | None:
    """The brokers that the session names, if any."""
    return spark.conf.get(KAFKA_SERVERS_KEY, None)


def send_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) events to a Kafka topic."""
    events.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def read_requests(spark: SparkSession, path: str, *, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Request documents as ``(request_id, received_at, body)`` rows.  ``path`` is
    Parquet, or JSON lines when it ends in ``.json`` / ``.jsonl``."""
    is_json = path.endswith(".json") or path.endswith(".jsonl")
    if not streaming:
        reader = spark.read.schema(REQUEST)
        return reader.json(path) if is_json else reader.parquet(path)
    reader = spark.readStream.schema(REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(stream_glob(path)) if is_json else reader.parquet(stream_glob(path))
