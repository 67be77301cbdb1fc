"""The lakehouse: Bronze, Silver and Gold tables plus the operational tables.

A ``Lakehouse`` owns one root folder.  Each table ``layer.name`` is a Parquet
dataset at ``<root>/<layer>/<name>`` and is registered in the session catalog as an
external table of that name, inside a namespace created on first use.  Streaming
appends go through Spark's file sink, whose commit log makes a rerun of a batch
and a restart from the checkpoint exactly-once; each stream has its own
checkpoint under ``<root>/_checkpoints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formlake.schemas import CORE_TABLES

BRONZE_SUBMISSIONS = "bronze.assessment_submissions_raw"
BRONZE_RESPONSES = "bronze.assessment_responses_raw"
SILVER_SUBMISSIONS = "silver.fact_assessment_submission"
SILVER_RESPONSES = "silver.fact_assessment_response"
GOLD_SUMMARY = "gold.question_response_summary"
DEAD_LETTERS = "bronze.assessment_deadletter"
DEAD_LETTER_TOPIC_TABLE = "topics.assessment_deadletter"
LAYERS = ("bronze", "silver", "gold")


class Lakehouse:
    """Tables under one root folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, *, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_tables = register

    # -- names and places -------------------------------------------------------
    def path(self, table: str) -> str:
        """``layer.name`` lives at <root>/<layer>/<name>; a further part names a
        side table inside it (``layer.name._manifest``)."""
        parts = table.split(".")
        if len(parts) == 1:
            parts = ["default"] + parts
        return "/".join([self.root] + parts)

    def checkpoint(self, table: str, purpose: str = "stream") -> str:
        return f"{self.root}/_checkpoints/{table.replace('.', '/')}/{purpose}"

    def ensure_namespaces(self, *layers: str) -> None:
        """Create the layer namespaces if absent (bronze, silver and gold by default)."""
        if not self.register_tables:
            return
        for layer in layers or LAYERS:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def register(self, table: str, *, move: bool = True) -> None:
        """Point the catalog name ``table`` at this lakehouse's copy of it; without ``move``
        a name that exists stays where it points."""
        if not self.register_tables:
            return
        layer, _, _ = table.rpartition(".")
        if layer:
            self.ensure_namespaces(layer)
        path = self.path(table)
        if not move and self.spark.catalog.tableExists(table):
            return
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(table)

    # -- reading ----------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        """Whether the table's folder exists (through the Hadoop file system, or by
        trying to read it where the JVM is not reachable, as with Spark Connect)."""
        try:
            jvm = self.spark.sparkContext._jvm
            hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        except Exception:
            try:
                self.spark.read.parquet(self.path(table)).schema
                return True
            except Exception:
                return False
        return fs.exists(hadoop_path)

    # -- batch writes -----------------------------------------------------------
    def materialize(self, df: DataFrame, table: str, mode: str = "ignore",
                    partition_by: list[str] | None = None) -> DataFrame:
        """Write a query result as a table.  ``ignore`` creates it only when absent
        and keeps an existing table, in the folder and in the catalog; ``overwrite``
        refreshes it; ``append`` adds.  Returns this lakehouse's table."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self.register(table, move=mode != "ignore")
        return self.read(table)

    def append(self, df: DataFrame, table: str) -> None:
        self.materialize(df, table, mode="append")

    def record_changes(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Append to a log table what is new in ``df``, and return the log's present state.

        A row is appended if its key is new or its other columns differ from what the log
        last said; a key that ``df`` no longer has is appended as withdrawn.  So a repeated
        run adds nothing, and what earlier runs said stays in the log.  ``key`` is never null."""
        values = [c for c in df.columns if c not in key]
        now = df.select(*key, F.struct(*values).alias("_now"))
        run, changes = 0, now.select(*key, "_now.*", F.lit(False).alias("withdrawn"))
        if self.exists(table):
            run = self.read(table).agg(F.coalesce(F.max("run"), F.lit(-1)) + 1).first()[0]
            held = self._last_said(table, key, values).select(*key, F.struct(*values).alias("_held"))
            both = now.join(held, key, "full").where(~F.col("_now").eqNullSafe(F.col("_held")))
            changes = both.select(*key, F.coalesce("_now", "_held").alias("_row"), F.col("_now").isNull().alias("withdrawn")).select(
                *key, "_row.*", "withdrawn")
        self.append(changes.withColumn("run", F.lit(run).cast("long")), table)
        return self._last_said(table, key, values).select(*df.columns)

    def _last_said(self, table: str, key: list[str], values: list[str]) -> DataFrame:
        last = self.read(table).groupBy(*key).agg(F.max_by(F.struct(*values, "withdrawn"), "run").alias("_last"))
        return last.where("NOT _last.withdrawn").select(*key, *(F.col("_last")[c].alias(c) for c in values))

    def create_core_tables(self) -> None:
        """Create the four typed operational tables if absent."""
        for name, schema in CORE_TABLES.items():
            table = f"core.{name}"
            if not self.exists(table):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(table))
            self.register(table)

    def drop_core_tables(self) -> None:
        """Drop the four operational tables with their rows: created again, they are empty.
        They are external tables, whose rows outlast the catalog entry, so each is
        overwritten by an empty one first."""
        for name, schema in CORE_TABLES.items():
            if self.exists(f"core.{name}"):
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(f"core.{name}"))
            self.spark.sql(f"DROP TABLE IF EXISTS core.{name}")

    # -- versioned writes for foreachBatch ---------------------------------------
    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write one micro-batch's output to its own ``batch_id=N`` folder.  A rerun
        of the same batch rewrites the same folder, so the write is idempotent."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def read_batches(self, table: str) -> DataFrame:
        """All batch folders of a table, with their ``batch_id`` column."""
        return self.spark.read.parquet(self.path(table))

    def read_latest_batch(self, table: str, before: int | None = None) -> DataFrame | None:
        """The newest batch folder (below ``before`` when given), or None when the
        table has none yet."""
        if not self.exists(table):
            return None
        batches = self.read_batches(table)
        if before is not None:
            batches = batches.filter(F.col("batch_id") < before)
        latest = batches.agg(F.max("batch_id")).scalar()
        return batches.filter(F.col("batch_id") == latest).drop("batch_id")

    # -- streaming writes -------------------------------------------------------
    def append_stream(self, df: DataFrame, table: str, *, available_now: bool = True,
                      query_name: str | None = None) -> StreamingQuery:
        """Start an append-only stream into ``table`` with its own checkpoint."""
        self.ensure_namespaces(table.rpartition(".")[0] or "default")
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path(table))
            .option("checkpointLocation", self.checkpoint(table))
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
