"""Stateful streaming operators.

* ``merge_late_updates`` keeps a current-answer table up to date per micro-batch:
  the newest event time wins whatever the arrival order.
* ``keep_first_copies`` appends response events without redeliveries.
* ``window_items`` and ``publish_window_metrics`` count distinct submissions and
  answers per template and event-time window for the metrics topic.
* ``streaming_overview`` keeps the overview mart up to date.
* ``reconcile_stream`` reconciles submissions with state bounded by the watermark.

State in the state store is keyed and bounded by watermarks.  Tables that
foreachBatch maintains are written per batch id, so a batch that is run again
after a failure rewrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators import contract, layers, marts
from formlake.operators.history import ANSWER_KEY
from formlake.sources.lakehouse import Lakehouse

CURRENT_COLUMNS = ["submission_id", "question_key", "template_id", "respondent_id", "event_ts", "answer_text",
                   "answer_numeric", "answer_json"]

CURRENT_SCHEMA = ("submission_id string, question_key string, template_id string, respondent_id string, event_ts timestamp, "
                  "answer_text string, answer_numeric int, answer_json string")


# -- late updates -----------------------------------------------------------------
def newest_per_answer(events: DataFrame) -> DataFrame:
    """The newest event per (submission, question): greatest event_ts, ties to the
    greater (partition, offset)."""
    latest = events.groupBy(*ANSWER_KEY).agg(
        F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c not in ANSWER_KEY], "partition", "offset"),
                 F.struct("event_ts", "partition", "offset")).alias("cur")
    )
    return latest.select(*ANSWER_KEY, "cur.*")


# Submission ids are ULIDs: ten characters of creation time, then randomness.
# Their first four characters name a span of about twelve days, so the answers
# of recent submissions share a few buckets.  Other ids are hashed.
ULID_PATTERN = r"^[0-9A-HJKMNP-TV-Z]{26}$"
ULID_PREFIX_CHARS = 4
HASH_BUCKETS = 64
MANIFEST = "_manifest"


def answer_bucket(submission_id: Column) -> Column:
    """The bucket of a (submission, question) pair in the current-answer table."""
    return F.when(submission_id.rlike(ULID_PATTERN), F.substring(submission_id, 1, ULID_PREFIX_CHARS)).otherwise(
        F.concat(F.lit("h"), F.pmod(F.xxhash64(submission_id), F.lit(HASH_BUCKETS)).cast("string"))
    )


def _manifest(lake: Lakehouse, table: str, before: int | None = None) -> dict[str, int]:
    """bucket -> batch id holding its current rows, as of the newest manifest
    (below ``before``).  One row per bucket, so it is small."""
    latest = lake.read_latest_batch(f"{table}.{MANIFEST}", before=before)
    if latest is None:
        return {}
    return {r["bucket"]: r["version"] for r in latest.collect()}


def _bucket_paths(lake: Lakehouse, table: str, manifest: dict[str, int], buckets) -> list[str]:
    return [f"{lake.path(table)}/batch_id={manifest[b]}/bucket={b}" for b in buckets if b in manifest]


def merge_late_updates(lake: Lakehouse, table: str):
    """A foreachBatch function that upserts a batch of contract-valid response
    events into the current-answer table ``table``.

    Only the buckets the batch touches are rewritten, each as a new version from
    its previous version plus the batch's events; a manifest per batch records
    which version of each bucket is current.  Replaying a batch recomputes the
    same versions from the same previous manifest, so the merge is idempotent.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = (
            contract.valid_responses(batch)
            .select(*CURRENT_COLUMNS, "partition", "offset")
            .withColumn("bucket", answer_bucket(F.col("submission_id")))
            .persist()
        )
        try:
            touched = [r["bucket"] for r in events.select("bucket").distinct().collect()]
            if not touched:
                return
            manifest = _manifest(lake, table, before=batch_id)
            paths = _bucket_paths(lake, table, manifest, touched)
            merged = events.drop("bucket")
            if paths:
                previous = spark.read.schema(events.drop("bucket").schema).parquet(*paths)
                merged = previous.unionByName(merged)
            newest = newest_per_answer(merged).withColumn("bucket", answer_bucket(F.col("submission_id")))
            newest.write.mode("overwrite").partitionBy("bucket").parquet(f"{lake.path(table)}/batch_id={batch_id}")
            updated = dict(manifest, **{b: batch_id for b in touched})
            rows = spark.createDataFrame(sorted(updated.items()), "bucket string, version long")
            lake.write_batch(rows, f"{table}.{MANIFEST}", batch_id)
        finally:
            events.unpersist()

    return merge


def read_current(lake: Lakehouse, table: str) -> DataFrame:
    """The current-answer table as of the newest manifest; empty before the first event."""
    manifest = _manifest(lake, table)
    if not manifest:
        return lake.spark.createDataFrame([], CURRENT_SCHEMA)
    paths = _bucket_paths(lake, table, manifest, sorted(manifest))
    return lake.spark.read.parquet(*paths)


# -- redeliveries -----------------------------------------------------------------
DEDUP_COLUMNS = ["submission_id", "question_key", "event_ts", "template_id", "respondent_id", "answer_text",
                 "answer_numeric", "answer_json"]


EVENT_KEY = ["submission_id", "question_key", "event_ts"]


def keep_first_copies(lake: Lakehouse, table: str):
    """A foreachBatch function: append the batch's contract-valid response events
    without redeliveries.  Of the copies of one (submission, question, event time) in
    a batch, the one at the smallest (partition, offset) stays; a copy of an event
    that an earlier batch kept goes.  Only events as recent as the batch's oldest are
    read back for that."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in DEDUP_COLUMNS if c not in EVENT_KEY]
        first = (
            contract.valid_responses(batch).groupBy(*EVENT_KEY)
            .agg(F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("first"))
            .select(*EVENT_KEY, "first.*").persist()
        )
        try:
            new = first
            if batch_id:
                oldest = first.agg(F.min("event_ts")).first()[0]
                kept = lake.read_batches(table).filter((F.col("batch_id") < batch_id) & (F.col("event_ts") >= F.lit(oldest)))
                new = first.join(kept.select(*EVENT_KEY), EVENT_KEY, "left_anti")
            lake.write_batch(new.select(*DEDUP_COLUMNS), table, batch_id)
        finally:
            first.unpersist()

    return keep


# -- windowed metrics ---------------------------------------------------------------
#: Parts into which the items of one window are dealt, so a busy window is no single row.
WINDOW_PARTS = 16


def window_items(submission_records: DataFrame, response_records: DataFrame, size: str = "1 hour",
                 delay: str = "1 hour") -> DataFrame:
    """Distinct items of each template and tumbling event-time window, counted in parts: a
    submission id for submission events, (submission, question, event time) for response
    events.

    A streaming aggregation keeps the 64-bit hashes of a part's items until the watermark
    passes the window's end, eight bytes for each instead of a row with its texts.  In
    update mode each batch emits the parts it touched with all their items counted so far.
    """
    subs = contract.valid_submissions(submission_records).select(
        "template_id", "event_ts", F.xxhash64("submission_id").alias("submission"), F.lit(None).cast("long").alias("answer")
    )
    answers = contract.valid_responses(response_records).select(
        "template_id", "event_ts", F.lit(None).cast("long").alias("submission"),
        F.xxhash64("submission_id", "question_key", "event_ts").alias("answer"),
    )
    events = subs.unionByName(answers).withWatermark("event_ts", delay)
    part = F.pmod(F.coalesce("submission", "answer"), F.lit(WINDOW_PARTS)).alias("part")
    return events.groupBy("template_id", F.window("event_ts", size).alias("window"), part).agg(
        F.size(F.collect_set("submission")).cast("long").alias("submissions"),
        F.size(F.collect_set("answer")).cast("long").alias("answers"),
    ).select(
        "template_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "part", "submissions", "answers",
    )


def window_counts(parts: DataFrame) -> DataFrame:
    """Distinct submissions and answers per template and window from all emitted parts; the
    count of a part only grows, so its greatest is its latest."""
    window = ["template_id", "window_start", "window_end"]
    latest = parts.groupBy(*window, "part").agg(F.max("submissions").alias("submissions"), F.max("answers").alias("answers"))
    return latest.groupBy(*window).agg(F.sum("submissions").alias("submissions"), F.sum("answers").alias("answers"))


def metrics_events(rows: DataFrame) -> DataFrame:
    """Metric rows as (key, value) records for the metrics topic."""
    return rows.select(
        F.encode("template_id", "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def publish_window_metrics(lake: Lakehouse, items_table: str, topic_table: str):
    """A foreachBatch function: store the counts of the window parts that the batch
    touched, then publish the current counts of their windows to the metrics topic.

    The watermark keeps the touched windows recent, and only stored parts of that span
    are read back.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(batch, items_table, batch_id)
        parts = lake.read_batches(items_table).where(F.col("batch_id") <= batch_id)
        new = parts.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return
        touched = new.select("template_id", "window_start").distinct()
        stored = parts.where(F.col("window_start").between(first, last)).join(touched, ["template_id", "window_start"], "left_semi")
        lake.write_batch(metrics_events(window_counts(stored)), topic_table, batch_id)

    return publish


# -- overview -------------------------------------------------------------------
def streaming_overview(response_records: DataFrame) -> DataFrame:
    """The overview mart as a streaming aggregation over the responses topic."""
    staged = layers.stage_responses(layers.to_silver_responses(response_records))
    return marts.assessment_overview(staged, exact=False)


# -- reconciliation and sessions ------------------------------------------------------
def reconcile_stream(submission_records: DataFrame, response_records: DataFrame, gap: str = "10 minutes",
                     delay: str = "1 hour") -> DataFrame:
    """Reconcile each submission's burst of events as it closes: the submission
    event and its response events fall in one event-time session per submission
    (split by ``gap`` of silence); the announced answer count is compared with the
    distinct questions seen.  A session without a submission event is an orphan
    (a missing event, or a revision long after the submission)."""
    subs = contract.valid_submissions(submission_records).select(
        "submission_id", "event_ts", "answer_count", F.lit(None).cast("string").alias("question_key")
    )
    answers = contract.valid_responses(response_records).select(
        "submission_id", "event_ts", F.lit(None).cast("int").alias("answer_count"), "question_key"
    )
    sessions = (
        subs.unionByName(answers)
        .withWatermark("event_ts", delay)
        .groupBy("submission_id", F.session_window("event_ts", gap).alias("session"))
        .agg(
            F.max("answer_count").alias("answer_count"),
            F.count("answer_count").alias("_submission_events"),
            F.size(F.collect_set("question_key")).cast("long").alias("seen"),
        )
    )
    status = (
        F.when(F.col("_submission_events") == 0, F.lit("orphan"))
        .when(F.col("seen") == F.col("answer_count"), F.lit("ok"))
        .when(F.col("seen") < F.col("answer_count"), F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return sessions.select(
        "submission_id", F.col("session.start").alias("window_start"), F.col("session.end").alias("window_end"),
        "answer_count", "seen", status.alias("status"),
    )


def settle_orphans(sessions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Sessions whose orphans are checked against all submission ids seen so far: an
    orphan of a known submission is a later ``revision`` of its answers."""
    known = submissions.select("submission_id").distinct().withColumn("_known", F.lit(True))
    status = F.when((F.col("status") == "orphan") & F.col("_known"), F.lit("revision")).otherwise(F.col("status"))
    return (sessions.join(known, "submission_id", "left").withColumn("status", status).select(*sessions.columns))
