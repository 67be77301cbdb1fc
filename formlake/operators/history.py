"""Answer history: revisions, current answers, sessions and question SCD2.

Response events are revised (a later event for the same submission and question)
and redelivered (the same event at a new offset).  Redeliveries collapse to one
event; revisions are ordered by event time with (partition, offset) breaking ties,
so the result never depends on arrival order.

Scale: all per-answer work is keyed by (submission_id, question_key), a key with
a handful of rows each.  The input is hash-partitioned on that key once, and the
deduplication and the revision aggregate or window then run in the same stage
without a second shuffle.  Sessions are cut per respondent, a key that can be
heavily skewed, so they are computed per (respondent, hour) and stitched across
hours on a small per-hour summary (see ``respondent_sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import answered

ANSWER_KEY = ["submission_id", "question_key"]
EVENT_COLUMNS = ["event_ts", "submission_id", "template_id", "respondent_id", "question_key",
                 "answer_text", "answer_numeric", "answer_json"]


def distinct_events(valid_responses: DataFrame, *, partition_by_answer: bool = True,
                    positions: bool = True) -> DataFrame:
    """Collapse redeliveries: rows equal in every column but partition and offset
    become one event carrying the first and the last of their positions.  Without
    ``positions`` it is a plain distinct, which hash-aggregates instead of sorting."""
    src = valid_responses.repartition(*ANSWER_KEY) if partition_by_answer else valid_responses
    if not positions:
        return src.select(*EVENT_COLUMNS).distinct()
    return src.groupBy(*EVENT_COLUMNS).agg(
        F.min(F.struct("partition", "offset")).alias("first_pos"),
        F.max(F.struct("partition", "offset")).alias("last_pos"),
    )


def answer_history(valid_responses: DataFrame) -> DataFrame:
    """Every distinct event numbered as a revision of its (submission, question),
    with the previous revision's answer."""
    events = distinct_events(valid_responses)
    w = Window.partitionBy(*ANSWER_KEY).orderBy("event_ts", "first_pos")
    prev = {c: F.lag(c).over(w) for c in ("answer_text", "answer_numeric", "answer_json")}
    numbered = events.select(
        "submission_id",
        "question_key",
        F.row_number().over(w).cast("int").alias("revision"),
        "event_ts",
        "answer_text",
        "answer_numeric",
        "answer_json",
        prev["answer_text"].alias("prev_answer_text"),
        prev["answer_numeric"].alias("prev_answer_numeric"),
        prev["answer_json"].alias("prev_answer_json"),
        F.count(F.lit(1)).over(Window.partitionBy(*ANSWER_KEY)).alias("_revisions"),
    )
    return numbered.withColumn("is_current", F.col("revision") == F.col("_revisions")).drop("_revisions")


def current_answers(valid_responses: DataFrame) -> DataFrame:
    """The latest revision of every (submission, question) by event time, ties to the
    greater (partition, offset), with the number of distinct revisions and whether
    it holds an answer."""
    events = distinct_events(valid_responses)
    latest = events.groupBy(*ANSWER_KEY).agg(
        F.max_by(
            F.struct("template_id", "respondent_id", "event_ts", "answer_text", "answer_numeric", "answer_json"),
            F.struct("event_ts", "last_pos"),
        ).alias("cur"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return latest.select(
        "submission_id",
        "question_key",
        "cur.template_id",
        "cur.respondent_id",
        "cur.event_ts",
        "cur.answer_text",
        "cur.answer_numeric",
        "cur.answer_json",
        answered("cur.answer_text", "cur.answer_numeric", "cur.answer_json").alias("answered"),
        "revisions",
    )


def respondent_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Sessions of each respondent's activity, split where the gap between two
    consecutive events exceeds ``gap_minutes``.

    ``events`` needs respondent_id, submission_id and event_ts.  One row per session:
    first event time, last event time plus the gap, events and distinct submissions.

    A window over a whole respondent would put a large organisation in one task.
    Instead events are cut into (respondent, time bucket) partitions; gaps inside a
    bucket come from a window over that bucket, and the gap before a bucket's first
    event comes from a window over the per-bucket summary (one row per respondent
    and active bucket), which stays small however many events a respondent has.
    """
    gap = gap_minutes * 60 * 1_000_000
    bucket = bucket_minutes * 60 * 1_000_000
    e = events.select(
        "respondent_id",
        "submission_id",
        "event_ts",
        F.unix_micros("event_ts").alias("_us"),
    ).withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket)))

    in_bucket = Window.partitionBy("respondent_id", "_bucket").orderBy("_us")
    e = e.withColumn("_prev", F.lag("_us").over(in_bucket))
    e = e.withColumn("_start_inside", F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > gap))

    summary = e.groupBy("respondent_id", "_bucket").agg(
        F.min("_us").alias("_min"),
        F.max("_us").alias("_max"),
        F.max(F.when(F.col("_start_inside"), F.col("_us"))).alias("_last_inside_start"),
    )
    across = Window.partitionBy("respondent_id").orderBy("_bucket")
    summary = summary.withColumn("_prev_max", F.lag("_max").over(across))
    summary = summary.withColumn(
        "_first_starts", F.col("_prev_max").isNull() | ((F.col("_min") - F.col("_prev_max")) > gap)
    )
    summary = summary.withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_inside_start"), F.when(F.col("_first_starts"), F.col("_min"))),
    )
    summary = summary.withColumn(
        "_carried_start",
        F.last("_bucket_last_start", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
    )

    joined = e.join(
        summary.select("respondent_id", "_bucket", "_min", "_first_starts", "_carried_start"),
        ["respondent_id", "_bucket"],
    )
    is_start = F.col("_start_inside") | (F.col("_first_starts") & (F.col("_us") == F.col("_min")))
    running = Window.partitionBy("respondent_id", "_bucket").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    session_us = F.coalesce(F.max(F.when(is_start, F.col("_us"))).over(running), F.col("_carried_start"))
    tagged = joined.withColumn("_session", session_us)

    return tagged.groupBy("respondent_id", "_session").agg(
        F.min("event_ts").alias("session_start"),
        (F.max("event_ts") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("submission_id").alias("submissions"),
    ).drop("_session")


def scd2(changes: DataFrame, key: list[str], attrs: list[str], ts: str, present: str | None = None) -> DataFrame:
    """Collapse a change log into slowly changing rows with half-open validity.

    ``changes`` holds one record per key and time.  Consecutive records with equal
    attributes (nulls equal) form one row from the first record's time to the
    time of the next differing record.  With ``present``, a record whose flag is
    false closes the open row without starting one.  Ties in time are ordered by
    the remaining columns of the key, so the result is deterministic.
    """
    w = Window.partitionBy(*key).orderBy(ts)
    here = F.col(present) if present else F.lit(True)
    prev_here = F.lag(here).over(w)
    this_attrs = F.struct(*[F.col(a) for a in attrs])
    prev_attrs = F.struct(*[F.lag(a).over(w) for a in attrs])
    opens = here & (prev_here.isNull() | ~prev_here | ~this_attrs.eqNullSafe(prev_attrs))
    closes = ~here & F.coalesce(prev_here, F.lit(False))
    marked = changes.withColumn("_opens", opens).withColumn("_closes", closes)
    boundaries = marked.filter(F.col("_opens") | F.col("_closes"))
    rows = boundaries.withColumn("valid_to", F.lead(ts).over(w)).filter("_opens")
    return rows.select(
        *key,
        F.col(ts).alias("valid_from"),
        "valid_to",
        *attrs,
        F.col("valid_to").isNull().alias("is_current"),
    )


def question_scd2(templates: DataFrame, questions: DataFrame) -> DataFrame:
    """Each question's definition across the versions of a template name as
    slowly changing rows with half-open validity ranges.

    Key (name, question_key).  Versions of a name are ordered by created_at; runs of
    versions with equal attributes collapse into one row, and a version that lacks
    the question closes the open row.
    """
    attrs = ["prompt", "question_type", "required", "options_json", "section_key"]
    versions = templates.select("template_id", "name", "created_at")
    # Every (name, question_key) against every version of that name; a version
    # without the question is a record with the presence flag off.  Names have
    # few versions and templates few questions, so this grid is small.
    keys = questions.join(versions, "template_id").select("name", "question_key").distinct()
    grid = keys.join(versions, "name")
    records = grid.join(
        questions.select("template_id", "question_key", *attrs), ["template_id", "question_key"], "left"
    ).withColumn("_present", F.col("prompt").isNotNull())
    # Versions created at the same instant are ordered by template id.
    ordered = records.withColumn("_at", F.struct("created_at", "template_id"))
    out = scd2(ordered, ["name", "question_key"], attrs, "_at", present="_present")
    return out.select(
        "name", "question_key",
        F.col("valid_from.created_at").alias("valid_from"),
        F.col("valid_to.created_at").alias("valid_to"),
        *attrs, "is_current",
    )
