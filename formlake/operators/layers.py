"""Bronze, Silver and staging projections of the two topics.

All are narrow projections with no shuffle, so they serve batch and streaming
alike and pipeline inside one stage.

* Bronze keeps every record unparsed: key and value as UTF-8 text and the time of
  the micro-batch that landed it.
* Silver parses the value permissively into typed columns.  A mistyped member is
  null while the others are kept, and a value that is not a JSON object gives an
  all-null row, so nothing is dropped.
* Staging keeps the six columns the overview mart reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formlake.functions import compact_json, decode_utf8
from formlake.schemas import SILVER_RESPONSE, SILVER_SUBMISSION

SILVER_RESPONSE_COLUMNS = [f.name for f in SILVER_RESPONSE.fields]
SILVER_SUBMISSION_COLUMNS = [f.name for f in SILVER_SUBMISSION.fields]
STAGING_COLUMNS = ["template_id", "respondent_id", "question_key", "answer_text", "answer_numeric", "event_time"]


def to_bronze(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Topic records to Bronze rows: message_key, raw_payload, ingested_at.
    Partition, offset and broker time are dropped."""
    return records.select(
        decode_utf8("key").alias("message_key"),
        decode_utf8("value").alias("raw_payload"),
        (now if now is not None else F.current_timestamp()).alias("ingested_at"),
    )


def parse_submission_payload(payload: DataFrame, text_col: str = "raw_payload") -> DataFrame:
    """Permissive typed parse of submission event text into the eight Silver columns."""
    return _typed(payload, text_col, SILVER_SUBMISSION).select("e.*")


def _typed(payload: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Add ``e``, the text's members by type; null unless the text is one JSON object."""
    # The mark is the event_type of a second object, so one typed parse reads both.
    mark = F.xxhash64(text_col).cast("string")
    both = F.concat(F.lit("["), F.col(text_col), F.lit(',{"event_type":"'), mark, F.lit('"}]'))
    parsed = payload.select("*", F.from_json(both, ArrayType(schema)).alias("_both"))
    whole = F.get("_both", F.lit(1))["event_type"] == mark
    return parsed.withColumn("e", F.when(whole, F.get("_both", F.lit(0)))).drop("_both")


def parse_response_payload(payload: DataFrame, text_col: str = "raw_payload", lossless: bool = False) -> DataFrame:
    """Permissive typed parse of response event text into the nine Silver columns.
    With ``lossless`` an extra ``answer_json_text`` keeps the answer_json member as
    compact JSON text, so bare lists and nested values survive."""
    parsed = _typed(payload, text_col, SILVER_RESPONSE)
    out = [F.col(f"e.{c}").alias(c) for c in SILVER_RESPONSE_COLUMNS]
    if lossless:
        kept = F.from_json(F.col(text_col), "answer_json variant")["answer_json"]
        # A value that is not a JSON object has no members at all.
        out.append(F.when(F.col("e").isNotNull(), compact_json(kept)).alias("answer_json_text"))
    return parsed.select(*out)


def to_silver_submissions(records: DataFrame) -> DataFrame:
    """Submission topic records to Silver submission facts, one row per record."""
    return parse_submission_payload(records.select(decode_utf8("value").alias("raw_payload")))


def to_silver_responses(records: DataFrame, lossless: bool = False) -> DataFrame:
    """Response topic records to Silver response facts, one row per record."""
    return parse_response_payload(records.select(decode_utf8("value").alias("raw_payload")), lossless=lossless)


def replay_bronze(bronze: DataFrame, kind: str) -> DataFrame:
    """Rebuild a Silver table from Bronze raw payloads (``kind`` is ``submissions``
    or ``responses``).  Gives the same rows as parsing the topic directly."""
    if kind == "submissions":
        return parse_submission_payload(bronze)
    if kind == "responses":
        return parse_response_payload(bronze)
    raise ValueError(f"unknown kind {kind!r}")


def stage_responses(silver: DataFrame) -> DataFrame:
    """The staging view: six columns, the numeric answer as integer, event_time
    still text.  One row per Silver row."""
    return silver.select(
        "template_id",
        "respondent_id",
        "question_key",
        "answer_text",
        F.col("answer_numeric").cast("int").alias("answer_numeric"),
        "event_time",
    )
