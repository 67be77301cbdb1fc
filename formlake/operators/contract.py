"""The event contract: strict validation of topic records.

Silver is permissive; this is the strict path.  Each record is decoded, parsed once
into a VARIANT and checked member by member.  A record is valid when its value is
UTF-8 JSON, an object without repeated names, with the right event_type, an
ISO-8601 local event_time, non-empty identifier strings, and correctly typed
counts and answers.  Invalid records keep their payload and the sorted list of
every rule they break; valid records become typed events with a parsed UTC
``event_ts``.

All checks are column expressions in one projection: no shuffle, no Python, and
the same code runs on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions import decode_utf8, is_valid_utf8, with_end_mark
from formlake.schemas import INT32_MAX, INT32_MIN, RESPONSE_EVENT, RESPONSES_TOPIC, SUBMITTED_EVENT, SUBMISSIONS_TOPIC

KINDS = {
    "submissions": (SUBMISSIONS_TOPIC, SUBMITTED_EVENT, ("submission_id", "template_id", "respondent_id", "channel")),
    "responses": (RESPONSES_TOPIC, RESPONSE_EVENT, ("submission_id", "template_id", "respondent_id", "question_key")),
}

DEADLETTER_COLUMNS = ["topic", "partition", "offset", "message_key", "raw_payload", "reasons"]
VALID_SUBMISSION_COLUMNS = ["partition", "offset", "event_ts", "submission_id", "template_id", "respondent_id",
                            "channel", "answer_count", "metadata"]
VALID_RESPONSE_COLUMNS = ["partition", "offset", "event_ts", "submission_id", "template_id", "respondent_id",
                          "question_key", "answer_text", "answer_numeric", "answer_json"]


ISO_LOCAL_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$'"


def check_events(records: DataFrame, kind: str) -> DataFrame:
    """Validate topic records of ``kind`` (``submissions`` or ``responses``).

    Returns one row per record with ``reasons`` (empty when valid) next to the typed
    members.  Stateless: works on batch and streaming input.

    The value is decoded and parsed once, and each member is extracted once, in
    successive projections; the optimizer keeps an expensive expression that is
    used many times computed once instead of inlining it into every rule.  The
    rules are SQL expressions, so building the plan costs a few calls to the JVM
    rather than one per sub-expression.
    """
    topic_name, event_type, id_members = KINDS[kind]
    extra = ("answer_count", "metadata") if kind == "submissions" else ("answer_numeric", "answer_text", "answer_json")
    names = ("event_type", "event_time") + id_members + extra
    strings = ("event_type", "event_time") + id_members + (("answer_text",) if kind == "responses" else ())

    decoded = records.select(
        F.coalesce(F.col("topic"), F.lit(topic_name)).alias("topic"),
        "partition",
        "offset",
        decode_utf8("key").alias("message_key"),
        decode_utf8("value").alias("raw_payload"),
        (F.col("value").isNull()).alias("_null_value"),
        (F.col("value").isNotNull() & ~is_valid_utf8("value")).alias("_bad_utf8"),
    )
    # The value is the first element of the parsed list; ``_whole`` tells that nothing follows it.
    parsed = decoded.select("*", F.try_parse_json(with_end_mark("raw_payload")).alias("_v")).selectExpr(
        "*", "coalesce(try_variant_get(_v, '$[1]', 'bigint') = xxhash64(raw_payload), false) AS _whole")
    # Text that parses and starts with a brace is an object; member names are
    # listed only for text that failed to parse, to tell repeated names apart.
    members = parsed.select(
        "*",
        F.when(F.col("_whole"), F.col("raw_payload").rlike(r"^\s*\{")).alias("_is_object"),
        F.when(~F.col("_whole"), F.json_object_keys("raw_payload")).alias("_keys"),
    ).selectExpr("*", *[f"try_variant_get(_v, '$[0].{n}', 'variant') AS _m_{n}" for n in names])
    kinds = members.selectExpr("*", *[f"schema_of_variant(_m_{n}) AS _k_{n}" for n in names])
    typed = kinds.selectExpr(
        "*",
        *[f"CASE WHEN _k_{n} = 'STRING' THEN try_variant_get(_m_{n}, '$', 'string') END AS _s_{n}" for n in strings],
    ).selectExpr(
        "*",
        f"CASE WHEN _s_event_time RLIKE {ISO_LOCAL_SQL} THEN try_to_timestamp(concat(substring(_s_event_time, 1, 26), 'Z')) END"
        " AS _event_ts",
    )

    def non_empty(n: str) -> str:
        return f"(_s_{n} IS NOT NULL AND length(_s_{n}) > 0)"

    def absent_or_null(n: str) -> str:
        return f"(_m_{n} IS NULL OR _k_{n} = 'VOID')"

    def integer(n: str, low: int, high: int) -> str:
        value = f"try_variant_get(_m_{n}, '$', 'bigint')"
        return f"CASE WHEN _k_{n} = 'BIGINT' AND {value} BETWEEN {low} AND {high} THEN CAST({value} AS INT) END"

    member_rules = [
        f"CASE WHEN coalesce(_s_event_type <> '{event_type}', true) THEN 'bad_event_type' END",
        "CASE WHEN _event_ts IS NULL THEN 'bad_event_time' END",
    ] + [f"CASE WHEN NOT {non_empty(n)} THEN 'bad_{n}' END" for n in id_members]
    if kind == "submissions":
        typed_value = integer("answer_count", 0, INT32_MAX)
        member_rules.append(f"CASE WHEN ({typed_value}) IS NULL THEN 'bad_answer_count' END")
    else:
        typed_value = integer("answer_numeric", INT32_MIN, INT32_MAX)
        member_rules.append(f"CASE WHEN NOT {absent_or_null('answer_numeric')} AND ({typed_value}) IS NULL "
                            "THEN 'bad_answer_numeric' END")
        member_rules.append("CASE WHEN NOT (_m_answer_text IS NULL OR _k_answer_text IN ('VOID', 'STRING')) "
                            "THEN 'bad_answer_text' END")
    duplicate_names = "coalesce(size(array_distinct(_keys)) < size(_keys), false)"
    top_rules = ", ".join([
        "CASE WHEN _null_value THEN 'null_value' END",
        "CASE WHEN _bad_utf8 THEN 'invalid_utf8' END",
        f"CASE WHEN NOT _null_value AND {duplicate_names} THEN 'duplicate_member' END",
        f"CASE WHEN NOT _null_value AND NOT {duplicate_names} AND NOT _whole THEN 'malformed_json' END",
        "CASE WHEN _whole AND NOT _is_object THEN 'not_object' END",
    ])
    # No functions with lambdas here, such as array_compact or array_sort: Spark does not
    # compile them with the rest, and would copy each row with all parsed members for them.
    broken = f"concat_ws(',', {top_rules}, CASE WHEN _is_object THEN concat_ws(',', {', '.join(member_rules)}) END)"
    reasons = f"sort_array(array_except(split({broken}, ','), array('')))"
    cols = [
        "topic", "partition", "offset", "message_key", "raw_payload",
        f"{reasons} AS reasons",
        "_event_ts AS event_ts",
        "_s_submission_id AS submission_id",
        "_s_template_id AS template_id",
        "_s_respondent_id AS respondent_id",
    ]
    if kind == "submissions":
        cols += ["_s_channel AS channel", f"{typed_value} AS answer_count",
                 "CASE WHEN NOT is_variant_null(_m_metadata) THEN to_json(_m_metadata) END AS metadata"]
    else:
        cols += ["_s_question_key AS question_key", "_s_answer_text AS answer_text",
                 f"{typed_value} AS answer_numeric",
                 "CASE WHEN NOT is_variant_null(_m_answer_json) THEN to_json(_m_answer_json) END AS answer_json"]
    checked = typed.selectExpr(*cols)
    # The checks reuse the parsed value and its members many times.  A filter on
    # ``reasons`` would be pushed below these projections with every alias
    # inlined, parsing each record dozens of times; a one-row generator is an
    # operator the optimizer does not push filters through, so filters on the
    # result run on the computed columns.
    return checked.selectExpr(f"inline(array(struct({', '.join(checked.columns)})))")


def deadletter(checked: DataFrame) -> DataFrame:
    """Records that break the contract, with payload and reasons."""
    return checked.filter(F.size("reasons") > 0).select(*DEADLETTER_COLUMNS)


def deadletter_events(rows: DataFrame) -> DataFrame:
    """Dead letters as (key, value) records for the dead-letter topic."""
    return rows.select(F.encode("message_key", "UTF-8").alias("key"),
                       F.encode(F.to_json(F.struct(*DEADLETTER_COLUMNS), {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def valid_submissions(records: DataFrame) -> DataFrame:
    """Typed submission events that pass the contract, one row per record."""
    checked = check_events(records, "submissions")
    return checked.filter(F.size("reasons") == 0).select(*VALID_SUBMISSION_COLUMNS)


def valid_responses(records: DataFrame) -> DataFrame:
    """Typed response events that pass the contract, one row per record."""
    checked = check_events(records, "responses")
    return checked.filter(F.size("reasons") == 0).select(*VALID_RESPONSE_COLUMNS)


def route_events(submission_records: DataFrame, response_records: DataFrame) -> DataFrame:
    """The dead-letter rows of both topics."""
    return deadletter(check_events(submission_records, "submissions")).unionByName(
        deadletter(check_events(response_records, "responses"))
    )
