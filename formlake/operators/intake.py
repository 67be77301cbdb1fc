"""Request intake: validate documents in bulk, admit or reject each one whole, and
derive the operational rows and the published events from the admitted ones.

A document is parsed once into a VARIANT and every rule becomes a column
expression; rules on the answers (or questions) of a document are higher-order
functions over its array, so a document is accepted or rejected together with all
its children before anything is exploded.  Validation is lax where the request
schema is lax: ``"3"`` and ``3.0`` are integers, ``2.5`` is not; an explicit null
in a required or defaulted field rejects.

Ids are a function of (received_at, request_id, kind, position), so a rerun or a
recomputed task gives the same ids, while a retried request (a new request_id)
gets new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions import iso_local_text, json_kind, lax_integer, member, stable_id, with_json
from formlake.schemas import (
    CHANNEL_LEN,
    DEFAULT_CHANNEL,
    DEFAULT_TEMPLATE_STATUS,
    DEFAULT_TEMPLATE_VERSION,
    NAME_LEN,
    QUESTION_KEY_LEN,
    QUESTION_TYPES,
    RESPONDENT_ID_LEN,
    RESPONSE_EVENT,
    SECTION_KEY_LEN,
    STATUS_LEN,
    SUBMISSION_STATUS,
    SUBMITTED_EVENT,
)

RECEIPT_COLUMNS = ["request_id", "status", "submission_id", "errors"]
TEMPLATE_RECEIPT_COLUMNS = ["request_id", "status", "template_id", "errors"]

ANSWER = (
    "struct<position:int,question_key:string,answer_text:string,answer_numeric:int,answer_json:string>"
)
QUESTION = (
    "struct<position:int,section_key:string,question_key:string,prompt:string,question_type:string,"
    "required:boolean,options_json:string,ordinal:int>"
)


# -- field rules ----------------------------------------------------------------
def _is(v: Column, kind: str) -> Column:
    return F.coalesce(json_kind(v) == kind, F.lit(False))


def _absent(v: Column) -> Column:
    return v.isNull()


def _null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def _text(v: Column) -> Column:
    return F.when(_is(v, "STRING"), F.try_variant_get(v, "$", "string"))


def _required_string(v: Column, code: str, max_len: int | None = None) -> list[Column]:
    rules = [F.when(~_is(v, "STRING"), F.lit(f"{code}_missing_or_not_string"))]
    if max_len is not None:
        rules.append(F.when(F.length(_text(v)) > max_len, F.lit(f"{code}_too_long")))
    return rules


def _optional_string(v: Column, code: str, max_len: int | None = None) -> list[Column]:
    """Absent is fine (a default applies); a present value must be a string."""
    rules = [F.when(~_absent(v) & ~_is(v, "STRING"), F.lit(f"{code}_not_string"))]
    if max_len is not None:
        rules.append(F.when(F.length(_text(v)) > max_len, F.lit(f"{code}_too_long")))
    return rules


def _errors(*groups: list[Column] | Column) -> Column:
    parts = []
    for g in groups:
        parts.extend(g if isinstance(g, list) else [g])
    return F.array_compact(F.array(*parts))


def _duplicate_keys(keys: Column) -> Column:
    present = F.filter(keys, lambda k: k.isNotNull())
    return F.size(F.array_distinct(present)) < F.size(present)


def _document(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with its body parsed."""
    once = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", "body")
    return (
        with_json(once, "body", "doc")
        .withColumn("_is_object", F.coalesce(F.col("body").rlike(r"^\s*\{") & F.col("doc").isNotNull(), F.lit(False)))
    )


def _document_errors(member_errors: Column) -> Column:
    return (
        F.when(F.col("doc").isNull(), F.array(F.lit("invalid_json")))
        .when(~F.col("_is_object"), F.array(F.lit("not_an_object")))
        .otherwise(member_errors)
    )


# -- submissions ----------------------------------------------------------------
def _kind_sql(v: str) -> str:
    """SQL for the JSON kind of a variant (see ``functions.json_kind``)."""
    schema = f"schema_of_variant({v})"
    return (f"CASE WHEN startswith({schema}, 'OBJECT') THEN 'OBJECT' WHEN startswith({schema}, 'ARRAY') THEN 'ARRAY' "
            f"WHEN startswith({schema}, 'DECIMAL') THEN 'DECIMAL' ELSE {schema} END")


def _lax_integer_sql(v: str, kind: str) -> str:
    """SQL for ``functions.lax_integer`` given a variant and its kind."""
    dbl = f"try_variant_get({v}, '$', 'double')"
    txt = f"try_variant_get({v}, '$', 'string')"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'DECIMAL') AND {txt} RLIKE '^-?[0-9]+([.]0*)?$' "
        f"THEN try_cast(substring_index({txt}, '.', 1) AS INT) "
        f"WHEN {kind} = 'DOUBLE' AND {dbl} = floor({dbl}) THEN try_cast({dbl} AS INT) "
        f"WHEN {kind} = 'STRING' AND {txt} RLIKE '^[+-]?[0-9]+$' THEN try_cast({txt} AS INT) END"
    )


def admit_submissions(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Validate submission documents and decide each one whole.

    One row per distinct request_id: the receipt columns (status, submission_id,
    errors) next to the typed document (template_id, respondent_id, channel,
    metadata_json, answers) for the accepted ones.

    The rules are SQL over staged projections: the members of the document and of
    each answer are extracted once, then their JSON kinds once, and the typed
    answers and error codes are derived from those, so no member is extracted
    again inside the array functions.
    """
    header = ("template_id", "respondent_id", "channel", "metadata_json", "answers")
    docs = _document(requests).selectExpr(
        "request_id", "received_at", "doc", "_is_object",
        *[f"try_variant_get(doc, '$.{n}', 'variant') AS _m_{n}" for n in header],
    )
    fields = ("question_key", "answer_text", "answer_numeric", "answer_json")
    elements = docs.selectExpr(
        "*",
        *[f"{_kind_sql(f'_m_{n}')} AS _k_{n}" for n in header],
        "transform(try_variant_get(_m_answers, '$', 'array<variant>'), (a, i) -> named_struct("
        "'pos', i, 'obj', startswith(schema_of_variant(a), 'OBJECT'), "
        + ", ".join(f"'{f}', try_variant_get(a, '$.{f}', 'variant')" for f in fields)
        + ")) AS _elems",
    )
    kinded = elements.selectExpr(
        "*",
        "transform(_elems, e -> named_struct('pos', e.pos, 'obj', e.obj, "
        + ", ".join(f"'{f}', e.{f}, 'k_{f}', {_kind_sql(f'e.{f}')}" for f in fields)
        + ")) AS _kinded",
    )
    typed = kinded.selectExpr(
        "*",
        "transform(_kinded, e -> named_struct("
        "'position', CAST(e.pos AS INT), "
        "'question_key', CASE WHEN e.k_question_key = 'STRING' THEN try_variant_get(e.question_key, '$', 'string') END, "
        "'answer_text', CASE WHEN e.k_answer_text = 'STRING' THEN try_variant_get(e.answer_text, '$', 'string') END, "
        f"'answer_numeric', {_lax_integer_sql('e.answer_numeric', 'e.k_answer_numeric')}, "
        "'answer_json', CASE WHEN e.answer_json IS NOT NULL AND e.k_answer_json <> 'VOID' "
        "THEN to_json(e.answer_json) END, "
        "'errors', CASE WHEN NOT e.obj THEN array('answer_not_object') ELSE array_compact(array("
        "CASE WHEN coalesce(e.k_question_key <> 'STRING', true) THEN 'question_key_missing_or_not_string' END, "
        f"CASE WHEN length(try_variant_get(e.question_key, '$', 'string')) > {QUESTION_KEY_LEN} "
        "AND e.k_question_key = 'STRING' THEN 'question_key_too_long' END, "
        "CASE WHEN e.answer_text IS NOT NULL AND e.k_answer_text NOT IN ('VOID', 'STRING') "
        "THEN 'answer_text_not_string' END, "
        "CASE WHEN e.answer_numeric IS NOT NULL AND e.k_answer_numeric <> 'VOID' AND "
        f"({_lax_integer_sql('e.answer_numeric', 'e.k_answer_numeric')}) IS NULL "
        "THEN 'answer_numeric_not_int32' END, "
        "CASE WHEN e.answer_json IS NOT NULL AND e.k_answer_json NOT IN ('VOID', 'OBJECT', 'ARRAY') "
        "THEN 'answer_json_not_object_or_list' END)) END)) AS _typed",
        "CASE WHEN _k_template_id = 'STRING' THEN try_variant_get(_m_template_id, '$', 'string') END AS template_id",
        "CASE WHEN _k_respondent_id = 'STRING' THEN try_variant_get(_m_respondent_id, '$', 'string') END "
        "AS respondent_id",
        "CASE WHEN _k_channel = 'STRING' THEN try_variant_get(_m_channel, '$', 'string') END AS _channel",
    )
    header_errors = ", ".join([
        "CASE WHEN coalesce(_k_template_id <> 'STRING', true) THEN 'template_id_missing_or_not_string' END",
        "CASE WHEN coalesce(_k_respondent_id <> 'STRING', true) THEN 'respondent_id_missing_or_not_string' END",
        f"CASE WHEN length(respondent_id) > {RESPONDENT_ID_LEN} THEN 'respondent_id_too_long' END",
        "CASE WHEN _m_channel IS NOT NULL AND _k_channel <> 'STRING' THEN 'channel_not_string' END",
        f"CASE WHEN length(_channel) > {CHANNEL_LEN} THEN 'channel_too_long' END",
        "CASE WHEN _m_metadata_json IS NOT NULL AND _k_metadata_json <> 'OBJECT' THEN 'metadata_json_not_object' END",
        "CASE WHEN coalesce(_k_answers <> 'ARRAY', true) THEN 'answers_not_list' END",
        "CASE WHEN size(filter(_typed.question_key, k -> k IS NOT NULL)) > "
        "size(array_distinct(filter(_typed.question_key, k -> k IS NOT NULL))) THEN 'question_key_repeated' END",
    ])
    checked = typed.selectExpr(
        "request_id", "received_at", "template_id", "respondent_id",
        f"coalesce(_channel, '{DEFAULT_CHANNEL}') AS channel",
        "CASE WHEN _k_metadata_json = 'OBJECT' THEN to_json(_m_metadata_json) ELSE '{}' END AS metadata_json",
        "transform(_typed, a -> named_struct('position', a.position, 'question_key', a.question_key, "
        "'answer_text', a.answer_text, 'answer_numeric', a.answer_numeric, 'answer_json', a.answer_json)) AS answers",
        "CASE WHEN doc IS NULL THEN array('invalid_json') WHEN NOT _is_object THEN array('not_an_object') "
        f"ELSE concat(array_compact(array({header_errors})), "
        "coalesce(flatten(_typed.errors), CAST(array() AS array<string>))) END AS _errors",
    )
    known = templates.select("template_id").distinct().withColumn("_known", F.lit(True))
    with_template = checked.join(known, "template_id", "left")
    errors = F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.col("_errors"),
        F.array(F.when(F.col("template_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_template"))),
    ))))
    decided = with_template.select("*", errors.alias("errors")).drop("_errors", "_known")
    ok = F.size("errors") == 0
    return decided.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, stable_id(F.col("received_at"), F.col("request_id"), F.lit("submission"))).alias("submission_id"),
        "errors",
        "received_at",
        "template_id",
        "respondent_id",
        "channel",
        "metadata_json",
        F.col("answers").cast(f"array<{ANSWER}>").alias("answers"),
    )


def receipts(decided: DataFrame, id_column: str = "submission_id") -> DataFrame:
    """The receipt of each request: status, id when accepted, error codes."""
    return decided.select("request_id", "status", id_column, "errors")


def accepted(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("status") == "accepted")


def submission_rows(admitted: DataFrame) -> DataFrame:
    """Operational submission rows of admitted documents, defaults filled."""
    return admitted.select(
        "submission_id", "template_id", "respondent_id", F.lit(SUBMISSION_STATUS).alias("status"),
        F.col("received_at").alias("submitted_at"), "channel", "metadata_json",
    )


def _answers(admitted: DataFrame) -> DataFrame:
    return admitted.select(
        "submission_id", "template_id", "respondent_id", "received_at", F.explode("answers").alias("a")
    )


def wrap_answer_json(answer_json: Column) -> Column:
    """Stored form of answer JSON: an object is kept, anything else (null
    included) is wrapped as ``{"value": x}``."""
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(answer_json)).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, answer_json).otherwise(
        F.concat(F.lit('{"value":'), F.coalesce(answer_json, F.lit("null")), F.lit("}"))
    )


def response_rows(admitted: DataFrame) -> DataFrame:
    """Operational response rows, one per answer, with the answer JSON wrapped."""
    return _answers(admitted).select(
        stable_id(F.col("received_at"), F.col("submission_id"), F.lit("response"), F.col("a.position").cast("string"))
        .alias("response_id"),
        "submission_id",
        F.col("a.question_key").alias("question_key"),
        F.col("a.answer_text").alias("answer_text"),
        F.col("a.answer_numeric").alias("answer_numeric"),
        wrap_answer_json(F.col("a.answer_json")).alias("answer_json"),
        F.col("received_at").alias("updated_at"),
    )


def _event_value(fields: list[Column]) -> Column:
    return F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")


def submission_events(admitted: DataFrame) -> DataFrame:
    """One assessment_submitted event per admitted document, keyed by its id."""
    return admitted.select(
        F.encode("submission_id", "UTF-8").alias("key"),
        _event_value([
            F.lit(SUBMITTED_EVENT).alias("event_type"),
            iso_local_text("received_at").alias("event_time"),
            "submission_id", "template_id", "respondent_id", "channel",
            F.size("answers").alias("answer_count"),
            F.parse_json("metadata_json").alias("metadata"),
        ]).alias("value"),
    )


def response_events(admitted: DataFrame) -> DataFrame:
    """One response_recorded event per answer, carrying template and respondent;
    answer_json is the value as sent."""
    return _answers(admitted).select(
        F.encode("submission_id", "UTF-8").alias("key"),
        _event_value([
            F.lit(RESPONSE_EVENT).alias("event_type"),
            iso_local_text("received_at").alias("event_time"),
            "submission_id", "template_id", "respondent_id",
            F.col("a.question_key").alias("question_key"),
            F.col("a.answer_text").alias("answer_text"),
            F.col("a.answer_numeric").alias("answer_numeric"),
            F.try_parse_json(F.col("a.answer_json")).alias("answer_json"),
        ]).alias("value"),
    )


# -- templates ------------------------------------------------------------------
def _question_checks(q: Column) -> Column:
    options = member(q, "options")
    qtype = member(q, "question_type")
    required = member(q, "required")
    options_list = F.try_variant_get(options, "$", "array<variant>")
    return F.when(~_is(q, "OBJECT"), F.array(F.lit("question_not_object"))).otherwise(_errors(
        _required_string(member(q, "section_key"), "section_key", SECTION_KEY_LEN),
        _required_string(member(q, "question_key"), "question_key", QUESTION_KEY_LEN),
        _required_string(member(q, "prompt"), "prompt"),
        F.when(~F.coalesce(_text(qtype).isin(*QUESTION_TYPES), F.lit(False)), F.lit("question_type_invalid")),
        F.when(~_absent(required) & ~_is(required, "BOOLEAN"), F.lit("required_not_boolean")),
        F.when(~_absent(options) & ~_null(options) & (
            ~_is(options, "ARRAY") | F.exists(options_list, lambda o: ~_is(o, "OBJECT"))
        ), F.lit("options_not_list_of_objects")),
        F.when(lax_integer(member(q, "ordinal")).isNull(), F.lit("ordinal_not_int32")),
    ))


def _typed_question(q: Column, position: Column) -> Column:
    options = member(q, "options")
    options_list = F.try_variant_get(options, "$", "array<variant>")
    return F.struct(
        position.cast("int").alias("position"),
        _text(member(q, "section_key")).alias("section_key"),
        _text(member(q, "question_key")).alias("question_key"),
        _text(member(q, "prompt")).alias("prompt"),
        _text(member(q, "question_type")).alias("question_type"),
        F.coalesce(F.try_variant_get(member(q, "required"), "$", "boolean"), F.lit(False)).alias("required"),
        F.when(F.coalesce(F.size(options_list) > 0, F.lit(False)),
               F.concat(F.lit('{"options":'), F.to_json(options), F.lit("}"))).alias("options_json"),
        lax_integer(member(q, "ordinal")).alias("ordinal"),
    )


def admit_templates(requests: DataFrame) -> DataFrame:
    """Validate template documents and decide each with all its questions."""
    docs = _document(requests)
    doc = F.col("doc")
    version = member(doc, "version")
    status = member(doc, "status")
    definition = member(doc, "definition_json")
    questions = F.try_variant_get(member(doc, "questions"), "$", "array<variant>")
    member_errors = _errors(
        _required_string(member(doc, "name"), "name", NAME_LEN),
        F.when(~_absent(version) & lax_integer(version).isNull(), F.lit("version_not_int32")),
        _optional_string(status, "status", STATUS_LEN),
        F.when(~_absent(definition) & ~_is(definition, "OBJECT"), F.lit("definition_json_not_object")),
        F.when(~_is(member(doc, "questions"), "ARRAY"), F.lit("questions_not_list")),
        F.when(_duplicate_keys(F.transform(questions, lambda q: _text(member(q, "question_key")))),
               F.lit("question_key_repeated")),
    )
    question_errors = F.array_distinct(F.flatten(F.transform(questions, _question_checks)))
    errors = F.array_sort(F.array_distinct(_document_errors(
        F.concat(member_errors, F.coalesce(question_errors, F.array().cast("array<string>")))
    )))
    checked = docs.select(
        "request_id", "received_at", errors.alias("errors"),
        _text(member(doc, "name")).alias("name"),
        F.coalesce(lax_integer(version), F.lit(DEFAULT_TEMPLATE_VERSION)).alias("version"),
        F.coalesce(_text(status), F.lit(DEFAULT_TEMPLATE_STATUS)).alias("status"),
        F.when(_is(definition, "OBJECT"), F.to_json(definition)).otherwise(F.lit("{}")).alias("definition_json"),
        F.transform(questions, lambda q, i: _typed_question(q, i)).cast(f"array<{QUESTION}>").alias("questions"),
    )
    ok = F.size("errors") == 0
    return checked.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status_"),
        F.when(ok, stable_id(F.col("received_at"), F.col("request_id"), F.lit("template"))).alias("template_id"),
        "errors", "received_at", "name", "version", F.col("status").alias("template_status"),
        "definition_json", "questions",
    ).withColumnRenamed("status_", "status")


def template_rows(admitted: DataFrame) -> DataFrame:
    """Operational template rows of admitted template documents."""
    return admitted.select(
        "template_id", "name", "version", F.col("template_status").alias("status"), "definition_json",
        F.col("received_at").alias("created_at"),
    )


def question_rows(admitted: DataFrame) -> DataFrame:
    """Operational question rows, one per question of an admitted template."""
    qs = admitted.select("template_id", "received_at", "request_id", F.explode("questions").alias("q"))
    return qs.select(
        stable_id(F.col("received_at"), F.col("request_id"), F.lit("question"), F.col("q.position").cast("string"))
        .alias("question_id"),
        "template_id",
        *[F.col(f"q.{c}").alias(c) for c in ("section_key", "question_key", "prompt", "question_type", "required",
                                             "options_json", "ordinal")],
    )


# -- retries --------------------------------------------------------------------
def retried_requests(requests: DataFrame) -> DataFrame:
    """Bodies sent under two or more request ids.  Bodies are the same when they
    parse to equal JSON values; they are grouped by a digest of the canonical
    (key-sorted, compact) form."""
    docs = _document(requests).filter("_is_object")
    canonical = F.sha2(F.to_json(F.col("doc")), 256)
    return (
        docs.groupBy(canonical.alias("_body"))
        .agg(
            F.min(F.struct("received_at", "request_id")).alias("_first"),
            F.count(F.lit(1)).alias("requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("requests") >= 2)
        .select(F.col("_first.request_id").alias("first_request_id"), "requests", "first_received_at",
                "last_received_at")
    )
