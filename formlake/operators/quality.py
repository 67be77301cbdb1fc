"""Data-quality checks.

Spark tables enforce no keys, so each constraint of the operational model is a
query that returns the rows breaking it: not-null, unique keys, length and range
bounds, accepted values and references.  ``quality_report`` counts checked and
failed rows per rule in one aggregation pass per input, for a dashboard.
Answer-level checks compare current answers with their template, and the
reconciliation compares announced answer counts with the responses seen.

Scale: every check is a filter, an anti join or a grouped count.  Grouped counts
combine on the map side, and the small question catalogue is broadcast behind a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions import decode_utf8, json_kind, member, with_json
from formlake.operators.marts import answer_list, submissions_once
from formlake.schemas import (
    SILVER_RESPONSE,
    SILVER_SUBMISSION,
    CHANNEL_LEN,
    INT32_MAX,
    INT32_MIN,
    QUESTION_KEY_LEN,
    QUESTION_TYPES,
    RESPONDENT_ID_LEN,
    TEMPLATE_ID_LEN,
)

COMMON_REQUIRED = ["event_type", "event_time", "submission_id", "template_id", "respondent_id"]
REQUIRED_COLUMNS = {
    "submissions": COMMON_REQUIRED + ["channel", "answer_count"],
    "responses": COMMON_REQUIRED + ["question_key"],
}


# -- generic constraints ----------------------------------------------------------
def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``, with the list of null columns."""
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.withColumn("null_columns", nulls).filter(F.size("null_columns") > 0)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is null or not one of ``values`` (exact match)."""
    return df.filter(~F.coalesce(F.col(col).isin(*values), F.lit(False)))


def check_orphans(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows with no parent row on the key columns ``on``."""
    return child.join(parent.select(*on).distinct(), on, "left_anti")


# -- not null -------------------------------------------------------------------
def silver_with_position(records: DataFrame, kind: str) -> DataFrame:
    """Silver rows of a topic next to the record's topic, partition and offset."""
    schema = SILVER_SUBMISSION if kind == "submissions" else SILVER_RESPONSE
    return records.select(
        "topic", "partition", "offset", F.from_json(decode_utf8("value"), schema).alias("e")
    ).select("topic", "partition", "offset", "e.*")


def _null_flags(kind: str) -> Column:
    return F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null"))
        for c in REQUIRED_COLUMNS[kind]
    ])


def required_field_nulls(submission_records: DataFrame, response_records: DataFrame) -> DataFrame:
    """One row per (record, required column) whose Silver value is null."""
    out = []
    for kind, records in (("submissions", submission_records), ("responses", response_records)):
        silver = silver_with_position(records, kind)
        out.append(
            silver.select("topic", "partition", "offset", F.explode(_null_flags(kind)).alias("f"))
            .filter("f.is_null")
            .select("topic", "partition", "offset", F.col("f.column_name").alias("column_name"))
        )
    return out[0].unionByName(out[1])


# -- unique keys ----------------------------------------------------------------
def _keyed(df: DataFrame, rule: str, key_1: str, key_2: str | None) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.col(key_1).cast("string").alias("key_1"),
        (F.col(key_2).cast("string") if key_2 else F.lit(None).cast("string")).alias("key_2"),
    )


UNIQUE_RULES = ("templates_pk", "questions_pk", "questions_template_key", "submissions_pk", "responses_submission_key")


def key_inputs(templates: DataFrame, questions: DataFrame, valid_subs: DataFrame, valid_resps: DataFrame) -> DataFrame:
    """Every keyed row of the five unique-key rules as (rule, key_1, key_2)."""
    return (
        _keyed(templates, "templates_pk", "template_id", None)
        .unionByName(_keyed(questions, "questions_pk", "question_id", None))
        .unionByName(_keyed(questions, "questions_template_key", "template_id", "question_key"))
        .unionByName(_keyed(valid_subs, "submissions_pk", "submission_id", None))
        .unionByName(_keyed(valid_resps, "responses_submission_key", "submission_id", "question_key"))
    )


def check_unique(keyed: DataFrame) -> DataFrame:
    """Key values that occur more than once, with their number of rows."""
    return (
        keyed.groupBy("rule", "key_1", "key_2")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


# -- bounds ---------------------------------------------------------------------
def object_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id whose body is a JSON object, with the parsed
    body as ``doc``.  Rows with the same request_id are copies."""
    once = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", "body")
    return (
        with_json(once, "body", "doc")
        .filter(F.col("doc").isNotNull() & F.col("body").rlike(r"^\s*\{"))
    )


def _string_length(v: Column) -> Column:
    return F.when(json_kind(v) == "STRING", F.length(F.try_variant_get(v, "$", "string")))


def check_bounds(object_reqs: DataFrame) -> DataFrame:
    """Strings longer than their column and JSON numbers outside the 32-bit range,
    in submission documents."""
    header = object_reqs.select(
        "request_id",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("field"), _string_length(member(F.col("doc"), name)).alias("length"),
                     F.lit(limit).alias("limit"))
            for name, limit in (("template_id", TEMPLATE_ID_LEN), ("respondent_id", RESPONDENT_ID_LEN),
                                ("channel", CHANNEL_LEN))
        ])).alias("h"),
    ).filter(F.col("h.length") > F.col("h.limit")).select(
        "request_id", F.col("h.field").alias("field"), F.lit(None).cast("int").alias("answer_position"),
        F.col("h.length").cast("int").alias("length"),
    )
    answers = object_reqs.select(
        "request_id",
        F.posexplode(F.try_variant_get(F.col("doc"), "$.answers", "array<variant>")).alias("pos", "a"),
    )
    key_len = _string_length(member(F.col("a"), "question_key"))
    numeric = member(F.col("a"), "answer_numeric")
    number_kind = json_kind(numeric).isin("BIGINT", "DECIMAL", "DOUBLE")
    number = F.try_variant_get(numeric, "$", "double")
    too_long = answers.filter(key_len > QUESTION_KEY_LEN).select(
        "request_id", F.lit("question_key").alias("field"), F.col("pos").cast("int").alias("answer_position"),
        key_len.cast("int").alias("length"),
    )
    out_of_range = answers.filter(number_kind & ((number < INT32_MIN) | (number > INT32_MAX))).select(
        "request_id", F.lit("answer_numeric").alias("field"), F.col("pos").cast("int").alias("answer_position"),
        F.lit(None).cast("int").alias("length"),
    )
    return header.unionByName(too_long).unionByName(out_of_range)


BOUND_FIELDS = ("template_id", "respondent_id", "channel", "question_key", "answer_numeric")


# -- accepted values --------------------------------------------------------------
def check_question_types(questions: DataFrame, template_object_reqs: DataFrame) -> DataFrame:
    """Questions whose type is not one of the six, from the catalogue and from
    template documents (absent or non-string types give a null question_type)."""
    from_table = questions.filter(~F.col("question_type").isin(*QUESTION_TYPES)).select(
        F.lit("questions").alias("source"), F.col("question_id").alias("ref"),
        F.lit(None).cast("int").alias("position"), "question_type",
    )
    elements = template_question_types(template_object_reqs)
    from_requests = elements.filter(
        F.col("question_type").isNull() | ~F.col("question_type").isin(*QUESTION_TYPES)
    ).select(F.lit("template_requests").alias("source"), F.col("request_id").alias("ref"), "position", "question_type")
    return from_table.unionByName(from_requests)


def template_question_types(template_object_reqs: DataFrame) -> DataFrame:
    """Each question element of template documents with its string type, if any."""
    qs = template_object_reqs.select(
        "request_id", F.posexplode(F.try_variant_get(F.col("doc"), "$.questions", "array<variant>")).alias("pos", "q")
    )
    qt = member(F.col("q"), "question_type")
    return qs.select(
        "request_id",
        F.col("pos").cast("int").alias("position"),
        F.when(json_kind(qt) == "STRING", F.try_variant_get(qt, "$", "string")).alias("question_type"),
    )


# -- references -----------------------------------------------------------------
def check_references(templates: DataFrame, questions: DataFrame, valid_subs: DataFrame,
                     valid_resps: DataFrame) -> DataFrame:
    """Children whose parent does not exist, with the number of child rows."""
    template_ids = templates.select("template_id").distinct()
    q = questions.join(template_ids, "template_id", "left_anti").groupBy(
        F.lit("question_template").alias("rule"), F.col("question_id").alias("child_key")
    ).agg(F.count(F.lit(1)).alias("rows"))
    s = valid_subs.join(template_ids, "template_id", "left_anti").groupBy(
        F.lit("submission_template").alias("rule"), F.col("submission_id").alias("child_key")
    ).agg(F.count(F.lit(1)).alias("rows"))
    r = (
        valid_resps.groupBy("submission_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(valid_subs.select("submission_id").distinct(), "submission_id", "left_anti")
        .select(F.lit("response_submission").alias("rule"), F.col("submission_id").alias("child_key"), "rows")
    )
    return q.unionByName(s).unionByName(r)


# -- report ---------------------------------------------------------------------
def _rule_rows(df: DataFrame, rules: list[tuple[str, Column]], checked: Column | None = None) -> DataFrame:
    """One aggregation pass over ``df`` giving (rule, checked, failed) per rule."""
    aggs = [F.count(F.lit(1)).alias("_checked")] if checked is None else [checked.alias("_checked")]
    aggs += [F.count_if(cond).alias(f"_f{i}") for i, (_, cond) in enumerate(rules)]
    agg = df.agg(*aggs)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("_checked").cast("long").alias("checked"),
                 F.col(f"_f{i}").cast("long").alias("failed"))
        for i, (name, _) in enumerate(rules)
    ])).alias("r")).select("r.*")


def quality_report(submission_records: DataFrame, response_records: DataFrame, templates: DataFrame,
                   questions: DataFrame, valid_subs: DataFrame, valid_resps: DataFrame,
                   submission_object_reqs: DataFrame, template_object_reqs: DataFrame) -> DataFrame:
    """One row per data-quality rule: rows checked, rows failed, and passed."""
    parts = []
    for kind, records, topic in (("submissions", submission_records, "assessment.submissions"),
                                 ("responses", response_records, "assessment.responses")):
        silver = silver_with_position(records, kind)
        parts.append(_rule_rows(silver, [(f"null.{topic}.{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[kind]]))

    keyed = key_inputs(templates, questions, valid_subs, valid_resps)
    counts = keyed.groupBy("rule", "key_1", "key_2").agg(F.count(F.lit(1)).alias("n"))
    unique_rows = counts.groupBy("rule").agg(
        F.sum("n").cast("long").alias("checked"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("long").alias("failed"),
    )
    # A rule whose input is empty still has its row.
    rules = templates.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, UNIQUE_RULES))).alias("rule"))
    parts.append(rules.join(unique_rows, "rule", "left").fillna(0, ["checked", "failed"]))

    violations = check_bounds(submission_object_reqs)
    flags = violations.groupBy("request_id").agg(
        *[F.max(F.col("field") == F.lit(f)).alias(f"_v_{f}") for f in BOUND_FIELDS]
    )
    flagged = submission_object_reqs.select("request_id").join(flags, "request_id", "left")
    parts.append(_rule_rows(flagged, [(f"length.{f}", F.coalesce(F.col(f"_v_{f}"), F.lit(False)))
                                      for f in BOUND_FIELDS]))

    parts.append(_rule_rows(questions, [("type.questions", ~F.col("question_type").isin(*QUESTION_TYPES))]))
    elements = template_question_types(template_object_reqs)
    parts.append(_rule_rows(elements, [(
        "type.template_requests",
        F.col("question_type").isNull() | ~F.col("question_type").isin(*QUESTION_TYPES),
    )]))

    template_ids = templates.select("template_id").distinct().withColumn("_t", F.lit(True))
    sub_ids = valid_subs.select("submission_id").distinct().withColumn("_s", F.lit(True))
    parts.append(_rule_rows(questions.join(template_ids, "template_id", "left"),
                            [("question_template", F.col("_t").isNull())]))
    parts.append(_rule_rows(valid_subs.join(template_ids, "template_id", "left"),
                            [("submission_template", F.col("_t").isNull())]))
    parts.append(_rule_rows(valid_resps.join(sub_ids, "submission_id", "left"),
                            [("response_submission", F.col("_s").isNull())]))

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failed") == 0)


# -- answers against their template ---------------------------------------------
SLOT_OF_TYPE = {
    "text": "answer_text",
    "single_select": "answer_text",
    "number": "answer_numeric",
    "rating": "answer_numeric",
    "boolean": "answer_json",
    "multi_select": "answer_json",
}


def option_labels(options_json: Column) -> Column:
    """The label strings of ``{"options": [{"label": ...}, ...]}`` in stored order."""
    return F.from_json(options_json, "options array<struct<label string>>").getField("options").getField("label")


def check_answers(current: DataFrame, valid_subs: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers that do not fit their template: unknown_key, wrong_slot,
    option_not_offered, rating_out_of_range and missing_required."""
    q = questions.select(
        "template_id", "question_key", "question_type", "required",
        option_labels(F.col("options_json")).alias("labels"),
    )
    known_keys = q.select("template_id", "question_key")
    unknown = current.join(known_keys, ["template_id", "question_key"], "left_anti").select(
        "submission_id", "question_key", F.lit("unknown_key").alias("issue")
    )

    a = current.join(q, ["template_id", "question_key"])
    slots = {"answer_text": F.col("answer_text"), "answer_numeric": F.col("answer_numeric"),
             "answer_json": F.col("answer_json")}
    wrong_slot = F.lit(False)
    for qtype, slot in SLOT_OF_TYPE.items():
        others = [c.isNotNull() for name, c in slots.items() if name != slot]
        wrong_slot = wrong_slot | ((F.col("question_type") == qtype) & (others[0] | others[1]))
    items = F.transform(
        answer_list("answer_json"),
        lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")),
    )
    not_offered = (
        ((F.col("question_type") == "single_select") & F.col("answer_text").isNotNull()
         & ~F.coalesce(F.array_contains(F.col("labels"), F.col("answer_text")), F.lit(False)))
        | ((F.col("question_type") == "multi_select")
           & F.exists(items, lambda x: x.isNull() | ~F.coalesce(F.array_contains(F.col("labels"), x), F.lit(False))))
    )
    out_of_range = (F.col("question_type") == "rating") & ~F.col("answer_numeric").between(1, 5)
    flagged = a.select(
        "submission_id", "question_key",
        F.explode(F.array_compact(F.array(
            F.when(wrong_slot, F.lit("wrong_slot")),
            F.when(F.coalesce(not_offered, F.lit(False)), F.lit("option_not_offered")),
            F.when(F.coalesce(out_of_range, F.lit(False)), F.lit("rating_out_of_range")),
        ))).alias("issue"),
    )

    subs = submissions_once(valid_subs).select("submission_id", "template_id")
    required = q.filter("required").select("template_id", "question_key")
    expected = subs.join(required, "template_id").select("submission_id", "question_key")
    given = current.filter("answered").select("submission_id", "question_key")
    missing = expected.join(given, ["submission_id", "question_key"], "left_anti").select(
        "submission_id", "question_key", F.lit("missing_required").alias("issue")
    )
    return unknown.unionByName(flagged).unionByName(missing).distinct()


# -- reconciliation and completeness --------------------------------------------
def reconcile(valid_subs: DataFrame, valid_resps: DataFrame) -> DataFrame:
    """Announced answer count against the distinct questions seen, per submission:
    ok, missing, extra, or orphan when there is no submission event."""
    announced = submissions_once(valid_subs).select("submission_id", "answer_count")
    seen = valid_resps.groupBy("submission_id").agg(F.count_distinct("question_key").alias("seen"))
    both = announced.join(seen, "submission_id", "full_outer").select(
        "submission_id", "answer_count", F.coalesce(F.col("seen"), F.lit(0)).cast("long").alias("seen"),
        F.col("answer_count").isNull().alias("_orphan"),
    )
    status = (
        F.when(F.col("_orphan"), F.lit("orphan"))
        .when(F.col("seen") == F.col("answer_count"), F.lit("ok"))
        .when(F.col("seen") < F.col("answer_count"), F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return both.select("submission_id", "answer_count", "seen", status.alias("status"))


def submission_completeness(valid_subs: DataFrame, current: DataFrame, questions: DataFrame) -> DataFrame:
    """Per submission: required questions of its template, how many have an
    answered current answer, and whether all do."""
    subs = submissions_once(valid_subs).select("submission_id", "template_id", F.col("event_ts").alias("submitted_at"))
    required = questions.filter("required").select("template_id", "question_key")
    per_template = required.groupBy("template_id").agg(F.count(F.lit(1)).alias("required_questions"))
    answered_required = (
        current.filter("answered").select("submission_id", "question_key")
        .join(subs.select("submission_id", "template_id"), "submission_id")
        .join(required, ["template_id", "question_key"])
        .groupBy("submission_id").agg(F.count(F.lit(1)).alias("answered_required"))
    )
    return (
        subs.join(per_template, "template_id", "left")
        .join(answered_required, "submission_id", "left")
        .select(
            "submission_id", "template_id", "submitted_at",
            F.coalesce(F.col("required_questions"), F.lit(0)).cast("long").alias("required_questions"),
            F.coalesce(F.col("answered_required"), F.lit(0)).cast("long").alias("answered_required"),
        )
        .withColumn("complete", F.col("answered_required") == F.col("required_questions"))
    )
