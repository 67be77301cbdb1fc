"""The browser form's data rules, applied to the whole form edit log.

Each draft is a sequence of edits: ``set`` a question's value, or ``check`` /
``uncheck`` an option of a multi-select question.  The rules the form applies one
draft at a time become grouped aggregations over all drafts: the last set wins,
check/uncheck toggles fold into the selected options, each value is routed to the
answer slot of its runtime type, and drafts assemble into submission requests with
one answer per template question.

Every group here is one draft (or one draft and question), a bounded set of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions import json_kind
from formlake.schemas import DEFAULT_CHANNEL, DRAFT_ANSWERS

DRAFT_KEY = ["draft_id", "question_key"]


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per (draft_id, seq); rows repeated under the same pair are copies."""
    return edits.dropDuplicates(["draft_id", "seq"])


def latest_form_values(edits: DataFrame) -> DataFrame:
    """The last value set for each draft and question, with the number of set
    edits and the time of the last one."""
    sets = distinct_edits(edits).filter(F.col("action") == "set")
    last = sets.groupBy(*DRAFT_KEY).agg(
        F.max_by(F.struct("value_json", "edited_at"), F.col("seq")).alias("last"),
        F.count(F.lit(1)).alias("edits"),
    )
    return last.select(*DRAFT_KEY, "last.value_json", "edits", F.col("last.edited_at").alias("last_edited_at"))


def _option(value_json: Column) -> Column:
    v = F.try_parse_json(value_json)
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def fold_selections(edits: DataFrame) -> DataFrame:
    """Check and uncheck edits folded into the selected options of each draft and
    question: options whose last edit is a check, in the order of that edit."""
    toggles = distinct_edits(edits).filter(F.col("action").isin("check", "uncheck")).withColumn(
        "option", _option(F.col("value_json"))
    )
    last = toggles.groupBy(*DRAFT_KEY, "option").agg(
        F.max_by("action", "seq").alias("action"), F.max("seq").alias("seq")
    )
    folded = last.groupBy(*DRAFT_KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("action") == "check", F.struct("seq", "option")))).alias("_sel")
    )
    return folded.select(*DRAFT_KEY, F.transform("_sel", lambda s: s["option"]).alias("selected"))


def encode_answers(values: DataFrame, folds: DataFrame) -> DataFrame:
    """Route each draft's current value into the slot the form sends, by its
    runtime type: text, a number (as double), or JSON for booleans and folded
    selections.  A folded selection wins over a set value of the same question."""
    v = F.try_parse_json(F.col("value_json"))
    kind = json_kind(v)
    set_values = values.select(
        *DRAFT_KEY,
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).alias("_text"),
        F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE"), F.try_variant_get(v, "$", "double")).alias("_num"),
        F.when(kind == "BOOLEAN", F.to_json(F.struct(F.try_variant_get(v, "$", "boolean").alias("value")))).alias("_json"),
    )
    folded = folds.select(*DRAFT_KEY, F.to_json(F.struct(F.col("selected").alias("value"))).alias("_fold"))
    both = set_values.join(folded, DRAFT_KEY, "full_outer")
    is_fold = F.col("_fold").isNotNull()
    return both.select(
        *DRAFT_KEY,
        F.when(~is_fold, F.col("_text")).alias("answer_text"),
        F.when(~is_fold, F.col("_num")).alias("answer_numeric"),
        F.when(is_fold, F.col("_fold")).otherwise(F.col("_json")).alias("answer_json"),
    )


def drafts(edits: DataFrame) -> DataFrame:
    """One row per draft: its template, respondent and last edit time."""
    return edits.groupBy("draft_id").agg(
        F.min("template_id").alias("template_id"),
        F.min("respondent_id").alias("respondent_id"),
        F.max("edited_at").alias("last_edited_at"),
    )


def assemble_submissions(edits: DataFrame, encoded: DataFrame, questions: DataFrame) -> DataFrame:
    """Each draft as a submission request: one answer per question of its
    template in question order, all slots null where untouched.  Edits to keys
    absent from the template are not sent; without questions the list is empty."""
    q = questions.select("template_id", "question_key", "ordinal")
    slots = drafts(edits).join(q, "template_id", "left").join(encoded, DRAFT_KEY, "left")
    nested = slots.groupBy("draft_id", "template_id", "respondent_id", "last_edited_at").agg(
        F.array_sort(F.collect_list(F.when(F.col("question_key").isNotNull(), F.struct(
            F.col("ordinal").alias("_o"), "question_key", "answer_text", "answer_numeric", "answer_json"
        )))).alias("_a")
    )
    answers = F.transform(
        "_a", lambda a: F.struct(a["question_key"].alias("question_key"), a["answer_text"].alias("answer_text"),
                                 a["answer_numeric"].alias("answer_numeric"), a["answer_json"].alias("answer_json"))
    ).cast(DRAFT_ANSWERS)
    return nested.select(
        "draft_id", "template_id", "respondent_id", F.lit(DEFAULT_CHANNEL).alias("channel"),
        answers.alias("answers"), "last_edited_at",
    )


def form_completion(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Per draft: the template's questions, how many were touched by any edit,
    the ratio and the percent rounded half up."""
    q = questions.select("template_id", "question_key")
    per_template = q.groupBy("template_id").agg(F.count(F.lit(1)).alias("questions"))
    touched = (
        edits.select("draft_id", "template_id", "question_key").distinct()
        .join(q, ["template_id", "question_key"])
        .groupBy("draft_id").agg(F.count(F.lit(1)).alias("touched"))
    )
    ratio = F.try_divide(F.col("touched").cast("double"), F.col("questions"))
    return (
        drafts(edits).select("draft_id", "template_id")
        .join(per_template, "template_id", "left")
        .join(touched, "draft_id", "left")
        .select(
            "draft_id", "template_id",
            F.coalesce(F.col("questions"), F.lit(0)).cast("long").alias("questions"),
            F.coalesce(F.col("touched"), F.lit(0)).cast("long").alias("touched"),
        )
        .withColumn("ratio", ratio)
        .withColumn("percent", F.round(F.col("ratio") * 100).cast("int"))
    )
