"""Jobs over the form edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import forms
from formlake.plans import inputs
from formlake.sources import read_table


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_edits")


def latest_form_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last value set for each draft and question."""
    return forms.latest_form_values(_edits(spark, data_dir))


def multi_select_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and uncheck edits folded into each draft's selected options."""
    return forms.fold_selections(_edits(spark, data_dir))


def form_answer_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft's current values routed into answer slots."""
    edits = _edits(spark, data_dir)
    return forms.encode_answers(forms.latest_form_values(edits), forms.fold_selections(edits))


def draft_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft assembled into a submission request."""
    edits = _edits(spark, data_dir)
    encoded = forms.encode_answers(forms.latest_form_values(edits), forms.fold_selections(edits))
    assembled = forms.assemble_submissions(edits, encoded, inputs.questions(spark, data_dir))
    return assembled.drop("last_edited_at")


def form_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the template's questions each draft touched."""
    return forms.form_completion(_edits(spark, data_dir), inputs.questions(spark, data_dir))


# DuckDB statements of the edit-log jobs over the input tables.
LATEST_FORM_VALUES_SQL = """
WITH edits AS (
    SELECT DISTINCT ON (draft_id, seq) * FROM form_edits WHERE action = 'set'
)
SELECT draft_id, question_key, arg_max(value_json, seq) AS value_json, count(*) AS edits,
       arg_max(edited_at, seq) AS last_edited_at
FROM edits
GROUP BY draft_id, question_key
"""

FORM_COMPLETION_SQL = """
WITH drafts AS (
    SELECT draft_id, min(template_id) AS template_id FROM form_edits GROUP BY draft_id
), per_template AS (
    SELECT template_id, count(*) AS questions FROM questions GROUP BY template_id
), touched AS (
    SELECT e.draft_id, count(DISTINCT e.question_key) AS touched
    FROM form_edits e JOIN questions q ON q.template_id = e.template_id AND q.question_key = e.question_key
    GROUP BY e.draft_id
)
SELECT d.draft_id, d.template_id, coalesce(p.questions, 0) AS questions, coalesce(t.touched, 0) AS touched,
       CASE WHEN coalesce(p.questions, 0) = 0 THEN NULL ELSE coalesce(t.touched, 0) / p.questions END AS ratio,
       CASE WHEN coalesce(p.questions, 0) = 0 THEN NULL
            ELSE CAST(floor(coalesce(t.touched, 0) * 100.0 / p.questions + 0.5) AS INTEGER) END AS percent
FROM drafts d LEFT JOIN per_template p USING (template_id) LEFT JOIN touched t USING (draft_id)
"""
