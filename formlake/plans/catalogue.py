"""Dimension, template and privacy jobs."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import dimensions, privacy
from formlake.plans import inputs
from formlake.session import LAKE_ROOT_KEY, lake_dir
from formlake.sources.lakehouse import Lakehouse

# The session setting with the secret that respondent tokens depend on.
TOKEN_SECRET_KEY = "spark.formlake.token.secret"


def token_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The given secret or the session's.  Without either the session gets a random one,
    which nobody can guess but which ends with it; a lasting lakehouse, whose tokens must
    stay the same from run to run, needs a secret of its own."""
    secret = secret or spark.conf.get(TOKEN_SECRET_KEY, None)
    if not secret:
        if spark.conf.get(LAKE_ROOT_KEY, None):
            raise ValueError(f"{TOKEN_SECRET_KEY} is not set: tokens in a lasting lakehouse need a secret that outlasts the session")
        secret = secrets.token_hex(32)
        spark.conf.set(TOKEN_SECRET_KEY, secret)
    return secret


def dim_assessment_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates with question counts and a latest-version flag."""
    return dimensions.dim_assessment_template(inputs.templates(spark, data_dir), inputs.questions(spark, data_dir))


def dim_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions with their option labels."""
    return dimensions.dim_question(inputs.questions(spark, data_dir))


def templates_with_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each template with its questions nested in question order."""
    return dimensions.templates_with_questions(inputs.templates(spark, data_dir), inputs.questions(spark, data_dir))


def template_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the archived templates with their questions, blocking those with
    submissions; writes the surviving catalogue and returns the outcome per id."""
    templates = inputs.templates(spark, data_dir)
    questions = inputs.questions(spark, data_dir)
    ids = templates.filter(F.col("status") == "archived").select("template_id")
    outcome, kept_templates, kept_questions = dimensions.delete_templates(
        templates, questions, inputs.valid_submissions(spark, data_dir), ids
    )
    lake = Lakehouse(spark, lake_dir(spark, "catalogue"))
    lake.materialize(kept_templates, "core.assessment_templates", mode="overwrite")
    lake.materialize(kept_questions, "core.questions", mode="overwrite")
    return outcome


def dim_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last submission, counts and cohort month per organisation."""
    return dimensions.dim_respondent(inputs.valid_submissions(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calendar row per day spanned by the submission events."""
    return dimensions.dim_time(inputs.valid_submissions(spark, data_dir))


def pii_tokenization(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Submission events with respondent tokens and no contact data; the vault is
    written apart from the analytic copy."""
    secret = token_secret(spark, secret)
    subs = inputs.valid_submissions(spark, data_dir)
    lake = Lakehouse(spark, lake_dir(spark, "privacy"))
    lake.materialize(privacy.pii_vault(subs, secret), "vault.respondent_pii", mode="overwrite")
    return lake.materialize(privacy.tokenize_pii(subs, secret), "silver.fact_assessment_submission_safe",
                            mode="overwrite")


def pii_vault(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The vault mapping respondent tokens back to ids and contact data."""
    secret = token_secret(spark, secret)
    lake = Lakehouse(spark, lake_dir(spark, "vault"))
    vault = privacy.pii_vault(inputs.valid_submissions(spark, data_dir), secret)
    return lake.materialize(vault, "vault.respondent_pii", mode="overwrite")


# DuckDB statement of the template dimension over the input tables.
DIM_ASSESSMENT_TEMPLATE_SQL = """
SELECT t.template_id, t.name, t.version, t.status, t.created_at,
       coalesce(q.question_count, 0) AS question_count,
       coalesce(q.required_count, 0) AS required_count,
       coalesce(q.section_count, 0) AS section_count,
       row_number() OVER (PARTITION BY t.name ORDER BY t.version DESC, t.created_at DESC, t.template_id DESC) = 1
           AS is_latest
FROM assessment_templates t
LEFT JOIN (
    SELECT template_id, count(*) AS question_count, count(*) FILTER (WHERE required) AS required_count,
           count(DISTINCT section_key) AS section_count
    FROM questions GROUP BY template_id
) q USING (template_id)
"""
