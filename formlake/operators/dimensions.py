"""Dimensions of the star schema, template navigation and template deletion.

The template and question catalogues are small; respondent and time dimensions
are aggregates of the submission events.  Only bounded lists are collected: a
template's questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import utc_date, utc_month
from formlake.operators.marts import submissions_once
from formlake.operators.quality import option_labels

QUESTION_ENTRY = ["question_id", "question_key", "section_key", "question_type", "required", "ordinal"]


def dim_assessment_template(templates: DataFrame, questions: DataFrame) -> DataFrame:
    """Each template with its question, required and section counts and whether it
    is the latest version of its name (greatest version, ties to later created_at)."""
    counts = questions.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.count_if("required").alias("required_count"),
        F.count_distinct("section_key").alias("section_count"),
    )
    latest = Window.partitionBy("name").orderBy(F.col("version").desc(), F.col("created_at").desc(),
                                                F.col("template_id").desc())
    return (
        templates.join(counts, "template_id", "left")
        .select(
            "template_id", "name", "version", "status", "created_at",
            F.coalesce(F.col("question_count"), F.lit(0)).cast("long").alias("question_count"),
            F.coalesce(F.col("required_count"), F.lit(0)).cast("long").alias("required_count"),
            F.coalesce(F.col("section_count"), F.lit(0)).cast("long").alias("section_count"),
            (F.row_number().over(latest) == 1).alias("is_latest"),
        )
    )


def dim_question(questions: DataFrame) -> DataFrame:
    """Questions with their option labels as an array, in stored order."""
    return questions.select(
        "question_id", "template_id", "section_key", "question_key", "prompt", "question_type", "required",
        "ordinal", option_labels(F.col("options_json")).alias("option_labels"),
    )


def templates_with_questions(templates: DataFrame, questions: DataFrame) -> DataFrame:
    """Each template with its questions nested, ordered by ordinal then key."""
    nested = questions.groupBy("template_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("ordinal").alias("_o"), F.col("question_key").alias("_k"), *QUESTION_ENTRY
        ))).alias("_qs")
    ).select("template_id", F.transform("_qs", lambda q: F.struct(*[q[c].alias(c) for c in QUESTION_ENTRY])).alias("questions"))
    return templates.join(nested, "template_id", "left").select(
        "template_id", "name", "version", "status", "created_at",
        F.coalesce(F.col("questions"), F.array().cast(nested.schema["questions"].dataType)).alias("questions"),
    )


def delete_templates(templates: DataFrame, questions: DataFrame, valid_subs: DataFrame,
                     ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the templates in ``ids`` (a ``template_id`` column) with their
    questions, except those named by a submission event, which are blocked.

    Returns (outcome per requested id, surviving templates, surviving questions).
    """
    requested = ids.select("template_id").distinct()
    used = valid_subs.select("template_id").distinct()
    blocked = requested.join(used, "template_id", "left_semi").withColumn("blocked", F.lit(True))
    decided = requested.join(blocked, "template_id", "left").select(
        "template_id", F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked")
    )
    removable = decided.filter(~F.col("blocked")).select("template_id")
    removed_counts = questions.join(removable, "template_id", "left_semi").groupBy("template_id").agg(
        F.count(F.lit(1)).alias("questions_removed")
    )
    outcome = decided.join(removed_counts, "template_id", "left").select(
        "template_id", "blocked",
        F.when(F.col("blocked"), F.lit(0)).otherwise(F.coalesce(F.col("questions_removed"), F.lit(0)))
        .cast("long").alias("questions_removed"),
    )
    surviving_templates = templates.join(removable, "template_id", "left_anti")
    surviving_questions = questions.join(removable, "template_id", "left_anti")
    return outcome, surviving_templates, surviving_questions


def dim_respondent(valid_subs: DataFrame) -> DataFrame:
    """Per respondent: first and last submission, submissions, templates and
    cohort month."""
    subs = submissions_once(valid_subs)
    return subs.groupBy("respondent_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("template_id").alias("templates"),
    ).withColumn("cohort_month", utc_month("first_seen"))


def dim_time(valid_subs: DataFrame) -> DataFrame:
    """One row per UTC day from the first to the last submission event."""
    bounds = valid_subs.agg(F.min(utc_date("event_ts")).alias("lo"), F.max(utc_date("event_ts")).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    iso_week = F.weekofyear("date")
    # The ISO year is the calendar year of the Thursday of the date's week.
    thursday = F.date_add("date", 4 - ((F.dayofweek("date") + 5) % 7 + 1))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "MM").alias("month_start"),
        F.year(thursday).alias("iso_year"),
        iso_week.alias("iso_week"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
    )
