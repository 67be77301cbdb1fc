"""Matching of submission events with their answers while both topics still arrive.

A submission and its answers are stamped within seconds of each other, but the two topics
are read apart and some records are days late.  An outer join over a bounded time interval
pairs them as they come.  Its state holds only events that could still find a partner:
once the watermark passes that time, a lone event is given out without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.operators import contract


def match_answers(submission_records: DataFrame, response_records: DataFrame, within: str = "10 minutes",
                  delay: str = "4 days") -> DataFrame:
    """(submission_id, submitted_at, answer_count, question_key, answered_at) for every
    pair of a submission and an answer stamped ``within`` of each other.

    An answer without a submission has null submitted_at and answer_count; a submission
    without answers has null question_key and answered_at.  Records later than ``delay``
    are left out.  Redelivered events give repeated rows.
    """
    submissions = (contract.valid_submissions(submission_records)
                   .select("submission_id", F.col("event_ts").alias("submitted_at"), "answer_count")
                   .withWatermark("submitted_at", delay))
    answers = (contract.valid_responses(response_records)
               .select(F.col("submission_id").alias("answered_id"), "question_key", F.col("event_ts").alias("answered_at"))
               .withWatermark("answered_at", delay))
    near = F.expr(f"submission_id = answered_id AND answered_at >= submitted_at - INTERVAL {within} AND answered_at <= submitted_at + INTERVAL {within}")
    return submissions.join(answers, near, "full_outer").select(
        F.coalesce("submission_id", "answered_id").alias("submission_id"), "submitted_at", "answer_count", "question_key", "answered_at")


def matched_submissions(matches: DataFrame) -> DataFrame:
    """One row per submission of the matches so far: its announced answers, the distinct
    questions answered ``with_it`` and ``later``, and ok, missing, extra or orphan, by all
    distinct questions seen."""
    told = F.col("submitted_at").isNotNull()
    # One row per question first, so that no task gathers the answers of all submissions.
    each = matches.groupBy("submission_id", "question_key").agg(
        F.min("submitted_at").alias("submitted_at"), F.min_by("answer_count", "submitted_at").alias("answer_count"), F.bool_or(told).alias("with_it"))
    asked = F.col("question_key").isNotNull()
    total = each.groupBy("submission_id").agg(
        F.min("submitted_at").alias("submitted_at"), F.min_by("answer_count", "submitted_at").alias("answer_count"),
        F.count_if(asked & F.col("with_it")).alias("with_it"), F.count_if(asked & ~F.col("with_it")).alias("later"))
    seen = F.col("with_it") + F.col("later")
    status = (F.when(F.col("submitted_at").isNull(), "orphan").when(seen == F.col("answer_count"), "ok")
              .when(seen < F.col("answer_count"), "missing").otherwise("extra"))
    return total.withColumn("status", status)
