"""Continuous submission intake over arriving request files.

Each micro-batch is decided exactly as the batch intake decides documents.  The
stream's deduplication state remembers every request id already seen, so a
request id repeated in a later batch gets no second receipt; the state lives in
the checkpoint (a RocksDB state store keeps it off the heap when configured) and
costs one lookup per arriving request, however long the history.  All outputs of
a batch are written to that batch's own folders, derived from the batch's
persisted decisions: a batch run again after a failure rewrites the same rows
with the same ids, and a restart from the checkpoint continues with the next
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.operators import intake
from formlake.sources.lakehouse import Lakehouse

DECISIONS = "intake.submission_decisions"
SUBMISSIONS = "core.submissions"
RESPONSES = "core.responses"
SUBMISSION_EVENTS = "topics.assessment_submissions"
RESPONSE_EVENTS = "topics.assessment_responses"


def first_sightings(requests: DataFrame) -> DataFrame:
    """The stream of requests whose request_id has not been seen before."""
    return requests.dropDuplicates(["request_id"])


def intake_batches(lake: Lakehouse, templates: DataFrame):
    """A foreachBatch function running submission intake on each batch of first
    sightings."""

    def run(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(intake.admit_submissions(batch, templates), DECISIONS, batch_id)
        decided = lake.read_batches(DECISIONS).filter(F.col("batch_id") == batch_id).drop("batch_id")
        admitted = intake.accepted(decided)
        lake.write_batch(intake.submission_rows(admitted), SUBMISSIONS, batch_id)
        lake.write_batch(intake.response_rows(admitted), RESPONSES, batch_id)
        lake.write_batch(intake.submission_events(admitted), SUBMISSION_EVENTS, batch_id)
        lake.write_batch(intake.response_events(admitted), RESPONSE_EVENTS, batch_id)

    return run


def receipts(lake: Lakehouse) -> DataFrame:
    """Every receipt written so far, one per request id."""
    return intake.receipts(lake.read_batches(DECISIONS))
