"""Streams: a stream equals the batch job, a restart adds nothing, and the
late-update merge does not depend on how the input is split into batches."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import T0, records, response
from formlake.streaming import stateful


def _split_topic(spark, scratch, frames):
    """Write each DataFrame of records as its own file of a topic folder."""
    folder = f"{scratch}/topic"
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_window_state_does_not_keep_a_row_for_each_answer(spark):
    from builders import submission

    answers = [response(f"s{i % 50}", f"q{i}", T0 + dt.timedelta(seconds=i)) for i in range(300)]
    subs = [submission(f"s{i}", T0, 6) for i in range(50)]
    items = stateful.window_items(records(spark, subs + subs[:9], topic="assessment.submissions"), records(spark, answers + answers[:40]))
    assert items.count() <= stateful.WINDOW_PARTS
    assert [(r.submissions, r.answers) for r in stateful.window_counts(items).collect()] == [(50, 300)]
