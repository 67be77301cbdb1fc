"""Refreshes of a lasting lakehouse.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from builders import T0, records, response, submission

ANSWERS = [
    [response("s1", "q1", T0, numeric=2), response("s1", "q2", T0, text="x"), "broken", b"\xff"],
    [response("s2", "q1", T0, numeric=5), response("s2", "q3", T0, numeric=1), response("s2", None, T0, numeric=3), '{"answer_numeric": 4}'],
]
SENT = [[submission("s1", T0, 2)], [submission("s2", T0, -1)]]


def rows(lake, table):
    """A table's rows without ingest times and batch numbers."""
    df = lake.read(table)
    return Counter(map(str, df.drop("ingested_at", "batch_id").collect()))


def test_long_fractions_of_a_second(spark):
    from formlake.functions import parse_event_time
    from formlake.operators import contract

    texts = ["2025-03-01T09:00:00.1234567", "2025-03-01T09:00:00.123456789012345678901", "2025-03-01T09:00:00.5", "2025-03-01T09:00:00."]
    expected = [dt.datetime(2025, 3, 1, 9, 0, 0, m) for m in (123456, 123456, 500000)] + [None]
    recs = records(spark, [response("s1", "q1", T0, event_time=t) for t in texts])
    assert [r.event_ts for r in contract.check_events(recs, "responses").orderBy("offset").collect()] == expected
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t")).collect()] == expected
