"""The event contract: hand-built odd records, and the whole small table sets
against the brute-force check."""

from __future__ import annotations

import datetime as dt

import bruteforce as B
import pytest
from builders import T0, records, response, submission

from formlake.operators import contract


def _reasons(spark, payloads, kind="responses"):
    topic = "assessment.responses" if kind == "responses" else "assessment.submissions"
    checked = contract.check_events(records(spark, payloads, topic=topic), kind)
    return [r["reasons"] for r in checked.orderBy("offset").collect()]


def test_valid_response_has_no_reasons(spark):
    assert _reasons(spark, [response("s1", "q1", T0, numeric=3)]) == [[]]


def test_malformed_and_non_object_values_are_dead_lettered(spark):
    # Made-up broken payloads: truncated JSON, plain text, a list, repeated names,
    # invalid UTF-8 and an empty value.
    payloads = ['{"event_type": "response_recorded", ', "ping", "[1, 2]",
                '{"a": 1, "a": 2}', b'{"x": "\xff"}', ""]
    reasons = _reasons(spark, payloads)
    assert reasons[0] == ["malformed_json"]
    assert reasons[1] == ["malformed_json"]
    assert reasons[2] == ["not_object"]
    assert reasons[3] == ["duplicate_member"]
    assert "invalid_utf8" in reasons[4]
    assert reasons[5] == ["malformed_json"]


def test_member_rules(spark):
    bad = [
        response("s1", "q1", T0, numeric=3.0),
        response("s1", "q1", T0, numeric="3"),
        response("s1", "q1", T0, numeric=3000000000),
        response("s1", "", T0),
        dict(response("s1", "q1", T0), event_time="yesterday"),
        dict(response("s1", "q1", T0), event_type="x_response_recorded"),
        dict(response("s1", "q1", T0), answer_text=5),
    ]
    reasons = _reasons(spark, bad)
    assert reasons[0] == ["bad_answer_numeric"]
    assert reasons[1] == ["bad_answer_numeric"]
    assert reasons[2] == ["bad_answer_numeric"]
    assert reasons[3] == ["bad_question_key"]
    assert reasons[4] == ["bad_event_time"]
    assert reasons[5] == ["bad_event_type"]
    assert reasons[6] == ["bad_answer_text"]


def test_submission_answer_count_must_be_a_plain_integer(spark):
    subs = [submission("s1", T0, 3), submission("s2", T0, 1.5), submission("s3", T0, 3.0), submission("s4", T0, -1),
            dict(submission("s5", T0, 2), extra_field=True)]
    reasons = _reasons(spark, subs, kind="submissions")
    assert reasons == [[], ["bad_answer_count"], ["bad_answer_count"], ["bad_answer_count"], []]


def test_event_time_keeps_microseconds_and_reads_as_utc(spark):
    ts = dt.datetime(2025, 1, 8, 1, 37, 34, 192032)
    valid = contract.valid_responses(records(spark, [response("s1", "q1", ts), response("s1", "q2", ts.replace(microsecond=0))]))
    got = sorted(r["event_ts"] for r in valid.collect())
    assert got == [ts.replace(microsecond=0), ts]
