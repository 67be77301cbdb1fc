"""Numbers at and beyond the edge of 32 bits, tied session times, drafts without questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formlake.functions.json import json_kind, lax_integer
from formlake.operators.forms import assemble_submissions, encode_answers, fold_selections, latest_form_values
from formlake.operators.history import respondent_sessions
from formlake.operators.intake import _lax_integer_sql

NUMBERS = {
    "3": 3, "3.0": 3, "-2147483648": -2147483648, "2147483647": 2147483647, "2147483648": None, "99999999999999999999": None,
    "3.0000001": None, "2.5": None, "3e2": 300, "1e40": None, '"0000000000000000000000003"': 3, '"+7"': 7, '"99999999999999999999"': None,
    '"3.0"': None, '"x"': None, "null": None, "true": None, "123456789012345678901234567890123456789012.0": None,
}


def test_integers_are_read_without_caps_or_overflow(spark):
    rows = spark.createDataFrame(list(NUMBERS.items()), "text string, want int").withColumn("v", F.try_parse_json("text")).withColumn("k", json_kind(F.col("v")))
    for r in rows.select("text", "want", lax_integer(F.col("v")).alias("a"), F.expr(_lax_integer_sql("v", "k")).alias("b")).collect():
        assert (r.a, r.b) == (r.want, r.want), r.text


def test_tied_events_share_a_session(spark):
    # Made-up events: three at each time, two hours apart, so each time is one session.
    start = dt.datetime(2025, 3, 1)
    rows = [("org-1", f"s{k}", start + dt.timedelta(hours=2 * (k % 40))) for k in range(120)]
    events = spark.createDataFrame(rows, "respondent_id string, submission_id string, event_ts timestamp").repartition(7)
    got = respondent_sessions(events, bucket_minutes=600).collect()
    assert [r["events"] for r in got] == [3] * 40


def test_draft_of_a_template_without_questions(spark):
    edits = spark.createDataFrame([("d", "tpl-none", "org-1", 1, dt.datetime(2025, 1, 1), "q", "set", "1")],
                                  "draft_id string, template_id string, respondent_id string, seq int, edited_at timestamp, "
                                  "question_key string, action string, value_json string")
    encoded = encode_answers(latest_form_values(edits), fold_selections(edits))
    questions = spark.createDataFrame([("tpl-a", "q", 1)], "template_id string, question_key string, ordinal int")
    assert [(r.draft_id, r.answers) for r in assemble_submissions(edits, encoded, questions).collect()] == [("d", [])]
