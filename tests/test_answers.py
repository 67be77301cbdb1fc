"""Answer history, current answers, sessions and the marts on current answers."""

from __future__ import annotations

import datetime as dt

import bruteforce as B
import pytest
from builders import T0, records, response, sample_events, sample_questions

from formlake.functions import answered
from formlake.operators import contract, history, marts, quality


def test_answered_definition(spark):
    rows = [("x", None, None), ("  ", None, None), (None, 0, None), (None, None, '{"value":false}'),
            (None, None, '{"value":null}'), (None, None, "[]"), (None, None, '{"value":[]}'), (None, None, "{}"),
            (None, None, '["a"]'), ("　", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, n int, j string")
    got = [r[0] for r in df.select(answered("t", "n", "j")).collect()]
    assert got == [True, False, True, True, False, False, False, False, True, False, False]


def test_revisions_and_redeliveries(spark):
    t = T0
    payloads = [
        response("s1", "q1", t + dt.timedelta(minutes=5), text="second"),
        response("s1", "q1", t, text="first"),
        response("s1", "q1", t + dt.timedelta(minutes=5), text="second"),  # redelivery
        response("s1", "q2", t, numeric=3),
    ]
    valid = contract.valid_responses(records(spark, payloads))
    hist = {(r["question_key"], r["revision"]): r for r in history.answer_history(valid).collect()}
    assert set(hist) == {("q1", 1), ("q1", 2), ("q2", 1)}
    assert hist[("q1", 2)]["prev_answer_text"] == "first" and hist[("q1", 2)]["is_current"]
    assert not hist[("q1", 1)]["is_current"]
    cur = {r["question_key"]: r for r in history.current_answers(valid).collect()}
    assert cur["q1"]["answer_text"] == "second" and cur["q1"]["revisions"] == 2


def test_sessions_split_on_gap(spark):
    events = spark.createDataFrame(
        [("org-1", "s1", T0), ("org-1", "s1", T0 + dt.timedelta(minutes=20)),
         ("org-1", "s2", T0 + dt.timedelta(minutes=49)), ("org-1", "s3", T0 + dt.timedelta(minutes=80)),
         ("org-2", "s9", T0 + dt.timedelta(minutes=10))],
        "respondent_id string, submission_id string, event_ts timestamp",
    )
    got = sorted((r["respondent_id"], r["session_start"], r["events"], r["submissions"])
                 for r in history.respondent_sessions(events, gap_minutes=30, bucket_minutes=15).collect())
    assert got == [("org-1", T0, 3, 2), ("org-1", T0 + dt.timedelta(minutes=80), 1, 1),
                   ("org-2", T0 + dt.timedelta(minutes=10), 1, 1)]


def test_sample_scores_completion_and_entropy(spark):
    subs, resps = sample_events(spark)
    valid_subs, valid_resps = contract.valid_submissions(subs), contract.valid_responses(resps)
    q = sample_questions(spark)
    cur = history.current_answers(valid_resps)
    scores = {r["submission_id"]: r["score"] for r in marts.submission_scores(cur, valid_subs, q).collect()}
    assert scores == {"s1": 75.0, "s2": 0.0, "s3": None}
    rates = {r["question_key"]: r["completion_rate"]
             for r in marts.question_completion_rates(cur, valid_subs, q).collect()}
    assert rates["remarks"] == pytest.approx(1 / 3)
    assert all(v == pytest.approx(2 / 3) for k, v in rates.items() if k != "remarks")
    ent = marts.multi_select_entropy(cur, q).collect()
    assert ent[0]["entropy"] == pytest.approx(0.918296, abs=1e-6)
    complete = {r["submission_id"]: r["complete"] for r in quality.submission_completeness(valid_subs, cur, q).collect()}
    assert complete == {"s1": True, "s2": False, "s3": False}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_current_answers_and_marts_match_brute_force(spark, data_root, which):
    from formlake.plans import answers, modeling

    d = f"{data_root}/{which}"
    vr, vs = B.valid_events(d, "responses"), B.valid_events(d, "submissions")
    cur, subs, qs = B.current_answers(vr), B.submissions_once(vs), B.load(d, "questions")
    got = {(r["submission_id"], r["question_key"]): (r["event_ts"], r["answer_text"], r["answered"], r["revisions"])
           for r in answers.current_answers(spark, d).collect()}
    assert got == {k: (v["event_ts"], v["answer_text"], v["answered"], v["revisions"]) for k, v in cur.items()}
    scores = {r["submission_id"]: (r["rating_count"], r["score"]) for r in answers.submission_scores(spark, d).collect()}
    expected = B.submission_scores(cur, subs, qs)
    assert scores.keys() == expected.keys()
    for k, (n, s) in expected.items():
        assert scores[k][0] == n and (s is None and scores[k][1] is None or scores[k][1] == pytest.approx(s))
    vel = {(r["respondent_id"], r["day"]): (r["submissions_day"], r["submissions_30d"])
           for r in modeling.submission_velocity(spark, d).collect()}
    assert vel == B.velocity(subs)
    sessions = {(r["respondent_id"], r["session_start"]): (r["session_end"], r["events"], r["submissions"])
                for r in answers.respondent_sessions(spark, d).collect()}
    assert sessions == B.sessions(B.distinct_events(vr))
