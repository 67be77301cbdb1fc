"""Scores and features over time against row-by-row versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import bruteforce as B
import pytest
from builders import SAMPLE_QUESTIONS, T0, records, response, sample_questions, submission

from formlake.operators import contract, timeline
from formlake.plans import answers, modeling
from formlake.session import LAKE_ROOT_KEY


def answers_by_submission(valid_responses):
    out = defaultdict(lambda: defaultdict(list))
    for r in valid_responses:
        out[r["submission_id"]][r["question_key"]].append(r)
    return out


def standing(events, counts):
    """The newest of the events that count, or None."""
    left = [e for e in events if counts(e)]
    return max(left, key=lambda e: (e["event_ts"], e["partition"], e["offset"]), default=None)


def expected_history(valid_responses, subs, questions):
    rating = {(q["template_id"], q["question_key"]) for q in questions if q["question_type"] == "rating"}
    given, out = answers_by_submission(valid_responses), {}
    for sid, s in subs.items():
        starts = {id(e): s["event_ts"] if e["event_ts"] == min(x["event_ts"] for x in events) else max(e["event_ts"], s["event_ts"])
                  for events in given[sid].values() for e in events}
        previous = None
        for k, moment in enumerate(sorted({s["event_ts"], *starts.values()})):
            now = [standing(events, lambda e: starts[id(e)] <= moment) for events in given[sid].values()]
            values = [e["answer_numeric"] for e in now if e and (e["template_id"], e["question_key"]) in rating
                      and e["answer_numeric"] is not None and 1 <= e["answer_numeric"] <= 5]
            score = 100 * (sum(values) / len(values) - 1) / 4 if values else None
            if k == 0 or score != previous:
                out[sid, moment] = (len(values), score, previous)
            previous = score
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_scoring_history(spark, data_root, which):
    d = f"{data_root}/{which}"
    subs, qs = B.submissions_once(B.valid_events(d, "submissions")), B.load(d, "questions")
    responses = B.valid_events(d, "responses")
    got = {(r[0], r[1]): r[2:] for r in answers.scoring_history(spark, d).collect()}
    assert got == expected_history(responses, subs, qs) and any(r[2] is not None for r in got.values())
    last = {sid: got[sid, moment][1] for sid, moment in sorted(got)}
    assert last == {k: s for k, (_, s) in B.submission_scores(B.current_answers(responses), subs, qs).items()}


def test_scoring_log_keeps_what_it_said(spark, scratch):
    """Made-up events: a late revision moves a score that was recorded already."""
    minute = dt.timedelta(minutes=1)
    subs = records(spark, [submission("s1", T0, 1), submission("s2", T0, 0)], topic="assessment.submissions")
    given = [response("s1", "harvest_rating", T0, numeric=2), response("s1", "harvest_rating", T0 + 9 * minute, numeric=4),
             response("s1", "harvest_rating", T0 + 3 * minute, numeric=4)]
    subs.write.parquet(f"{scratch}/submission_messages.parquet")
    sample_questions(spark).write.parquet(f"{scratch}/questions.parquet")
    spark.conf.set(LAKE_ROOT_KEY, f"{scratch}/lasting")
    try:
        seen = []
        for count in (2, 2, 3):
            records(spark, given[:count]).write.mode("overwrite").parquet(f"{scratch}/response_messages.parquet")
            seen.append(sorted(tuple(r) for r in answers.scoring_history(spark, scratch).collect()))
        log = spark.read.parquet(f"{scratch}/lasting/answers/gold/scoring_history").orderBy("run", "scored_at").collect()
    finally:
        spark.conf.unset(LAKE_ROOT_KEY)
    first, other = ("s1", T0, 1, 25.0, None), ("s2", T0, 0, None, None)
    assert seen == [[first, ("s1", T0 + k * minute, 1, 75.0, 25.0), other] for k in (9, 9, 3)]
    assert [(r.run, r.scored_at - T0, r.withdrawn) for r in log if r.submission_id == "s1"] == [
        (0, 0 * minute, False), (0, 9 * minute, False), (1, 3 * minute, False), (1, 9 * minute, True)]


def months(start, end):
    at = dt.datetime(start.year, start.month, 1)
    while (at := (at + dt.timedelta(days=32)).replace(day=1)) <= end:
        yield at


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_labelled_features(spark, data_root, which):
    d = f"{data_root}/{which}"
    subs, qs = B.submissions_once(B.valid_events(d, "submissions")), B.load(d, "questions")
    responses = B.valid_events(d, "responses")
    asked = defaultdict(dict)
    for q in qs:
        asked[q["template_id"]][q["question_key"]] = q["question_type"] == "rating"
    given, mine, end = answers_by_submission(responses), defaultdict(list), max(s["event_ts"] for s in subs.values())
    for s in subs.values():
        mine[s["respondent_id"]].append(s)
    scores, expected = B.submission_scores(B.current_answers(responses), subs, qs), {}
    for as_of in months(min(s["event_ts"] for s in subs.values()), end):
        outcome = B.labels(subs, scores, as_of)
        for r, sent in mine.items():
            sent = [s for s in sent if s["event_ts"] < as_of]
            if not sent:
                continue
            now = [(standing(given[s["submission_id"]][k], lambda e: e["event_ts"] < as_of), rating) for s in sent for k, rating in asked[s["template_id"]].items()]
            full = sum(bool(e) and B.answered(e["answer_text"], e["answer_numeric"], e["answer_json"]) for e, _ in now)
            rated = [e["answer_numeric"] for e, rating in now if e and rating and e["answer_numeric"] is not None and 1 <= e["answer_numeric"] <= 5]
            expected[r, as_of] = (
                len(sent), sum(s["event_ts"] >= as_of - dt.timedelta(days=30) for s in sent), (as_of - max(s["event_ts"] for s in sent)).days,
                full / len(now) if now else None, sum(rated) / len(rated) if rated else None, outcome[r][0], *outcome[r][2:])
    got = {(r[0], r[1]): r[2:] for r in modeling.labelled_feature_table(spark, d).collect()}
    assert got == expected and any(v[6] is not None for v in got.values())


def test_later_events_change_no_feature(spark):
    """Made-up events: all that lies at or after the last month start is left out once."""
    cut = dt.datetime(2025, 5, 1)
    days = [dt.datetime(2025, 1, 31, 12), dt.datetime(2025, 3, 9), dt.datetime(2025, 4, 30, 23, 59), cut, dt.datetime(2025, 5, 20)]
    subs = [submission(f"s{k}", day, 1) for k, day in enumerate(days)]
    given = [response(f"s{k}", q[3], at, numeric=1 + (k + n) % 5) for k in range(5) for q in SAMPLE_QUESTIONS for n, at in enumerate(days[k:])]
    rows = []
    for keep in (lambda ts: True, lambda ts: ts < cut.isoformat()):
        s, r = ([e for e in events if keep(e["event_time"])] for events in (subs, given))
        s += [submission("s9", cut, 0, rid="org-2")]  # so that the month start itself is reached
        valid = contract.valid_responses(records(spark, r)), contract.valid_submissions(records(spark, s, topic="assessment.submissions"))
        rows.append(sorted(tuple(x) for x in timeline.monthly_features(*valid, sample_questions(spark)).collect()))
    assert rows[0] == rows[1] and [r[2:4] for r in rows[0]] == [(1, 1), (1, 1), (2, 1), (3, 1)]
