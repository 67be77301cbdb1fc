"""Dashboard marts against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import bruteforce as B
import pytest

from formlake.operators.dashboards import organisation_benchmark
from formlake.operators.percentiles import exact_percentiles
from formlake.plans import dashboards

TABLES = pytest.mark.parametrize("which", ["sf0.001", "odd"])


def near(rows):
    """Rows by key with numbers that compare up to rounding."""
    return {k: tuple(pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x for x in v) for k, v in rows.items()}


@pytest.fixture(scope="module")
def events(data_root):
    def load(which):
        d = f"{data_root}/{which}"
        responses = B.valid_events(d, "responses")
        return d, responses, B.submissions_once(B.valid_events(d, "submissions")), B.load(d, "questions")
    return load


@TABLES
def test_monthly_kpis(spark, events, which):
    d, responses, subs, questions = events(which)
    current, names = B.current_answers(responses), {t["template_id"]: t["name"] for t in B.load(d, "assessment_templates")}
    complete, scores = B.completeness(subs, current, questions), B.submission_scores(current, subs, questions)
    groups = defaultdict(list)
    for sid, s in subs.items():
        for month in (None, B.month_start(s["event_ts"].date())):
            groups[names.get(s["template_id"]), month].append((s["respondent_id"], complete[sid][2], scores[sid][1]))
    expected = {}
    for key, rows in groups.items():
        scored = [x[2] for x in rows if x[2] is not None]
        expected[key] = (len(rows), len({x[0] for x in rows}), sum(x[1] for x in rows) / len(rows), sum(scored) / len(scored) if scored else None)
    got = dashboards.monthly_template_kpis(spark, d).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): r[2:] for r in got} == near(expected)


@TABLES
def test_organisation_benchmark(spark, events, which):
    d, responses, subs, questions = events(which)
    names = {t["template_id"]: t["name"] for t in B.load(d, "assessment_templates")}
    latest = defaultdict(dict)
    for sid, (_, score) in B.submission_scores(B.current_answers(responses), subs, questions).items():
        s = subs[sid]
        if score is not None and s["template_id"] in names:
            peers = latest[names[s["template_id"]]]
            peers[s["respondent_id"]] = max(peers.get(s["respondent_id"], ()), (s["event_ts"], sid, score))
    expected = {}
    for name, peers in latest.items():
        scores = [x[2] for x in peers.values()]
        for r, (_, sid, score) in peers.items():
            higher, lower = sum(x > score + 1e-9 for x in scores), sum(x < score - 1e-9 for x in scores)
            expected[name, r] = (sid, score, len(scores), higher + 1, lower / (len(scores) - 1) if len(scores) > 1 else None, statistics.median(scores))
    got = dashboards.organisation_benchmark(spark, d).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): r[2:] for r in got} == near(expected)


def test_scores_that_differ_by_rounding_share_a_rank(spark):
    rows = [("a", f"org-{k}", "s", s) for k, s in enumerate([50.0, 50.0 + 1e-12, 50.0 - 1e-12, 75.0, 25.0])] + [("b", "org-0", "s", 10.0)]
    latest = spark.createDataFrame(rows, "name string, respondent_id string, submission_id string, score double")
    got = sorted((r.name, r.respondent_id, r.rank, r.share_below) for r in organisation_benchmark(latest).collect())
    assert got == [("a", "org-0", 2, 0.25), ("a", "org-1", 2, 0.25), ("a", "org-2", 2, 0.25), ("a", "org-3", 1, 1.0), ("a", "org-4", 5, 0.0), ("b", "org-0", 1, None)]


@TABLES
def test_revision_latency(spark, events, which):
    d, responses, _, _ = events(which)
    answers, groups = defaultdict(list), defaultdict(list)
    for e in B.distinct_events(responses):
        answers[e["submission_id"], e["question_key"]].append(e)
    for (_, key), history in answers.items():
        history.sort(key=lambda e: (e["event_ts"], e["partition"], e["offset"]))
        groups[history[0]["template_id"], key].append([(e["event_ts"] - history[0]["event_ts"]).total_seconds() for e in history[1:]])
    expected = {}
    for key, waits in groups.items():
        flat = sorted(x for w in waits for x in w)
        shares = [flat[-(-len(flat) * p // 100) - 1] if flat else None for p in (50, 90, 99)]
        ends = (flat[0], sum(flat) / len(flat), *shares, flat[-1]) if flat else (None,) * 6
        expected[key] = (len(waits), sum(map(bool, waits)), len(flat), *ends)
    got = dashboards.answer_revision_latency(spark, d).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): r[2:] for r in got} == near(expected)


def test_exact_percentiles(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([rng.randrange(-5, 5), rng.randrange(-(1 << 58), 1 << 58), rng.randrange(1 << 30), None])) for _ in range(3000)]
    rows += [("one", 7), ("none", None)]
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    got = exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", (1, 50, 99, 100)).collect()
    assert {r.k: tuple(r)[1:] for r in got} == {k: tuple(sorted(v)[-(-len(v) * p // 100) - 1] for p in (1, 50, 99, 100)) for k, v in groups.items()}


@TABLES
def test_channel_mix(spark, events, which):
    d, _, subs, _ = events(which)
    groups = defaultdict(list)
    for s in subs.values():
        groups[s["template_id"], B.month_start(s["event_ts"].date()), s["channel"].strip().lower()].append(s["channel"])
    expected = {k: (len(v), sum(x != k[2] for x in v), sorted(set(v), key=str.encode)) for k, v in groups.items()}
    got = dashboards.channel_mix(spark, d).collect()
    assert len(got) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and any(v[1] for v in expected.values())


@TABLES
@pytest.mark.parametrize("size, slide", [(24, 1), (6, 3)])
def test_sliding_metrics(spark, events, which, size, slide):
    d, responses, subs, _ = events(which)
    counted, step = defaultdict(lambda: [0, 0]), dt.timedelta(hours=slide)
    items = [(s["template_id"], s["event_ts"], 0) for s in subs.values()]
    items += [(t, ts, 1) for t, _, _, ts in {(r["template_id"], r["submission_id"], r["question_key"], r["event_ts"]) for r in responses}]
    for template, ts, kind in items:
        start = ts.replace(hour=ts.hour - ts.hour % slide, minute=0, second=0, microsecond=0)
        for k in range(size // slide):
            counted[template, start - k * step, start - k * step + dt.timedelta(hours=size)][kind] += 1
    got = dashboards.sliding_template_metrics(spark, d, size, slide).collect()
    assert len(got) == len(counted) and {tuple(r)[:3]: list(r)[3:] for r in got} == counted


@TABLES
def test_respondent_reach(spark, events, which):
    d, responses, _, _ = events(which)
    seen, days = defaultdict(set), defaultdict(set)
    for r in responses:
        for month in (None, B.month_start(r["event_ts"].date())):
            seen[r["template_id"], r["question_key"], month].add(r["respondent_id"])
            days[r["template_id"], r["question_key"], month].add(r["event_ts"].date())
    got = {tuple(r)[:3]: (r.active_days, r.respondents) for r in dashboards.respondent_reach(spark, d).collect()}
    assert got.keys() == seen.keys()
    for k, (active, respondents) in got.items():
        assert active == len(days[k]) and abs(respondents - len(seen[k])) <= max(1, 0.07 * len(seen[k]))
