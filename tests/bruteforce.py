"""Brute-force versions of the jobs in plain Python, row by row, for tests.

They follow the written definitions of the jobs directly, with the standard json
module and no Spark, so a test can compare the two on the same input.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO_LOCAL = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
QUESTION_TYPES = {"text", "number", "single_select", "multi_select", "boolean", "rating"}


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def naive_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


class Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate("repeated member name")
    return dict(pairs)


def strict_json(text):
    """Parse JSON, failing on repeated member names at any depth."""
    if text is None:
        return None, False
    try:
        return json.loads(text, object_pairs_hook=_no_duplicates), True
    except (ValueError, RecursionError):
        return None, False


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def is_int(v):
    return type(v) is int


def parse_event_time(s):
    if not isinstance(s, str) or not ISO_LOCAL.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


# -- event contract ----------------------------------------------------------------
def check_record(rec, kind):
    """(valid, parsed object or None, event_ts) for one topic record."""
    value = rec["value"]
    if value is None:
        return False, None, None
    raw = bytes(value)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None, None
    obj, ok = strict_json(text)
    if not ok or not isinstance(obj, dict):
        return False, None, None
    ts = parse_event_time(obj.get("event_time"))
    ids = ["submission_id", "template_id", "respondent_id"] + (["channel"] if kind == "submissions" else ["question_key"])
    valid = ts is not None and all(isinstance(obj.get(k), str) and obj.get(k) != "" for k in ids)
    if kind == "submissions":
        valid = valid and obj.get("event_type") == "assessment_submitted"
        ac = obj.get("answer_count")
        valid = valid and is_int(ac) and 0 <= ac <= INT32[1]
    else:
        valid = valid and obj.get("event_type") == "response_recorded"
        an = obj.get("answer_numeric")
        valid = valid and (an is None or (is_int(an) and INT32[0] <= an <= INT32[1]))
        at = obj.get("answer_text")
        valid = valid and (at is None or isinstance(at, str))
    return valid, obj, ts


def valid_events(data_dir, kind):
    table = "submission_messages" if kind == "submissions" else "response_messages"
    out = []
    for rec in load(data_dir, table):
        ok, obj, ts = check_record(rec, kind)
        if not ok:
            continue
        row = {"partition": rec["partition"], "offset": rec["offset"], "event_ts": ts,
               "submission_id": obj["submission_id"], "template_id": obj["template_id"],
               "respondent_id": obj["respondent_id"]}
        if kind == "submissions":
            row.update(channel=obj["channel"], answer_count=obj["answer_count"],
                       metadata=None if obj.get("metadata") is None else compact(obj["metadata"]))
        else:
            aj = obj.get("answer_json")
            row.update(question_key=obj["question_key"], answer_text=obj.get("answer_text"),
                       answer_numeric=obj.get("answer_numeric"), answer_json=None if aj is None else compact(aj))
        out.append(row)
    return out


def deadletter_keys(data_dir):
    keys = set()
    for kind, table in (("submissions", "submission_messages"), ("responses", "response_messages")):
        for rec in load(data_dir, table):
            if not check_record(rec, kind)[0]:
                keys.add((rec["topic"], rec["partition"], rec["offset"]))
    return keys


# -- Silver ------------------------------------------------------------------------
def overview_exact(data_dir):
    """(template_id, question_key) -> (responses, avg_score, unique_respondents),
    reading the Silver fields the permissive way for well-formed objects."""
    groups = defaultdict(lambda: [0, [], set()])
    for rec in load(data_dir, "response_messages"):
        text = decode(rec["value"])
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = {}

        def s(k):
            v = obj.get(k)
            if v is None:
                return None
            if isinstance(v, str):
                return v
            return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else (
                "true" if v is True else "false" if v is False else str(v))

        an = obj.get("answer_numeric")
        an = an if is_int(an) and INT32[0] <= an <= INT32[1] else None
        g = groups[(s("template_id"), s("question_key"))]
        g[0] += 1
        if an is not None:
            g[1].append(an)
        if s("respondent_id") is not None:
            g[2].add(s("respondent_id"))
    return {k: (v[0], (sum(v[1]) / len(v[1])) if v[1] else None, len(v[2])) for k, v in groups.items()}


# -- answers ---------------------------------------------------------------------
BLANK = {"null", "{}", "[]", '{"value":null}', '{"value":[]}'}


def answered(text, numeric, js):
    if numeric is not None:
        return True
    if text is not None and not text.isspace() and text != "":
        # Spark's (?U)\S matches any character that is not Unicode white space
        if any(not ch.isspace() for ch in text):
            return True
    if js is not None:
        return compact(json.loads(js)) not in BLANK
    return False


EVENT_COLS = ["event_ts", "submission_id", "template_id", "respondent_id", "question_key", "answer_text",
              "answer_numeric", "answer_json"]


def current_answers(valid_responses):
    by_key = defaultdict(list)
    for r in valid_responses:
        by_key[(r["submission_id"], r["question_key"])].append(r)
    out = {}
    for key, rows in by_key.items():
        distinct = {tuple(r[c] for c in EVENT_COLS) for r in rows}
        best = max(rows, key=lambda r: (r["event_ts"], r["partition"], r["offset"]))
        out[key] = dict(best, answered=answered(best["answer_text"], best["answer_numeric"], best["answer_json"]),
                        revisions=len(distinct))
    return out


def submissions_once(valid_submissions):
    first = {}
    for r in sorted(valid_submissions, key=lambda r: (r["event_ts"], r["partition"], r["offset"])):
        first.setdefault(r["submission_id"], r)
    return first


def submission_scores(current, subs, questions):
    rating = {(q["template_id"], q["question_key"]) for q in questions if q["question_type"] == "rating"}
    per = defaultdict(list)
    for (sid, qk), a in current.items():
        if (a["template_id"], qk) in rating and a["answer_numeric"] is not None and 1 <= a["answer_numeric"] <= 5:
            per[sid].append(a["answer_numeric"])
    out = {}
    for sid, s in subs.items():
        r = per.get(sid, [])
        out[sid] = (len(r), (100.0 * (sum(r) / len(r) - 1) / 4) if r else None)
    return out


def completion_rates(current, subs, questions):
    per_template = Counter(s["template_id"] for s in subs.values())
    answered_count = Counter()
    for (sid, qk), a in current.items():
        if sid in subs and a["answered"]:
            answered_count[(subs[sid]["template_id"], qk)] += 1
    out = {}
    for q in questions:
        key = (q["template_id"], q["question_key"])
        n = per_template.get(q["template_id"], 0)
        k = answered_count.get(key, 0)
        out[key] = (n, k, (k / n) if n else None)
    return out


def entropy(current, questions):
    multi = {(q["template_id"], q["question_key"]) for q in questions if q["question_type"] == "multi_select"}
    labels = defaultdict(Counter)
    for (sid, qk), a in current.items():
        key = (a["template_id"], qk)
        if key not in multi or a["answer_json"] is None:
            continue
        v = json.loads(a["answer_json"])
        if isinstance(v, dict) and isinstance(v.get("value"), list) and len(v) >= 1:
            items = v["value"]
        elif isinstance(v, list):
            items = v
        else:
            items = []
        for x in items:
            if isinstance(x, str):
                labels[key][x] += 1
    out = {}
    for key in multi:
        c = labels.get(key, Counter())
        n = sum(c.values())
        h = -sum((m / n) * math.log2(m / n) for m in c.values()) if n else None
        out[key] = (n, len(c), h)
    return out


def velocity(subs, days=30):
    per_day = Counter((s["respondent_id"], s["event_ts"].date()) for s in subs.values())
    out = {}
    for (r, d), n in per_day.items():
        total = sum(m for (r2, d2), m in per_day.items() if r2 == r and 0 <= (d - d2).days <= days - 1)
        out[(r, d)] = (n, total)
    return out


def sessions(events, gap_minutes=30):
    by_resp = defaultdict(list)
    for e in events:
        by_resp[e["respondent_id"]].append(e)
    out = {}
    gap = dt.timedelta(minutes=gap_minutes)
    for r, evs in by_resp.items():
        evs.sort(key=lambda e: e["event_ts"])
        cur = None
        for e in evs:
            if cur is None or e["event_ts"] - cur["last"] > gap:
                cur = {"start": e["event_ts"], "last": e["event_ts"], "events": 0, "subs": set()}
                out[(r, e["event_ts"])] = cur
            cur["last"] = e["event_ts"]
            cur["events"] += 1
            cur["subs"].add(e["submission_id"])
    return {k: (v["last"] + gap, v["events"], len(v["subs"])) for k, v in out.items()}


def distinct_events(valid_responses):
    seen = {}
    for r in valid_responses:
        key = tuple(r[c] for c in EVENT_COLS)
        if key not in seen or (r["partition"], r["offset"]) < (seen[key]["partition"], seen[key]["offset"]):
            seen[key] = r
    return list(seen.values())


# -- forms -------------------------------------------------------------------------
def latest_form_values(edits):
    rows = {(e["draft_id"], e["seq"]): e for e in edits}.values()
    out = {}
    for e in sorted((e for e in rows if e["action"] == "set"), key=lambda e: e["seq"]):
        key = (e["draft_id"], e["question_key"])
        prev = out.get(key)
        out[key] = (e["value_json"], (prev[1] + 1) if prev else 1, naive_utc(e["edited_at"]))
    return out


def folds(edits):
    rows = {(e["draft_id"], e["seq"]): e for e in edits}.values()
    last = {}
    for e in sorted((e for e in rows if e["action"] in ("check", "uncheck")), key=lambda e: e["seq"]):
        opt = json.loads(e["value_json"])
        opt = opt if isinstance(opt, str) else None
        last[(e["draft_id"], e["question_key"], opt)] = (e["action"], e["seq"])
    per = defaultdict(list)
    keys = set()
    for (d, q, opt), (action, seq) in last.items():
        keys.add((d, q))
        if action == "check":
            per[(d, q)].append((seq, opt))
    return {k: [o for _, o in sorted(per.get(k, []))] for k in keys}


# -- intake ------------------------------------------------------------------------
def _lax_int(v):
    if is_int(v):
        n = v
    elif isinstance(v, float) and v.is_integer():
        n = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        return None
    return n if INT32[0] <= n <= INT32[1] else None


def submission_accepted(body, template_ids):
    doc, ok = strict_json(body)
    if not ok or not isinstance(doc, dict):
        return False
    tid, rid = doc.get("template_id"), doc.get("respondent_id")
    if not isinstance(tid, str) or tid not in template_ids:
        return False
    if not isinstance(rid, str) or len(rid) > 120:
        return False
    if "channel" in doc and not (isinstance(doc["channel"], str) and len(doc["channel"]) <= 50):
        return False
    if "metadata_json" in doc and not isinstance(doc["metadata_json"], dict):
        return False
    answers = doc.get("answers")
    if not isinstance(answers, list):
        return False
    keys = []
    for a in answers:
        if not isinstance(a, dict):
            return False
        qk = a.get("question_key")
        if not isinstance(qk, str) or len(qk) > 120:
            return False
        keys.append(qk)
        if a.get("answer_text") is not None and not isinstance(a["answer_text"], str):
            return False
        if a.get("answer_numeric") is not None and _lax_int(a["answer_numeric"]) is None:
            return False
        if a.get("answer_json") is not None and not isinstance(a["answer_json"], (dict, list)):
            return False
    return len(keys) == len(set(keys))


def submission_receipts(requests, templates):
    ids = {t["template_id"] for t in templates}
    out = {}
    for r in requests:
        out[r["request_id"]] = submission_accepted(r["body"], ids)
    return out


def template_accepted(body):
    doc, ok = strict_json(body)
    if not ok or not isinstance(doc, dict):
        return False
    name = doc.get("name")
    if not isinstance(name, str) or len(name) > 255:
        return False
    if "version" in doc and _lax_int(doc["version"]) is None:
        return False
    if "status" in doc and not (isinstance(doc["status"], str) and len(doc["status"]) <= 32):
        return False
    if "definition_json" in doc and not isinstance(doc["definition_json"], dict):
        return False
    qs = doc.get("questions")
    if not isinstance(qs, list):
        return False
    keys = []
    for q in qs:
        if not isinstance(q, dict):
            return False
        for k, n in (("section_key", 120), ("question_key", 120), ("prompt", None)):
            if not isinstance(q.get(k), str) or (n is not None and len(q[k]) > n):
                return False
        keys.append(q["question_key"])
        if q.get("question_type") not in QUESTION_TYPES:
            return False
        if "required" in q and not isinstance(q["required"], bool):
            return False
        opts = q.get("options")
        if opts is not None and not (isinstance(opts, list) and all(isinstance(o, dict) for o in opts)):
            return False
        if _lax_int(q.get("ordinal")) is None:
            return False
    return len(keys) == len(set(keys))


# -- more jobs -----------------------------------------------------------------------
def answer_history(valid_responses):
    by_key = defaultdict(list)
    for e in distinct_events(valid_responses):
        by_key[(e["submission_id"], e["question_key"])].append(e)
    out = {}
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e["event_ts"], e["partition"], e["offset"]))
        for i, e in enumerate(evs):
            prev = evs[i - 1] if i else None
            out[key + (i + 1,)] = (e["event_ts"], e["answer_text"], prev["answer_text"] if prev else None,
                                   prev["answer_numeric"] if prev else None, i == len(evs) - 1)
    return out


def fact_question_metric(valid_responses):
    out = defaultdict(lambda: [0, 0, 0, None, None, None])
    for e in distinct_events(valid_responses):
        g = out[(e["template_id"], e["question_key"], e["event_ts"].date())]
        g[0] += 1
        g[1] += answered(e["answer_text"], e["answer_numeric"], e["answer_json"])
        n = e["answer_numeric"]
        if n is not None:
            g[2] += 1
            g[3] = n if g[3] is None else g[3] + n
            g[4] = n if g[4] is None else min(g[4], n)
            g[5] = n if g[5] is None else max(g[5], n)
    return {k: tuple(v) for k, v in out.items()}


def reconciliation(valid_submissions, valid_responses):
    subs = submissions_once(valid_submissions)
    seen = defaultdict(set)
    for r in valid_responses:
        seen[r["submission_id"]].add(r["question_key"])
    out = {}
    for sid in set(subs) | set(seen):
        ac = subs[sid]["answer_count"] if sid in subs else None
        n = len(seen.get(sid, ()))
        status = "orphan" if ac is None else "ok" if n == ac else "missing" if n < ac else "extra"
        out[sid] = (ac, n, status)
    return out


def completeness(subs, current, questions):
    required = defaultdict(set)
    for q in questions:
        if q["required"]:
            required[q["template_id"]].add(q["question_key"])
    out = {}
    for sid, s in subs.items():
        req = required.get(s["template_id"], set())
        done = sum(1 for qk in req if (sid, qk) in current and current[(sid, qk)]["answered"])
        out[sid] = (len(req), done, done == len(req))
    return out


def section_maturity(current, questions):
    rating = {(q["template_id"], q["question_key"]): q["section_key"] for q in questions if q["question_type"] == "rating"}
    sections = defaultdict(list)
    for key, sec in rating.items():
        sections.setdefault((key[0], sec), [])
    for (sid, qk), a in current.items():
        sec = rating.get((a["template_id"], qk))
        if sec is not None and a["answer_numeric"] is not None and 1 <= a["answer_numeric"] <= 5:
            sections[(a["template_id"], sec)].append(a["answer_numeric"])
    return {k: (len(v), (sum(v) / len(v)) if v else None) for k, v in sections.items()}


def month_start(d):
    return dt.date(d.year, d.month, 1)


def cohorts(subs):
    months = defaultdict(set)
    for s in subs.values():
        months[s["respondent_id"]].add(month_start(s["event_ts"].date()))
    first = {r: min(ms) for r, ms in months.items()}
    last = max(m for ms in months.values() for m in ms)
    size = Counter(first.values())
    out = {}
    for c, n in size.items():
        offsets = (last.year - c.year) * 12 + last.month - c.month
        prev = None
        for k in range(offsets + 1):
            y, m = divmod(c.month - 1 + k, 12)
            month = dt.date(c.year + y, m + 1, 1)
            active = sum(1 for r, f in first.items() if f == c and month in months[r])
            share = active / n
            out[(c, k)] = (n, active, share, None if prev is None else share - prev)
            prev = share
    return out


def labels(subs, scores, cutoff, horizon_days=90, ready=70.0, risk=40.0):
    last_event = max(s["event_ts"] for s in subs.values())
    end = cutoff + dt.timedelta(days=horizon_days)
    by_r = defaultdict(list)
    for sid, s in subs.items():
        by_r[s["respondent_id"]].append((s["event_ts"], sid, scores.get(sid, (0, None))[1]))
    out = {}
    for r, rows in by_r.items():
        if not any(ts < cutoff for ts, _, _ in rows):
            continue
        if end > last_event:
            out[r] = (None, None, None, None)
            continue
        inside = [x for x in rows if cutoff <= x[0] < end]
        scored = [x for x in inside if x[2] is not None]
        latest = max(scored, key=lambda x: (x[0], x[1]))[2] if scored else None
        out[r] = (len(inside) == 0, latest, None if latest is None else latest >= ready,
                  None if latest is None else latest < risk)
    return out


def asof(predictions, vel):
    by_r = defaultdict(list)
    for (r, d), v in vel.items():
        by_r[r].append((d, v))
    out = {}
    for p in predictions:
        as_of = naive_utc(p["as_of"])
        known = [(d, v) for d, v in by_r.get(p["respondent_id"], [])
                 if dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) <= as_of]
        if known:
            d, v = max(known)
            out[p["prediction_id"]] = (d, v[0], v[1])
        else:
            out[p["prediction_id"]] = (None, None, None)
    return out


def scd2(templates, questions):
    attrs = ["prompt", "question_type", "required", "options_json", "section_key"]
    by_name = defaultdict(list)
    for t in templates:
        by_name[t["name"]].append(t)
    qs = defaultdict(dict)
    for q in questions:
        qs[q["template_id"]][q["question_key"]] = q
    out = {}
    for name, ts in by_name.items():
        ts.sort(key=lambda t: (t["created_at"], t["template_id"]))
        keys = {k for t in ts for k in qs[t["template_id"]]}
        for k in keys:
            open_row = None
            for t in ts:
                q = qs[t["template_id"]].get(k)
                at = naive_utc(t["created_at"])
                cur = None if q is None else tuple(q[a] for a in attrs)
                if open_row is not None and cur != open_row[1]:
                    out[(name, k, open_row[0])] = (at,) + open_row[1]
                    open_row = None
                if cur is not None and open_row is None:
                    open_row = (at, cur)
            if open_row is not None:
                out[(name, k, open_row[0])] = (None,) + open_row[1]
    return out


def key_violations(templates, questions, vs, vr):
    rows = ([("templates_pk", t["template_id"], None) for t in templates]
            + [("questions_pk", q["question_id"], None) for q in questions]
            + [("questions_template_key", q["template_id"], q["question_key"]) for q in questions]
            + [("submissions_pk", s["submission_id"], None) for s in vs]
            + [("responses_submission_key", r["submission_id"], r["question_key"]) for r in vr])
    return {k: n for k, n in Counter(rows).items() if n > 1}


def reference_violations(templates, questions, vs, vr):
    tids = {t["template_id"] for t in templates}
    sids = {s["submission_id"] for s in vs}
    out = Counter()
    for q in questions:
        if q["template_id"] not in tids:
            out[("question_template", q["question_id"])] += 1
    for s in vs:
        if s["template_id"] not in tids:
            out[("submission_template", s["submission_id"])] += 1
    for r in vr:
        if r["submission_id"] not in sids:
            out[("response_submission", r["submission_id"])] += 1
    return dict(out)


def drift(current, questions, floor=1e-6):
    qt = {(q["template_id"], q["question_key"]): q["question_type"] for q in questions
          if q["question_type"] in ("rating", "single_select", "boolean")}
    bins = defaultdict(lambda: defaultdict(Counter))
    for (sid, qk), a in current.items():
        t = qt.get((a["template_id"], qk))
        if t is None or not a["answered"]:
            continue
        year = a["event_ts"].year
        period = "b" if year == 2025 else "c" if year == 2026 else None
        if period is None:
            continue
        if t == "rating":
            b = None if a["answer_numeric"] is None else str(a["answer_numeric"])
        elif t == "single_select":
            b = a["answer_text"]
        else:
            v = json.loads(a["answer_json"]) if a["answer_json"] else None
            b = str(v["value"]).lower() if isinstance(v, dict) and isinstance(v.get("value"), bool) else None
        if b is not None:
            bins[(a["template_id"], qk)][period][b] += 1
    out = {}
    for key, p in bins.items():
        nb, nc = sum(p["b"].values()), sum(p["c"].values())
        if not nb or not nc:
            continue
        labels_ = set(p["b"]) | set(p["c"])
        psi = 0.0
        for lab in labels_:
            pb = max(p["b"][lab] / nb, floor)
            pc = max(p["c"][lab] / nc, floor)
            psi += (pc - pb) * math.log(pc / pb)
        out[key] = (nb, nc, len(labels_), psi)
    return out


def intake_overview(requests, templates):
    ids = {t["template_id"] for t in templates}
    seen, groups = set(), defaultdict(lambda: [0, [], set()])
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if not submission_accepted(r["body"], ids):
            continue
        doc = json.loads(r["body"])
        for a in doc["answers"]:
            g = groups[(doc["template_id"], a["question_key"])]
            g[0] += 1
            n = a.get("answer_numeric")
            if n is not None:
                g[1].append(_lax_int(n))
            g[2].add(doc["respondent_id"])
    return {k: (v[0], (sum(v[1]) / len(v[1])) if v[1] else None, len(v[2])) for k, v in groups.items()}


def dim_time(subs_events):
    lo = min(e["event_ts"].date() for e in subs_events)
    hi = max(e["event_ts"].date() for e in subs_events)
    out = {}
    d = lo
    while d <= hi:
        iso_year, iso_week, dow = d.isocalendar()
        out[d] = (d.year, (d.month - 1) // 3 + 1, d.month, dt.date(d.year, d.month, 1), iso_year, iso_week, dow)
        d += dt.timedelta(days=1)
    return out


def dim_respondent(subs):
    by = defaultdict(list)
    for sid, s in subs.items():
        by[s["respondent_id"]].append(s)
    return {r: (min(s["event_ts"] for s in ss), max(s["event_ts"] for s in ss), len(ss),
                len({s["template_id"] for s in ss}), month_start(min(s["event_ts"] for s in ss).date()))
            for r, ss in by.items()}


def feedback(predictions, subs, scores):
    latest = {}
    for p in predictions:
        key = (p["model_version"], p["respondent_id"], p["as_of"])
        if key not in latest or (p["scored_at"], p["prediction_id"]) > (latest[key]["scored_at"], latest[key]["prediction_id"]):
            latest[key] = p
    cache = {}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for p in latest.values():
        if p["predicted"] is None:
            continue
        cut = naive_utc(p["as_of"])
        key = (cut, p["horizon_days"])
        if key not in cache:
            cache[key] = labels(subs, scores, cut, p["horizon_days"])
        lab = cache[key].get(p["respondent_id"])
        if lab is None:
            continue
        actual = {"churn": lab[0], "ready": lab[2], "at_risk": lab[3]}[p["target"]]
        if actual is None:
            continue
        c = counts[p["model_version"]]
        c[0 if p["predicted"] and actual else 1 if p["predicted"] else 2 if not actual else 3] += 1
    return {m: (tp, fp, tn, fn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None)
            for m, (tp, fp, tn, fn) in counts.items()}


def first_completion(templates, subs, comp):
    out = {}
    for t in templates:
        if t["status"] != "published":
            continue
        created = naive_utc(t["created_at"])
        times = [s["event_ts"] for sid, s in subs.items()
                 if s["template_id"] == t["template_id"] and comp[sid][2] and s["event_ts"] >= created]
        first = min(times) if times else None
        out[t["template_id"]] = (first, None if first is None else (first - created).total_seconds())
    return out


def required_nulls(data_dir):
    out = set()
    for kind, table, cols in (("s", "submission_messages", ["event_type", "event_time", "submission_id", "template_id",
                                                            "respondent_id", "channel", "answer_count"]),
                              ("r", "response_messages", ["event_type", "event_time", "submission_id", "template_id",
                                                          "respondent_id", "question_key"])):
        for rec in load(data_dir, table):
            text = decode(rec["value"])
            try:
                obj = json.loads(text) if text is not None else None
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                obj = {}
            for c in cols:
                v = obj.get(c)
                if c == "answer_count":
                    bad = not (is_int(v) and INT32[0] <= v <= INT32[1])
                else:
                    bad = v is None
                if bad:
                    out.add((rec["topic"], rec["partition"], rec["offset"], c))
    return out


def retried(requests):
    seen, groups = set(), defaultdict(list)
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        doc, ok = strict_json(r["body"])
        if not ok or not isinstance(doc, dict):
            continue
        groups[compact(doc)].append((naive_utc(r["received_at"]), r["request_id"]))
    return {min(v)[1]: (len(v), min(v)[0], max(v)[0]) for v in groups.values() if len(v) >= 2}


def answer_checks(current, subs, questions):
    q = {(x["template_id"], x["question_key"]): x for x in questions}
    slot = {"text": "answer_text", "single_select": "answer_text", "number": "answer_numeric",
            "rating": "answer_numeric", "boolean": "answer_json", "multi_select": "answer_json"}
    out = set()
    for (sid, qk), a in current.items():
        qq = q.get((a["template_id"], qk))
        if qq is None:
            out.add((sid, qk, "unknown_key"))
            continue
        t = qq["question_type"]
        if any(a[c] is not None for c in ("answer_text", "answer_numeric", "answer_json") if c != slot[t]):
            out.add((sid, qk, "wrong_slot"))
        labels_ = [o.get("label") for o in json.loads(qq["options_json"])["options"]] if qq["options_json"] else []
        if t == "single_select" and a["answer_text"] is not None and a["answer_text"] not in labels_:
            out.add((sid, qk, "option_not_offered"))
        if t == "multi_select" and a["answer_json"] is not None:
            v = json.loads(a["answer_json"])
            items = v if isinstance(v, list) else v.get("value") if isinstance(v, dict) else None
            if isinstance(items, list) and any(not isinstance(x, str) or x not in labels_ for x in items):
                out.add((sid, qk, "option_not_offered"))
        if t == "rating" and a["answer_numeric"] is not None and not 1 <= a["answer_numeric"] <= 5:
            out.add((sid, qk, "rating_out_of_range"))
    for sid, s in subs.items():
        for (tid, qk), qq in q.items():
            if tid == s["template_id"] and qq["required"] and not ((sid, qk) in current and current[(sid, qk)]["answered"]):
                out.add((sid, qk, "missing_required"))
    return out


# -- parses, catalogue, privacy, forms and intake outputs ---------------------------
def _permissive(rec):
    text = decode(rec["value"])
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    return obj if isinstance(obj, dict) else None


def _text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return compact(v) if isinstance(v, (dict, list)) else str(v)


def silver_submissions(data_dir):
    out = Counter()
    for rec in load(data_dir, "submission_messages"):
        o = _permissive(rec)
        if o is None:
            out[(None,) * 8] += 1
            continue
        ac = o.get("answer_count")
        md = o.get("metadata")
        md = tuple(sorted((k, v if isinstance(v, str) else None if v is None else compact(v)) for k, v in md.items())) \
            if isinstance(md, dict) else None
        out[tuple(_text_of(o.get(k)) for k in ("event_type", "event_time", "submission_id", "template_id",
                                                  "respondent_id", "channel"))
            + (ac if is_int(ac) and INT32[0] <= ac <= INT32[1] else None, md)] += 1
    return out


def lossless_texts(data_dir):
    out = Counter()
    for rec in load(data_dir, "response_messages"):
        o = _permissive(rec)
        v = None if o is None else o.get("answer_json")
        out[None if v is None else compact(v)] += 1
    return out


def dim_question_labels(questions):
    return {q["question_id"]: None if q["options_json"] is None else
            [o.get("label") for o in json.loads(q["options_json"])["options"]] for q in questions}


def nested_templates(templates, questions):
    by = defaultdict(list)
    for q in questions:
        by[q["template_id"]].append(q)
    return {t["template_id"]: [q["question_key"] for q in sorted(by.get(t["template_id"], []),
                                                                  key=lambda q: (q["ordinal"], q["question_key"]))]
            for t in templates}


def delete_cascade(templates, questions, vs):
    used = {s["template_id"] for s in vs}
    out = {}
    for t in templates:
        if t["status"] != "archived":
            continue
        blocked = t["template_id"] in used
        out[t["template_id"]] = (blocked, 0 if blocked else sum(1 for q in questions if q["template_id"] == t["template_id"]))
    return out


def vault_contacts(vs):
    best = {}
    for s in vs:
        md = json.loads(s["metadata"]) if s["metadata"] else None
        c = md.get("contact") if isinstance(md, dict) else None
        name = c.get("name") if isinstance(c, dict) and isinstance(c.get("name"), str) else None
        email = c.get("email") if isinstance(c, dict) and isinstance(c.get("email"), str) else None
        key = (s["event_ts"], s["partition"], s["offset"])
        r = s["respondent_id"]
        if r not in best:
            best[r] = (None, None, None)
        if (name or email) and (best[r][0] is None or key > best[r][0]):
            best[r] = (key, name, email)
    return {r: v[1:] for r, v in best.items()}


def encode(edits):
    latest = latest_form_values(edits)
    fl = folds(edits)
    out = {}
    for k, (vj, _, _) in latest.items():
        v = json.loads(vj)
        if isinstance(v, bool):
            out[k] = (None, None, {"value": v})
        elif isinstance(v, (int, float)):
            out[k] = (None, float(v), None)
        elif isinstance(v, str):
            out[k] = (v, None, None)
        else:
            out[k] = (None, None, None)
    for k, sel in fl.items():
        out[k] = (None, None, {"value": sel})
    return out


def assemble(edits, questions):
    enc = encode(edits)
    drafts_ = {}
    for e in edits:
        d = drafts_.setdefault(e["draft_id"], [e["template_id"], e["respondent_id"]])
        d[0], d[1] = min(d[0], e["template_id"]), min(d[1], e["respondent_id"])
    by_t = defaultdict(list)
    for q in questions:
        by_t[q["template_id"]].append(q)
    out = {}
    for d, (tid, rid) in drafts_.items():
        qs = sorted(by_t.get(tid, []), key=lambda q: (q["ordinal"], q["question_key"]))
        if not qs:
            continue
        out[d] = (tid, rid, [(q["question_key"],) + enc.get((d, q["question_key"]), (None, None, None)) for q in qs])
    return out


def drafts_overview(edits, questions, templates):
    ids = {t["template_id"] for t in templates}
    last = {}
    for e in edits:
        last[e["draft_id"]] = max(last.get(e["draft_id"], naive_utc(e["edited_at"])), naive_utc(e["edited_at"]))
    groups, counts = defaultdict(lambda: [0, [], set()]), defaultdict(lambda: [0, 0])
    for d, (tid, rid, answers) in assemble(edits, questions).items():
        ok = tid in ids and len(rid) <= 120 and all(n is None or float(n).is_integer() for _, _, n, _ in answers)
        counts[tid][0 if ok else 1] += 1
        if not ok:
            continue
        for qk, text, num, js in answers:
            g = groups[(tid, qk)]
            g[0] += 1
            if num is not None:
                g[1].append(int(num))
            g[2].add(rid)
    return {k: (v[0], (sum(v[1]) / len(v[1])) if v[1] else None, len(v[2])) + tuple(counts[k[0]])
            for k, v in groups.items()}


def _object_requests(requests):
    seen = {}
    for r in requests:
        if r["request_id"] in seen:
            continue
        doc, ok = strict_json(r["body"])
        seen[r["request_id"]] = doc if ok and isinstance(doc, dict) else None
    return {k: v for k, v in seen.items() if v is not None}


def bounds(requests):
    out = set()
    for rid, doc in _object_requests(requests).items():
        for f, n in (("template_id", 26), ("respondent_id", 120), ("channel", 50)):
            v = doc.get(f)
            if isinstance(v, str) and len(v) > n:
                out.add((rid, f, None, len(v)))
        answers = doc.get("answers")
        if isinstance(answers, list):
            for i, a in enumerate(answers):
                if not isinstance(a, dict):
                    continue
                qk = a.get("question_key")
                if isinstance(qk, str) and len(qk) > 120:
                    out.add((rid, "question_key", i, len(qk)))
                n = a.get("answer_numeric")
                if isinstance(n, (int, float)) and not isinstance(n, bool) and not INT32[0] <= n <= INT32[1]:
                    out.add((rid, "answer_numeric", i, None))
    return out


def type_violations(questions, template_requests):
    out = {("questions", q["question_id"], None, q["question_type"]) for q in questions
           if q["question_type"] not in QUESTION_TYPES}
    for rid, doc in _object_requests(template_requests).items():
        qs = doc.get("questions")
        if not isinstance(qs, list):
            continue
        for i, q in enumerate(qs):
            qt = q.get("question_type") if isinstance(q, dict) else None
            qt = qt if isinstance(qt, str) else None
            if qt not in QUESTION_TYPES:
                out.add(("template_requests", rid, i, qt))
    return out


def _iso(ts):
    return ts.isoformat()


def intake_outputs(requests, templates):
    """Multisets of submission rows, response rows and both event kinds of the
    accepted documents, without generated ids."""
    ids = {t["template_id"] for t in templates}
    seen = set()
    subs, resps, sub_events, resp_events = Counter(), Counter(), Counter(), Counter()
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if not submission_accepted(r["body"], ids):
            continue
        doc = json.loads(r["body"])
        at = naive_utc(r["received_at"])
        channel = doc.get("channel", "virtual")
        metadata = doc.get("metadata_json", {})
        subs[(doc["template_id"], doc["respondent_id"], "submitted", at, channel, compact(metadata))] += 1
        sub_events[compact({"event_type": "assessment_submitted", "event_time": _iso(at),
                            "template_id": doc["template_id"], "respondent_id": doc["respondent_id"],
                            "channel": channel, "answer_count": len(doc["answers"]), "metadata": metadata})] += 1
        for a in doc["answers"]:
            js = a.get("answer_json")
            stored = js if isinstance(js, dict) else {"value": js}
            n = None if a.get("answer_numeric") is None else _lax_int(a["answer_numeric"])
            resps[(a["question_key"], a.get("answer_text"), n, compact(stored), at)] += 1
            resp_events[compact({"event_type": "response_recorded", "event_time": _iso(at),
                                 "template_id": doc["template_id"], "respondent_id": doc["respondent_id"],
                                 "question_key": a["question_key"], "answer_text": a.get("answer_text"),
                                 "answer_numeric": n, "answer_json": js})] += 1
    return subs, resps, sub_events, resp_events


def template_outputs(requests):
    seen = set()
    rows, questions = Counter(), Counter()
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if not template_accepted(r["body"]):
            continue
        doc = json.loads(r["body"])
        rows[(doc["name"], _lax_int(doc.get("version", 1)), doc.get("status", "published"),
              compact(doc.get("definition_json", {})), naive_utc(r["received_at"]))] += 1
        for q in doc["questions"]:
            opts = q.get("options")
            questions[(q["section_key"], q["question_key"], q["prompt"], q["question_type"],
                       q.get("required", False), compact({"options": opts}) if opts else None,
                       _lax_int(q["ordinal"]))] += 1
    return rows, questions
