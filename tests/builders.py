"""Small inputs built inside tests.  Every identifier, organisation and answer
here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from formlake.schemas import QUESTIONS, TOPIC_RECORD

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def iso(ts: dt.datetime) -> str:
    return ts.isoformat()


def records(spark, values, topic="assessment.responses", partition=0, start_offset=0):
    """Topic records from payloads: dicts become JSON, str/bytes are taken as is."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            payload = json.dumps(v).encode("utf-8")
            key = v.get("submission_id")
        elif isinstance(v, str):
            payload, key = v.encode("utf-8"), None
        else:
            payload, key = v, None
        rows.append((None if key is None else str(key).encode("utf-8"), payload, topic, partition,
                     start_offset + i, T0, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def response(sid, qk, ts, tid="tpl-a", rid="org-1", text=None, numeric=None, js=None, **extra):
    d = {"event_type": "response_recorded", "event_time": iso(ts), "submission_id": sid, "template_id": tid,
         "respondent_id": rid, "question_key": qk, "answer_text": text, "answer_numeric": numeric, "answer_json": js}
    d.update(extra)
    return d


def submission(sid, ts, count, tid="tpl-a", rid="org-1", channel="virtual", metadata=None, **extra):
    d = {"event_type": "assessment_submitted", "event_time": iso(ts), "submission_id": sid, "template_id": tid,
         "respondent_id": rid, "channel": channel, "answer_count": count, "metadata": metadata or {}}
    d.update(extra)
    return d


# A made-up questionnaire for the plots of a community garden.
SAMPLE_QUESTIONS = [
    ("q-1", "tpl-a", "harvest", "harvest_rating", "How good was this year's harvest?", "rating", True, None, 1),
    ("q-2", "tpl-a", "visits", "visit_days", "On which days are you at your plot?", "multi_select", False,
     '{"options": [{"label": "Monday"}, {"label": "Wednesday"}, {"label": "Friday"}, {"label": "Sunday"}]}', 2),
    ("q-3", "tpl-a", "plot", "has_shed", "Does the plot have a shed?", "boolean", True, None, 3),
    ("q-4", "tpl-a", "visits", "remarks", "What should the committee know?", "text", False, None, 4),
    ("q-5", "tpl-a", "plot", "water_source", "Where does your water come from?", "single_select", True,
     '{"options": [{"label": "Rain barrel"}, {"label": "Well"}]}', 5),
]


def sample_questions(spark):
    return spark.createDataFrame(SAMPLE_QUESTIONS, QUESTIONS)


def sample_events(spark):
    """Three submissions of the sample questionnaire, every question sent, with
    untouched ones all null (s1 and s2 by org-001, s3 by org-002)."""
    answers = {
        "s1": {"has_shed": {"js": {"value": True}}, "water_source": {"text": "Well"},
               "harvest_rating": {"numeric": 4}, "visit_days": {"js": {"value": ["Monday", "Friday"]}},
               "remarks": {"text": "ok"}},
        "s2": {"has_shed": {"js": {"value": False}}, "harvest_rating": {"numeric": 1},
               "visit_days": {"js": {"value": ["Monday"]}}},
        "s3": {"water_source": {"text": "Rain barrel"}},
    }
    respondent = {"s1": "org-001", "s2": "org-001", "s3": "org-002"}
    subs, resps = [], []
    for n, sid in enumerate(["s1", "s2", "s3"]):
        ts = T0 + dt.timedelta(days=n)
        subs.append(submission(sid, ts, 5, rid=respondent[sid]))
        for q in SAMPLE_QUESTIONS:
            a = answers[sid].get(q[3], {})
            resps.append(response(sid, q[3], ts - dt.timedelta(milliseconds=5), rid=respondent[sid], **a))
    return (records(spark, subs, topic="assessment.submissions"), records(spark, resps))
