"""Form edit log rules and request intake."""

from __future__ import annotations

import datetime as dt
import json

import bruteforce as B
import pytest
from builders import T0, sample_questions

from formlake.operators import forms, intake

EDITS = "draft_id string, template_id string, respondent_id string, seq int, edited_at timestamp, " \
        "question_key string, action string, value_json string"


def _edits(spark, rows):
    # Made-up drafts of the sample questionnaire.
    full = [("d1", "tpl-a", "org-1", seq, T0 + dt.timedelta(seconds=seq), qk, action, value)
            for seq, qk, action, value in rows]
    return spark.createDataFrame(full, EDITS)


def test_fold_and_encode(spark):
    edits = _edits(spark, [
        (1, "remarks", "set", '"o"'), (2, "remarks", "set", '"ok"'), (2, "remarks", "set", '"ok"'),
        (3, "visit_days", "check", '"Monday"'), (4, "visit_days", "check", '"Friday"'),
        (5, "visit_days", "uncheck", '"Monday"'), (6, "visit_days", "check", '"Monday"'),
        (7, "harvest_rating", "set", "4.5"), (8, "has_shed", "set", "false"),
    ])
    latest = {r["question_key"]: r for r in forms.latest_form_values(edits).collect()}
    assert latest["remarks"]["value_json"] == '"ok"' and latest["remarks"]["edits"] == 2
    folds = {r["question_key"]: r["selected"] for r in forms.fold_selections(edits).collect()}
    assert folds == {"visit_days": ["Friday", "Monday"]}
    enc = {r["question_key"]: r for r in forms.encode_answers(forms.latest_form_values(edits),
                                                              forms.fold_selections(edits)).collect()}
    assert enc["remarks"]["answer_text"] == "ok"
    assert enc["harvest_rating"]["answer_numeric"] == 4.5
    assert json.loads(enc["has_shed"]["answer_json"]) == {"value": False}
    assert json.loads(enc["visit_days"]["answer_json"]) == {"value": ["Friday", "Monday"]}
    q = sample_questions(spark)
    assembled = forms.assemble_submissions(edits, forms.encode_answers(forms.latest_form_values(edits),
                                                                       forms.fold_selections(edits)), q).collect()
    assert [a["question_key"] for a in assembled[0]["answers"]] == [
        "harvest_rating", "visit_days", "has_shed", "remarks", "water_source"]
    untouched = assembled[0]["answers"][4]
    assert untouched["answer_text"] is None and untouched["answer_numeric"] is None and untouched["answer_json"] is None
    done = forms.form_completion(edits, q).collect()[0]
    assert (done["questions"], done["touched"], done["percent"]) == (5, 4, 80)


def _requests(spark, bodies):
    # Made-up request documents.
    rows = [(f"req-{i}", T0 + dt.timedelta(seconds=i), b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")


def test_submission_intake_cases(spark):
    templates = spark.createDataFrame([("tpl-a",)], "template_id string")
    ok = {"template_id": "tpl-a", "respondent_id": "org-1", "answers": [{"question_key": "q1", "answer_numeric": "3"}]}
    bodies = [
        ok,
        dict(ok, channel=None),
        dict(ok, answers=[]),
        dict(ok, answers=[{"question_key": "q1", "answer_numeric": 2.5}]),
        dict(ok, answers=[{"question_key": "q1", "answer_json": True}]),
        dict(ok, answers=[{"question_key": "q1"}, {"question_key": "q1"}]),
        dict(ok, template_id="tpl-zzz"),
        dict(ok, respondent_id="x" * 121),
        dict(ok, answers=[{"question_key": "q1", "answer_numeric": 3.0, "answer_json": ["a"]}]),
        "<html>502</html>",
    ]
    decided = intake.admit_submissions(_requests(spark, bodies), templates).orderBy("request_id").collect()
    status = [r["status"] for r in decided]
    assert status == ["accepted", "rejected", "accepted", "rejected", "rejected", "rejected", "rejected", "rejected",
                      "accepted", "rejected"]
    assert all(r["errors"] for r in decided if r["status"] == "rejected")
    admitted = intake.accepted(intake.admit_submissions(_requests(spark, bodies), templates))
    rows = {r["submission_id"]: r for r in intake.submission_rows(admitted).collect()}
    assert {r["channel"] for r in rows.values()} == {"virtual"}
    resp = intake.response_rows(admitted).collect()
    assert sorted(r["answer_numeric"] for r in resp) == [3, 3]
    assert sorted((json.loads(r["answer_json"]) for r in resp), key=str) == sorted(
        [{"value": None}, {"value": ["a"]}], key=str)
    events = [json.loads(r["value"]) for r in intake.submission_events(admitted).collect()]
    assert sorted(e["answer_count"] for e in events) == [0, 1, 1]
    responses = [json.loads(r["value"]) for r in intake.response_events(admitted).collect()]
    assert sorted(map(str, (e["answer_json"] for e in responses))) == ["None", "['a']"]
    again = intake.admit_submissions(_requests(spark, bodies), templates).orderBy("request_id").collect()
    assert [r["submission_id"] for r in again] == [r["submission_id"] for r in decided]


def test_event_time_text(spark):
    from formlake.functions import iso_local_text

    df = spark.createDataFrame([(dt.datetime(2025, 1, 8, 1, 37, 34, 192032),), (dt.datetime(2025, 1, 8, 1, 37, 34),)],
                               "t timestamp")
    assert [r[0] for r in df.select(iso_local_text("t")).collect()] == ["2025-01-08T01:37:34.192032",
                                                                        "2025-01-08T01:37:34"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_intake_and_forms_match_brute_force(spark, data_root, which):
    from formlake.operators.intake import admit_submissions, admit_templates
    from formlake.sources import read_table

    d = f"{data_root}/{which}"
    got = {r["request_id"]: r["status"] == "accepted" for r in
           admit_submissions(read_table(spark, d, "submission_requests"),
                             read_table(spark, d, "assessment_templates")).collect()}
    assert got == B.submission_receipts(B.load(d, "submission_requests"), B.load(d, "assessment_templates"))
    got = {r["request_id"]: r["status"] == "accepted"
           for r in admit_templates(read_table(spark, d, "template_requests")).collect()}
    assert got == {r["request_id"]: B.template_accepted(r["body"]) for r in B.load(d, "template_requests")}
    edits = read_table(spark, d, "form_edits")
    latest = {(r["draft_id"], r["question_key"]): (r["value_json"], r["edits"], r["last_edited_at"])
              for r in forms.latest_form_values(edits).collect()}
    assert latest == B.latest_form_values(B.load(d, "form_edits"))
    folded = {(r["draft_id"], r["question_key"]): r["selected"] for r in forms.fold_selections(edits).collect()}
    assert folded == B.folds(B.load(d, "form_edits"))
