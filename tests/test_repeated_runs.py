"""Jobs that run again: nothing is lost or doubled, and what a job promises to write is there."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import T0, records, response

from formlake.operators import contract, layers
from formlake.plans import intake as intake_jobs
from formlake.session import LAKE_ROOT_KEY
from formlake.sources.lakehouse import Lakehouse

OUTPUTS = ("core.submissions", "core.responses", "topics.assessment_submissions", "topics.assessment_responses")


@pytest.fixture()
def lasting_root(spark, scratch):
    spark.conf.set(LAKE_ROOT_KEY, f"{scratch}/lasting")
    yield f"{scratch}/lasting"
    spark.conf.unset(LAKE_ROOT_KEY)


def _requests(spark, ids):
    # Made-up request documents.
    body = json.dumps({"template_id": "tpl-a", "respondent_id": "org-1", "answers": [{"question_key": "q1", "answer_numeric": 3}]})
    return spark.createDataFrame([(i, T0, body) for i in ids], "request_id string, received_at timestamp, body string")


def test_intake_again_adds_only_new_documents(spark, scratch):
    templates = spark.createDataFrame([("tpl-a",)], "template_id string")
    lake = Lakehouse(spark, f"{scratch}/lake", register=False)
    intake_jobs.run_submission_intake(_requests(spark, ["r1", "r2"]), templates, lake)
    intake_jobs.run_submission_intake(_requests(spark, ["r2", "r3"]), templates, lake)
    assert {t: lake.read(t).count() for t in OUTPUTS} == dict.fromkeys(OUTPUTS, 3)


def test_intake_completes_a_run_that_stopped_between_tables(spark, scratch, monkeypatch):
    templates = spark.createDataFrame([("tpl-a",)], "template_id string")
    lake = Lakehouse(spark, f"{scratch}/lake", register=False)

    def stop(*args, **kwargs):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(intake_jobs, "publish_events", stop)
        with pytest.raises(RuntimeError):
            intake_jobs.run_submission_intake(_requests(spark, ["r1", "r2"]), templates, lake)
    intake_jobs.run_submission_intake(_requests(spark, ["r1", "r2"]), templates, lake)
    assert {t: lake.read(t).count() for t in OUTPUTS} == dict.fromkeys(OUTPUTS, 2)


def test_text_after_the_object_is_not_json(spark):
    # Made-up damaged payloads: each begins with a valid event.
    good = json.dumps(response("s1", "q1", T0, js=[1]))
    bad = [f"{good} x", good + good, f"{good},{good}", f"{good}] x"]
    recs = records(spark, [good, *bad])
    reasons = [r["reasons"] for r in contract.check_events(recs, "responses").orderBy("offset").collect()]
    assert reasons == [[]] + [["malformed_json"]] * 4
    silver = layers.to_silver_responses(recs, lossless=True).collect()
    assert silver[0]["submission_id"] == "s1" and silver[0]["answer_json_text"] == "[1]"
    assert all(v is None for r in silver[1:] for v in r)
    twice = layers.to_silver_responses(records(spark, ['{"submission_id": "a", "submission_id": "b", "answer_json": {"value": 1}}']), lossless=True).first()
    assert (twice["submission_id"], twice["answer_json_text"]) == ("b", '{"value":1}')
