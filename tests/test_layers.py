"""Bronze, Silver, staging, the Gold summary and the overview mart."""

from __future__ import annotations

import json

import bruteforce as B
import pytest
from builders import T0, records, response, sample_events

from formlake.operators import layers, marts


def test_bronze_decodes_and_keeps_every_record(spark):
    # Made-up payloads, one with an invalid byte and one null.
    recs = records(spark, [response("s1", "q1", T0), b'{"x": "\xff"}', None])
    bronze = layers.to_bronze(recs).collect()
    assert len(bronze) == 3
    assert bronze[1]["raw_payload"] == '{"x": "�"}'
    assert bronze[2]["raw_payload"] is None
    assert len({r["ingested_at"] for r in bronze}) == 1


def test_silver_is_permissive(spark):
    payloads = [
        response("s1", "q1", T0, js={"value": True}),
        response("s1", "q2", T0, js={"value": ["p", "q"]}),
        response("s1", "q3", T0, js=["p", "q"]),
        response("s1", "q4", T0, numeric=2.5),
        response("s1", "q5", T0, numeric="3"),
        dict(response("s1", "q6", T0), respondent_id=7),
        "not json",
    ]
    rows = layers.to_silver_responses(records(spark, payloads)).collect()
    assert rows[0]["answer_json"] == {"value": "true"}
    assert rows[1]["answer_json"] == {"value": '["p","q"]'}
    assert rows[2]["answer_json"] is None and rows[2]["question_key"] == "q3"
    assert rows[3]["answer_numeric"] is None and rows[3]["question_key"] == "q4"
    assert rows[4]["answer_numeric"] is None
    assert rows[5]["respondent_id"] == "7"
    assert all(v is None for v in rows[6].asDict().values())


def test_lossless_keeps_bare_lists(spark):
    payloads = [response("s1", "q3", T0, js=["p", "q"]), response("s1", "q4", T0, js=[]), response("s1", "q5", T0)]
    rows = layers.to_silver_responses(records(spark, payloads), lossless=True).collect()
    assert json.loads(rows[0]["answer_json_text"]) == ["p", "q"]
    assert rows[1]["answer_json_text"] == "[]"
    assert rows[2]["answer_json_text"] is None


def test_replay_from_bronze_equals_silver(spark):
    recs = records(spark, [response("s1", "q1", T0, numeric=4), b'{"x": "\xff"}', "oops"])
    direct = layers.to_silver_responses(recs).collect()
    replayed = layers.replay_bronze(layers.to_bronze(recs), "responses").collect()
    assert sorted(map(str, direct)) == sorted(map(str, replayed))


def test_sample_overview(spark):
    _, resps = sample_events(spark)
    staged = layers.stage_responses(layers.to_silver_responses(resps))
    mart = {r["question_key"]: r for r in marts.assessment_overview(staged, exact=True).collect()}
    assert len(mart) == 5
    assert all(r["responses"] == 3 and r["unique_respondents"] == 2 for r in mart.values())
    assert mart["harvest_rating"]["avg_score"] == 2.5
    assert all(r["avg_score"] is None for k, r in mart.items() if k != "harvest_rating")
    gold = marts.question_response_summary(layers.to_silver_responses(resps)).collect()
    assert sorted(r["response_count"] for r in gold) == [3] * 5


def test_mart_view_is_registered_on_staging(spark):
    _, resps = sample_events(spark)
    view = marts.register_views(layers.stage_responses(layers.to_silver_responses(resps)))
    assert view.count() == 5
    assert spark.catalog.tableExists("stg_fact_assessment_response")
