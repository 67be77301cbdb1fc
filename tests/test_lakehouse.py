"""Lakehouse tables: create-if-absent keeps an existing table, overwrite
refreshes it, tables are registered under their namespaced names, and the
command-line runner writes a job's result."""

from __future__ import annotations

import json

import pytest

from formlake.plans import inputs
from formlake.sources.lakehouse import GOLD_SUMMARY, Lakehouse


def test_materialize_modes_and_catalog(spark, scratch):
    spark.sql(f"DROP TABLE IF EXISTS {GOLD_SUMMARY}")
    lake = Lakehouse(spark, f"{scratch}/lake")
    first = spark.createDataFrame([("t1", "q1", 1, 1.0)], "template_id string, question_key string, "
                                  "response_count bigint, avg_numeric_answer double")
    second = spark.createDataFrame([("t2", "q2", 5, 2.0)], first.schema)
    lake.materialize(first, GOLD_SUMMARY, mode="ignore")
    kept = lake.materialize(second, GOLD_SUMMARY, mode="ignore")
    assert [r["template_id"] for r in kept.collect()] == ["t1"]
    other = Lakehouse(spark, f"{scratch}/other").materialize(second, GOLD_SUMMARY, mode="ignore")
    assert [r["template_id"] for r in other.collect()] == ["t2"]
    assert [r["template_id"] for r in spark.table(GOLD_SUMMARY).collect()] == ["t1"]
    refreshed = lake.materialize(second, GOLD_SUMMARY, mode="overwrite")
    assert [r["template_id"] for r in refreshed.collect()] == ["t2"]
    assert [r["template_id"] for r in spark.table(GOLD_SUMMARY).collect()] == ["t2"]


def test_core_tables_created_once(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake")
    lake.create_core_tables()
    lake.create_core_tables()
    assert spark.table("core.responses").count() == 0
    assert "answer_json" in spark.table("core.responses").columns
    lake.append(spark.sql("SELECT 'r' response_id, 's' submission_id, 'q' question_key, 't' answer_text, 1 answer_numeric, "
                          "'1' answer_json, now() updated_at"), "core.responses")
    assert spark.table("core.responses").count() == 1
    lake.drop_core_tables()
    assert not spark.catalog.tableExists("core.responses")
    lake.create_core_tables()
    assert spark.table("core.responses").count() == 0
    lake.drop_core_tables()


def test_tokens_need_a_secret_where_they_last(spark, small_dir, scratch):
    """The secrets are made up for the test."""
    from formlake.plans import catalogue
    from formlake.session import LAKE_ROOT_KEY

    spark.conf.unset(catalogue.TOKEN_SECRET_KEY)
    spark.conf.set(LAKE_ROOT_KEY, scratch)
    try:
        with pytest.raises(ValueError, match="secret"):
            catalogue.pii_tokenization(spark, small_dir)
    finally:
        spark.conf.unset(LAKE_ROOT_KEY)
    safe, vault = catalogue.pii_tokenization(spark, small_dir), catalogue.pii_vault(spark, small_dir)
    ids = {r.respondent_token: r.respondent_id for r in vault.collect()}
    events = {(r.partition, r.offset): r for r in inputs.valid_submissions(spark, small_dir).collect()}
    rows = safe.collect()
    assert len(rows) == len(events) and len(set(ids.values())) == len(ids)
    for r in rows:
        event = events[r.partition, r.offset]
        kept = None if event.metadata is None else json.loads(event.metadata)
        if isinstance(kept, dict):
            kept.pop("contact", None)
        assert (ids[r.respondent_token], r.submission_id, r.channel) == (event.respondent_id, event.submission_id, event.channel)
        assert (None if r.metadata is None else json.loads(r.metadata)) == kept
    other = catalogue.pii_vault(spark, small_dir, secret="another secret")
    assert not ids.keys() & {r.respondent_token for r in other.collect()}
