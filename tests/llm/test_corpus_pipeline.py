"""The pipeline over a small test table: every stage's decisions take effect."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from formlake.llm.jobs import table


def test_stages_keep_columns_and_shrink(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    columns = docs.columns
    before = docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    packed = run(spark, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_rows(spark, data_root, small_dir):
    docs = table(spark, small_dir, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0)], docs.schema)
    for name, stage in STAGES:
        assert stage(spark, odd, small_dir).count() >= 0, name
        assert stage(spark, odd.limit(0), small_dir).count() == 0, name
