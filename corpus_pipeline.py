"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept.  ``run`` writes every stage's result as Parquet and reads it again, so a lost
executor costs at most one stage, and no plan spans two stages.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.decontaminate import find_contamination
from formlake.llm.jobs import table, vocabulary
from formlake.llm.near_dedup import drop_near_duplicates
from formlake.llm.packing import pack_pieces, token_pieces
from formlake.llm.quality import judge_quality
from formlake.llm.secret_scan import labelled_samples, redact, scan_secrets, train_models
from formlake.session import work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return judge_quality(docs, into="pipeline_quality").where("pipeline_quality.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = find_contamination(docs, table(spark, data_dir, "benchmark"), into="pipeline_contamination")
    return found.where("pipeline_contamination.n_hit = 0").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials inside texts; n_chars follows the new text."""
    found = scan_secrets(docs, train_models(labelled_samples(docs)), into="pipeline_secrets")
    clean = found.withColumn("text", redact(F.col("text"), F.col("pipeline_secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("pipeline_secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all token pieces into sequences of 2048 tokens; returns where each piece goes."""
    pieces = docs.select("doc_id", F.inline(token_pieces(F.col("text"), vocabulary())))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs, folder = table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
