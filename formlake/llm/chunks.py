"""Questions that compare every part of every text with all other texts.

Texts are dealt by hash into chunks of bounded size.  A chunk names each distinct
key (such as a window's hash) once, however often it occurs there, and sends its
keys to buckets by hash; a bucket sees a key at most once from each chunk and
answers with a few bits for each.  A passage that a third of all documents share is
therefore a single key of each chunk, and no group grows with its copies.  Keys
travel as packed arrays, one row for each chunk and bucket that share any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that one chunk holds on average; they set the memory of a task.
CHUNK_BYTES = 8 << 20


def chunk_count(docs: DataFrame, text: str) -> int:
    """Chunks for all texts: enough for CHUNK_BYTES each and for every shuffle task."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // CHUNK_BYTES))


def in_chunks(docs: DataFrame, id_column: str, text: str, count: int) -> DataFrame:
    """(chunk, doc_id, text), dealt by chunk; plans that use it twice share the exchange."""
    return docs.select(
        F.pmod(F.xxhash64(id_column, text), F.lit(count)).cast("int").alias("chunk"),
        F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"),
    ).repartition(count, "chunk")


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's rows by id (null first), then text: the same order at every run."""
    ranked = table.append_column("id_known", table["doc_id"].is_valid().cast(pa.int8()))
    return table.take(pa.compute.sort_indices(ranked, [("id_known", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]))


def id_order(table: pa.Table) -> np.ndarray:
    """The ids as integers, null before all others."""
    return table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place where each distinct key stands first, in order of place, and for
    every place the number of its key in that list."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = order[new]
    by_place = np.argsort(first)
    number = np.empty(len(first), np.int64)
    number[by_place] = np.arange(len(first))
    of_place = np.empty(len(keys), np.int64)
    of_place[order] = number[np.cumsum(new) - 1]
    return first[by_place], of_place


def by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts entries of a bucket together, the buckets, and their bounds."""
    order = np.argsort(buckets, kind="stable")
    ranked = buckets[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    return order, ranked[starts], np.r_[starts, len(ranked)]
