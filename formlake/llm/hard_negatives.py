"""Hard negatives for contrastive training: rows of another label that score close to,
but clearly below, a positive.

Scores are exact integers, so every run and every split of the work finds the same rows.
Anchors are compared with all rows in blocks: rows are dealt into slabs and anchors into
blocks of bounded size, and one task sees one pair of them.  Each pair returns its best
few rows only, and a window over those picks the final ones.  Neither a common label nor
a vector that very many rows share makes a task larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.residue_products import primes_for, products, residues

#: Bytes of vectors, as doubles, in a slab of rows or a block of anchors; they set the memory of a task.
BLOCK_BYTES = 32 << 20
#: Scores held at once.
TILE = 1 << 22


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _scores(anchors: pa.Table, rows: pa.Table, scale: int):
    """(number of the first anchor, scores) tile by tile."""
    width = max(1, *(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() for t in (anchors, rows)))
    left, right = (np.floor(_matrix(t["vector"], width).astype(np.float64) * scale) for t in (anchors, rows))
    bound = math.ceil(math.sqrt((left * left).sum(1).max()) * math.sqrt((right * right).sum(1).max()) * 1.001)
    primes = primes_for(bound)
    right_parts = residues(right, primes)
    step = max(1, TILE // len(right))
    for start in range(0, len(left), step):
        yield start, products(residues(left[start:start + step], primes), right_parts, primes)


def _best(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best of the places ``among``, best first; ties keep their order."""
    found = scores[among]
    if len(found) > count:
        near = found >= np.partition(found, len(found) - count)[len(found) - count]
        among, found = among[near], found[near]
    return among[np.argsort(-found, kind="stable")[:count]]


def _by_id(table: pa.Table) -> pa.Table:
    return table.sort_by("id")


def _positives(scale: int, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per anchor, the best rows of its label in one slab."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            rows = _by_id(rows)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for start, scores in _scores(anchors, rows, scale):
                for k, line in enumerate(scores, start):
                    same = np.flatnonzero((labels == anchor_labels[k]) & (ids != anchor_ids[k]))
                    best = _best(line, same, count)
                    out.append((np.full(len(best), anchor_ids[k]), ids[best], line[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))
    return find


def _negatives(scale: int, count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per anchor and positive, the best rows of other labels in one slab whose score is
    from ``low`` to ``high`` percent of the positive's."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            rows = _by_id(rows)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for start, scores in _scores(anchors, rows, scale):
                for k, line in enumerate(scores, start):
                    other = labels != anchor_labels[k]
                    for p in positives[k]:
                        score = p["positive_score"]
                        inside = np.flatnonzero(other & (line >= -(-low * score // 100)) & (line <= high * score // 100))
                        best = _best(line, inside, count)
                        out.append((*(np.full(len(best), v) for v in (anchor_ids[k], p["positive_id"], score)), ids[best], line[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), columns)))
    return find


def _first(df: DataFrame, key: list[str], score: str, row: str, count: int) -> DataFrame:
    """The best ``count`` rows of each key with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, *, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of it.

    ``anchors`` is a condition on ``rows``.  Vectors count in units of 1/``scale``, rounded
    down; a score is the inner product of two such integer vectors.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id or label, or with a vector that is null or holds a null, NaN or
    infinite component, take no part.  A shorter vector counts as ending in zeros.  Of rows
    with the same id, the greatest by label and vector stands.  Anchors without a positive,
    and positives without a negative in range, have no row, so an empty table gives an empty
    result.  Other columns are ignored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(row_id).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    size = sound.agg(F.count("*").alias("rows"), F.count_if("row.anchor").alias("anchors"), F.max(F.size("row.vector")).alias("width")).first()
    fit = max(1, BLOCK_BYTES // (8 * max(1, size.width or 0)))
    slabs = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size.rows // fit))
    blocks = max(1, -(-size.anchors // fit))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    sound = sound.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    against = sound.select(dealt(slabs).alias("slab"), each(blocks).alias("block"),
                           *(F.col(c).alias(c) for c in ("id", "label", "vector"))).groupBy("slab", "block")
    chosen = sound.where("anchor").select("id", "label", "vector", dealt(blocks).alias("block"))

    near = chosen.select(each(slabs).alias("slab"), "*").groupBy("slab", "block").cogroup(against).applyInArrow(
        _positives(scale, positives), "anchor_id long, positive_id long, positive_score long")
    found = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    far = chosen.join(found, "id").select(each(slabs).alias("slab"), "*").groupBy("slab", "block").cogroup(against).applyInArrow(
        _negatives(scale, negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
