"""Near-duplicate documents by MinHash and an LSH forest.

Each document is the set of its word pairs.  A forest keeps several sorted orders of
MinHash signatures; in each order, neighbours with a long common prefix are candidates.
How deep two neighbours agree adapts to the region: where many documents share a
prefix, sorting by the values after it brings the most similar ones together.
Candidates are confirmed on the full sets, and confirmed links form components.

Where rows of one prefix still lie in several components, the neighbours may have missed
a link.  Such rows are first compared with the most central one of their region, which
joins the copies of one original, and what is still apart is compared in full, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm import bytetext as bt
from formlake.llm.components import connected_components, release_shuffles

#: Sorted orders, and the least common prefix of candidates.  Two documents of Jaccard
#: similarity 0.8 share a prefix in one of the orders with probability 1 - 1.5e-5.
ORDERS, PREFIX = 28, 5
#: Neighbours on one side of a document in each order.
REACH = 3
#: Estimated similarity below the threshold at which a candidate is still confirmed:
#: more than four standard deviations of the estimate.
MARGIN = 0.15
#: Rows of a region that are compared with each other, or with another such block, at once.
BLOCK = 256

_SKETCH = "struct<n:long,set:binary,regions:array<long>,depths:array<long>,signature:binary>"
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, ORDERS * PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, ORDERS * PREFIX, dtype=np.uint64)
_NO_ID = 1 << 62


def _sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    data, offsets = bt.text_bytes(texts)
    for a, b in bt.blocks(offsets):
        part, ends = bt.FOLD[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        starts, stops, first = bt.word_spans(part, ends, bt.NOT_SPACE)
        words = bt.span_hashes(part, starts, stops)
        n = np.diff(first)
        size = np.minimum(n, shingle)
        number = np.where(n > 0, n - size + 1, 0)
        at = bt.ranges(first[:-1], number)
        hashes = bt.window_hashes(words, at, np.repeat(size, number)) + np.repeat(size, number).astype(np.uint64)
        for x in np.split(hashes, np.cumsum(number)[:-1]):
            yield np.unique(x)


def _signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(ORDERS * PREFIX, np.iinfo(np.uint64).max)
    for k in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[k:k + 4096, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return bt.mixed(least)


def _sketcher(shingle: int):
    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sets, signatures = [], [], []
        for hashes in _sets(texts, shingle):
            sizes.append(len(hashes))
            sets.append(np.array([hashes.sum(), bt.mixed(hashes).sum()], np.uint64).tobytes())
            signatures.append(_signature(hashes))
        rows = np.array(signatures, np.uint64).reshape(len(sizes), ORDERS, PREFIX)
        powers = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, PREFIX + 1)], np.uint64)
        regions = bt.mixed((rows * powers).sum(axis=2) + np.arange(ORDERS, dtype=np.uint64))
        # The next four values of an order are those of the order after it, 16 bits each.
        after = np.roll(rows, -1, axis=1)[:, :, :4] >> np.uint64(48)
        depths = (after << np.array([48, 32, 16, 0], np.uint64)).sum(axis=2, dtype=np.uint64)
        places = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * ORDERS)
        low = (rows & np.uint64(0xFF)).astype(np.uint8).reshape(-1)
        bt.give_back()
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
            pa.ListArray.from_arrays(places, pa.array(regions.view(np.int64).reshape(-1))),
            pa.ListArray.from_arrays(places, pa.array(depths.view(np.int64).reshape(-1))),
            bt.packed(low, np.arange(len(sizes) + 1) * ORDERS * PREFIX),
        ], ["n", "set", "regions", "depths", "signature"])

    return sketch


def _neighbours(threshold: float):
    """Links between rows (region, depth, node, n) that come sorted, for mapInArrow.

    A row is linked to the REACH rows before it that lie in its region, if their set sizes
    allow the similarity.  The rows at both ends of a partition are returned as well (with
    their region), since a region may go on in the next one.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("region", "depth", "node", "n")
        held, head = {c: np.zeros(0, np.int64) for c in names}, None
        for batch in batches:
            if not len(batch):
                continue
            new = {c: batch[c].to_numpy() for c in names}
            rows = {c: np.r_[held[c], new[c]] for c in names}
            pairs = []
            for k in range(1, REACH + 1):
                here = np.arange(max(len(held["n"]), k), len(rows["n"]))
                here = here[rows["region"][here] == rows["region"][here - k]]
                sizes = rows["n"][here - k], rows["n"][here]
                here = here[np.minimum(*sizes) >= threshold * np.maximum(*sizes)]
                pairs.append(np.sort(np.stack([rows["node"][here - k], rows["node"][here]]), axis=0))
            links = np.unique(np.concatenate(pairs, axis=1), axis=1)
            links = links[:, links[0] != links[1]]
            yield _links(links[0], links[1])
            head = {c: new[c][:REACH] for c in names} if head is None else head
            held = {c: rows[c][-REACH:] for c in names}
        if head is not None:
            yield _links(np.r_[head["node"], held["node"]], None, np.r_[head["region"], held["region"]], np.r_[head["depth"], held["depth"]])

    return link


_LINKS = "a long, b long, region long, depth long"


def _links(a, b, region=None, depth=None) -> pa.RecordBatch:
    none = pa.nulls(len(a), pa.int64())
    return pa.record_batch([none if x is None else pa.array(x, pa.int64()) for x in (a, b, region, depth)], ["a", "b", "region", "depth"])


def _candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """Distinct candidate links (a, b) between classes (node, n, regions, depths)."""
    rows = classes.select("node", "n", F.inline(F.arrays_zip("regions", "depths"))).toDF("node", "n", "region", "depth")
    near = (rows.select("region", "depth", "node", "n").repartitionByRange("region", "depth", "node")
            .sortWithinPartitions("region", "depth", "node").mapInArrow(_neighbours(threshold), _LINKS)).checkpoint()
    ends = near.where("region is not null").selectExpr("a as b", "lag(a) over (partition by region order by depth, a) as a")
    return near.where("region is null").select("a", "b").union(
        ends.where("a != b").select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def _agreement(a: Column, b: Column) -> Column:
    """The share of equal signature values, which estimates the Jaccard similarity."""
    @F.arrow_udf("double")
    def share(x: pa.Array, y: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), ORDERS * PREFIX) for v in (x, y))
        return pa.array((x == y).mean(axis=1))

    return share(a, b)


def _confirm(links: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The links whose full shingle sets are similar enough."""
    percent = round(100 * threshold)

    @F.arrow_udf("boolean")
    def similar(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(_sets(x, shingle), _sets(y, shingle), strict=True):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        bt.give_back()
        return pa.array(out, pa.bool_())

    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return links.select("a", "b").join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def _crowded(classes: DataFrame) -> DataFrame:
    """(region, node, crowd) for the rows of all regions that hold more than two, ``crowd`` in number."""
    rows = classes.select("node", F.explode("regions").alias("region"))
    return rows.join(rows.groupBy("region").agg(F.count("*").alias("crowd")).where("crowd > 2"), "region")


def _apart(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """The rows, with their component, of the crowded regions that hold more than one component."""
    rows = crowded.join(components, "node", "left").select("region", "node", "crowd", F.coalesce("component", "node").alias("component"))
    split = rows.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return rows.join(split, "region", "left_semi")


def _to_centres(apart: DataFrame) -> DataFrame:
    """Candidate links (a, b) from rows to the most central one of their region.

    The original of many copies has the most common signature values, so it lies in more
    of the crowded regions than any copy does.
    """
    central = apart.groupBy("node").agg(F.sum("crowd").alias("score"))
    centres = (apart.join(central, "node").groupBy("region")
               .agg(F.max(F.struct("score", "node", "component")).alias("centre")))
    return (apart.join(centres, "region").where("component != centre.component")
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())


def _in_full(apart: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """All links (a, b) between components, from every two rows of each region.

    A region's rows are dealt into blocks, and two blocks meet in one group.  Rows of the
    region's largest component are joined already, so their blocks meet only those of the
    others: a crowd of copies with a few strangers costs little more than its own size.
    Groups compare signatures first, and only rows with a possible partner bring their texts.
    """
    percent = round(100 * threshold)

    def possible(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)
        component = table["component"].to_numpy()
        near = np.zeros(len(table), bool)
        for k in range(0, len(table), 64):
            share = (signatures[k:k + 64, None] == signatures).mean(axis=2)
            near[k:k + 64] = ((share >= threshold - MARGIN) & (component[k:k + 64, None] != component)).any(axis=1)
        return table.select(["meeting", "node", "component"]).filter(pa.array(near))

    def similar(table: pa.Table) -> pa.Table:
        sets, component = list(_sets(table["text"], shingle)), table["component"].to_numpy()
        n = np.array([len(x) for x in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(column, kind="stable")
        order = order[count[column[order]] > 1]  # a shingle of one text is shared by none
        row, column = np.repeat(np.arange(len(n)), n)[order], (np.cumsum(count > 1) - 1)[column[order]]
        shared = np.zeros((len(n), len(n)))
        for k in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, [k, k + 8192])
            held = np.zeros((len(n), 8192), np.float32)
            held[row[a:b], column[a:b] - k] = 1
            shared += held @ held.T
        linked = (100 * shared >= percent * (n[:, None] + n - shared)) & (component[:, None] < component)
        pairs = np.unique(component[np.stack(np.nonzero(linked))], axis=1)
        return pa.table([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    parts = apart.groupBy("region", "component").agg(F.count("*").alias("size"))
    regions = parts.groupBy("region").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("rows"))
    # Blocks of the other components come first, then those of the largest.
    in_largest, size = F.col("component") == F.col("largest.component"), F.col("largest.size")
    few, many = (F.ceil(n / BLOCK).cast("int") for n in (F.col("rows") - size, size))
    own = F.when(in_largest, few + F.pmod(F.xxhash64("node"), many)).otherwise(F.pmod(F.xxhash64("node"), few)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.when(in_largest, few - 1).otherwise(few + many - 1)), lambda k: k != own)
    dealt = (apart.join(regions, "region").select("region", "node", "component", own.alias("own"), F.explode(others).alias("other"))
             .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "node", "component"))
    near = (dealt.join(classes.select("node", "signature"), "node").select("meeting", "node", "component", "signature")
            .groupBy("meeting").applyInArrow(possible, "meeting long, node long, component long").checkpoint())
    return (near.join(texts.join(near.select("node").distinct(), "node", "left_semi"), "node").select("meeting", "component", "text")
            .groupBy("meeting").applyInArrow(similar, "a long, b long"))


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``shingle`` consecutive words (A-Z lower-cased;
    a shorter text is one shingle) have a Jaccard similarity of ``threshold`` or more.
    component_id is the smallest id reachable over links, and the document that bears it
    is kept.  Null and empty texts have no shingles and no links.  Rows that share an id
    may be linked through any of their texts.  A null id ranks after all others and is
    reported as null.  Other columns are ignored.
    """
    known = [F.when(F.col(c) < _NO_ID, F.col(c)) for c in ("id", "component")]
    return _grouped(docs, id_column, text, shingle, threshold).select(
        known[0].alias("doc_id"), F.col("n").alias("n_shingles"), known[1].alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def _grouped(docs: DataFrame, id_column: str, text: str, shingle: int, threshold: float) -> DataFrame:
    """(id, n, component) for every row, with a number for each null id."""
    sketches = docs.select(_node(id_column, text).alias("id"), _sketcher(shingle)(F.coalesce(F.col(text), F.lit(""))).alias("s")).select("id", "s.*").checkpoint()
    full = sketches.where("n > 0")
    # Equal sets are one node, named by its smallest id.
    nodes = full.groupBy("n", "set").agg(F.min("id").alias("node"))
    classes = (full.join(nodes.withColumnRenamed("node", "id"), ["n", "set", "id"], "left_semi")
               .dropDuplicates(["n", "set"]).withColumnRenamed("id", "node")
               .select("node", "n", "regions", "depths", "signature").checkpoint())
    signatures = [classes.select(F.col("node").alias(c), F.col("signature").alias(f"s_{c}")) for c in "ab"]
    links = (_candidates(classes, threshold).join(signatures[0], "a").join(signatures[1], "b")
             .select("a", "b", _agreement(F.col("s_a"), F.col("s_b")).alias("share")).where(F.col("share") >= threshold - MARGIN).checkpoint())
    # All texts that any step below compares are taken from the documents at once.
    crowded = _crowded(classes).checkpoint()
    involved = links.select(F.explode(F.array("a", "b")).alias("node")).union(crowded.select("node")).distinct()
    texts = docs.select(_node(id_column, text).alias("node"), F.col(text).alias("text")).join(involved, "node", "left_semi").checkpoint()

    release_shuffles(texts)

    # First each node's most similar candidate, then whatever still joins two components.
    best = (links.select(F.explode(F.array("a", "b")).alias("node"), "share", "a", "b")
            .groupBy("node").agg(F.max(F.struct("share", "a", "b")).alias("l")).select("l.a", "l.b").distinct())
    confirmed = _confirm(best, texts, shingle, threshold).checkpoint()
    joined = connected_components(confirmed)
    apart = (links.join(best, ["a", "b"], "left_anti")
             .join(joined.toDF("a", "of_a"), "a", "left").join(joined.toDF("b", "of_b"), "b", "left")
             .where("coalesce(of_a, a) != coalesce(of_b, b)"))
    more = _confirm(apart, texts, shingle, threshold)
    whole = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    def central(apart: DataFrame) -> DataFrame:
        likely = (_to_centres(apart).join(signatures[0], "a").join(signatures[1], "b")
                  .where(_agreement(F.col("s_a"), F.col("s_b")) >= threshold - MARGIN).select("a", "b").checkpoint())
        return _confirm(likely, texts, shingle, threshold)

    for missed in (central, lambda apart: _in_full(apart, classes, texts, shingle, threshold)):
        apart = _apart(crowded, whole).checkpoint()
        if apart.isEmpty():
            break
        links = missed(apart).checkpoint()
        if not links.isEmpty():
            whole = connected_components(whole.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    return (sketches.select("id", "n", "set").join(nodes, ["n", "set"], "left")
            .join(whole, "node", "left").select("id", "n", F.coalesce("component", "node", "id").alias("component")))


def _node(id_column: str, text: str) -> Column:
    """The id as a number; a null id gets one from its text, after all others."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID) + F.pmod(F.xxhash64(text), F.lit(_NO_ID - 1)))


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 5,
                         threshold: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Groups are those of ``near_duplicates``; of repeated rows with one id, one stays.
    """
    kept = _grouped(docs, id_column, text, shingle, threshold).where("id = component").select(F.col("id").alias("near_dedup_id")).distinct()
    return (docs.withColumn("near_dedup_id", _node(id_column, text)).join(kept, "near_dedup_id", "left_semi")
            .dropDuplicates(["near_dedup_id"]).drop("near_dedup_id"))
