"""Removal of byte strings that occur more than once, found with suffix arrays.

A repeated string of ``length`` bytes has the same anchor wherever it stands: the
smallest hash among its short substrings.  Texts are therefore cut into segments, each
the union of the strings that share one anchor, and equal strings always lie in segments
of one anchor.  Segments that occur unchanged elsewhere are repeats as a whole.  Only
anchors with differing segments, which are the edges of copied passages, need suffix
arrays; one array for each bucket of anchors finds the maximal repeats among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm import bytetext as bt
from formlake.llm import chunks
from formlake.llm.suffixes import SuffixArray

#: Bytes of the substrings whose smallest hash anchors a string.
ANCHOR = 50

_KEYS = "bucket int, chunk int, anchors binary, segments binary, alone binary"
_ANSWERS = "bucket int, chunk int, step int, first binary, second binary"
_TEXTS = "bucket int, chunk int, sizes binary, bytes binary"
_RESULT = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"


def remove_repeated_bytes(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each text, as UTF-8, without any byte that a repeated string of ``length`` covers.

    A string is repeated if it also starts anywhere else, in any text or the same one;
    strings may overlap, never cross texts, and are judged on the input, not on what is
    left.  So all copies go, the first one too.  Returns one row for each input row:
    doc_id, n_bytes, n_removed, ``removed`` (maximal intervals of byte places, end
    exclusive) and ``kept`` (the remaining bytes).  Null and empty texts have no bytes;
    repeated rows are copies of each other; other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    count = chunks.chunk_count(docs, text)
    dealt = chunks.in_chunks(docs, id_column, text, count)

    def keys(table: pa.Table) -> pa.Table:
        found = _Segments(chunks.in_order(table), length, count)
        return pa.table([
            *found.labels(table), bt.packed(found.anchors, found.bounds), bt.packed(found.hashes, found.bounds),
            bt.packed(found.alone.astype(np.uint8), found.bounds),
        ], ["bucket", "chunk", "anchors", "segments", "alone"])

    def compare(table: pa.Table) -> pa.Table:
        """For each segment: does another chunk hold it; must it go to a suffix array?"""
        table = table.sort_by("chunk")
        parts = bt.unpacked(table["anchors"], "<u8")
        anchors, segments = np.concatenate(parts), np.concatenate(bt.unpacked(table["segments"], "<u8"))
        alone = np.concatenate(bt.unpacked(table["alone"], "u1")).astype(bool)
        order = np.lexsort((segments, anchors))  # stable: the lowest chunk comes first
        a, s = anchors[order], segments[order]
        new_anchor = np.r_[True, a[1:] != a[:-1]]
        new = new_anchor | np.r_[True, s[1:] != s[:-1]]
        elsewhere = ~new | np.r_[~new[1:], False]
        wanted = alone[order] & ~elsewhere
        starts = np.flatnonzero(new_anchor)
        open_anchor = (np.add.reduceat(new, starts, dtype=np.int64) > 1) & (np.add.reduceat(wanted, starts, dtype=np.int64) > 0)
        send = new & np.repeat(open_anchor, np.diff(np.r_[starts, len(a)]))
        first, second = np.empty(len(a), np.uint8), np.empty(len(a), np.uint8)
        first[order], second[order] = elsewhere, send
        bounds = np.r_[0, np.cumsum([len(x) for x in parts])]
        return _answers(table, 0, first, second, bounds)

    def segments(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return pa.table([pa.array([], t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary())], ["bucket", "chunk", "sizes", "bytes"])
        found = _Segments(chunks.in_order(table), length, count)
        _, send = found.answers(answers, 0, np.uint8)
        at = np.flatnonzero(send)
        sizes = found.sizes[at]
        data = found.data[bt.ranges(found.starts[at], sizes)]
        bounds = np.searchsorted(at, found.bounds)
        full = np.flatnonzero(np.diff(bounds))
        bounds = bounds[np.r_[full, full[-1] + 1]] if len(full) else np.zeros(1, np.int64)
        return pa.table([
            pa.array(found.buckets[full], pa.int32()), pa.array(np.full(len(full), table["chunk"][0].as_py(), np.int32)),
            bt.packed(sizes.astype(np.int32), bounds), bt.packed(data, np.r_[0, np.cumsum(sizes)][bounds]),
        ], ["bucket", "chunk", "sizes", "bytes"])

    def repeats(table: pa.Table) -> pa.Table:
        """The part of each segment that repeated strings cover, from its maximal repeats."""
        sizes = bt.unpacked(table["sizes"], "<i4")
        offsets = np.r_[0, np.cumsum(np.concatenate(sizes), dtype=np.int64)]
        places, lengths = SuffixArray(np.concatenate(bt.unpacked(table["bytes"], "u1")), offsets, length).covered()
        of = np.searchsorted(offsets, places, "right") - 1
        first, second = np.full(len(offsets) - 1, np.iinfo(np.int32).max, np.int32), np.zeros(len(offsets) - 1, np.int32)
        # Strings of one segment share its anchor, so together they cover one interval.
        np.minimum.at(first, of, (places - offsets[of]).astype(np.int32))
        np.maximum.at(second, of, (places - offsets[of] + lengths).astype(np.int32))
        return _answers(table, 1, first, second, np.r_[0, np.cumsum([len(x) for x in sizes])])

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([pa.array([], f.type) for f in _result_schema()], schema=_result_schema())
        table = chunks.in_order(table)
        found = _Segments(table, length, count)
        elsewhere, send = found.answers(answers, 0, np.uint8)
        whole = elsewhere.astype(bool) | ~found.alone
        first, last = np.zeros(len(whole), np.int64), np.where(whole, found.sizes, 0)
        sent = np.flatnonzero(send)
        bounds = np.searchsorted(sent, found.bounds)
        for bucket, a, b in _rows(answers, 1, np.int32):
            k = found.row_of[bucket]
            mine = sent[bounds[k]:bounds[k + 1]]
            part = ~whole[mine] & (b > 0)
            first[mine[part]], last[mine[part]] = a[part], b[part]
        return found.without(first, last, table["doc_id"])

    asked = dealt.groupBy("chunk").applyInArrow(keys, _KEYS).groupBy("bucket").applyInArrow(compare, _ANSWERS)
    sent = dealt.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(segments, _TEXTS)
    edges = sent.groupBy("bucket").applyInArrow(repeats, _ANSWERS)
    return dealt.groupBy("chunk").cogroup(asked.union(edges).groupBy("chunk")).applyInArrow(removed, _RESULT)


def _answers(table: pa.Table, step: int, first: np.ndarray, second: np.ndarray, bounds: np.ndarray) -> pa.Table:
    return pa.table([table["bucket"], table["chunk"], pa.array(np.full(len(table), step, np.int32)), bt.packed(first, bounds), bt.packed(second, bounds)],
                    ["bucket", "chunk", "step", "first", "second"])


def _rows(answers: pa.Table, step: int, dtype):
    mine = answers.filter(pa.compute.equal(answers["step"], step))
    return zip(mine["bucket"].to_pylist(), bt.unpacked(mine["first"], dtype), bt.unpacked(mine["second"], dtype), strict=True)


def _result_schema() -> pa.Schema:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])


def _anchors(data: np.ndarray, length: int, block: int = 1 << 20) -> np.ndarray:
    """For every place with ``length`` bytes after it, the place of its string's anchor."""
    width, out = length - ANCHOR + 1, [np.zeros(0, np.int64)]
    low = np.uint64((1 << 21) - 1)
    for at in range(0, len(data) - length + 1, block):
        part = data[at:at + block + length - 1]
        n = len(part) - ANCHOR + 1
        hashes = bt.window_hashes(bt.byte_values(part), np.arange(n), ANCHOR)
        key = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
        key[:n] = hashes & ~low | np.arange(n, dtype=np.uint64)  # of equal hashes the leftmost
        rows = key.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
        out.append((least & low).astype(np.int64) + at)
    return np.concatenate(out)


class _Segments:
    """The distinct segments of a chunk, ordered by the bucket of their anchor."""

    def __init__(self, table: pa.Table, length: int, count: int):
        self.data, self.offsets = bt.text_bytes(table["text"])
        n_strings = np.maximum(np.diff(self.offsets) - length + 1, 0)
        places = bt.ranges(self.offsets[:-1], n_strings)
        anchor = _anchors(self.data, length)[places]
        opens = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, np.int64)
        starts = places[opens]
        sizes = np.diff(np.r_[opens, len(anchor)]) + length - 1
        anchors, hashes = np.zeros(len(opens), np.uint64), np.zeros(len(opens), np.uint64)
        for a in range(0, len(opens), 8192):  # neighbouring segments, so a short stretch of bytes
            mine = slice(a, a + 8192)
            at, end = starts[mine][0], (starts[mine] + sizes[mine]).max()
            values = bt.byte_values(self.data[at:end])
            anchors[mine] = bt.window_hashes(values, anchor[opens[mine]] - at, ANCHOR)
            hashes[mine] = bt.window_hashes(values, starts[mine] - at, sizes[mine])
        hashes = bt.mixed(hashes + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (anchor[opens] - starts).astype(np.uint64))
        first, self.number = chunks.first_places(hashes)
        buckets = (anchors[first] % np.uint64(count)).astype(np.int32)
        order, self.buckets, self.bounds = chunks.by_bucket(buckets)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.number = place[self.number]  # the distinct segment of each segment
        first = first[order]
        self.all_starts = starts
        self.starts, self.sizes, self.anchors, self.hashes = starts[first], sizes[first], anchors[first], hashes[first]
        self.alone = np.bincount(self.number, minlength=len(first)) == 1
        self.row_of = dict(zip(self.buckets.tolist(), range(len(self.buckets)), strict=True))

    def labels(self, table: pa.Table) -> list[pa.Array]:
        return [pa.array(self.buckets, pa.int32()), pa.array(np.full(len(self.buckets), table["chunk"][0].as_py(), np.int32))]

    def answers(self, answers: pa.Table, step: int, dtype) -> tuple[np.ndarray, np.ndarray]:
        """Both answers of a step for every distinct segment."""
        first, second = np.zeros(len(self.starts), dtype), np.zeros(len(self.starts), dtype)
        for bucket, a, b in _rows(answers, step, dtype):
            k = self.row_of[bucket]
            first[self.bounds[k]:self.bounds[k + 1]], second[self.bounds[k]:self.bounds[k + 1]] = a, b
        return first, second

    def without(self, first: np.ndarray, last: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        """The texts without the covered part (first ... last) of each distinct segment."""
        first, last = first[self.number], last[self.number]
        gone = bt.covered(self.all_starts + first, last - first, len(self.data))
        edge = np.zeros(len(gone) + 1, bool)
        edge[self.offsets] = True
        opens = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]])) if len(gone) else np.zeros(0, np.int64)
        closes = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False])) + 1 if len(gone) else np.zeros(0, np.int64)
        shift = self.offsets[np.searchsorted(self.offsets, opens, "right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(opens - shift), pa.array(closes - shift)], ["start", "end"])
        total = np.r_[0, np.cumsum(gone)][self.offsets]
        return pa.table([
            ids.combine_chunks() if ids.num_chunks != 1 else ids.chunk(0), pa.array(np.diff(self.offsets)), pa.array(np.diff(total)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, self.offsets), pa.int32()), spans),
            bt.packed(self.data[~gone], self.offsets - total),
        ], schema=_result_schema())
