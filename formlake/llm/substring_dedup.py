"""Removal of repeated passages, found as repeated windows of words.

Every window of ``window`` consecutive words of every text gets a Rabin-Karp hash.
Spark counts the hashes over all texts and keeps the first place of each; words that
a later copy of a window covers are removed, and neighbouring windows merge into
maximal removal intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formlake.llm import bytetext as bt
from formlake.llm import chunks

_KEYS = "bucket int, chunk int, doc_ids binary, counts binary, hashes binary"
_LATER = "bucket int, chunk int, later binary"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept string"


def remove_repeated_passages(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                             window: int = 20) -> DataFrame:
    """Each text without the words of any window that also starts earlier.

    Words are runs without ASCII white space.  Earlier means a smaller id, or the same
    text and an earlier start; windows are judged on the input, not on what is left.
    Returns one row for each input row: doc_id, n_words, n_removed, ``removed`` (maximal
    intervals of word numbers, end exclusive) and ``kept`` (the remaining words joined by
    one space).  Null and empty texts have no words.  Of rows with one id, the text that
    sorts first counts as earlier (within a chunk; else the lower chunk); an exactly
    repeated row is a later copy.  Other columns are ignored.

    A window is told apart by a 64-bit hash and, through its bucket, by further bits of
    a second hash that grow with the table.
    """
    count = chunks.chunk_count(docs, text)
    dealt = chunks.in_chunks(docs, id_column, text, count)

    def keys(table: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        found = _Windows(table, window)
        first, _ = chunks.first_places(found.hashes)
        order, buckets, bounds = chunks.by_bucket(found.buckets(first, count))
        first = first[order]
        # Entries of one text stand together in a bucket: send its id and their number.
        text_of = found.text_of[first]
        runs = np.r_[np.unique(np.r_[bounds[:-1], np.flatnonzero(text_of[1:] != text_of[:-1]) + 1]), len(first)].astype(np.int64)
        run_bounds = np.searchsorted(runs[:-1], bounds)
        return pa.table([
            pa.array(buckets, pa.int32()), pa.array(np.full(len(buckets), table["chunk"][0].as_py(), np.int32)),
            bt.packed(chunks.id_order(table)[text_of[runs[:-1]]], run_bounds),
            bt.packed(np.diff(runs).astype(np.int32), run_bounds), bt.packed(found.hashes[first], bounds),
        ], ["bucket", "chunk", "doc_ids", "counts", "hashes"])

    def later(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        hashes = bt.unpacked(table["hashes"], "<u8")
        ids, counts = (np.concatenate(bt.unpacked(table[c], t)) for c, t in (("doc_ids", "<i8"), ("counts", "<i4")))
        rank = np.empty(len(ids), np.int32)
        rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))  # equal ids: the lower chunk first
        rank, every = np.repeat(rank, counts), np.concatenate(hashes)
        order = np.argsort(every)
        ranked = every[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        best = np.minimum.reduceat(rank[order], starts)
        flags = np.empty(len(every), bool)
        flags[order] = rank[order] != np.repeat(best, np.diff(np.r_[starts, len(every)]))
        ends = np.cumsum([len(x) for x in hashes])
        return pa.table([table["bucket"], table["chunk"], pa.array([np.packbits(x).tobytes() for x in np.split(flags, ends[:-1])], pa.binary())],
                        ["bucket", "chunk", "later"])

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([pa.array([], f.type) for f in _result_schema()], schema=_result_schema())
        table = chunks.in_order(table)
        found = _Windows(table, window)
        first, of_place = chunks.first_places(found.hashes)
        order, buckets, bounds = chunks.by_bucket(found.buckets(first, count))
        is_later = np.zeros(len(first), bool)
        places = dict(zip(buckets.tolist(), range(len(buckets)), strict=True))
        for bucket, bits in zip(answers["bucket"].to_pylist(), bt.unpacked(answers["later"], "u1"), strict=True):
            k = places[bucket]
            is_later[order[bounds[k]:bounds[k + 1]]] = np.unpackbits(bits, count=int(bounds[k + 1] - bounds[k])).astype(bool)
        again = is_later[of_place]
        again |= first[of_place] != np.arange(len(again))
        return found.without(found.starts[again], table["doc_id"])

    sent = dealt.groupBy("chunk").applyInArrow(keys, _KEYS)
    answers = sent.groupBy("bucket").applyInArrow(later, _LATER)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(removed, _RESULT)


def _result_schema() -> pa.Schema:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.string())])


class _Windows:
    """The words of a chunk's texts and the hashes of all their windows."""

    def __init__(self, table: pa.Table, window: int):
        self.data, self.offsets = bt.text_bytes(table["text"])
        self.window = window
        spans, values = [], []
        for a, b in bt.blocks(self.offsets):
            at = self.offsets[a]
            data, offsets = self.data[at:self.offsets[b]], self.offsets[a:b + 1] - at
            starts, ends, _ = bt.word_spans(data, offsets, bt.NOT_SPACE)
            spans.append((starts + at, ends + at))
            values.append(bt.span_hashes(data, starts, ends))
        self.word_starts, self.word_ends = (np.concatenate([s[k] for s in spans]) for k in (0, 1))
        values = np.concatenate(values)
        self.first_word = np.searchsorted(self.word_starts, self.offsets)
        n_words = np.diff(self.first_word)
        n_windows = np.maximum(n_words - window + 1, 0)
        self.starts = bt.ranges(self.first_word[:-1], n_windows)
        self.text_of = np.repeat(np.arange(len(n_words)), n_windows)
        self.hashes = bt.window_hashes(values, self.starts, window)
        self._second = bt.mixed(values ^ np.uint64(0x5851F42D4C957F2D))

    def buckets(self, places: np.ndarray, count: int) -> np.ndarray:
        """The bucket of the windows at ``places``, by a second hash of their words."""
        second = bt.window_hashes(self._second, self.starts[places], self.window)
        return (second % np.uint64(count)).astype(np.int32)

    def without(self, starts: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        """The texts without the words of the windows that begin at ``starts``."""
        n = len(self.word_starts)
        gone = bt.covered(starts, self.window, n)
        first = self.first_word
        total = np.r_[0, np.cumsum(gone)]
        # Maximal runs of removed words; a run ends where its text does.
        edge = np.zeros(n + 1, bool)
        edge[first] = True
        opens = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]])) if n else np.zeros(0, np.int64)
        closes = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False])) + 1 if n else np.zeros(0, np.int64)
        bounds = np.searchsorted(opens, first)
        shift = first[np.searchsorted(first, opens, "right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(opens - shift), pa.array(closes - shift)], ["start", "end"])
        # Kept words, each with the byte after it as a space, but for a text's last one.
        kept = np.flatnonzero(~gone)
        kept_of = np.searchsorted(kept, first)
        room = np.ones(len(kept), np.int64)
        room[kept_of[1:][np.diff(kept_of) > 0] - 1] = 0
        lengths = self.word_ends[kept] - self.word_starts[kept] + room
        data = np.append(self.data, np.uint8(0x20))
        data[self.word_ends[kept[room > 0]]] = 0x20
        mask = bt.covered(self.word_starts[kept], lengths, len(data)) if len(kept) else np.zeros(len(data), bool)
        ends = np.r_[0, np.cumsum(lengths)][kept_of]
        return pa.table([
            ids.combine_chunks() if ids.num_chunks != 1 else ids.chunk(0), pa.array(np.diff(first)), pa.array(np.diff(total[first])),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), bt.strings(data[mask], ends),
        ], schema=_result_schema())
