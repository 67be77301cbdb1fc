"""Best-fit packing of token pieces into sequences of fixed capacity.

Pieces of equal length are interchangeable, so the packing is planned on the number of
pieces of each length, a table no larger than the capacity.  Pieces above a third of
the capacity go first: at most two fit a sequence, and each is matched with the largest
partner that fits.  Smaller ones then fill the tightest gaps, largest first.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake.llm import bytetext as bt
from formlake.llm.tokens import Encoder

#: Pieces that one task places.
SHARD_PIECES = 250_000

_PIECES = "array<struct<piece:int,start:long,length:long,ids:binary>>"


def token_pieces(text: Column, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> Column:
    """A text's token ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``vocabulary`` is the content of a byte-level BPE file in tokenizer JSON.  Only longer
    texts are cut, and their first piece takes the remainder.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Null counts as an empty text, which is one piece.
    Texts of any length are encoded whole, long white space included.
    """
    @F.arrow_udf(_PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            data, offsets = bt.text_bytes(texts)
            parts = [_cut(*encoder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), capacity, end_id)
                     for a, b in bt.blocks(offsets)]
            yield pa.concat_arrays(parts) if parts else _cut(np.zeros(0, np.uint32), np.zeros(1, np.int64), capacity, end_id)
            del parts
            bt.give_back()
        del encoder
        bt.give_back()

    return cut(text)


def _cut(ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int) -> pa.Array:
    total = np.diff(offsets) + 1
    with_end = np.insert(ids, offsets[1:], end_id).astype("<u4")
    pieces = -(-total // capacity)
    piece = bt.ranges(np.zeros(len(total), np.int64), pieces)
    head = np.repeat(total - (pieces - 1) * capacity, pieces)
    start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
    length = np.where(piece == 0, head, capacity)
    rows = pa.StructArray.from_arrays(
        [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), bt.packed(with_end, np.r_[0, np.cumsum(length)])],
        ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(pieces)], pa.int32()), rows)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: steps (length, rank, number, sequence, each, offset).

    From ``rank`` on, ``number`` pieces of that length fill sequences ``sequence``,
    ``sequence + 1``, ... with ``each`` pieces side by side from ``offset``.
    """
    left, used, steps, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs (first sequence, number)

    def place(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        steps.append((length, used[length], number, sequence, each, offset))
        used[length] += number
        left[length] -= number

    large = sorted(n for n in counts if 3 * n > capacity and counts[n])
    for a in reversed(large):
        while left[a]:
            fits = bisect_right(large, capacity - a)
            b = next((large[k] for k in range(fits - 1, -1, -1) if left[large[k]]), None)
            if b is None or (b == a and left[a] == 1):
                b = next((large[k] for k in range(fits - 1, -1, -1) if left[large[k]] and large[k] != a), None)
            number = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            place(a, number, sequences, 1, 0)
            if b is not None:
                place(b, number, sequences, 1, a)
            gaps.setdefault(capacity - a - (b or 0), []).append((sequences, number))
            sequences += number

    open_gaps = sorted(g for g in gaps if g)
    for s in sorted((n for n in counts if 3 * n <= capacity and counts[n]), reverse=True):
        while left[s]:
            k = bisect_right(open_gaps, s - 1)
            if k == len(open_gaps):  # nothing fits: open as many sequences as the rest needs
                each = capacity // s
                insort(open_gaps, capacity)
                gaps.setdefault(capacity, []).append((sequences, -(-left[s] // each)))
                sequences += -(-left[s] // each)
                continue
            gap = open_gaps[k]
            first, bins = heapq.heappop(gaps[gap])
            each = gap // s
            full = min(bins, left[s] // each)
            rests = [(first + full, bins - full, gap)]
            if full:
                place(s, full * each, first, each, capacity - gap)
                rests.append((first, full, gap - each * s))
            elif left[s]:
                some = left[s]
                place(s, some, first, some, capacity - gap)
                rests = [(first + 1, bins - 1, gap), (first, 1, gap - some * s)]
            if not gaps[gap]:
                open_gaps.pop(k)
            for at, number, rest in rests:
                if number and rest:
                    if not gaps.get(rest):
                        insort(open_gaps, rest)
                    heapq.heappush(gaps.setdefault(rest, []), (at, number))
    return steps


def pack_pieces(pieces: DataFrame, capacity: int = 2048, *, length: str = "length") -> DataFrame:
    """All rows and columns with sequence_id and offset, the piece's place there.

    Sequences are filled without gaps from offset 0 and hold at most ``capacity``.  Every
    length must lie in 1 ... capacity.  Older columns of these two names are replaced;
    repeated rows are pieces of their own.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # its rows are read three times
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most one row per length
    if bad := [n for n in counts if n is None or not 0 < n <= capacity]:
        raise ValueError(f"lengths outside 1 ... {capacity}: {bad[:5]}")
    steps = np.array(sorted(plan_packing(counts, capacity)) or np.zeros((0, 6)), np.int64)
    plan = pieces.sparkSession.sparkContext.broadcast(steps)
    shards = max(1, -(-sum(counts.values()) // SHARD_PIECES))
    names = pieces.columns
    dealt = pieces.withColumn("packing_shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    # Ranks within a length continue from shard to shard.
    before = (dealt.groupBy(F.col(length).alias("size"), "packing_shard").count()
              .selectExpr("packing_shard", "size", "sum(count) over (partition by size order by packing_shard) - count as before"))

    def place(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        size = rows[length].to_numpy()
        order = np.argsort(size, kind="stable")
        ranked = size[order]
        starts = np.searchsorted(ranked, ranked)
        first = np.zeros(capacity + 1, np.int64)
        first[earlier["size"].to_numpy()] = earlier["before"].to_numpy()
        rank = np.empty(len(size), np.int64)
        rank[order] = np.arange(len(size)) - starts + first[ranked]
        steps = plan.value
        key = steps[:, 0] << 48 | steps[:, 1]
        step = steps[np.searchsorted(key, size.astype(np.int64) << 48 | rank, "right") - 1]
        within = rank - step[:, 1]
        return rows.select(names).append_column("sequence_id", pa.array(step[:, 3] + within // step[:, 4])).append_column(
            "offset", pa.array(step[:, 5] + within % step[:, 4] * size))

    return dealt.groupBy("packing_shard").cogroup(before.groupBy("packing_shard")).applyInArrow(place, schema)
