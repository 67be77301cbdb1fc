"""Benchmark decontamination with one Aho-Corasick automaton.

Every run of ``window`` consecutive words of the normalised benchmark texts is a
pattern; one pass over the normalised documents finds all of them, and each match is
mapped back to its place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm import bytetext as bt

#: Characters of patterns that one automaton holds (some 60 bytes of memory each).  A
#: larger benchmark is searched in blocks of that size, one pass for each.
AUTOMATON_CHARS = 4_000_000

_HITS = "struct<n_words:long,n_hit:long,items:array<long>,spans:array<struct<start:long,end:long>>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def benchmark_windows(items: DataFrame, *, id_column: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """(pattern, item_ids): the distinct windows of all items; a shorter item is one window."""
    words = F.regexp_extract_all(F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                 F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (items.select(F.col(id_column).cast("long").alias("item_id"), words.alias("w")).where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, window), " "))).alias("pattern"))
            .groupBy("pattern").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))


def find_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, into: str = "contamination") -> DataFrame:
    """All rows and columns with a struct column ``into``.

    It holds n_words, n_hit (words inside any occurrence of a benchmark window), ``items``
    (ids of the items with occurring windows, ascending) and ``spans`` (hit stretches of
    the original text in code points, end exclusive).  Words are runs of letters, digits
    and non-ASCII characters, with A-Z lower-cased.  Null and empty texts have no words; a
    null item id counts as no id, though its windows hit.  An older column of that name is
    replaced, and repeated rows are searched alike.
    """
    windows = benchmark_windows(items, id_column=item_id, text=item_text, window=window)
    total = windows.agg(F.sum(F.length("pattern") + 2)).first()[0] or 0
    count = max(1, -(-total // AUTOMATON_CHARS))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("pattern"), F.lit(count)))
    if count > 1:
        windows = windows.checkpoint()
    found = docs
    for block in range(count):
        patterns = [(r.pattern, r.item_ids) for r in windows.where(F.col("block") == block).collect()]  # AUTOMATON_CHARS
        search = _search(docs.sparkSession.sparkContext.broadcast(patterns))
        before = F.col(into) if block else F.lit(None).cast(_HITS)
        found = found.withColumn(into, search(F.col(text), before))
        if block + 1 < count:
            found = found.checkpoint()  # one automaton in memory at a time
    return found


def _search(patterns):
    """A column function that adds the hits of one block of patterns to earlier ones."""
    @F.arrow_udf(_HITS)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.value:
            # UTF-8 bytes as characters: places in the string are places in the bytes.
            automaton.add_word(f" {pattern} ".encode().decode("latin-1"), (pattern.count(" ") + 1, ids))
        if len(automaton):
            automaton.make_automaton()
        for texts, before in batches:
            data, offsets = bt.text_bytes(texts)
            parts = [_hits(automaton, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], before[a:b]) for a, b in bt.blocks(offsets)]
            yield pa.concat_arrays(parts) if parts else _result([], [], [], [])

    return search


def _hits(automaton, data: np.ndarray, offsets: np.ndarray, before: pa.Array) -> pa.Array:
    starts, ends, first = bt.word_spans(data, offsets, bt.ALNUM)
    n_words, n_texts = len(starts), len(offsets) - 1
    # Words with one space between them, and a line break where a text ends.
    lengths = ends - starts
    places = np.cumsum(np.r_[2, lengths + 1])
    last = np.zeros(n_words + 1, bool)
    last[first[1:]] = True
    places[1:] += np.cumsum(last[1:]) * 2  # room for space, break, space between texts
    normal = np.full(int(places[-1]) + 2, 0x20, np.uint8)
    normal[bt.ranges(places[:-1], lengths)] = bt.FOLD[data[bt.ranges(starts, lengths)]]
    normal[places[1:][last[1:]] - 2] = 0x0A
    hit, items = np.zeros(n_words, bool), {}
    for end, (size, ids) in automaton.iter(normal.tobytes().decode("latin-1")) if len(automaton) else ():
        word = int(np.searchsorted(places, end, "left")) - 1  # the word before the closing space
        hit[word - size + 1:word + 1] = True
        items.setdefault(int(np.searchsorted(first, word, "right")) - 1, set()).update(ids)
    item_lists, span_lists = [[]] * n_texts, [[]] * n_texts
    n_hit = np.diff(np.r_[0, np.cumsum(hit)][first])
    earlier = before.to_pylist() if before.null_count < len(before) else [None] * n_texts
    for k in {*items, *(i for i, x in enumerate(earlier) if x and x["n_hit"])}:
        a, b = first[k], first[k + 1]
        text = data[offsets[k]:offsets[k + 1]]
        points = np.r_[0, np.cumsum((text & 0xC0) != 0x80)]  # code points before each byte
        word_starts, word_ends = points[starts[a:b] - offsets[k]], points[ends[a:b] - offsets[k]]
        mine = hit[a:b]
        if earlier[k]:
            for span in earlier[k]["spans"]:
                mine |= (word_starts >= span["start"]) & (word_ends <= span["end"])
            items[k] = items.get(k, set()) | set(earlier[k]["items"])
        n_hit[k] = mine.sum()
        opens = np.flatnonzero(mine & ~np.r_[False, mine[:-1]])
        closes = np.flatnonzero(mine & ~np.r_[mine[1:], False])
        item_lists[k] = sorted(items[k])
        span_lists[k] = [{"start": int(word_starts[i]), "end": int(word_ends[j])} for i, j in zip(opens, closes, strict=True)]
    return _result(np.diff(first), n_hit, item_lists, span_lists)


def _result(n_words, n_hit, items: list, spans: list) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.int64())), pa.array(spans, pa.list_(_SPAN))],
        ["n_words", "n_hit", "items", "spans"])
