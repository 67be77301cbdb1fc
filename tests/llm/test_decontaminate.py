"""Benchmark windows in documents against a word-by-word brute-force version."""

from __future__ import annotations

import random
import re

import pytest

from formlake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window):
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - window + 1, 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + window]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in patterns:
                    hit.update(range(i, i + size))
                    found |= patterns[tuple(w[i:i + size])]
        out.append((doc_id, len(w), len(hit), sorted(x for x in found if x is not None)))
    return sorted(out)


def made_up_tables():
    rng = random.Random(3)
    vocabulary = ["The", "a", "Über", "x1", "語", "b", "so"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.randrange(1, 9))) for i in range(12)] + [(50, None), (51, "..."), (None, "x1 語 x1"), (3, "b b b"), (7, "Zebra")]
    docs = [(i, text(rng.randrange(60))) for i in range(200)] + [(300, None), (301, ""), (302, "zebra"), (303, "xzebra zebras ZEBRA's"), (303, "zebra")]
    return docs, items


@pytest.mark.parametrize("chars", [decontaminate.AUTOMATON_CHARS, 60])
def test_matches_brute_force(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id int, text string, contamination int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = decontaminate.find_contamination(table, bench, window=4).collect()
    assert sorted((r.doc_id, r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in got) == brute_force(docs, items, 4)
    for r in got:
        inside = [w for s in r.contamination.spans for w in words(r.text[s.start:s.end])]
        assert len(inside) == r.contamination.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_contamination(docs, none).first().contamination.n_hit == 0
    assert decontaminate.find_contamination(docs.limit(0), none).count() == 0
