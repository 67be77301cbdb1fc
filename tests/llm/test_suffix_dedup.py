"""Repeated byte strings against a byte-by-byte brute-force version."""

from __future__ import annotations

import random
from collections import Counter

from formlake.llm.suffix_dedup import remove_repeated_bytes


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + length] for _, b in texts for k in range(len(b) - length + 1))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        spans = sum(1 for k in range(len(b)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(12)

    def noise(n):
        return "".join(rng.choice("abcdefgh é語\n") for _ in range(n))

    passages = [noise(900), noise(300), "ab" * 400, "x" * 500]
    rows = [(None, noise(250)), (1, None), (2, ""), (3, "short"), (4, "y" * 199), (5, "y" * 199), (6, "z" * 201)]
    for k in range(7, 160):
        text = noise(rng.randrange(300))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            text += p[a:a + rng.randrange(600)] + noise(rng.randrange(200))
        rows.append((k, text))
    return [*rows, rows[30], rows[31], (900, passages[0]), (901, passages[0][:-1] + "!")]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int")
    for length in (100, 200):
        got = remove_repeated_bytes(docs, length=length).collect()
        assert sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in got), key=str) == brute_force(rows, length)
        assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
