"""Repeated passages against a word-by-word brute-force version."""

from __future__ import annotations

import random
import re

from formlake.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Kept words of each row, rows taken by id (null first), then text."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    words = ["a", "b", "ü", "dd", "語", "x.", "A"]
    passage = [rng.choice(words) for _ in range(60)]
    rows = [(None, "a b  c"), (1, None), (2, ""), (3, " \n\t"), (4, "a " * 40), (5, "a " * 40), (6, "one word")]
    for k in range(7, 80):
        text = [str(rng.randrange(10**6)) for _ in range(rng.randrange(30))]
        if k % 3:
            a = rng.randrange(30)
            text += passage[a:a + rng.randrange(30)]
        text += [rng.choice(words) for _ in range(rng.randrange(50))]
        rows.append((k, rng.choice([" ", "\n", " \r\n "]).join(text) + rng.choice(["", " "])))
    return [*rows, rows[20], (90, " ".join(passage) * 30)]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    for window in (1, 5, 20):
        got = remove_repeated_passages(docs, window=window).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == brute_force(rows, window)
        for r in got:
            assert sum(s.end - s.start for s in r.removed) == r.n_removed
            assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
