"""Quality figures against a word-by-word brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

from formlake.llm.quality import STOP_WORDS, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)),
            len(repeated), sum(w.lower() in STOP_WORDS for w in words))


def test_figures_and_verdict(spark):
    rng = random.Random(8)
    parts = ["the", "a", "é#", "語", "x|y", "𝄞", "of", "b"]
    texts = [None, "", " \n \x0b", "one", "a a a a a", "a b c a b", "\n\nx\nx \nx\n"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", "\x0c", "\r\n", " "]) for _ in range(rng.randrange(150))) for _ in range(200)]
    texts += [" ".join(str(i % 997) for i in range(5000)), " ".join(f"w{i} of" for i in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, quality string")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        q = r.quality
        want = brute_force(r.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_lines, q.n_dup_lines, q.n_repeat_words, q.n_stop_words) == want, r.text
        assert bool(q.base_failed) == (want[0] < 50 or 100 * want[5] > 50 * want[0])
        assert q.kept == (not q.base_failed and not q.failed)
    assert rows[-1].quality.kept


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "text string")).count() == 0
