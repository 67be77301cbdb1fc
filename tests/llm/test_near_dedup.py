"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from formlake.llm.components import connected_components
from formlake.llm.near_dedup import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in ids)


def made_up_rows():
    rng = random.Random(9)
    rows, texts = [(0, None), (1, ""), (2, " "), (3, "One"), (4, "one\n"), (5, "two words"), (6, "two  Words")], []
    for _ in range(90):
        texts.append([str(rng.randrange(3000)) for _ in range(rng.choice([3, 12, 60, 200]))])
    for k in range(7, 500):
        words = list(rng.choice(texts[:30]) if k % 2 else rng.choice(texts))
        for _ in range(rng.randrange(1 + len(words) // 8)):
            words[rng.randrange(len(words))] = rng.choice(["x", "Y", "z"])
        rows.append((k, " ".join(words)))
    return rows


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id int, text string, n int")
    for size in (2, 5):
        got = sorted(tuple(r) for r in near_duplicates(docs, shingle=size).collect())
        want = brute_force(rows, size)
        assert got == want, [x for x in zip(got, want) if x[0] != x[1]][:5]


def edited(rng, words, count, mark):
    """The words with ``count`` of them replaced, far enough apart to change two pairs each."""
    words = list(words)
    for k in rng.sample(range(1, len(words) // 2), count):
        words[2 * k] = f"{mark}-{k}"
    return " ".join(words)


def test_copies_edited_on_their_own_join_their_original(spark):
    # Made-up texts: a copy is similar enough to the original (0.85), not to other copies.
    rng = random.Random(5)
    original = [f"w{k}" for k in range(400)]
    rows = [(5000, " ".join(original)), *((k, edited(rng, original, 16, k)) for k in range(1000))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), shingle=2).collect()
    assert len(got) == 1001
    assert sum(r.component_id == 0 for r in got) == 1001


def test_crowds_without_an_original_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr("formlake.llm.near_dedup.BLOCK", 40)
    # Made-up texts: all alike, none similar enough, but for a few pairs among them.
    rng = random.Random(6)
    base = [f"w{k}" for k in range(400)]
    rows = [(k, edited(rng, base, 26, k)) for k in range(300)]
    rows += [(1000 + k, edited(rng, rows[k][1].split(), 18, f"again{k}")) for k in range(0, 300, 10)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), shingle=2).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 2)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (7, None, "z"), (8, "", "z"), (None, "p q", ""), (None, "p q", ""), (None, "r s", ""), (None, "a b c d e f", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, note string")
    got = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, "a b c d e f", "y"), (7, None, "z"), (8, "", "z"), (None, "p q", ""), (None, "r s", "")], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (260, 259), (9, 8)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {(i, 100) for i in range(100, 161)} | {(i, 7) for i in [7, *range(200, 261)]} | {(9, 8), (8, 8)}
    assert got == want


def test_components_shuffle_the_links_a_few_times_a_round(spark):
    # With many partitions each shuffle costs a disk many small files, however few the links.
    links, tracker = spark.createDataFrame([(i, i + 1) for i in range(100, 160)], "a long, b long"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("components-of-a-chain", "stages are counted")
    try:
        connected_components(links)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = tracker.getJobIdsForGroup("components-of-a-chain")
    assert 0 < len({stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}) < 120
