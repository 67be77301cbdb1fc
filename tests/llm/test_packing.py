"""Token ids against the tokenizer library, and packings against their invariants."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formlake.llm.packing import pack_pieces, plan_packing, token_pieces
from formlake.llm.tokens import Encoder


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(4)
    parts = [" ", "  ", "\n", " ", " ", "　", "\u0085", "\t", "'s", "'", "é", "語", "abc", "The", "12", "!?", "𝄞", "<|endoftext|>", "\r\n", "x"]
    return [None, "", " ", " a", "a "] + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(800)] + ["word and é " * 900, "a <|endoftext|> b", "a   <|endoftext|>  b<|endoftext|>"]


def test_ids_equal_the_tokenizer_library(spark, vocabulary_path):
    texts = made_up_texts()
    reference = Tokenizer.from_file(vocabulary_path)
    vocabulary = open(vocabulary_path, encoding="utf-8").read()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = docs.select("doc_id", F.inline(token_pieces(F.col("text"), vocabulary, capacity=64))).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.length == len(ids) <= 64
        pieces[r.doc_id].append(ids)
    for i, text in enumerate(texts):
        assert sum(pieces[i], []) == reference.encode(text or "", add_special_tokens=False).ids + [0], text
        assert all(len(p) == 64 for p in pieces[i][1:])


def test_long_white_space(vocabulary_path):
    reference, encoder = Tokenizer.from_file(vocabulary_path), Encoder(open(vocabulary_path, encoding="utf-8").read())
    space, lines = " " * 2_000_000, "\n" * 1_500_000
    for text in (space, lines, f"a{space}b", f"a{lines}b {space}", f"{space}<|endoftext|>{lines}!", f"x{' \n' * 20_000}\n\ty", f"a{chr(0x3000) * 20_000}b", "word" * 500_000):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, offsets = encoder.encode(data, np.array([0, len(data)]))
        assert offsets.tolist() == [0, len(ids)] and ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def check_packing(rows, capacity):
    """Sequences without gaps or overlaps; returns their number."""
    by = defaultdict(list)
    for sequence, offset, length in rows:
        by[sequence].append((offset, length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_plan_is_close_to_the_bound():
    rng = random.Random(1)
    for capacity in (10, 100, 2048):
        for _ in range(60):
            top = rng.choice([capacity, capacity // 3, capacity // 2 + 1])
            lengths = [rng.randint(1, max(1, top)) for _ in range(rng.randrange(1, 3000))]
            counts, rows, places = Counter(lengths), [], Counter()
            for length, rank, number, sequence, each, offset in plan_packing(counts, capacity):
                assert rank == places[length]
                places[length] += number
                rows += [(sequence + k // each, offset + k % each * length, length) for k in range(number)]
            assert places == counts
            used = check_packing(rows, capacity)
            more_than_half = sum(2 * x > capacity for x in lengths)
            assert used <= 1.04 * max(-(-sum(lengths) // capacity), more_than_half) + 2 + 0.17 * used * (top != capacity // 3 and capacity == 10)


def test_pieces_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr("formlake.llm.packing.SHARD_PIECES", 100)
    rng = random.Random(2)
    rows = [(i % 400, rng.choice([1, 7, 50, 34, 66, 100, rng.randint(1, 100)]), None, "z") for i in range(1000)]
    pieces = spark.createDataFrame(rows, "doc_id int, length long, note string, sequence_id string")
    got = pack_pieces(pieces, 100).collect()
    assert sorted((r.doc_id, r.length) for r in got) == sorted((r[0], r[1]) for r in rows)
    check_packing([(r.sequence_id, r.offset, r.length) for r in got], 100)
    assert pack_pieces(pieces.limit(0), 100).count() == 0
    with pytest.raises(ValueError, match="outside"):
        pack_pieces(pieces, 99)
