"""Hard negatives against exact integer arithmetic in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formlake.llm import residue_products as R
from formlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "note string, vec_id long, embedding array<float>, label int, id string, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    """rows: vec_id -> (label, vector)."""
    whole = {i: (lab, [math.floor(256 * x) for x in v]) for i, (lab, v) in rows.items()}
    out = set()
    for a, (lab, v) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == lab) for i, (other, w) in whole.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2]][:positives]:
            inside = [(n, s) for s, n, same in scores if not same and low * -ps <= 100 * -s <= high * -ps]
            out |= {(a, p, k, n, -ps, -s) for k, (n, s) in enumerate(inside[:negatives], 1)}
    return out


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for width, top in ((1, 5), (64, 255), (3000, 4000), (40, 2**24)):
        a, b = (rng.integers(-top, top, (n, width)).astype(float) for n in (7, 11))
        primes = R.primes_for(width * top * top)
        got = R.products(R.residues(a, primes), R.residues(b, primes), primes)
        assert (got == [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]).all()
    with pytest.raises(ValueError, match="do not fit"):
        R.primes_for(1 << 70)


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr("formlake.llm.hard_negatives.BLOCK_BYTES", 8 * 6 * 40)
    rng = random.Random(5)
    rows = {i: (rng.choice([1, 1, 1, 2, 3, 4]), [float(np.float32(rng.gauss(0.1, 0.4))) for _ in range(6)]) for i in range(-20, 380)}
    for i in range(100, 160):  # one vector that many rows share
        rows[i] = (i % 3, [0.5] * 6)
    rows[7] = (2, [0.25, 1.5])
    rows[9] = (2, [])
    table = [("x", i, v, lab, "y", "z") for i, (lab, v) in rows.items()]
    table += table[:30] + [("x", 1000, None, 1, "", ""), ("x", 1010, [1.0, None], 1, "", ""), ("x", 1020, [math.nan], 1, "", ""),
                           ("x", 1030, [math.inf], 1, "", ""), ("x", 1040, [1.0], None, "", ""), ("x", None, [1.0], 1, "", "")]
    df = spark.createDataFrame(table, SCHEMA).repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 200


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(df, F.lit(True)).count() == 0
    alone = spark.createDataFrame([("", 0, [1.0], 1, "", "")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
