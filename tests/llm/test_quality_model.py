"""The byte network: gradients against finite differences, whole texts, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formlake.llm.byte_network import STRETCH, ByteNetwork
from formlake.llm.quality_model import fit_quality, quality_score


def loss(network, texts, labels, importance):
    p = network.score(texts)
    return -(importance * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / importance.sum()


def test_gradients():
    rng = random.Random(1)
    texts = [bytes(rng.randrange(256) for _ in range(n)) for n in (0, 3, STRETCH, STRETCH + 1, 3 * STRETCH, 1500)]
    labels, importance = np.array([0, 1, 1, 0, 1, 0]), np.array([1, 2, 1, 3, 1, 1.0])
    network = ByteNetwork(5)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    gradients = network.gradients(texts, labels, importance)
    picks = np.random.default_rng(0)
    for name, weights in network.weights.items():
        flat, g = weights.reshape(-1), gradients[name].reshape(-1)
        for i in {int(np.abs(g).argmax()), *picks.integers(len(flat), size=5).tolist()}:
            before = flat[i]
            up, down = (flat.__setitem__(i, before + d) or loss(network, texts, labels, importance) for d in (1e-6, -1e-6))
            flat[i] = before
            assert g[i] == pytest.approx((up - down) / 2e-6, abs=1e-4), name


def test_every_part_of_a_text_counts():
    network = ByteNetwork()
    plain = b"plain words " * 3000
    alone = network.score([plain])[0]
    changed = [plain[:k] + bytes(range(128, 250)) + plain[k:] for k in (0, 17_000, len(plain))]
    assert (np.abs(network.score(changed) - alone) > 1e-6).all()
    assert network.score([plain, b"", *changed])[2:] == pytest.approx(network.score(changed))


def made_up(rng, good):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(30, 200))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w + "###" for w in words), " ".join([words[0]] * 80), " ".join(words).upper()])


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(700)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t, _ in rows] + [(900, None, "x", 0), (901, "", "x", 0), (902, "word " * 400_000, "x", 0)],
                                 "doc_id long, text string, id string, label int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(900, None), (None, 1), (900, 1)], "doc_id long, quality int")
    network = fit_quality(docs, labels, epochs=14)
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), network).alias("score")).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    right = [(got[i] >= 0.5) == q for i, _, q in rows if i >= 400]
    assert sum(right) / len(right) > 0.93


def test_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for some, expected in ((labels.limit(0), 0.5), (labels, 2 / 3)):
        assert docs.select(quality_score(F.col("text"), fit_quality(docs, some))).first()[0] == pytest.approx(expected)
    assert docs.limit(0).select(quality_score(F.col("text"), fit_quality(docs, labels))).count() == 0
