"""Text quality learned from labels: a byte-level network, fitted on a bounded sample and
applied to every whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.byte_network import ByteNetwork

#: Text bytes scored together.
TOGETHER = 1 << 20


def fit_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                each: int = 1500, longest: int = 8192, epochs: int = 10) -> ByteNetwork:
    """A network that tells texts labelled 1 from those labelled 0.

    It learns from a sample: ``each`` rows of each label, chosen by a hash of their id, whose
    text has at most ``longest`` bytes.  So the driver holds no more than 2 * each * longest
    bytes.  The rows of a label weigh as much as all rows that have it.  Ids and all other
    columns stay out of the network.  Labels other than 0 and 1 are ignored; a null text is
    empty.  Where either label is missing, every text gets the share of the other.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    network = ByteNetwork()
    if len(counts) == 2:
        first, second = (known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(each) for k in (0, 1))
        texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).where(F.octet_length("text") <= longest)
        sample = sorted((r["id"], r["label"], r["text"]) for r in first.union(second).join(texts, "id").collect())
        found = np.array([r[1] for r in sample])
        if len(set(found)) == 2:
            weight = {k: counts[k] / (found == k).sum() for k in counts}
            network.learn([r[2].encode() for r in sample], found, np.array([weight[k] for k in found]), epochs=epochs)
            return network
    network.weights["out"][:] = 0
    network.weights["out_bias"][:] = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    return network


def _together(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about TOGETHER bytes."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(some[-1])
        if size > TOGETHER:
            yield some
            some, size = [], 0
    yield some


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """The probability that a text is labelled 1, from all its bytes; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([network.score(some) for some in _together(texts)]))

    return score(text)
