"""Repair of damaged conversations: faults of each turn, and the cheapest legal dialogue."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm.turn_repair import SOUND, TRUNCATED, UNUSABLE, cheapest_edits

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
          "repaired array<struct<role:string,text:string>>")


def _repair(turns: list[dict]) -> dict:
    """One conversation: the counts of its faults, the edits and what they leave."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    seen, coded, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for t in turns:
        words, said = t["text"].rstrip(WHITE_SPACE), (t["role"], t["text"])
        name = "blank" if not words else "duplicate" if said in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(said)
        if name:
            count[name] += 1
        coded.append((t["role"][:1], SOUND if name is None else TRUNCATED if name == "truncated" else UNUSABLE))
    cost, edits = cheapest_edits(coded)
    repaired, left = [], iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        # A written or relabelled turn answers the one before it.
        role = turn["role"] if edit == "K" else "assistant" if repaired and repaired[-1]["role"][:1] == "u" else "user"
        repaired.append({"role": role, "text": turn["text"]})
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, **count,
            "illegal": sum(a + b not in LEGAL_PAIRS for (a, _), (b, _) in pairwise(coded)), "cost": cost, "edits": edits, "repaired": repaired}


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A few conversations at a time become Python objects.
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            done = [_repair(turns.as_py()) for turns in part["turns"]]
            names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits", "repaired")
            types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            yield pa.RecordBatch.from_arrays(
                [part["conv_id"], *(pa.array([d[n] for d in done], t) for n, t in zip(names, types))], names=["conv_id", *names])


def repair_conversations(turns: DataFrame, known: DataFrame | None = None, *, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits to a legal dialogue.

    Turns stand in order of their number (null first), then role and text.  A turn's first
    fault counts: ``blank`` (white space only), ``duplicate`` (role and text came before) or
    ``truncated`` (its last character ends no sentence).  ``gaps`` counts missing numbers,
    ``illegal`` neighbours whose roles may not follow each other.  Blank and duplicate turns
    are deleted; the rest is kept, relabelled, deleted or completed at least ``cost``.
    ``edits`` has a letter for each edit (see ``turn_repair``), ``repaired`` the turns left.

    A null role or text is empty.  Repeated rows are duplicates.  Conversations of ``known``
    without turns, like an empty dialogue, cost nothing.  A null id is a conversation like any
    other.  Other columns are ignored.  A conversation travels as one row, as its repaired
    form does; the search itself keeps only the square root of its length.
    """
    said = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = turns.select(F.col(conversation).cast("long").alias("conv_id"), said.alias("said"))
    if known is not None:
        rows = rows.unionByName(known.select(F.col(conversation).cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return whole.mapInArrow(_repair_batches, RESULT)
