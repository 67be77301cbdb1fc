"""Repaired conversations against a search over all edit sequences.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from heapq import heappop, heappush

import pytest

from formlake.llm.conversation_repair import repair_conversations
from formlake.llm.turn_repair import SOUND, TRUNCATED, UNUSABLE, cheapest_edits


def search(turns):
    """Cheapest first, then by letters: the first complete edit sequence with legal roles."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, place, roles = heappop(heap)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for r in "ua":
            heappush(heap, (cost + 5, edits + "I", place, roles + r))
        if place < len(turns):
            initial, fault = turns[place]
            heappush(heap, (cost + 2, edits + "D", place + 1, roles))
            if fault != UNUSABLE:
                extra = 5 * (fault == TRUNCATED)
                heappush(heap, (cost + extra, edits + "K", place + 1, roles + (initial or "?")))
                for r in "ua":
                    heappush(heap, (cost + extra + 1, edits + "R", place + 1, roles + r))


def test_edits_equal_a_full_search():
    rng = random.Random(2)
    for _ in range(600):
        turns = [(rng.choice("ssuuuuaaaat"), rng.choice([SOUND] * 5 + [TRUNCATED, UNUSABLE])) for _ in range(rng.randrange(7))]
        assert cheapest_edits(turns) == search(turns), turns


def test_long_conversation():
    turns = [("u", SOUND), ("a", SOUND)] * 30_000
    assert cheapest_edits(turns) == (0, "K" * 60_000)
    assert cheapest_edits(turns[1:]) == (2, "D" + "K" * 59_998) 


SCHEMA = "edits string, conv_id long, turn long, role string, text string, cost string"


def test_faults_and_result(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 2, "user", "Hello there!"), (1, 5, "assistant", "Hi."),
            (1, 6, "user", "Bye"), (1, None, "tool", " \n"),
            (2, 3, "assistant", "Alone."), (3, None, None, None), (4, 0, "user", "word " * 300_000 + "end."), (4, 1, "assistant", "Long.")]
    df = spark.createDataFrame([("x", *r, "y") for r in rows], SCHEMA)
    known = spark.createDataFrame([(i,) for i in (1, 1, 2, 9)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(df, known).collect()}
    assert got.keys() == {1, 2, 3, 4, 9}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.edits) == (6, "DKKDKD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Hello there!"), ("assistant", "Hi.")]
    assert (got[2].cost, got[2].edits, got[2].repaired) == (2, "D", [])
    assert (got[3].gaps, got[3].blank, got[3].edits) == (0, 1, "D")
    assert (got[4].edits, len(got[4].repaired[0].text)) == ("KK", 1_500_004)
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(2))
def test_inserted_and_relabelled_turns(spark, seed):
    rng = random.Random(seed)
    rows = [("", c, t, rng.choice(["user", "assistant", "assistant", "system"]), f"Text {zlib.crc32(b'%d%d' % (c, t))}.", "")
            for c in range(60) for t in range(rng.randrange(1, 9))]
    for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect():
        roles = "".join(t.role[0] for t in r.repaired)
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert len(r.edits.replace("I", "")) == sum(x[1] == r.conv_id for x in rows)
        assert 5 * r.edits.count("I") + 2 * r.edits.count("D") + r.edits.count("R") == r.cost
