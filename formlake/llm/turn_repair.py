"""The cheapest edits that bring a conversation's turns back into a legal order.

A dynamic program over the turns holds, for every place and every state of the dialogue,
what the rest costs.  It runs backwards but keeps those costs at about sqrt(n) checkpoints
only; the way forward computes one block between two checkpoints anew at a time and takes,
among the edits that stay on a cheapest path, the first in the alphabet.  So memory grows
with the square root of the number of turns, and ties have one outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, isqrt

SOUND, TRUNCATED, UNUSABLE = range(3)
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the only turn that may be written or relabelled next.
NEXT = (USER, USER, ASSISTANT, USER)
#: The state after keeping a turn, by the initial of its role; absent where it is illegal.
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What the rest costs after the last turn: a dialogue ends empty or with the assistant.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[float, float, float, float]


def _choices(turn: tuple[str, int], after: Costs, state: int) -> tuple[float, float, float]:
    """Costs from here on of deleting, keeping and relabelling the turn in a state."""
    initial, fault = turn
    if fault == UNUSABLE:
        return DELETE + after[state], inf, inf
    extra = CUT_OFF if fault == TRUNCATED else 0
    kept = KEEP.get(initial, {}).get(state)
    return DELETE + after[state], inf if kept is None else extra + after[kept], RELABEL + extra + after[NEXT[state]]


def _before(turn: tuple[str, int], after: Costs) -> Costs:
    """Costs before a turn, from those after it."""
    start, system, user, assistant = (min(_choices(turn, after, state)) for state in range(4))
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """The least cost, and the edits in order as letters: D(elete), I(nsert), K(eep) or R(elabel).

    A turn is the initial of its role and its fault.  What stays is nothing, or an optional
    system turn and then user and assistant in turn, ending with the assistant."""
    block = isqrt(len(turns)) + 1
    checkpoints, costs = {}, END
    for place in range(len(turns), 0, -1):
        if place % block == 0 or place == len(turns):
            checkpoints[place] = costs
        costs = _before(turns[place - 1], costs)
    total, edits, state = costs[START], [], START
    for first in range(0, len(turns), block):
        last = min(first + block, len(turns))
        known = [checkpoints[last]]
        for place in range(last, first, -1):
            known.append(_before(turns[place - 1], known[-1]))
        known.reverse()
        for turn, here, after in zip(turns[first:last], known, known[1:]):
            while True:
                delete, keep, relabel = _choices(turn, after, state)
                if delete == here[state]:
                    edits.append("D")
                elif INSERT + here[NEXT[state]] == here[state]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                elif keep == here[state]:
                    edits.append("K")
                    state = KEEP[turn[0]][state]
                else:
                    edits.append("R")
                    state = NEXT[state]
                break
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return int(total), "".join(edits)
