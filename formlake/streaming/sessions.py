"""Respondent sessions on a live stream, with the sessions that are still open.

Respondents are dealt into groups.  Each group has a keyed state with the events of its open
sessions and a timer for the first that may end.  Every change to a respondent gives out all
their sessions, marked as open, so a reader sees current figures; when the watermark passes a
session's end, the timer gives it out for good and frees its events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.operators import contract
from formlake.operators.history import EVENT_COLUMNS

#: Groups of respondents.  Each costs one call a batch, so their number is bounded, and
#: high enough to spread them over a large cluster.
GROUPS = 4096

_OUTPUT = "respondent_id string, first long, last long, events long, submissions long, open boolean"
_EVENT = ["respondent_id", "submission", "at", "content"]


def _packed(events: dict[str, np.ndarray]) -> bytes:
    table, sink = pa.table(events), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(state: bytes) -> dict[str, np.ndarray]:
    table = pa.ipc.open_stream(state).read_all()
    return {c: table[c].to_numpy() for c in _EVENT}


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the row before it in any column; the first row does."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)]


def _keeper(gap: int):
    # A group may have few events in a batch, and there are thousands of groups: plain
    # arrays cost a tenth of grouped data frames then.
    def keep(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        new = [{c: chunk[c].to_numpy() for c in _EVENT} for chunk in chunks if len(chunk)]
        held = [_unpacked(bytes(state.get[0]))] if state.exists else []
        if not new and not held:
            return
        events = {c: np.concatenate([part[c] for part in held + new]) for c in _EVENT}
        who, names = pd.factorize(events["respondent_id"])
        changed = np.zeros(len(names), bool)
        changed[who[len(held[0]["at"]) if held else 0:]] = True

        # Distinct events by respondent and time, and the number of each one's session.
        order = np.lexsort((events["content"], events["at"], who))
        order = order[_changes(who[order], events["at"][order], events["content"][order])]
        who, at, submission = who[order], events["at"][order], events["submission"][order]
        starts = _changes(who) | np.r_[True, np.diff(at) > gap]
        session, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
        end = at[np.r_[first[1:], len(at)] - 1]
        by_submission = np.lexsort((submission, session))
        distinct = by_submission[_changes(session[by_submission], submission[by_submission])]

        is_open = end + gap >= 1000 * state.getCurrentWatermarkMs()
        if is_open.any():
            state.update((_packed({c: events[c][order[is_open[session]]] for c in _EVENT}),))
            state.setTimeoutTimestamp((int(end[is_open].min()) + gap) // 1000 + 1)
        elif state.exists:
            state.remove()
        changed[who[first[~is_open]]] = True
        found = pd.DataFrame({"respondent_id": names[who[first]], "first": at[first], "last": end, "events": np.bincount(session),
                              "submissions": np.bincount(session[distinct]), "open": is_open})
        yield found[changed[who[first]]]

    return keep


def live_sessions(response_records: DataFrame, gap_minutes: int = 30, delay: str = "4 days") -> DataFrame:
    """Sessions of each respondent's answers: respondent_id, session_start, session_end,
    events, distinct submissions, and whether the session is still ``open``.

    A pause longer than ``gap_minutes`` ends a session.  A redelivered event counts once,
    and records later than ``delay`` are left out.  An open session is given out again
    whenever its respondent's sessions change; ``latest_sessions`` keeps the last word.
    """
    gap = gap_minutes * 60_000_000
    # Hashes stand for an event's texts; a null is told from a missing column by its flag.
    content = F.xxhash64(*[part for c in EVENT_COLUMNS for part in (F.col(c), F.isnull(c))])
    events = contract.valid_responses(response_records).withWatermark("event_ts", delay).select(
        F.pmod(F.xxhash64("respondent_id"), F.lit(GROUPS)).alias("group"), "respondent_id", "event_ts",
        F.xxhash64("submission_id").alias("submission"), F.unix_micros("event_ts").alias("at"), content.alias("content"))
    found = events.groupBy("group").applyInPandasWithState(_keeper(gap), _OUTPUT, "events binary", "append", "EventTimeTimeout")
    return found.select("respondent_id", F.timestamp_micros("first").alias("session_start"),
                        F.timestamp_micros(F.col("last") + gap).alias("session_end"), "events", "submissions", "open")


def latest_sessions(batches: DataFrame) -> DataFrame:
    """All ended sessions, and the open ones as each respondent's last batch left them.
    ``batches`` holds the rows of ``live_sessions`` with the batch_id that wrote them."""
    last = batches.groupBy("respondent_id").agg(F.max("batch_id").alias("last_batch"))
    return (batches.join(last, "respondent_id").where("NOT open OR batch_id = last_batch").drop("batch_id", "last_batch"))
