"""Executor-side Python steps of per-user session tracking: pre-aggregation and state updates.

Timestamps are epoch microseconds and flags are 0 or 1. Spark builds several pandas DataFrames per
state key, which costs far more than tracking one user, so each key covers a group of users.

This module has no imports from the rest of the package, so it can be serialized with the query and
the library does not need to be installed on the executors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

SPAN_SCHEMA = (
    "user_id bigint, start bigint, end bigint, event_count bigint, completed bigint"
)
STATE_SCHEMA = f"sessions array<struct<{SPAN_SCHEMA}>>"
REPORT_SCHEMA = f"{SPAN_SCHEMA}, is_closed bigint"

_ARROW_AGGREGATIONS = [
    ("start", "min"),
    ("end", "max"),
    ("event_count", "sum"),
    ("completed", "max"),
]


class Span(NamedTuple):
    """A time interval summarizing consecutive events from one user."""

    start: int
    end: int
    event_count: int
    completed: int


_SPAN_COLUMNS = ["user_id", *Span._fields]
_REPORT_COLUMNS = pd.Index([*_SPAN_COLUMNS, "is_closed"])


def fold_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one span per `user_id` and `slot` before the shuffle."""
    agg_columns = [f"{column}_{agg_func}" for column, agg_func in _ARROW_AGGREGATIONS]
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            ["user_id", "slot"], use_threads=False
        )
        aggregated = grouped.aggregate(_ARROW_AGGREGATIONS).select(
            ["user_id", *agg_columns]
        )
        yield from aggregated.rename_columns(_SPAN_COLUMNS).to_batches()


def _merge_spans(spans: Iterable[Span], gap: int) -> list[Span]:
    sessions: list[Span] = []
    for span in sorted(spans):
        if not sessions or span.start - sessions[-1].end > gap:
            sessions.append(span)
            continue
        last = sessions[-1]
        sessions[-1] = Span(
            last.start,
            max(last.end, span.end),
            last.event_count + span.event_count,
            last.completed or span.completed,
        )
    return sessions


def _group_spans_by_user(rows: Iterable[Sequence[int]]) -> defaultdict[int, list[Span]]:
    spans = defaultdict(list)
    for user_id, *span_fields in rows:
        spans[user_id].append(Span(*span_fields))
    return spans


def update_user_sessions(
    before: set[Span], new_spans: Iterable[Span], watermark: int, gap: int
) -> tuple[list[Span], list[tuple]]:
    """Merge `new_spans` into a user's previously open sessions, `before`.

    Returns the sessions that remain open and an update row for each new, changed or closed
    session. Several sessions may remain open because a later event can still merge them.
    """
    sessions = _merge_spans([*before, *new_spans], gap)
    closed_sessions = [session for session in sessions if session.end + gap < watermark]
    open_sessions = sessions[len(closed_sessions) :]
    updates = [(*session, 1) for session in closed_sessions]
    updates += [(*session, 0) for session in open_sessions if session not in before]
    return open_sessions, updates


def track_group(
    frames: Iterable[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    """Update the sessions of each user in a group and set a timeout for the earliest expiry."""
    existing = _group_spans_by_user(state.get[0] if state.exists else ())
    incoming = defaultdict(list)
    for pdf in () if state.hasTimedOut else frames:
        rows = zip(*(pdf[column].tolist() for column in _SPAN_COLUMNS))
        for user_id, spans in _group_spans_by_user(rows).items():
            incoming[user_id] = _merge_spans([*incoming[user_id], *spans], gap)

    watermark = state.getCurrentWatermarkMs() * 1000
    state_entries, output_rows = [], []
    for user_id in existing.keys() | incoming.keys():
        open_sessions, updates = update_user_sessions(
            set(existing[user_id]), incoming[user_id], watermark, gap
        )
        state_entries += [(user_id, session) for session in open_sessions]
        output_rows += [(user_id, *update) for update in updates]

    if state_entries:
        state.update(([(user_id, *session) for user_id, session in state_entries],))
        state.setTimeoutTimestamp(
            (min(session.end for _, session in state_entries) + gap) // 1000
        )
    else:
        state.remove()
    if output_rows:
        yield pd.DataFrame(
            np.array(output_rows, dtype=np.int64), columns=_REPORT_COLUMNS
        )
