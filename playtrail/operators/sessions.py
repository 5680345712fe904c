"""Sessionize timestamped rows by inactivity gap.

The input rows are spans, each with `start_ts`, `end_ts` and measures. An event is a zero-length
span and a stored session is also a span, so the same operator builds and merges sessions.

A slot is a time bucket as wide as the session gap. Spans that start in the same slot always share
a session, so they are pre-aggregated before the first shuffle. Each key then reaches the sort with
at most one row per slot (48 a day at the default gap), regardless of its event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from playtrail.errors import InputError
from playtrail.functions.clock import MICROS_PER_SEC, micros_between, time_bucket
from playtrail.operators.grouping import Aggregations, fold
from playtrail.operators.ordered import preceding_frame

# A gap of exactly this length continues the session; a longer gap starts a new one.
SESSION_GAP_SEC = 1800

SPAN_AGGREGATIONS = {"start_ts": F.min, "end_ts": F.max}


def aggregate_by_slot(
    spans: DataFrame, keys: Sequence[str], folds: Aggregations, gap_sec: int
) -> DataFrame:
    """Aggregate spans per key and `slot`, the `gap_sec`-wide time bucket containing their start."""
    if gap_sec <= 0:
        raise InputError("the session gap must be positive")
    slot = time_bucket("start_ts", gap_sec).alias("slot")
    return fold(
        spans.filter(col("start_ts").isNotNull()),
        [*keys, slot],
        {**SPAN_AGGREGATIONS, **folds},
    )


def with_inactivity_gap(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `pause`: microseconds since the key's preceding spans ended; null for its first span."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_end = F.max("end_ts").over(preceding_frame(window))
    return slots.withColumn("pause", micros_between(previous_end, "start_ts"))


def session_number(keys: Sequence[str], gap_sec: int) -> Column:
    """Return the 0-based session number within each key. Requires the `pause` column."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return count_if(col("pause") > gap_sec * MICROS_PER_SEC).over(window)


def number_sessions(slots: DataFrame, keys: Sequence[str], gap_sec: int) -> DataFrame:
    """Add `session_no` to spans aggregated by slot."""
    with_gaps = with_inactivity_gap(slots, keys)
    return with_gaps.withColumn("session_no", session_number(keys, gap_sec)).drop(
        "pause"
    )


def aggregate_sessions(
    numbered_spans: DataFrame, keys: Sequence[str], folds: Aggregations
) -> DataFrame:
    """Aggregate the output of `number_sessions` to one span per key and session."""
    return fold(
        numbered_spans, [*keys, "session_no"], {**SPAN_AGGREGATIONS, **folds}
    ).drop("session_no")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    folds: Aggregations,
    gap_sec: int = SESSION_GAP_SEC,
) -> DataFrame:
    """Merge each key's spans into sessions separated by more than `gap_sec`.

    Gaps have microsecond precision. Null keys form their own group, and spans with a null
    `start_ts` are dropped. The result has the keys, `start_ts`, `end_ts` and aggregated measures.
    """
    slots = aggregate_by_slot(spans, keys, folds, gap_sec)
    return aggregate_sessions(number_sessions(slots, keys, gap_sec), keys, folds)
