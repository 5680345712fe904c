"""Incremental sessionization with support for arbitrarily late events.

A late event can extend a stored session, move its start, or bridge two sessions. Stored sessions
contain all the state needed for merging, so historical events are never reprocessed.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtrail.functions.clock import DateRange, add_seconds, utc_date, week_start
from playtrail.ingest.messages import with_event_time
from playtrail.operators.joins import lookup
from playtrail.operators.sessions import SESSION_GAP_SEC, merge_spans
from playtrail.plans.sessions import SESSION_AGGREGATIONS, events_to_spans
from playtrail.schemas import (
    USER_MOVIE_KEY,
    SESSION_COLUMNS,
    SESSION_KEY,
    Table,
    by_date,
)
from playtrail.sources.dataset import read_input
from playtrail.sources.warehouse import Warehouse

# Partitioned by end date: a new event can only affect sessions that end near or after it.
MERGED_SESSIONS = Table(
    "merged_sessions",
    {**SESSION_COLUMNS, "max_position_sec": "int", "last_increment": "date"},
    key=SESSION_KEY,
    partitioning=by_date("end_date", of_time="end_ts"),
)

_MERGE_AGGREGATIONS = {**SESSION_AGGREGATIONS, "last_increment": F.max}


def merge_increment(
    warehouse: Warehouse,
    events: DataFrame,
    increment_date: dt.date,
    gap_sec: int = SESSION_GAP_SEC,
) -> bool:
    """Merge one increment of events into the stored sessions, using `event_time` as the timestamp.

    Idempotent: returns False without making changes if `increment_date` has already been merged.
    """
    spans = events_to_spans(
        events.dropna(subset=[*USER_MOVIE_KEY, "event_time"]), "event_time"
    )
    spans = spans.withColumn("last_increment", lit(increment_date)).select(
        *MERGED_SESSIONS.columns
    )
    lower_bound = add_seconds(F.min("start_ts"), -gap_sec)
    upper_bound = add_seconds(F.max("end_ts"), gap_sec)

    def compute_changes() -> tuple[DataFrame, DataFrame]:
        first_date = spans.agg(utc_date(lower_bound)).head()[0]
        recent_sessions = warehouse.read(
            MERGED_SESSIONS, col("end_date") >= lit(first_date)
        )
        time_bounds = spans.groupBy(*USER_MOVIE_KEY).agg(
            lower_bound.alias("reach_from"), upper_bound.alias("reach_to")
        )
        affected_sessions = (
            lookup(recent_sessions, time_bounds, USER_MOVIE_KEY, "inner")
            .filter(col("end_ts") >= col("reach_from"))
            .filter(col("start_ts") <= col("reach_to"))
            .select(*MERGED_SESSIONS.columns)
        )
        return affected_sessions, merge_spans(
            affected_sessions.unionByName(spans),
            USER_MOVIE_KEY,
            _MERGE_AGGREGATIONS,
            gap_sec,
        )

    return warehouse.apply_once(
        MERGED_SESSIONS, increment_date.isoformat(), compute_changes
    )


def merge_weekly_increments(
    warehouse: Warehouse, sent_events: DataFrame, gap_sec: int = SESSION_GAP_SEC
) -> None:
    """Merge published events in weekly batches by `sent_at`, skipping weeks already merged."""
    events = with_event_time(sent_events)
    for (monday,) in sorted(
        sent_events.select(week_start("sent_at")).distinct().collect()
    ):
        in_week = DateRange(monday, monday + dt.timedelta(days=6)).holds_time("sent_at")
        merge_increment(warehouse, events.filter(in_week), monday, gap_sec)


def run_merge_late_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the session table from weekly increments of the published events."""
    warehouse = Warehouse.at(spark, target)
    merge_weekly_increments(warehouse, read_input(spark, data_dir, "sent_events"))
    return warehouse.read(MERGED_SESSIONS)
