"""Sessionize events from other platforms using a per-platform inactivity gap."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_seconds, when

from playtrail.ingest.platforms import (
    STATUS_OK,
    PLATFORMS,
    REJECTED_EVENTS,
    Platforms,
    normalize_platforms,
    per_platform,
    standard_event,
)
from playtrail.plans.sessions import OUTCOME_AGGREGATIONS, events_to_spans
from playtrail.schemas import (
    BY_BATCH,
    USER_MOVIE_KEY,
    SESSION_COLUMNS,
    SESSION_KEY,
    Table,
)
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    StreamJob,
    StreamSettings,
    is_end_of_input,
    start_append_query,
    filter_timestamped_rows,
    with_event_watermark,
    nullify_future_timestamps,
)
from playtrail.streaming.sessions import closed_spans, gap_of

PLATFORM_SESSIONS = Table(
    "platform_sessions",
    {"platform": "string", **SESSION_COLUMNS},
    key=("platform", *SESSION_KEY),
    partitioning=BY_BATCH,
)
PLATFORM_DEAD_LETTERS = replace(
    REJECTED_EVENTS, name="platform_dead_letters", partitioning=BY_BATCH
)


def start_platform_sessions(
    raw: DataFrame,
    target: Target,
    settings: StreamSettings,
    platforms: Platforms = PLATFORMS,
) -> StreamJob:
    """Sessionize events using each platform's `gap_sec` and append the closed sessions.

    Rows with an unknown platform, a malformed payload or a future timestamp are routed to
    `platform_dead_letters`.
    """
    is_ok = col("status") == STATUS_OK
    status = when(is_ok & isnull("event_time"), "future_time").otherwise(col("status"))
    events_df = nullify_future_timestamps(normalize_platforms(raw, platforms), settings)
    events_df = events_df.withColumn("status", status)
    spans_df = events_to_spans(
        filter_timestamped_rows(events_df, "event_time", is_ok), "event_time"
    )
    sessions_df = closed_spans(
        with_event_watermark(spans_df, settings),
        ["platform", *USER_MOVIE_KEY],
        OUTCOME_AGGREGATIONS,
        per_platform(platforms, lambda platform: gap_of(platform.gap_sec)),
    )
    rejected_df = events_df.filter(~is_ok & ~is_end_of_input(events_df)).select(
        *REJECTED_EVENTS.columns
    )
    return StreamJob(
        [
            start_append_query(sessions_df, PLATFORM_SESSIONS, target, settings),
            start_append_query(rejected_df, PLATFORM_DEAD_LETTERS, target, settings),
        ]
    )


def run_sessionize_platform_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the platform events in event-time order and return their sessions."""
    raw_df = read_input(spark, data_dir, "platform_events")
    event_sec = unix_seconds(per_platform(PLATFORMS, standard_event)["event_time"])
    replay = Replay(assign_deliveries(raw_df, event_sec), in_time_order=True)
    warehouse = Warehouse.temporary(spark)
    play(partial(start_platform_sessions, replay.stream(), warehouse), replay)
    return warehouse.read(PLATFORM_SESSIONS)
