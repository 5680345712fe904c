"""Stateful per-user sessionization that reports sessions as they open, update and close.

Session windows emit only after a session closes. Emitting earlier requires custom state: each
user's open sessions, with an event-time timeout that closes them when the user becomes inactive.
Users are hashed into groups that share a state row, so each Python call processes many users.
"""

from dataclasses import replace

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from playtrail.functions.clock import DAY_SEC, MICROS_PER_SEC, time_bucket
from playtrail.ingest.messages import with_event_time
from playtrail.plans.sessions import is_event
from playtrail.schemas import BY_BATCH, Table
from playtrail.session import get_shuffle_partitions
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.filesystem import Location
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming import open_sessions
from playtrail.streaming.replay import Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    StreamJob,
    StreamSettings,
    end_of_input_timestamp,
    with_future_event_quarantine,
    start_append_query,
    filter_timestamped_events,
    with_watermark,
)

cloudpickle.register_pickle_by_value(open_sessions)

# A report supersedes any earlier overlapping reports for the same user.
USER_SESSION_REPORTS = Table(
    "user_session_reports",
    {
        "user_id": "bigint",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "event_count": "bigint",
        "completed": "boolean",
        "is_closed": "boolean",
    },
    partitioning=BY_BATCH,
)

# The watermark column must be later than the initial watermark and fit in a pandas timestamp.
_MIN_TIMESTAMP_MICROS = 1000
_MAX_TIMESTAMP_MICROS = pd.Timestamp.max.value // 1000 - DAY_SEC * MICROS_PER_SEC

# Use enough groups to balance load across tasks. Large replays use more to keep each group small.
_GROUPS_PER_TASK = 64
_REPLAY_BYTES_PER_GROUP = 2**16


def _group_count(spark: SparkSession, settings: StreamSettings, min_groups: int) -> int:
    """Return the group count, persisted in the checkpoint as users must never change groups."""
    marker_dir = (
        Location(spark, settings.checkpoint) / USER_SESSION_REPORTS.name / "user_groups"
    )
    if not marker_dir.names():
        num_partitions = settings.state_partitions or get_shuffle_partitions(spark)
        (marker_dir / str(max(num_partitions * _GROUPS_PER_TASK, min_groups))).touch()
    (count,) = marker_dir.names()
    return int(count)


def user_session_reports(
    events: DataFrame, settings: StreamSettings, min_groups: int = 1
) -> DataFrame:
    """Return a stream with one row for each session that a micro-batch updates or closes.

    Events are pre-aggregated per user before the shuffle to limit skew from shared accounts and
    bots: by time bucket of one session gap if no event can be late, otherwise by exact timestamp.
    The number of user groups scales with the state partition count and is at least `min_groups`.
    Both counts are fixed when the query first starts.
    """
    gap_bucket = time_bucket("event_time", settings.gap_sec)
    event_micros = unix_micros("event_time")
    event_spans = filter_timestamped_events(
        events, settings, isnotnull("user_id")
    ).select(
        "user_id",
        (gap_bucket if settings.in_time_order else event_micros).alias("slot"),
        unix_micros("event_time").alias("start"),
        unix_micros("event_time").alias("end"),
        lit(1).cast("bigint").alias("event_count"),
        is_event("complete").cast("bigint").alias("completed"),
    )
    spans = event_spans.mapInArrow(
        open_sessions.fold_batches, open_sessions.SPAN_SCHEMA
    )
    end = timestamp_micros("end")
    clamped_end = least(
        greatest("end", lit(_MIN_TIMESTAMP_MICROS)), lit(_MAX_TIMESTAMP_MICROS)
    )
    watermark_col = when(
        end < end_of_input_timestamp(), timestamp_micros(clamped_end)
    ).otherwise(end)

    num_groups = _group_count(events.sparkSession, settings, min_groups)
    gap_micros = settings.gap_sec * MICROS_PER_SEC
    track_group = open_sessions.track_group
    reports = (
        with_watermark(
            spans.withColumn("clock", watermark_col), "clock", settings.delay_sec
        )
        .withColumn("user_group", pmod(xxhash64("user_id"), lit(num_groups)))
        .groupBy("user_group")
        .applyInPandasWithState(
            lambda key, pdf_iter, state: track_group(pdf_iter, state, gap_micros),
            open_sessions.REPORT_SCHEMA,
            open_sessions.STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    bounds = {"start_ts": timestamp_micros("start"), "end_ts": end}
    return USER_SESSION_REPORTS.conform(reports.withColumns(bounds))


def start_user_sessions(
    events: DataFrame, target: Target, settings: StreamSettings, min_groups: int = 1
) -> StreamJob:
    """Append reports for open and closed sessions to `user_session_reports`."""
    reports = user_session_reports(events, settings, min_groups)
    query = start_append_query(reports, USER_SESSION_REPORTS, target, settings)
    return with_future_event_quarantine(query, events, target, settings)


def run_stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay published events through the user sessions job and return the closed sessions."""
    sent_events = read_input(spark, data_dir, "sent_events")
    replay = Replay(assign_deliveries(sent_events, col("event_ts")), in_time_order=True)
    warehouse = Warehouse.temporary(spark)

    def start_job(settings: StreamSettings) -> StreamJob:
        # State updates run in Python, so even a small replay benefits from using all cores.
        num_partitions = max(
            settings.state_partitions, spark.sparkContext.defaultParallelism
        )
        settings = replace(settings, state_partitions=num_partitions)
        min_groups = replay.size // _REPLAY_BYTES_PER_GROUP
        events = with_event_time(replay.stream())
        return start_user_sessions(events, warehouse, settings, min_groups)

    play(start_job, replay)
    return warehouse.read(USER_SESSION_REPORTS, col("is_closed"))
