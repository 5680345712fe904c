"""Streaming jobs that maintain the current state of each key from out-of-order changes.

These jobs need no state store or watermark. Each stored row contains everything required to merge
subsequent changes, so late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from playtrail.operators.grouping import fold
from playtrail.plans.movies import LATEST_FETCHES
from playtrail.plans.sessions import SESSION_AGGREGATIONS, events_to_spans
from playtrail.schemas import (
    EVENT_ORDER,
    METADATA_COLUMNS,
    USER_MOVIE_KEY,
    Table,
    by_bucket,
)
from playtrail.sources.dataset import read_input
from playtrail.sources.merged_table import MergedTable
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    Batch,
    StreamJob,
    StreamSettings,
    is_end_of_input,
    start_query,
)

# Event columns required to compute viewing progress.
_PROGRESS_INPUT_COLUMNS = (*USER_MOVIE_KEY, *EVENT_ORDER, "event_type", "position_sec")
_PROGRESS_AGGREGATIONS = {
    **SESSION_AGGREGATIONS,
    "first_ts": F.min,
    "last_ts": F.max,
    "last_position": F.max,
}

# `last_position` includes the event's sort key so that an older event cannot overwrite it.
VIEWING_PROGRESS = MergedTable(
    Table(
        "viewing_progress",
        {
            "user_id": "bigint",
            "movie_id": "bigint",
            "event_count": "bigint",
            "first_ts": "timestamp",
            "last_ts": "timestamp",
            "max_position_sec": "decimal(10,1)",
            "last_position": (
                "struct<event_timestamp timestamp, event_id bigint, position_sec decimal(10,1)>"
            ),
            "completed": "boolean",
        },
        key=USER_MOVIE_KEY,
        partitioning=by_bucket("user_id", 64),
        clustering=USER_MOVIE_KEY,
    ),
    lambda df: fold(df, USER_MOVIE_KEY, _PROGRESS_AGGREGATIONS),
)


def start_metadata_sync(
    fetches: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamJob:
    """Start a streaming job that upserts the latest metadata fetch for each movie."""

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        LATEST_FETCHES.merge(warehouse, batch_df, batch.token)

    changes_df = LATEST_FETCHES.table.conform(fetches.filter(~is_end_of_input(fetches)))
    return StreamJob(
        [start_query(LATEST_FETCHES.table.name, changes_df, merge_batch, settings)]
    )


def current_metadata(warehouse: Warehouse) -> DataFrame:
    """Return the latest synced metadata, excluding movies removed by the metadata service."""
    active_df = LATEST_FETCHES.read(warehouse).filter(
        ~col("is_removed").eqNullSafe(True)
    )
    return active_df.select("movie_id", "tmdb_id", *METADATA_COLUMNS)


def start_progress_upsert(
    events: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamJob:
    """Start a streaming job that upserts progress per user and movie from 16-column events."""

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        position = struct(*EVENT_ORDER, "position_sec")
        updates_df = (
            events_to_spans(batch_df, "event_timestamp")
            .withColumnsRenamed({"start_ts": "first_ts", "end_ts": "last_ts"})
            .withColumn("last_position", when(isnotnull("position_sec"), position))
        )
        VIEWING_PROGRESS.merge(warehouse, updates_df, batch.token)

    changes_df = events.filter(~is_end_of_input(events)).select(
        *_PROGRESS_INPUT_COLUMNS
    )
    return StreamJob(
        [start_query(VIEWING_PROGRESS.table.name, changes_df, merge_batch, settings)]
    )


def current_progress(warehouse: Warehouse) -> DataFrame:
    """Return viewing progress per user and movie; `last_position_sec` is the resume position."""
    df = VIEWING_PROGRESS.read(warehouse).withColumnRenamed(
        "last_position", "last_position_sec"
    )
    return df.withColumn("last_position_sec", col("last_position_sec.position_sec"))


def run_stream_metadata_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metadata fetches in arrival order and return the current metadata."""
    fetches = read_input(spark, data_dir, "metadata_fetches")
    replay = Replay(assign_deliveries(fetches, col("fetch_id")))
    warehouse = Warehouse.temporary(spark)
    play(partial(start_metadata_sync, replay.stream(), warehouse), replay)
    return current_metadata(warehouse)


def run_stream_engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log in arrival order and return the progress table."""
    events = read_input(spark, data_dir, "viewing_events").select(
        *_PROGRESS_INPUT_COLUMNS
    )
    replay = Replay(assign_deliveries(events, col("event_id")))
    warehouse = Warehouse.temporary(spark)
    play(partial(start_progress_upsert, replay.stream(), warehouse), replay)
    return current_progress(warehouse)
