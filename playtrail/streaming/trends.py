"""Streaming trends: daily genre popularity and the most played movies per sliding window."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, window

from playtrail.functions.clock import DAY_SEC, add_seconds, utc_date
from playtrail.operators.grouping import fold, top_per_key
from playtrail.plans.movies import Catalog, load_dataset_catalog
from playtrail.plans.sessions import OUTCOME_AGGREGATIONS, enrich_sessions, is_event
from playtrail.plans.trends import explode_genres
from playtrail.schemas import BY_BATCH, Table, by_date
from playtrail.sources.database import Target
from playtrail.sources.merged_table import MergedTable
from playtrail.sources.scratch import ScratchTable
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import play
from playtrail.streaming.runner import (
    Batch,
    StreamJob,
    StreamSettings,
    with_future_event_quarantine,
    start_query,
    filter_timestamped_events,
    with_event_watermark,
)
from playtrail.streaming.sessions import SESSION_INPUTS, replay_log, stream_sessionize

TRENDING_MOVIES = Table(
    "trending_movies",
    {
        "period_start": "timestamp",
        "period_end": "timestamp",
        "place": "int",
        "movie_id": "bigint",
        "play_count": "bigint",
    },
    key=("period_start", "place"),
    partitioning=BY_BATCH,
)


def _aggregate_genre_totals(counts: DataFrame) -> DataFrame:
    aggregations = {"session_count": F.sum, "completed_sessions": F.sum}
    sums = fold(counts, ["trend_date", "genre"], aggregations)
    return sums.withColumn(
        "completed_share", col("completed_sessions") / col("session_count")
    )


LIVE_GENRE_TREND = MergedTable(
    Table(
        "live_genre_trend",
        {
            "trend_date": "date",
            "genre": "string",
            "session_count": "bigint",
            "completed_sessions": "bigint",
            "completed_share": "double",
        },
        key=("trend_date", "genre"),
        partitioning=by_date("trend_date"),
    ),
    _aggregate_genre_totals,
)


def start_genre_trend(
    events: DataFrame,
    read_catalog: Callable[[], Catalog],
    warehouse: Warehouse,
    settings: StreamSettings,
) -> StreamJob:
    """Merge counts of closed sessions into `live_genre_trend`, by UTC start date and genre."""
    # The merge reads its input twice, so materialize the totals to avoid repeating the join.
    staged_totals = ScratchTable(warehouse.spark, "genre-totals")

    def merge_batch(sessions: DataFrame, batch: Batch) -> None:
        # Use a sort-merge join: a broadcast would collect the catalog on the driver every batch.
        movies = read_catalog().movies.hint("merge")
        counts = explode_genres(enrich_sessions(sessions, movies)).select(
            utc_date("start_ts").alias("trend_date"),
            "genre",
            lit(1).alias("session_count"),
            col("completed").cast("int").alias("completed_sessions"),
        )
        LIVE_GENRE_TREND.merge(
            warehouse, staged_totals.fill(_aggregate_genre_totals(counts)), batch.token
        )

    closed_sessions = stream_sessionize(events, settings, folds=OUTCOME_AGGREGATIONS)
    query = start_query(
        LIVE_GENRE_TREND.table.name, closed_sessions, merge_batch, settings
    )
    return with_future_event_quarantine(query, events, warehouse, settings)


def start_trending_movies(
    events: DataFrame,
    target: Target,
    settings: StreamSettings,
    period_hours: int = 6,
    top: int = 10,
) -> StreamJob:
    """Append the `top` movies by `play` count for the sliding window ending on each UTC hour.

    All counts for a window are emitted in the single micro-batch in which the watermark passes
    the window end, so each window is complete when it is ranked.
    """

    def append_top_movies(counts: DataFrame, batch: Batch) -> None:
        top_movies = top_per_key(
            counts, ["period_start"], [desc("play_count"), "movie_id"], top
        )
        target.append_batch(TRENDING_MOVIES, top_movies, batch.token)

    plays = filter_timestamped_events(events, settings, is_event("play"))
    unshifted_bounds = {
        f"period_{bound}": add_seconds(
            f"window.{bound}", -settings.head_start_days * DAY_SEC
        )
        for bound in ("start", "end")
    }
    window_counts = (
        with_event_watermark(plays, settings)
        .groupBy(window("event_time", f"{period_hours} hours", "1 hour"), "movie_id")
        .agg(count("*").alias("play_count"))
        .withColumns(unshifted_bounds)
        .drop("window")
    )
    query = start_query(
        TRENDING_MOVIES.name, window_counts, append_top_movies, settings
    )
    return with_future_event_quarantine(query, events, target, settings)


def run_stream_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log through the genre trend job and return its output table."""
    replay = replay_log(spark, data_dir, SESSION_INPUTS)
    warehouse = Warehouse.temporary(spark)
    catalog = load_dataset_catalog(spark, data_dir).prepared()
    play(
        partial(start_genre_trend, replay.stream(), lambda: catalog, warehouse), replay
    )
    return LIVE_GENRE_TREND.read(warehouse)


def run_stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log through the trending movies job and return each window's ranking."""
    replay = replay_log(spark, data_dir, ["movie_id", "event_type"])
    warehouse = Warehouse.temporary(spark)
    play(partial(start_trending_movies, replay.stream(), warehouse), replay)
    return warehouse.read(TRENDING_MOVIES)
