"""Daily batch job: recompute the stored metrics for a date range, leaving other dates unchanged."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, when

from playtrail.functions.clock import DateRange, start_of_day, utc_date
from playtrail.ingest.messages import with_event_time
from playtrail.operators.constraints import enforce_constraints
from playtrail.plans.audience import daily_retention
from playtrail.plans.movies import Catalog, load_dataset_catalog
from playtrail.plans.quality import flag_count_anomalies
from playtrail.plans.sessions import session_records, sessionize, sessions_starting_on
from playtrail.plans.trends import daily_genre_trend, daily_movie_ranking
from playtrail.schemas import (
    DAILY_GENRE_TREND,
    DAILY_MOVIE_RANKING,
    DAILY_RETENTION,
    USER_MOVIE_KEY,
    Table,
)
from playtrail.session import run_concurrently
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BASELINE_DAYS = 7


def refresh_ranking(
    warehouse: Warehouse,
    events: DataFrame,
    day: dt.date,
    time_col: str = "event_timestamp",
) -> None:
    """Recompute and overwrite the ranking for one date, clearing it if it has no sessions."""
    ranking = daily_movie_ranking(
        sessions_starting_on(events, DateRange.of(day), time_col)
    )
    warehouse.replace(DAILY_MOVIE_RANKING, ranking, where=col("trend_date") == day)


def _retention_for_dates(events: DataFrame, dates: DateRange) -> DataFrame:
    """Compute retention from the events in the date range plus the following day."""
    event_time = col("event_timestamp")
    events_in_range = events.filter(
        (event_time >= start_of_day(dates.first))
        & (event_time < start_of_day(dates.last, 2))
    )
    has_later_events = not events.filter(
        event_time >= start_of_day(dates.last, plus_days=1)
    ).isEmpty()
    return daily_retention(events_in_range, log_goes_on=has_later_events)


def _validate_rows(table: Table, rows: DataFrame) -> DataFrame:
    materialized = materialize(rows, table.name)
    enforce_constraints(materialized, table)
    return materialized


def refresh_daily_metrics(
    events: DataFrame,
    catalog: Catalog,
    warehouse: Warehouse,
    dates: DateRange | None = None,
) -> DataFrame:
    """Recompute genre trend, movie ranking and retention for a date range (default: yesterday).

    All three results are validated for nulls in required columns and duplicate keys before any
    is written. Each date is fully overwritten, so a failed run is safe to retry. Dates with an
    anomalous session count are logged. Returns the `summarize_dates` result for the range.
    """
    spark = warehouse.spark
    dates = dates or DateRange.of()
    sessions = session_records(sessions_starting_on(events, dates), catalog)
    retention = _retention_for_dates(events, dates)

    tables = (DAILY_GENRE_TREND, DAILY_MOVIE_RANKING, DAILY_RETENTION)
    results = (daily_genre_trend(sessions), daily_movie_ranking(sessions), retention)
    validated = run_concurrently(
        spark, (partial(_validate_rows, *pair) for pair in zip(tables, results))
    )
    writes = (
        partial(
            warehouse.replace, table, rows, dates.holds_date(table.partitioning.column)
        )
        for table, rows in zip(tables, validated)
    )
    run_concurrently(spark, writes)

    for day, session_count, baseline in find_anomalous_dates(
        warehouse, dates
    ).collect():
        log.warning(
            "%s has %d sessions, after a recent mean of %.1f",
            day,
            session_count,
            baseline,
        )
    return summarize_dates(warehouse, dates)


def find_anomalous_dates(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Return the dates in a range whose stored session count is anomalous versus the prior week."""
    date = col("trend_date")
    history_filter = date.between(
        date_sub(lit(dates.first), _BASELINE_DAYS), dates.last
    )
    counts = warehouse.read(DAILY_MOVIE_RANKING, history_filter).select(
        date, "session_count"
    )
    # Add a zero-count row so the last date is checked even with no sessions, the most severe case.
    last_date_row = warehouse.spark.range(0, 1, numPartitions=1).select(
        lit(dates.last), lit(0)
    )
    flagged = flag_count_anomalies(counts.union(last_date_row), days=_BASELINE_DAYS)
    return flagged.filter(col("is_anomaly") & (date >= dates.first)).drop("is_anomaly")


def summarize_dates(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Summarize the three daily tables, with one row per date in the range that has events."""

    def read_daily_table(table: Table) -> DataFrame:
        partition_col = table.partitioning.column
        rows = warehouse.read(table, dates.holds_date(partition_col))
        return rows.withColumnRenamed(partition_col, "trend_date")

    ranking = (
        read_daily_table(DAILY_MOVIE_RANKING)
        .groupBy("trend_date")
        .agg(
            F.sum("session_count").alias("session_count"),
            count("*").alias("ranked_movies"),
            F.min(when(col("rank") == 1, col("movie_id"))).alias("top_movie_id"),
        )
    )
    genres = (
        read_daily_table(DAILY_GENRE_TREND)
        .groupBy("trend_date")
        .agg(count("*").alias("genre_rows"))
    )
    return (
        read_daily_table(DAILY_RETENTION)
        .join(ranking, "trend_date", "left")
        .join(genres, "trend_date", "left")
        .fillna(0, ["session_count", "ranked_movies", "genre_rows"])
        .select(*ranking.columns, "genre_rows", "active_users", "retained_users")
    )


def run_daily_metrics_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily batch for all dates in the event log."""
    events = read_input(spark, data_dir, "viewing_events")
    catalog = load_dataset_catalog(spark, data_dir)
    date_bounds = events.agg(
        utc_date(F.min("event_timestamp")), utc_date(F.max("event_timestamp"))
    )
    dates = DateRange.of(*date_bounds.head())
    return refresh_daily_metrics(events, catalog, Warehouse.at(spark, target), dates)


def run_refresh_daily_partition(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load_at: dt.datetime = dt.datetime(2024, 2, 24, 18, tzinfo=dt.timezone.utc),
    day: dt.date = dt.date(2024, 2, 24),
) -> DataFrame:
    """Write the ranking as of `first_load_at`, then refresh `day` from all events."""
    warehouse = Warehouse.at(spark, target)
    events = with_event_time(read_input(spark, data_dir, "sent_events")).dropna(
        subset=list(USER_MOVIE_KEY)
    )
    initial_events = events.filter(col("sent_at") < lit(first_load_at))
    warehouse.replace(
        DAILY_MOVIE_RANKING,
        daily_movie_ranking(sessionize(initial_events, "event_time")),
    )
    refresh_ranking(warehouse, events, day, "event_time")
    return warehouse.read(DAILY_MOVIE_RANKING)
