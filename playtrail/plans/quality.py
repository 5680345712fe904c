"""Data quality reports on the raw inputs and the event log."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from playtrail.functions.cells import parse_integer
from playtrail.functions.clock import utc_date
from playtrail.functions.numbers import total
from playtrail.ingest.catalog import read_dataset_movies
from playtrail.operators.constraints import find_orphan_keys, repeated_keys
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.plans.movies import distinct_genres
from playtrail.plans.sessions import run_sessionize
from playtrail.schemas import EVENTS, USER_MOVIE_KEY
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize

OPTIONAL_EVENT_COLUMNS = tuple(
    name for name in EVENTS.columns if name not in EVENTS.required
)
# Input tables whose `movie_id` is a foreign key to the catalog.
MOVIE_CHILD_TABLES = ("catalog_links", "metadata_fetches", "user_tags", "user_ratings")

_TASKS_PER_SKETCH_MERGE = 1000


def check_foreign_keys(tables: Mapping[str, DataFrame], movies: DataFrame) -> DataFrame:
    """Count `orphan_rows` per table for each `movie_id` that is missing from `movies`."""
    references = union_by_name(
        df.select(lit(name).alias("table_name"), "movie_id")
        for name, df in tables.items()
    )
    orphans = find_orphan_keys(references, movies, "movie_id")
    return orphans.select("table_name", "movie_id", "orphan_rows")


def check_unique_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count total and distinct rows for each duplicate key in each table."""
    return union_by_name(
        repeated_keys(df, key_columns).select(
            lit(name).alias("table_name"),
            concat_ws(":", *key_columns).alias("key_text"),
            "row_count",
            "variants",
        )
        for name, (df, key_columns) in tables.items()
    )


def daily_null_check(
    events: DataFrame, columns: Sequence[str] = OPTIONAL_EVENT_COLUMNS
) -> DataFrame:
    """Compute each column's null count and null rate for every UTC date that has events."""
    daily = events.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    counts = daily.unpivot(
        ["event_date", "row_count"], list(columns), "column_name", "null_count"
    )
    share = (col("null_count") / col("row_count")).alias("null_share")
    return counts.select("event_date", "column_name", "row_count", "null_count", share)


def detect_catalog_drift(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return watched movies that are missing from the catalog or have mismatched events.

    An event is a mismatch if its title differs from the catalog title, or its genre is not among
    the movie's catalog genres. Strings are compared exactly.
    """
    event_counts = events.groupBy("movie_id", "movie_title", "genre").count()
    catalog = movies.select(
        "movie_id", "title", coalesce(distinct_genres(), array()).alias("known_genres")
    )
    count = col("count")
    title_mismatch = col("movie_title") != col("title")
    genre_mismatch = ~array_contains("known_genres", col("genre"))
    return (
        lookup(event_counts, catalog, ["movie_id"])
        .groupBy("movie_id", isnotnull("title").alias("is_listed"))
        .agg(
            F.sum(count).alias("event_count"),
            total(when(title_mismatch, count)).alias("title_mismatches"),
            total(when(genre_mismatch, count)).alias("genre_mismatches"),
        )
        .filter(
            ~col("is_listed") | (col("title_mismatches") + col("genre_mismatches") > 0)
        )
    )


def flag_count_anomalies(
    counts: DataFrame,
    days: int = 7,
    min_days: int = 3,
    tolerance: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Flag dates whose `session_count` deviates from the trailing mean by more than `tolerance`.

    `tolerance` is a fraction of that mean. `counts` may have any number of rows per `trend_date`;
    missing dates within its range count as 0. `baseline` is the mean over the previous `days`
    dates. With fewer than `min_days` of history, it is null and the date is not flagged.
    """
    daily = counts.groupBy("trend_date").agg(F.sum("session_count").alias("sessions"))
    daily = materialize(daily, "daily-counts")
    date_range = daily.agg(
        sequence(F.min("trend_date"), F.max("trend_date")).alias("dates")
    )
    date_spine = date_range.select(
        explode("dates").alias("trend_date"), lit(1).alias("dates")
    )

    # Each date contributes to its own count (age 0) and to the baseline of the next `days` dates.
    age = col("age")
    rolling_totals = (
        union_by_name([daily, date_spine])
        .withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("trend_date", age).alias("trend_date"))
        .agg(
            total(when(age == 0, col("sessions"))).alias("session_count"),
            total(when(age > 0, col("sessions"))).alias("past_sessions"),
            total(when(age > 0, col("dates"))).alias("past_dates"),
            F.min(age).alias("age"),
        )
        .filter(age == 0)
    )
    past_sessions = col("past_sessions")
    past_dates = col("past_dates")
    has_baseline = past_dates >= max(min_days, 1)
    deviation = F.abs(col("session_count") * past_dates - past_sessions)
    exceeds_tolerance = (
        deviation * tolerance.denominator > past_sessions * tolerance.numerator
    )
    return rolling_totals.select(
        "trend_date",
        "session_count",
        when(has_baseline, past_sessions / past_dates).alias("baseline"),
        (has_baseline & exceeds_tolerance).alias("is_anomaly"),
    )


def find_hot_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and movies with at least `min_share` of all events, using bounded memory.

    Frequent-item sketches estimate each key's share to within `min_share / 10`. The cutoff is
    `0.75 * min_share`, so every key at or above `min_share` is returned and none below half of it
    is. Each task emits one sketch per key kind, and the sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(30 / min_share)
    top_k = math.ceil(2 / min_share)
    keys = events.select(col("user_id").alias("user"), col("movie_id").alias("movie"))
    merge_group = floor(spark_partition_id() / _TASKS_PER_SKETCH_MERGE)
    sketches = (
        keys.unpivot([], keys.columns, "key_kind", "key_id")
        .withColumn("merge_group", merge_group)
        .groupBy("key_kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
    )
    top_keys = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        sketches.groupBy("key_kind")
        .agg(top_keys.alias("top"), F.sum("events").alias("total_events"))
        .select(
            "key_kind", inline("top").alias("key_id", "event_estimate"), "total_events"
        )
        .filter(col("event_estimate") >= col("total_events") * min_share * 0.75)
    )


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids that other inputs reference but that are missing from the catalog."""
    tables = {name: read_input(spark, data_dir, name) for name in MOVIE_CHILD_TABLES}
    return check_foreign_keys(tables, read_dataset_movies(spark, data_dir))


def run_check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw events, movies, links and ratings."""

    def read_data_columns(table: str) -> DataFrame:
        return read_input(spark, data_dir, table).drop("row_id", "source_file")

    events = read_data_columns("event_csv_rows").withColumn(
        "event_id", parse_integer(col("event_id"))
    )
    return check_unique_keys(
        {
            "event_csv_rows": (events, ["event_id"]),
            "catalog_movies": (read_data_columns("catalog_movies"), ["movie_id"]),
            "catalog_links": (read_data_columns("catalog_links"), ["movie_id"]),
            "user_ratings": (read_data_columns("user_ratings"), USER_MOVIE_KEY),
        }
    )


def run_daily_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily null rates to detect when a player stops sending a field."""
    return daily_null_check(read_input(spark, data_dir, "viewing_events"))


def run_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose events do not match the catalog."""
    events = read_input(spark, data_dir, "viewing_events")
    return detect_catalog_drift(events, read_dataset_movies(spark, data_dir))


def run_count_anomalies(
    spark: SparkSession, data_dir: str, tolerance: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Detect outages and duplicate loads from sudden changes in the daily session count."""
    sessions = run_sessionize(spark, data_dir).select(
        utc_date("start_ts").alias("trend_date"), lit(1).alias("session_count")
    )
    return flag_count_anomalies(sessions, tolerance=tolerance)


def run_approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot user and movie keys that would skew a topic or a shuffle."""
    return find_hot_keys(read_input(spark, data_dir, "viewing_events"), min_share)
