"""Audience metrics: active users, retention and cohorts.

A user is active on a UTC date if they have any event on it. Each job first deduplicates the log to
one row per user and date or week, so per-user sorts are bounded by the number of dates or weeks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    trunc,
    unix_date,
    when,
)

from playtrail.functions.clock import DateRange, utc_date, week_start
from playtrail.functions.numbers import floor_div, total
from playtrail.schemas import Table, by_date
from playtrail.sources.dataset import read_input
from playtrail.sources.warehouse import Warehouse

ACTIVE_PERIODS_DAYS = (1, 7, 28)
# A user counts as returning if their previous activity was more than this many days earlier.
INACTIVITY_DAYS = 7

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14

VIEWER_SKETCHES = Table(
    "daily_viewer_sketches",
    {
        "event_date": "date",
        "genre": "string",
        "event_count": "bigint",
        "viewers": "binary",
    },
    key=("event_date", "genre"),
    partitioning=by_date("event_date"),
)


def _active_days(events: DataFrame) -> DataFrame:
    return events.select(
        "user_id", utc_date("event_timestamp").alias("activity_date")
    ).distinct()


def daily_retention(
    events: DataFrame, days: int = 1, log_goes_on: bool = False
) -> DataFrame:
    """Compute active users per date and how many of them are active again `days` days later.

    Retention is null rather than 0 when that later date is past the log's last date. Set
    `log_goes_on` to skip this check when `events` is only the start of a longer log.
    """
    user_window = Window.partitionBy("user_id").orderBy(unix_date("activity_date"))
    daily = (
        _active_days(events)
        .withColumn("comes_back", count("*").over(user_window.rangeBetween(days, days)))
        .groupBy("activity_date")
        .agg(
            count("*").alias("active_users"),
            F.sum("comes_back").alias("retained_users"),
        )
    )
    last_date = F.max("activity_date").over(Window.partitionBy())
    is_observable = lit(log_goes_on) | (date_add("activity_date", days) <= last_date)
    daily = daily.withColumn(
        "retained_users", when(is_observable, col("retained_users"))
    )
    return daily.withColumn(
        "retention_rate", col("retained_users") / col("active_users")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active UTC week."""
    user_weeks = events.select(
        "user_id", week_start("event_timestamp").alias("week")
    ).distinct()
    weeks_since = floor_div(date_diff("week", "cohort_week"), 7).cast("int")
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention_rate"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1, 7 and 28-day active, new and returning user counts per date with events.

    On any date, a user is counted only through their latest active day, so each active day covers
    the dates until that user's next one. Rows covering the same date range are aggregated before
    being exploded into individual dates. This avoids a distinct count per period.
    """
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    days_since_previous = date_diff(
        "activity_date", lag("activity_date").over(user_window)
    )
    days_to_next = date_diff(lead("activity_date").over(user_window), "activity_date")
    covered_days = least(days_to_next, lit(max(ACTIVE_PERIODS_DAYS)))
    counts_by_range = (
        _active_days(events)
        .withColumns({"days_away": days_since_previous, "covered_days": covered_days})
        .groupBy("activity_date", "covered_days")
        .agg(
            count("*").alias("users"),
            count_if(isnull("days_away")).alias("new_users"),
            count_if(col("days_away") > INACTIVITY_DAYS).alias("returning_users"),
        )
    )
    day_offset = col("age")
    return (
        counts_by_range.withColumn(
            "age", explode(sequence(lit(0), col("covered_days") - 1))
        )
        .groupBy(date_add("activity_date", day_offset).alias("activity_date"))
        .agg(
            *(
                total(when(day_offset < period, col("users"))).alias(
                    f"active_{period}d"
                )
                for period in ACTIVE_PERIODS_DAYS
            ),
            total(when(day_offset == 0, col("new_users"))).alias("new_users"),
            total(when(day_offset == 0, col("returning_users"))).alias(
                "returning_users"
            ),
        )
        .filter(col("active_1d") > 0)
    )


def refresh_viewer_sketches(
    events: DataFrame, warehouse: Warehouse, dates: DateRange | None = None
) -> None:
    """Overwrite the HyperLogLog viewer sketches per date and genre, limited to `dates` if given."""
    if dates:
        events = events.filter(dates.holds_time("event_timestamp"))
    genre = coalesce("genre", lit("unknown")).alias("genre")
    sketches = events.groupBy(
        utc_date("event_timestamp").alias("event_date"), genre
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("viewers"),
    )
    warehouse.replace(
        VIEWER_SKETCHES, sketches, dates.holds_date("event_date") if dates else None
    )


def unique_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per genre by day, week and month by merging the daily sketches."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "month": trunc("event_date", "month"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "genre")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("viewers_estimate"),
        )
    )


def run_daily_retention(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Compute day-N user retention for each date (next-day by default)."""
    return daily_retention(read_input(spark, data_dir, "viewing_events"), days)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts grouped by first active week."""
    return cohort_retention(read_input(spark, data_dir, "viewing_events"))


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1, 7 and 28-day active users, along with new and returning users."""
    return rolling_active_users(read_input(spark, data_dir, "viewing_events"))


def run_approx_unique_viewers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the daily viewer sketches and estimate distinct viewers from them."""
    warehouse = Warehouse.at(spark, target)
    refresh_viewer_sketches(read_input(spark, data_dir, "viewing_events"), warehouse)
    return unique_viewers(warehouse.read(VIEWER_SKETCHES))
