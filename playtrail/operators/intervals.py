"""Count concurrent intervals with a sweep-line algorithm, avoiding pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    when,
    xxhash64,
)

from playtrail.functions.clock import HOUR_SEC, MICROS_PER_SEC, MINUTE_SEC
from playtrail.functions.numbers import floor_div
from playtrail.operators.grouping import fold
from playtrail.session import get_shuffle_partitions

# Pre-aggregating ties costs an extra shuffle, so it should at least halve some partition's rows.
_ENDPOINTS_PER_INSTANT_THRESHOLD = 2


def has_many_ties(
    intervals: DataFrame, keys: Sequence[str], start_micros: Column, end_micros: Column
) -> bool:
    """Check if any `hourly_peaks` partition would have far more endpoints than distinct timestamps.

    This takes one pass and shuffles only counters. The result is an estimate for choosing a plan.
    """
    partition_id = pmod(
        F.hash(*keys, _minute_bucket()),
        lit(get_shuffle_partitions(intervals.sparkSession)),
    )
    num_timestamps = approx_count_distinct(xxhash64(*keys, "instant"))
    exceeds_threshold = count("*") > num_timestamps * _ENDPOINTS_PER_INSTANT_THRESHOLD
    endpoints = _explode_endpoints(intervals, keys, start_micros, end_micros)
    return (
        not endpoints.groupBy(partition_id)
        .agg(exceeds_threshold.alias("is_tied"))
        .filter("is_tied")
        .isEmpty()
    )


def hourly_peaks(
    intervals: DataFrame,
    keys: Sequence[str],
    start_micros: Column,
    end_micros: Column,
    fold_ties: bool = True,
) -> DataFrame:
    """Return peak concurrency, measured at interval starts, per key and UTC hour with a start.

    Intervals are half-open, [start, end), and must end after they start. The result has the keys,
    `hour_start`, `begun`, `peak` and `peak_at`, the earliest timestamp of that peak.

    Each minute is swept independently, relative to the concurrency at its start. The running
    total across minutes then needs only one row per minute.

    `fold_ties` adds a shuffle to pre-aggregate endpoints with the same timestamp, so that a hot
    timestamp does not skew one partition. It does not affect the result.
    """
    endpoints = _explode_endpoints(intervals, keys, start_micros, end_micros)
    if fold_ties:
        endpoints = fold(
            endpoints, [*keys, "instant"], {"change": F.sum, "begun": F.sum}
        )
    # Set the partition count: endpoints compress so well that Spark would coalesce the partitions.
    repartitioned = endpoints.repartition(
        get_shuffle_partitions(intervals.sparkSession), *keys, _minute_bucket()
    )
    # Derive the minute after repartitioning to avoid shuffling an extra column.
    bucketed = repartitioned.withColumn("minute", _minute_bucket())
    # The default frame includes ties, so rows at one timestamp get the total after all of them.
    minute_window = Window.partitionBy(*keys, "minute").orderBy("instant")
    minute_stats = (
        bucketed.withColumn("level", F.sum("change").over(minute_window))
        .groupBy(*keys, "minute")
        .agg(F.sum("change").alias("change"), *_peak_aggregates())
    )
    running_total = F.sum("change").over(Window.partitionBy(*keys).orderBy("minute"))
    hour = floor_div(col("minute"), HOUR_SEC // MINUTE_SEC)
    hour_stats = (
        minute_stats.withColumn("level", running_total - col("change") + col("level"))
        .filter(col("begun") > 0)
        .groupBy(*keys, timestamp_seconds(hour * HOUR_SEC).alias("hour_start"))
        .agg(*_peak_aggregates())
    )
    peak_at = timestamp_micros("instant").alias("peak_at")
    return hour_stats.select(
        *keys, "hour_start", "begun", col("level").alias("peak"), peak_at
    )


def _explode_endpoints(
    intervals: DataFrame, keys: Sequence[str], start_micros: Column, end_micros: Column
) -> DataFrame:
    """Return one row per endpoint: its `instant`, concurrency `change` and start flag `begun`."""
    endpoints = array(
        struct(
            start_micros.alias("instant"), lit(1).alias("change"), lit(1).alias("begun")
        ),
        struct(
            end_micros.alias("instant"), lit(-1).alias("change"), lit(0).alias("begun")
        ),
    )
    return intervals.select(*keys, inline(endpoints))


def _minute_bucket() -> Column:
    return floor_div(col("instant"), MINUTE_SEC * MICROS_PER_SEC)


def _peak_aggregates() -> list[Column]:
    """Return aggregates for start count, peak concurrency at a start and earliest peak time."""
    has_start = col("begun") > 0
    peak_sort_key = struct((-col("level")).alias("depth"), "instant")
    return [
        F.sum("begun").alias("begun"),
        F.max(when(has_start, col("level"))).alias("level"),
        min_by("instant", when(has_start, peak_sort_key)).alias("instant"),
    ]
