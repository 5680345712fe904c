"""Segment heatmaps that identify the most watched parts of each movie."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    zeroifnull,
)

from playtrail.ingest.summaries import load_summary_lines
from playtrail.schemas import HEATMAP
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

# A segment is a peak if its count is at least this multiple of the movie's mean per watched segment.
PEAK_FACTOR = Fraction(3, 2)


def segment_counts(events: DataFrame) -> DataFrame:
    """Count events per movie and watched segment, keeping the maximum title and genre."""
    # Pre-aggregate so the slower string max runs once per title/genre variant, not once per event.
    variant_counts = (
        events.filter(isnotnull("segment_index"))
        .groupBy(*HEATMAP.key, "movie_title", "genre")
        .count()
    )
    return variant_counts.groupBy(*HEATMAP.key).agg(
        F.max("movie_title").alias("movie_title"),
        F.max("genre").alias("genre"),
        F.sum("count").alias("watch_count"),
    )


def flag_peak_segments(
    segments: DataFrame, factor: Fraction = PEAK_FACTOR
) -> DataFrame:
    """Set `is_peak_segment`, given one `watch_count` row per movie and segment.

    The comparison uses integer arithmetic, so it is exact. Each window partition has one row per
    segment, so its size depends on the movie's length rather than its viewer count.
    """
    movie_window = Window.partitionBy("movie_id")
    scaled_count = (
        col("watch_count") * count("*").over(movie_window) * factor.denominator
    )
    is_peak = scaled_count >= F.sum("watch_count").over(movie_window) * factor.numerator
    return segments.withColumn("is_peak_segment", is_peak).select(*HEATMAP.columns)


def segment_heatmap(events: DataFrame, factor: Fraction = PEAK_FACTOR) -> DataFrame:
    """Build the heatmap from an event log. All event types are counted, including retries."""
    return flag_peak_segments(segment_counts(events), factor)


def select_peak_segments(
    heatmap: DataFrame, movie_ids: Collection[int] | None = None
) -> DataFrame:
    """Select peak segments, optionally by movie. Both filters are pushed down for a stored heatmap."""
    peaks = heatmap.filter("is_peak_segment").drop("is_peak_segment")
    return (
        peaks
        if movie_ids is None
        else peaks.filter(col("movie_id").isin(list(movie_ids)))
    )


def peak_segment_ranges(heatmap: DataFrame) -> DataFrame:
    """Merge consecutive peak segments into ranges, each with its most watched segment."""
    # Gaps and islands: the index minus the row number is constant across consecutive indexes.
    row_number = F.row_number().over(
        Window.partitionBy("movie_id").orderBy("segment_index")
    )
    most_watched_first = struct((-col("watch_count")).alias("rarity"), "segment_index")
    return (
        select_peak_segments(heatmap)
        .withColumn("run", col("segment_index").cast("bigint") - row_number)
        .groupBy("movie_id", "run")
        .agg(
            F.min("segment_index").alias("first_segment"),
            F.max("segment_index").alias("last_segment"),
            F.sum("watch_count").alias("watch_count"),
            min_by("segment_index", most_watched_first).alias("top_segment"),
        )
        .drop("run")
    )


def merge_segment_counts(
    existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Add new counts to existing ones. A non-null new title or genre overwrites the old value."""
    joined = existing_counts.alias("old").join(
        new_counts.alias("new"), list(HEATMAP.key), "full"
    )
    return joined.select(
        *HEATMAP.key,
        coalesce("new.movie_title", "old.movie_title").alias("movie_title"),
        coalesce("new.genre", "old.genre").alias("genre"),
        (zeroifnull("old.watch_count") + zeroifnull("new.watch_count")).alias(
            "watch_count"
        ),
    )


def merge_heatmap_increment(
    warehouse: Warehouse,
    events: DataFrame,
    increment_id: str,
    factor: Fraction = PEAK_FACTOR,
) -> bool:
    """Merge new events into the stored heatmap and recompute peak flags for the affected movies.

    Other movies are unchanged. Idempotent: returns False without making changes if
    `increment_id` has already been merged.
    """

    def compute_changes() -> tuple[DataFrame, DataFrame]:
        new_counts = materialize(segment_counts(events), "segment-counts")
        affected_movies = new_counts.select("movie_id").distinct()
        existing_counts = warehouse.read(HEATMAP).join(
            affected_movies, "movie_id", "left_semi"
        )
        return existing_counts, flag_peak_segments(
            merge_segment_counts(existing_counts, new_counts), factor
        )

    return warehouse.apply_once(HEATMAP, increment_id, compute_changes)


def _load_delivered_heatmap(data_dir: str, warehouse: Warehouse) -> DataFrame:
    lines = read_input(warehouse.spark, data_dir, "summary_csv_lines")
    load_summary_lines(lines, HEATMAP, warehouse)
    return warehouse.read(HEATMAP)


def run_segment_heatmap(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    factor: Fraction = PEAK_FACTOR,
) -> DataFrame:
    """Build and store the heatmap from the event log."""
    heatmap = segment_heatmap(read_input(spark, data_dir, "viewing_events"), factor)
    return Warehouse.at(spark, target).store(HEATMAP, heatmap)


def run_flag_peak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the upstream heatmap's peak flags using this library's threshold."""
    return flag_peak_segments(
        _load_delivered_heatmap(data_dir, Warehouse.temporary(spark))
    )


def run_select_peak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the peak segments in the upstream heatmap."""
    return select_peak_segments(
        _load_delivered_heatmap(data_dir, Warehouse.temporary(spark))
    )


def run_peak_segment_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's peak segment ranges from the event log."""
    return peak_segment_ranges(
        segment_heatmap(read_input(spark, data_dir, "viewing_events"))
    )


def run_merge_heatmap_increment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the upstream heatmap and merge the event log into it as an increment."""
    warehouse = Warehouse.at(spark, target)
    _load_delivered_heatmap(data_dir, warehouse)
    merge_heatmap_increment(
        warehouse, read_input(spark, data_dir, "viewing_events"), "event-log"
    )
    return warehouse.read(HEATMAP)
