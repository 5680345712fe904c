"""Event transitions and watch coverage, derived from consecutive events in a logged session."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    when,
    zeroifnull,
)

from playtrail.functions.clock import MICROS_PER_SEC, micros_between
from playtrail.operators.grouping import fold
from playtrail.operators.ordered import Lag, preceding_frame, scan
from playtrail.plans.logged_sessions import LOGGED_SESSION_KEY
from playtrail.schemas import EVENT_ORDER, USER_MOVIE_KEY
from playtrail.sources.dataset import read_input


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean wait of each event type transition within sessions."""
    wait_micros = micros_between("previous.event_timestamp", "event_timestamp")
    session_events = events.select(*LOGGED_SESSION_KEY, *EVENT_ORDER, "event_type")
    previous = Lag(["event_type", "event_timestamp"])
    transitions = (
        scan(session_events, LOGGED_SESSION_KEY, EVENT_ORDER, {"previous": previous})
        .filter(isnotnull("previous"))
        .withColumns(
            {"from_type": col("previous.event_type"), "to_type": col("event_type")}
        )
        .groupBy("from_type", "to_type")
        .agg(
            count("*").alias("transition_count"),
            (avg(wait_micros) / MICROS_PER_SEC).alias("mean_wait_sec"),
        )
    )
    outgoing_count = F.sum("transition_count").over(Window.partitionBy("from_type"))
    share = (col("transition_count") / outgoing_count).alias("share")
    return transitions.select(
        "from_type", "to_type", "transition_count", share, "mean_wait_sec"
    )


def _is_continuous_playback(prev_position: Column, was_paused: Column) -> Column:
    """Return whether the position advanced from `prev_position` without a pause or seek."""
    return (col("position_sec") > prev_position) & ~was_paused & ~col("is_seek")


class _PlaybackRunStart:
    """A `scan` step that finds the start position of the current continuous playback run.

    Splitting a run does not change the seconds it covers, so each block of a large session starts
    a new run and no state is carried between blocks.
    """

    def within(self, window: WindowSpec) -> Column:
        position = col("position_sec")
        prev_position = lag("position_sec").over(window)
        continues_run = (position == prev_position) | _is_continuous_playback(
            prev_position, lag("is_pause").over(window)
        )
        run_start = when(continues_run, None).otherwise(position)
        return last(run_start, ignorenulls=True).over(preceding_frame(window))

    def summary(self, order: Column) -> Column:
        return lit(None)

    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        return summary

    def resume(self, block_result: Column, carry: Column) -> Column:
        return block_result


def _played_intervals(events: DataFrame) -> DataFrame:
    """Return the seconds `played` from the previous event up to `to_sec`, or nulls if none were.

    `from_sec` is the start of the continuous playback run that the interval extends. Events without
    a position are scanned as a separate group, so they do not interrupt a run.
    """
    position = col("position_sec")
    prev_position = col("previous.position_sec")
    # Keep columns that repeat within a session adjacent so that the shuffled rows compress well.
    projected = events.select(
        *LOGGED_SESSION_KEY,
        "duration_sec",
        (position >= 0).alias("has_position"),
        (col("event_type") == "pause").alias("is_pause"),
        (col("event_type") == "seek").alias("is_seek"),
        position,
        *EVENT_ORDER,
    )
    steps = {
        "previous": Lag(["is_pause", "position_sec"]),
        "run_start": _PlaybackRunStart(),
    }
    with_previous = scan(
        projected, [*LOGGED_SESSION_KEY, "has_position"], EVENT_ORDER, steps
    )
    is_played = col("has_position") & _is_continuous_playback(
        prev_position, col("previous.is_pause")
    )
    return with_previous.select(
        *USER_MOVIE_KEY,
        "duration_sec",
        when(is_played, coalesce("run_start", prev_position)).alias("from_sec"),
        when(is_played, position).alias("to_sec"),
        when(is_played, position - prev_position).alias("played"),
    )


def watched_coverage(events: DataFrame) -> DataFrame:
    """Compute seconds played, distinct seconds covered and the coverage ratio per user and movie.

    Intervals are pre-aggregated by run start position, so each run is shuffled as one row. The
    number of rows in each user's window is then bounded by the movie's length rather than by the
    number of events.
    """
    runs = (
        _played_intervals(events)
        .groupBy(*USER_MOVIE_KEY, "from_sec")
        .agg(
            F.max("duration_sec").alias("duration"),
            F.sum("played").alias("played"),
            F.max("to_sec").alias("to_sec"),
        )
    )
    prev_max_end = F.max("to_sec").over(
        preceding_frame(Window.partitionBy(*USER_MOVIE_KEY).orderBy("from_sec"))
    )
    newly_covered = greatest(col("to_sec") - greatest("from_sec", prev_max_end), lit(0))
    aggregations = {"played": F.sum, "covered": F.sum, "duration": F.max}
    totals = fold(
        runs.withColumn("covered", newly_covered), USER_MOVIE_KEY, aggregations
    )
    coverage = least(zeroifnull("covered").cast("double") / col("duration"), lit(1.0))
    return totals.select(
        *USER_MOVIE_KEY,
        zeroifnull("played").cast("decimal(20,1)").alias("played_sec"),
        zeroifnull("covered").cast("decimal(20,1)").alias("covered_sec"),
        when(col("duration") > 0, coverage).alias("coverage"),
    )


def run_event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize viewer transitions between playing, pausing, seeking and leaving."""
    return event_transitions(read_input(spark, data_dir, "viewing_events"))


def run_watched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each movie each user watched, excluding skipped intervals."""
    return watched_coverage(read_input(spark, data_dir, "viewing_events"))
