"""Sessionize viewing events and maintain the sessions table. Most other metrics count sessions.

A session is one user's events on one movie, split wherever inactivity exceeds the session gap.
The player's own session labels are ignored, and no event type ends a session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    min_by,
    percentile_approx,
    unix_micros,
)

from playtrail.functions.clock import (
    MINUTE_SEC,
    DateRange,
    start_of_day,
    add_seconds,
    time_id_sort_key,
    whole_seconds_between,
)
from playtrail.functions.numbers import completion_ratio
from playtrail.ingest.catalog import read_dataset_movies
from playtrail.ingest.messages import decode_messages, with_event_time
from playtrail.operators.grouping import fold, last_per_key
from playtrail.operators.intervals import hourly_peaks
from playtrail.operators.joins import lookup
from playtrail.operators.sessions import (
    SESSION_GAP_SEC,
    SPAN_AGGREGATIONS,
    aggregate_by_slot,
    merge_spans,
    number_sessions,
)
from playtrail.plans.movies import Catalog, load_dataset_catalog
from playtrail.plans.session_ids import (
    session_id,
    read_collision_candidates,
    with_unique_ids,
)
from playtrail.schemas import EVENT_ORDER, USER_MOVIE_KEY, SESSION_KEY, SESSIONS
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import ScratchTable, materialize
from playtrail.sources.warehouse import Warehouse

OUTCOME_AGGREGATIONS = {"event_count": F.sum, "completed": bool_or}
SESSION_AGGREGATIONS = {**OUTCOME_AGGREGATIONS, "max_position_sec": F.max}


def is_event(event_type: str) -> Column:
    """Return a null-safe predicate that matches exactly this event type."""
    return col("event_type").eqNullSafe(event_type)


def events_to_spans(events: DataFrame, time_column: str) -> DataFrame:
    """Convert each event to a single-event span that can be merged with `SESSION_AGGREGATIONS`."""
    return events.withColumns(
        {
            "start_ts": col(time_column),
            "end_ts": col(time_column),
            "event_count": lit(1).cast("bigint"),
            "completed": is_event("complete"),
            "max_position_sec": col("position_sec"),
        }
    )


def sessionize(
    events: DataFrame,
    time_column: str = "event_timestamp",
    keys: Sequence[str] = USER_MOVIE_KEY,
    gap_sec: int = SESSION_GAP_SEC,
) -> DataFrame:
    """Return one row per session, with its first and last event time and the metrics below.

    `event_count` includes duplicate events, `completed` is true if any event is a `complete`,
    and `max_position_sec` is the furthest position reached rather than the last.
    """
    return merge_spans(
        events_to_spans(events, time_column), keys, SESSION_AGGREGATIONS, gap_sec
    )


def sessions_starting_on(
    events: DataFrame,
    dates: DateRange,
    time_column: str = "event_timestamp",
    gap_sec: int = SESSION_GAP_SEC,
) -> DataFrame:
    """Return the full sessions that start within `dates`, reading only as much log as needed.

    A lookback of one session gap identifies sessions that started earlier. Session length is
    unbounded, so the lookahead grows exponentially until no session is truncated.
    """
    lower_bound = add_seconds(start_of_day(dates.first), -gap_sec)
    lookahead_days = 1
    while True:
        upper_bound = start_of_day(dates.last, plus_days=1 + lookahead_days)
        events_in_range = events.filter(
            (col(time_column) >= lower_bound) & (col(time_column) < upper_bound)
        )
        sessions = sessionize(events_in_range, time_column, gap_sec=gap_sec).filter(
            dates.holds_time("start_ts")
        )
        sessions = materialize(sessions, "daily-sessions")
        if sessions.filter(
            col("end_ts") >= add_seconds(upper_bound, -gap_sec)
        ).isEmpty():
            return sessions
        lookahead_days *= 8


def _completion_rate() -> Column:
    runtime_sec = col("runtime_min").cast("bigint") * MINUTE_SEC
    return completion_ratio(col("max_position_sec"), runtime_sec, digits=3)


def enrich_sessions(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's `genre_list` (null for unknown movies) and a stable `session_id`."""
    with_genres = lookup(
        sessions, movies.select("movie_id", "genre_list"), ["movie_id"]
    )
    return with_genres.withColumn("session_id", session_id())


def with_completion_rate(sessions: DataFrame, runtimes: DataFrame) -> DataFrame:
    """Add `completion_rate`: the furthest position as a fraction of the movie's `runtime_min`."""
    with_runtimes = lookup(
        sessions, runtimes.select("movie_id", "runtime_min"), ["movie_id"]
    )
    return with_runtimes.withColumn("completion_rate", _completion_rate())


def session_records(sessions: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich sessions, add the ingestion time and conform them to the sessions table schema."""
    # Use a single join: Spark will not split a skewed movie partition when two joins share a shuffle.
    movie_attributes = catalog.movies.select("movie_id", "genre_list").join(
        catalog.runtimes.select("movie_id", "runtime_min"), "movie_id", "full"
    )
    derived_columns = {
        "session_id": session_id(),
        "completion_rate": _completion_rate(),
        "ingested_at": current_timestamp(),
    }
    return SESSIONS.conform(
        lookup(sessions, movie_attributes, ["movie_id"]).withColumns(derived_columns)
    )


def build_sessions_table(
    events: DataFrame,
    catalog: Catalog,
    warehouse: Warehouse,
    gap_sec: int = SESSION_GAP_SEC,
    dates: DateRange | None = None,
) -> None:
    """Rebuild the sessions table from the full event log, assigning each session a unique id.

    If `dates` is given, only sessions that start in that range are computed and overwritten.
    """
    if dates:
        sessions = sessions_starting_on(events, dates, gap_sec=gap_sec)
    else:
        sessions = sessionize(events, gap_sec=gap_sec)
    records = materialize(session_records(sessions, catalog), "sessions")
    records = with_unique_ids(records, read_collision_candidates(records, warehouse))
    warehouse.replace(
        SESSIONS, records, dates.holds_date("start_date") if dates else None
    )


class SessionWriter:
    """Upserts into a target's sessions table, reusing scratch tables across calls."""

    def __init__(self, target: Target):
        self._target = target
        self._records = ScratchTable(target.spark, "session-records")
        self._changes = ScratchTable(target.spark, "session-changes")

    def upsert(self, sessions: DataFrame, catalog: Catalog) -> None:
        """Upsert `sessions`, which must have one row per key, skipping unchanged rows.

        Only stored sessions in the same hour range are read for comparison.
        """
        records = self._records.fill(session_records(sessions, catalog))
        existing = read_collision_candidates(records, self._target).drop("ingested_at")
        changed = lookup(
            with_unique_ids(records, existing), existing, existing.columns, "left_anti"
        )
        changed = self._changes.fill(changed)
        if not changed.isEmpty():
            self._target.upsert(SESSIONS, changed)


def upsert_sessions(
    sessions: DataFrame, catalog: Catalog, warehouse: Warehouse
) -> None:
    """Deduplicate sessions, such as staged ones, and upsert them into the sessions table.

    Sessions with a null key column are dropped. For duplicate keys, which a database staging table
    may contain after a failure, the session with the most events is kept.
    """
    valid_sessions = sessions.dropna(subset=list(SESSION_KEY))
    deduplicated = last_per_key(valid_sessions, SESSION_KEY, ["event_count", "end_ts"])
    SessionWriter(warehouse).upsert(deduplicated, catalog)


def user_sittings(events: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Sessionize by user only, with watched and completed movie counts and the first and last movie.

    Sittings are computed on one row per user and time slot, then joined back to the movies in
    those slots, so an account that plays the whole catalog at once is never sorted in one task.
    """
    sort_key = time_id_sort_key(*EVENT_ORDER)
    spans = events_to_spans(events, "event_timestamp").withColumns(
        {"first": sort_key, "last": sort_key}
    )
    aggregations = {**OUTCOME_AGGREGATIONS, "first": F.min, "last": F.max}
    movie_slots = materialize(
        aggregate_by_slot(spans, USER_MOVIE_KEY, aggregations, gap_sec), "movie-slots"
    )

    user_slots = aggregate_by_slot(movie_slots, ["user_id"], {}, gap_sec)
    sittings = number_sessions(user_slots, ["user_id"], gap_sec).drop(
        *SPAN_AGGREGATIONS
    )
    sessionized_slots = lookup(movie_slots, sittings, ["user_id", "slot"], "inner")
    return (
        fold(
            sessionized_slots,
            [*USER_MOVIE_KEY, "session_no"],
            {**SPAN_AGGREGATIONS, **aggregations},
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            count("*").alias("movie_count"),
            count_if("completed").alias("completed_movies"),
            min_by("movie_id", "first").alias("first_movie_id"),
            max_by("movie_id", "last").alias("last_movie_id"),
        )
        .drop("session_no")
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrency per UTC hour in which sessions start, measured at those starts.

    A session is active from its first to its last event, inclusive.
    """
    peaks = hourly_peaks(
        sessions, [], unix_micros("start_ts"), unix_micros("end_ts") + 1
    )
    return peaks.withColumnsRenamed(
        {"begun": "sessions_started", "peak": "peak_sessions"}
    )


def session_length_quantiles(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentile session length per movie, in whole seconds.

    The rank error is at most 1/`accuracy` of the movie's sessions, which bounds memory usage.
    """
    length_sec = whole_seconds_between("start_ts", "end_ts")
    quantiles = percentile_approx(length_sec, [0.25, 0.5, 0.9], accuracy)
    return sessions.groupBy("movie_id").agg(
        count("*").alias("session_count"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(("p25_sec", "p50_sec", "p90_sec"))
        ),
    )


def run_sessionize(
    spark: SparkSession, data_dir: str, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Sessionize the full event log by user and movie."""
    return sessionize(read_input(spark, data_dir, "viewing_events"), gap_sec=gap_sec)


def run_enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each session with a stable id and its movie's genres."""
    return enrich_sessions(
        run_sessionize(spark, data_dir), read_dataset_movies(spark, data_dir)
    )


def run_session_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the movie's runtime that each session reached."""
    runtimes = load_dataset_catalog(spark, data_dir).runtimes
    sessions = with_completion_rate(run_sessionize(spark, data_dir), runtimes)
    return sessions.select(
        *SESSION_KEY, "max_position_sec", "runtime_min", "completion_rate"
    )


def run_build_sessions_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild the sessions table, e.g. after the session gap or the catalog changes."""
    warehouse = Warehouse.at(spark, target)
    events = read_input(spark, data_dir, "viewing_events")
    catalog = load_dataset_catalog(spark, data_dir)
    build_sessions_table(events, catalog, warehouse)
    return warehouse.read(SESSIONS).drop("ingested_at")


def run_upsert_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert sessions from received messages, then correct them from the producer's sent events."""
    warehouse = Warehouse.at(spark, target)
    catalog = load_dataset_catalog(spark, data_dir)
    received = decode_messages(read_input(spark, data_dir, "topic_messages"))
    sent = with_event_time(read_input(spark, data_dir, "sent_events"))
    for events in (received, sent):
        upsert_sessions(sessionize(events, "event_time"), catalog, warehouse)
    return warehouse.read(SESSIONS).drop("ingested_at")


def run_user_sittings(
    spark: SparkSession, data_dir: str, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Group the event log into sittings: user-level sessions that may span several movies."""
    return user_sittings(read_input(spark, data_dir, "viewing_events"), gap_sec)


def run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly peak session concurrency for capacity planning."""
    return peak_concurrency(run_sessionize(spark, data_dir))


def run_approx_session_length_quantiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate session length quantiles for each movie."""
    return session_length_quantiles(run_sessionize(spark, data_dir))
