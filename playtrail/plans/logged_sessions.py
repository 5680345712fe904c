"""Build player-logged sessions and evaluate gap-based sessionization against them.

A logged session is the set of events with the same user, movie and exact `session_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from playtrail.functions.clock import MICROS_PER_SEC, micros_between, time_bucket
from playtrail.functions.numbers import total, completion_ratio
from playtrail.operators.grouping import fold, union_by_name
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import preceding_frame
from playtrail.operators.sessions import (
    SESSION_GAP_SEC,
    SPAN_AGGREGATIONS,
    aggregate_sessions,
    aggregate_by_slot,
    merge_spans,
    number_sessions,
    session_number,
    with_inactivity_gap,
)
from playtrail.plans.sessions import SESSION_AGGREGATIONS, events_to_spans, is_event
from playtrail.schemas import USER_MOVIE_KEY
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize

LOGGED_SESSION_KEY = (*USER_MOVIE_KEY, "session_id")

MATCH_CATEGORIES = ("missed", "split", "merged", "exact", "partial")
CANDIDATE_GAPS_SEC = (300, 600, 900, 1800, 3600, 7200)

_COUNT_AGGREGATION = {"event_count": F.sum}


def _marker_time(event_type: str) -> Column:
    return when(is_event(event_type), col("event_timestamp"))


def explicit_sessions(events: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per logged session, with the maximum of each string column in `label_cols`.

    A session runs from its earliest start marker to its latest end marker, falling back to its
    first or last event if a marker is missing. `completion` is the maximum position over duration.
    """
    markers = {
        "opened": _marker_time("session_start"),
        "closed": _marker_time("session_end"),
    }
    spans = events_to_spans(events, "event_timestamp").withColumns(markers)
    aggregations = {
        **SPAN_AGGREGATIONS,
        **SESSION_AGGREGATIONS,
        "opened": F.min,
        "closed": F.max,
        "duration_sec": F.max,
    }
    if label_cols:
        # A string max requires a sort, so pre-aggregate to one row per session and label variant.
        spans = fold(spans, [*LOGGED_SESSION_KEY, *label_cols], aggregations)
    return fold(
        spans, LOGGED_SESSION_KEY, {**aggregations, **dict.fromkeys(label_cols, F.max)}
    ).select(
        *LOGGED_SESSION_KEY,
        coalesce("opened", "start_ts").alias("start_ts"),
        coalesce("closed", "end_ts").alias("end_ts"),
        "event_count",
        "completed",
        completion_ratio(col("max_position_sec"), col("duration_sec"), 4).alias(
            "completion"
        ),
        *label_cols,
    )


def session_marker_audit(events: DataFrame) -> DataFrame:
    """Return logged sessions whose start or end marker is missing, duplicated or out of order.

    A single aggregation finds them. Only the few with events outside their markers are joined
    back to the event log to count those events.
    """
    event_time = col("event_timestamp")
    start_marker_ts = col("opened")
    end_marker_ts = col("closed")
    first_start = F.min(_marker_time("session_start"))
    last_end = F.max(_marker_time("session_end"))
    sessions = events.groupBy(*LOGGED_SESSION_KEY).agg(
        count("*").alias("event_count"),
        count_if(is_event("session_start")).alias("start_markers"),
        count_if(is_event("session_end")).alias("end_markers"),
        first_start.alias("opened"),
        last_end.alias("closed"),
        ((F.min(event_time) < first_start) | (F.max(event_time) > last_end)).alias(
            "has_strays"
        ),
    )
    is_invalid = (
        (col("start_markers") != 1) | (col("end_markers") != 1) | col("has_strays")
    )
    invalid_sessions = materialize(sessions.filter(is_invalid), "unsound-sessions")

    out_of_bounds_counts = (
        lookup(
            events, invalid_sessions.filter("has_strays"), LOGGED_SESSION_KEY, "inner"
        )
        .groupBy(*LOGGED_SESSION_KEY)
        .agg(
            count_if(event_time < start_marker_ts).alias("events_before_start"),
            count_if(event_time > end_marker_ts).alias("events_after_end"),
        )
    )
    audited = lookup(
        invalid_sessions.drop("opened", "closed", "has_strays"),
        out_of_bounds_counts,
        LOGGED_SESSION_KEY,
    )
    return audited.fillna(0, ["events_before_start", "events_after_end"])


def _map_slots_to_sessions(events: DataFrame, gap_sec: int) -> DataFrame:
    """Map each non-empty time slot to its gap-based session, per user and movie."""
    slots = aggregate_by_slot(
        events_to_spans(events, "event_timestamp"),
        USER_MOVIE_KEY,
        _COUNT_AGGREGATION,
        gap_sec,
    )
    session_window = Window.partitionBy(*USER_MOVIE_KEY, "session_no")
    return number_sessions(slots, USER_MOVIE_KEY, gap_sec).select(
        *USER_MOVIE_KEY,
        "slot",
        F.min("start_ts").over(session_window).alias("inferred_start"),
        F.max("end_ts").over(session_window).alias("inferred_end"),
        F.sum("event_count").over(session_window).alias("inferred_count"),
    )


def session_accuracy(events: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Count logged sessions by how they match the gap-based sessions of the same user and movie.

    The first matching category applies: `missed` (no inferred session overlaps), `split` (several
    overlap), `merged` (the overlapping session also overlaps another logged session), `exact`
    (same bounds and event count), otherwise `partial`.

    Avoids a pairwise interval join: a logged session starts at an event, so its start falls in
    exactly one inferred session, found by an equi-join on the time slot. Its end time then
    determines the overlap.
    """
    logged = explicit_sessions(events).withColumn(
        "slot", time_bucket("start_ts", gap_sec)
    )
    matched = lookup(
        logged,
        _map_slots_to_sessions(events, gap_sec),
        [*USER_MOVIE_KEY, "slot"],
        "inner",
    )

    end = col("end_ts")
    is_exact = (
        (col("start_ts") == col("inferred_start"))
        & (end == col("inferred_end"))
        & (col("event_count") == col("inferred_count"))
    )
    inferred_stats = matched.groupBy(*USER_MOVIE_KEY, "inferred_start").agg(
        count_if(end < col("inferred_start")).alias("missed"),
        count_if(end > col("inferred_end")).alias("split"),
        count_if(end.between(col("inferred_start"), col("inferred_end"))).alias(
            "inside"
        ),
        count_if(is_exact).alias("identical"),
        F.max(end).alias("reach"),
    )
    user_movie_window = Window.partitionBy(*USER_MOVIE_KEY).orderBy("inferred_start")
    overlaps_earlier_session = F.max("reach").over(
        preceding_frame(user_movie_window)
    ) >= col("inferred_start")
    is_shared = (
        col("split") + col("inside") > 1
    ) | overlaps_earlier_session.eqNullSafe(True)

    shared_flag = col("is_shared")
    contained_count = col("inside")
    exact_count = col("identical")
    counts = inferred_stats.withColumn("is_shared", is_shared).agg(
        total("missed").alias("missed"),
        total("split").alias("split"),
        total(when(shared_flag, contained_count)).alias("merged"),
        total(when(~shared_flag, exact_count)).alias("exact"),
        total(when(~shared_flag, contained_count - exact_count)).alias("partial"),
        F.sum(col("missed") + col("split") + contained_count).alias("logged"),
    )
    return counts.unpivot(
        "logged", MATCH_CATEGORIES, "verdict", "session_count"
    ).select(
        "verdict", "session_count", try_divide("session_count", "logged").alias("share")
    )


def session_gap_sweep(
    events: DataFrame, gaps_sec: Sequence[int] = CANDIDATE_GAPS_SEC
) -> DataFrame:
    """Count the inferred sessions and their exact matches to logged sessions per candidate gap.

    Events are sessionized once at the shortest gap, and those sessions are merged for longer gaps.
    An inferred session contains every event within its bounds, so it has the same rows as a logged
    session if their first timestamp, last timestamp and event count all match.
    """
    gaps = sorted(set(gaps_sec))
    base_sessions = merge_spans(
        events_to_spans(events, "event_timestamp"),
        USER_MOVIE_KEY,
        _COUNT_AGGREGATION,
        gaps[0],
    )
    session_numbers = array(*(session_number(USER_MOVIE_KEY, gap) for gap in gaps))
    numbered = (
        with_inactivity_gap(base_sessions, USER_MOVIE_KEY)
        .withColumn("numbers", session_numbers)
        .select("*", posexplode("numbers").alias("choice", "session_no"))
        .withColumn("gap_sec", lit(gaps)[col("choice")])
    )
    inferred = aggregate_sessions(
        numbered, [*USER_MOVIE_KEY, "gap_sec"], _COUNT_AGGREGATION
    )

    join_keys = [*USER_MOVIE_KEY, "start_ts", "end_ts", "event_count"]
    logged = (
        events.groupBy(*LOGGED_SESSION_KEY)
        .agg(
            F.min("event_timestamp").alias("start_ts"),
            F.max("event_timestamp").alias("end_ts"),
            count("*").alias("event_count"),
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("matching"))
    )
    logged_total = logged.agg(F.sum("matching").alias("logged"))
    logged_total = logged_total.withColumn("gap_sec", explode(lit(gaps)))
    return (
        union_by_name([lookup(inferred, logged, join_keys), logged_total])
        .groupBy("gap_sec")
        .agg(
            count("event_count").alias("session_count"),
            count_if(col("event_count") == 1).alias("single_event_sessions"),
            (avg(micros_between("start_ts", "end_ts")) / MICROS_PER_SEC).alias(
                "mean_length_sec"
            ),
            count("matching").alias("exact_matches"),
            try_divide(count("matching"), F.max("logged")).alias("match_share"),
        )
    )


def run_explicit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the session IDs and markers in the event log."""
    return explicit_sessions(read_input(spark, data_dir, "viewing_events"))


def run_session_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged sessions with invalid start or end markers."""
    return session_marker_audit(read_input(spark, data_dir, "viewing_events"))


def run_session_accuracy(
    spark: SparkSession, data_dir: str, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Measure how often gap-based sessions match the sessions logged by the player."""
    return session_accuracy(read_input(spark, data_dir, "viewing_events"), gap_sec)


def run_session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate inactivity timeouts."""
    return session_gap_sweep(read_input(spark, data_dir, "viewing_events"))
