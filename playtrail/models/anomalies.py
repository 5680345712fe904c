"""Score daily user activity to detect shared accounts, bots and faulty players.

The baseline is the mean and standard deviation of several log-transformed daily counts. It is
fitted in two passes, with the second excluding outliers from the first so that bots do not skew
the baseline. Scores are one-sided: only counts above the baseline contribute.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    sqrt,
    stddev_pop,
    struct,
    trim,
    when,
)

from playtrail.functions.clock import hour_of_day, utc_date
from playtrail.plans.sessions import is_event
from playtrail.schemas import Table
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

# Maps each daily count to the suspected cause of an unusually high value.
SIGNALS = {
    "devices": "shared_account",
    "movies": "shared_account",
    "sessions": "shared_account",
    "active_hours": "bot",
    "event_count": "bot",
    "seeks": "bot",
    "impossible_positions": "faulty_player",
    "surplus_markers": "faulty_player",
}
ANOMALY_THRESHOLD = 6.0
# Without this lower bound, a single occurrence of a rare signal could have an unbounded z-score.
MIN_STDDEV = 0.25

NORMAL_BEHAVIOUR = Table(
    "normal_behaviour", {"signal": "string", "mean_log": "double", "sd_log": "double"}
)


def daily_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate the counts in `SIGNALS` by user and UTC `activity_date`."""
    position = col("position_sec")
    duration = col("duration_sec")
    is_invalid_position = (position < 0) | ((duration > 0) & (position > duration))
    hour_bit = call_function("shiftleft", lit(1), hour_of_day("event_timestamp"))
    surplus_markers = sum(
        greatest(count_if(is_event(marker)) - 1, lit(0))
        for marker in ("session_start", "session_end")
    )
    user_day_key = ["user_id", utc_date("event_timestamp").alias("activity_date")]
    session_stats = events.groupBy(
        *user_day_key, "movie_id", "session_id", "device"
    ).agg(
        bit_or(hour_bit).alias("hours"),
        count("*").alias("event_count"),
        count_if(is_event("seek")).alias("seeks"),
        count_if(is_invalid_position).alias("impossible_positions"),
        surplus_markers.alias("surplus_markers"),
    )
    sum_columns = ("event_count", "seeks", "impossible_positions", "surplus_markers")
    return session_stats.groupBy("user_id", "activity_date").agg(
        count_distinct(lower(trim("device"))).alias("devices"),
        count_distinct("movie_id").alias("movies"),
        count_distinct("movie_id", "session_id").alias("sessions"),
        bit_count(bit_or("hours")).cast("bigint").alias("active_hours"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def _compute_signal_stats(days: DataFrame) -> DataFrame:
    signal_stats = (
        struct(
            lit(signal).alias("signal"),
            coalesce(avg(log1p(signal)), lit(0.0)).alias("mean_log"),
            greatest(stddev_pop(log1p(signal)), lit(MIN_STDDEV)).alias("sd_log"),
        )
        for signal in SIGNALS
    )
    return days.agg(array(*signal_stats).alias("signals")).select(inline("signals"))


def fit_behaviour_baseline(days: DataFrame) -> DataFrame:
    """Fit a baseline to the output of `daily_behaviour` and return `NORMAL_BEHAVIOUR` rows."""
    return _compute_signal_stats(
        score_days(days, _compute_signal_stats(days)).filter(~col("is_anomaly"))
    )


def score_days(
    days: DataFrame, normal: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add `anomaly_score`, the L2 norm of the positive z-scores, and an `is_anomaly` flag.

    Anomalous days also get a `top_signal` and its corresponding `suspected_cause`.
    """
    z_scores: dict[str, Column] = {
        signal: greatest((log1p(signal) - mean) / stddev, lit(0.0))
        for signal, mean, stddev in sorted(normal.collect())
    }
    top_signal = greatest(
        *(
            struct(
                z_score.alias("excess"),
                lit(signal).alias("signal"),
                lit(SIGNALS[signal]).alias("cause"),
            )
            for signal, z_score in z_scores.items()
        )
    )
    score = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    is_anomaly = col("anomaly_score") >= threshold
    return days.withColumn("anomaly_score", score).withColumns(
        {
            "is_anomaly": is_anomaly,
            "top_signal": when(is_anomaly, top_signal["signal"]),
            "suspected_cause": when(is_anomaly, top_signal["cause"]),
        }
    )


def viewer_anomaly_scores(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save the behaviour baseline, then score each user's daily activity."""
    days = materialize(daily_behaviour(events), "daily-behaviour")
    return score_days(
        days, warehouse.store(NORMAL_BEHAVIOUR, fit_behaviour_baseline(days))
    )


def run_viewer_anomaly_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each user and day in the event log."""
    events = read_input(spark, data_dir, "viewing_events")
    return viewer_anomaly_scores(events, Warehouse.at(spark, target))
