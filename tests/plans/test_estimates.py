"""Check that the sketch-based jobs stay within their documented error bounds."""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    timestamp_millis,
    timestamp_seconds,
)

from playtrail.crosscheck import load_statements
from playtrail.plans.audience import (
    VIEWER_SKETCHES,
    refresh_viewer_sketches,
    run_approx_unique_viewers,
    unique_viewers,
)
from playtrail.plans.quality import find_hot_keys
from playtrail.plans.sessions import run_approx_session_length_quantiles
from playtrail.plans.topic_health import lag_percentiles
from tests.support import DAY, rows, sql_rows


def assert_near_quantile(estimate, population, quantile, error):
    ranks = [
        rank
        for rank, value in enumerate(sorted(population), start=1)
        if value == estimate
    ]
    size = len(population)
    assert any(abs(rank - quantile * size) <= error * size + 1 for rank in ranks)


def test_viewer_estimates_cover_every_period(spark, awkward_dataset):
    exact = sql_rows(awkward_dataset, load_statements()["exact_unique_viewers"])
    assert rows(run_approx_unique_viewers(spark, awkward_dataset)) == exact


def test_sketches_deduplicate_viewers_across_days_with_bounded_size(spark, warehouse):
    events = spark.range(300_000).select(
        (col("id") % 100_000).alias("user_id"),
        timestamp_seconds(floor(col("id") / 75_000) * DAY).alias("event_timestamp"),
        lit("Drama").alias("genre"),
    )
    refresh_viewer_sketches(events, warehouse)
    sketches = warehouse.read(VIEWER_SKETCHES)
    assert sketches.agg(F.max(length("viewers"))).head()[0] < 17_000
    for grain, estimate in rows(unique_viewers(sketches), "grain", "viewers_estimate"):
        exact = 75_000 if grain == "day" else 100_000
        assert abs(estimate - exact) <= 0.05 * exact


def test_lag_percentiles_stay_within_error_bound_on_large_input(spark):
    lags_ms = [(i * 7919) % 100_003 - 50 for i in range(100_000)]
    reads = spark.range(len(lags_ms)).select(
        timestamp_seconds(lit(0)).alias("received_at"),
        timestamp_millis(50 - col("id") * 7919 % 100_003).alias("sent_at"),
    )
    ((_, count, *estimates),) = rows(lag_percentiles(reads))
    assert count == len(lags_ms)
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
        assert_near_quantile(estimate, lags_ms, quantile, error=0.002)


def test_session_length_quantiles(spark, awkward_dataset):
    lengths = sql_rows(awkward_dataset, load_statements()["session_lengths"])
    actual = rows(run_approx_session_length_quantiles(spark, awkward_dataset))
    assert [row[:2] for row in actual] == [
        (movie, len(durations)) for movie, durations in lengths
    ]
    for (_, _, *estimates), (_, population) in zip(actual, lengths):
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.9)):
            assert_near_quantile(estimate, population, quantile, error=0.01)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    events = spark.range(total).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS user_id",
        "if(id % 4 = 0, -3, id) AS movie_id",
    )
    actual = rows(find_hot_keys(events))
    assert [
        (key_type, key, event_count) for key_type, key, _, event_count in actual
    ] == [
        ("movie", -3, total),
        ("user", -1, total),
    ]
    for (_, _, estimate, _), exact in zip(actual, (total / 4, total / 100)):
        assert abs(estimate - exact) <= 0.001 * total
