from decimal import Decimal

from pyspark.sql.functions import col, when

from playtrail.functions import clock
from playtrail.functions.numbers import floor_div, mean_share, completion_ratio
from tests.support import DAY, day, evaluate, make_df, rows


def test_floor_div_rounds_toward_negative_infinity(spark):
    inputs = [-4, -3, -1, 0, 5, 2**62 + 1]
    assert evaluate(spark, lambda n: floor_div(n, 3), inputs, "bigint") == [
        n // 3 for n in inputs
    ]


def test_completion_ratio_is_clamped_and_rounded_half_up(spark):
    cases = [(0.5, 1000, "0.001"), (0.4, 1000, "0"), (-1, 10, "0"), (11, 10, "1")]
    cases += [(None, 10, None), (5, None, None), (5, 0, None), (-5, -10, None)]
    schema = {"position": "decimal(10,1)", "length": "int", "expected": "decimal(4,3)"}
    ratio = completion_ratio(col("position"), col("length"), digits=3)
    for actual, expected in rows(make_df(spark, schema, cases), ratio, "expected"):
        assert actual == expected


def test_mean_share_avoids_double_rounding(spark):
    # The mean is just below 0.0005, so rounding to seven places first would make it round up.
    shares = spark.range(20_001).select(
        when(col("id") < 10_000, 0.001).otherwise(0).alias("s")
    )
    assert shares.agg(mean_share(col("s").cast("decimal(4,3)"), 3)).head()[
        0
    ] == Decimal(0)


def test_date_functions_use_utc_before_and_after_epoch(spark):
    times = [-0.000001, 0, 4 * DAY - 1, 4 * DAY]
    assert evaluate(spark, clock.utc_date, times, "timestamp") == [
        day(-1),
        day(0),
        day(3),
        day(4),
    ]
    assert evaluate(spark, clock.week_start, times, "timestamp") == [day(-3)] * 3 + [
        day(4)
    ]
    assert evaluate(spark, clock.hour_of_day, times, "timestamp") == [23, 0, 23, 0]


def test_time_id_sort_key_preserves_order_over_full_range(spark):
    times = [clock.MIN_EPOCH_SEC, -0.000001, 0, 0.000001, clock.MAX_EPOCH_SEC]
    records = [(ts, row_id) for ts in times for row_id in (-(2**63), 0, 2**63 - 1)]
    events = make_df(spark, {"time": "timestamp", "id": "bigint"}, records)
    sort_keys = [
        key for *_, key in rows(events, "*", clock.time_id_sort_key("time", "id"))
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_epochs_outside_1970_to_9999_are_null(spark):
    epochs = [-1, 0, clock.MAX_EPOCH_SEC, clock.MAX_EPOCH_SEC + 1, 2**63 - 1]
    expected = [None, 0, clock.MAX_EPOCH_SEC, None, None]
    assert evaluate(spark, clock.from_epoch, epochs, "bigint") == expected
