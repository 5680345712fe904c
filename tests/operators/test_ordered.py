import random

import pytest
from pyspark.sql.functions import isnotnull, shiftright

from playtrail.operators.ordered import (
    Lag,
    RowNumber,
    RunningMax,
    RunningSum,
    scan,
    scan_blocks,
)
from tests.support import (
    make_df,
    sort_nulls_last,
    physical_plan,
    rows,
    collect_shuffle_metrics,
)

COLUMNS = {"key": "int", "time": "int", "id": "int", "value": "int"}
STEPS = {
    "place": RowNumber(),
    "highest": RunningMax("value"),
    "before": Lag(["id", "value"]),
}


@pytest.fixture(scope="module")
def records():
    """Return rows with nullable keys and values; half share a hot key, mostly at one timestamp."""
    rng = random.Random(1)
    return [
        (
            rng.choice([7, 7, 7, None, rng.randrange(40), rng.randrange(40)]),
            rng.choice([5, 5, rng.randrange(-20, 20)]),
            row_id,
            rng.choice([None, rng.randrange(row_id + 1)]),
        )
        for row_id in range(900)
    ]


def reference_scan(records):
    histories, expected = {}, []
    for key, _, row_id, value in sorted(records, key=lambda record: record[1:3]):
        history = histories.setdefault(key, [(None, None)])
        history.append((row_id, value))
        running_max = max((v for _, v in history if v is not None), default=None)
        expected.append((row_id, len(history) - 1, running_max, *history[-2]))
    return sort_nulls_last(expected)


def collect_scanned_rows(scanned):
    flattened = scanned.select("id", "place", "highest", "before.*")
    return rows(flattened.toDF(*"abcde"))


def test_scan_blocks_matches_reference_window(spark, records):
    source = make_df(spark, COLUMNS, records)
    scanned = scan_blocks(source, ["key"], ["time", "id"], shiftright("time", 2), STEPS)
    assert collect_scanned_rows(scanned) == reference_scan(records)


def test_running_sum_carries_across_blocks(spark):
    source = make_df(
        spark, COLUMNS, [(1, 0, 0, 5), (1, 1, 1, 2), (1, 9, 2, 4), (None, 9, 3, 7)]
    )
    steps = {"total": RunningSum("value")}
    scanned = scan_blocks(source, ["key"], ["time"], shiftright("time", 2), steps)
    assert rows(scanned, "id", "total") == [(0, 5), (1, 7), (2, 11), (3, 7)]


def test_hot_key_is_split_even_within_one_timestamp(spark, records):
    source = make_df(spark, COLUMNS, records)
    scanned = scan(source, ["key"], ["time", "id"], STEPS, min_rows_to_split=10)
    assert collect_scanned_rows(scanned) == reference_scan(records)

    hot_key_df = spark.read.parquet(*scanned.inputFiles()).filter("key = 7")
    block_sizes = [size for _, size in rows(hot_key_df.groupBy("_range").count())]
    assert sum(block_sizes) == sum(key == 7 for key, *_ in records)
    assert max(block_sizes) < len(records) / 8


def test_scan_shuffles_once_without_hot_keys(spark, records):
    scanned = scan(make_df(spark, COLUMNS, records), ["key"], ["time", "id"], STEPS)
    assert physical_plan(scanned).count("Exchange") == 1
    assert collect_scanned_rows(scanned) == reference_scan(records)


def test_lag_adds_no_shuffle_columns(spark, records):
    scanned = scan(make_df(spark, COLUMNS, records), ["key"], ["time", "id"], STEPS)
    assert [shuffle.columns for shuffle in collect_shuffle_metrics(scanned)] == [
        list(COLUMNS)
    ]


def test_lag_distinguishes_null_values_from_missing_row(spark):
    source = make_df(
        spark, COLUMNS, [(1, 0, 0, None), (1, 1, 1, 5), (1, 4, 2, None), (1, 5, 3, 6)]
    )
    steps = {"before": Lag(["value"])}
    scanned = scan_blocks(source, ["key"], ["time"], shiftright("time", 2), steps)
    assert rows(scanned, "id", isnotnull("before"), "before.value") == [
        (0, False, None),
        (1, True, None),
        (2, True, 5),
        (3, True, None),
    ]
