import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from playtrail.errors import ConstraintError
from playtrail.operators.constraints import enforce_constraints
from playtrail.operators.grouping import (
    first_per_key,
    last_per_key,
    rank_by_count,
    top_per_key,
)
from playtrail.operators.intervals import hourly_peaks
from playtrail.operators.joins import lookup
from playtrail.schemas import Table
from tests.support import make_df, physical_plan, rows

COLUMNS = {"key": "int", "turn": "int", "text": "string"}


def test_first_and_last_per_key_return_entire_rows(spark):
    source = make_df(
        spark, COLUMNS, [(1, 2, "b"), (1, 1, None), (None, 5, "x"), (None, 6, None)]
    )
    assert rows(first_per_key(source, ["key"], ["turn"])) == [
        (1, 1, None),
        (None, 5, "x"),
    ]
    assert rows(last_per_key(source, ["key"], ["turn"])) == [
        (1, 2, "b"),
        (None, 6, None),
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    source = make_df(
        spark, COLUMNS, [(1, 9, "a"), (1, 9, "b"), (1, 3, "c"), (2, 1, "d")]
    )
    ranked = rank_by_count(source, ["key"], "turn")
    assert rows(ranked, "text", "rank") == [("a", 1), ("b", 1), ("c", 3), ("d", 1)]


def test_top_per_key_applies_limit_before_shuffle(spark):
    top = top_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 2
    )
    assert "2, Partial" in physical_plan(top)
    assert rows(top, "id", "place") == [(0, 1), (1, 1), (2, 2), (3, 2)]


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    set_conf("spark.sql.shuffle.partitions", "64")
    facts = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = facts.groupBy("key").count()

    joined = lookup(facts, key_counts, ["key"]).agg(
        F.sum("count"), count("id"), F.max("id")
    )
    assert joined.collect() == [(30_000**2 + 60_000, 90_000, 89_999)]
    assert "skew=true" in physical_plan(joined)


def test_peaks_carry_open_intervals_across_minutes_and_hours(spark):
    spans = [(0, 7300), (10, 20), (20, 30), (7200, 7201), (7200, 7210), (7400, 7500)]
    intervals = make_df(spark, {"begin": "timestamp", "end": "timestamp"}, spans)
    peaks = hourly_peaks(intervals, [], unix_micros("begin"), unix_micros("end"))
    assert rows(peaks) == [(0, 3, 2, 10), (7200, 3, 3, 7200)]


def test_constraints_report_missing_values_and_duplicate_keys(spark):
    table = Table("example", COLUMNS, key=("key",), required=("text",))
    enforce_constraints(
        make_df(spark, COLUMNS, [(1, None, "a"), (2, None, "a")]), table
    )
    with pytest.raises(
        ConstraintError, match="2 rows lack a required value and 1 keys repeat"
    ):
        enforce_constraints(
            make_df(spark, COLUMNS, [(1, 1, None), (1, 2, None)]), table
        )
