"""Skew-resistant window calculations, implemented as a parallel prefix scan.

A window function sends all rows of a key to one task. `scan` instead splits them into ordered
blocks, processes the blocks in parallel, and combines each with a one-row summary of the
preceding blocks. The result is identical to that of a regular window function.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playtrail.session import get_shuffle_partitions
from playtrail.sources.scratch import materialize

# Keys with fewer rows than this are never worth splitting.
MIN_ROWS_TO_SPLIT = 10_000

_INTEGER_BLOCK_BITS = 16
_BUCKETS_PER_TASK = 8


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RowNumber:
    """The 1-based row number within each key."""

    def within(self, window: WindowSpec) -> Column:
        return count("*").over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return count("*")

    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(block_window)) - summary

    def resume(self, local_value: Column, carry: Column) -> Column:
        return local_value + carry


@dataclass(frozen=True)
class RunningSum(RowNumber):
    """The cumulative sum of a column without nulls, including the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)


@dataclass(frozen=True)
class RunningMax:
    """The cumulative maximum of a column, including the current row and ignoring nulls."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.column)

    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.max(summary).over(preceding_frame(block_window))

    def resume(self, local_value: Column, carry: Column) -> Column:
        return greatest(local_value, carry)


@dataclass(frozen=True)
class Lag:
    """The previous row's `columns` as a struct; null for the first row of each key."""

    columns: Sequence[str]

    def within(self, window: WindowSpec) -> Column:
        # Lag each column separately: a lagged struct is built before the shuffle, duplicating data.
        previous_row = struct(
            *(lag(name).over(window).alias(name) for name in self.columns)
        )
        return when(row_number().over(window) > 1, previous_row)

    def summary(self, sort_key: Column) -> Column:
        return max_by(struct(*self.columns), sort_key)

    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        return lag(summary).over(block_window)

    def resume(self, local_value: Column, carry: Column) -> Column:
        return coalesce(local_value, carry)


# In each step, `within` computes the block-local value, `summary` aggregates a block, `carry`
# combines the summaries of preceding blocks, and `resume` applies that carry to the local value.
ScanSteps = Mapping[str, RowNumber | RunningSum | RunningMax | Lag]


def integer_block(column: str) -> Column:
    """Bucket a unique integer sort column into blocks of 65,536 consecutive values."""
    return shiftright(column, _INTEGER_BLOCK_BITS)


def scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    steps: ScanSteps,
) -> DataFrame:
    """Add one column per step, computed per key over rows sorted ascending by `order_by`.

    `block_id` must be non-decreasing in that order and should keep block sizes bounded. The rows
    are shuffled once.
    """
    with_blocks = df.withColumn("_group", struct(*keys, block_id.alias("_block")))
    summaries = with_blocks.groupBy("_group").agg(
        *(step.summary(struct(*order_by)).alias(name) for name, step in steps.items())
    )
    block_window = Window.partitionBy(*(col("_group")[key] for key in keys)).orderBy(
        "_group._block"
    )
    carries = summaries.select(
        "_group",
        struct(
            *(
                step.carry(col(name), block_window).alias(name)
                for name, step in steps.items()
            )
        ).alias("_carry"),
    )
    carry = col("_carry")
    result_columns = {
        name: step.resume(col(name), carry[name]) for name, step in steps.items()
    }
    # Set the partition count: duplicates compress so well that Spark would coalesce their blocks.
    repartitioned = with_blocks.repartition(
        get_shuffle_partitions(df.sparkSession), "_group"
    )
    return (
        _scan_whole_keys(repartitioned, ["_group"], order_by, steps)
        # Force a sort-merge join, or Spark may broadcast the rows and undo the repartitioning.
        .join(carries.hint("merge"), "_group")
        .withColumns(result_columns)
        .drop("_group", "_carry")
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: ScanSteps,
    min_rows_to_split: int = MIN_ROWS_TO_SPLIT,
) -> DataFrame:
    """Like `scan_blocks`, for sort orders with no natural blocks, such as timestamps with ties.

    A first pass over the key columns detects skewed keys that exceed the average partition size.
    Only those are range-partitioned into blocks; all others use a regular window. `order_by` must
    be unique within each key.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Count per hash bucket instead of per key to keep the collected result small.
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(
        min_rows_to_split, sum(bucket_sizes.values()) // num_partitions
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return _scan_whole_keys(df, keys, order_by, steps)

    is_skewed = bucket.isin(skewed_buckets)
    range_partitioned = df.filter(is_skewed).repartitionByRange(
        2 * num_partitions, *keys, *order_by
    )
    # Sampled range boundaries are nondeterministic, so materialize the block IDs before using them.
    with_blocks = materialize(
        range_partitioned.withColumn("_range", spark_partition_id()), "crowded-keys"
    )
    skewed_result = scan_blocks(with_blocks, keys, order_by, col("_range"), steps).drop(
        "_range"
    )
    return _scan_whole_keys(df.filter(~is_skewed), keys, order_by, steps).unionByName(
        skewed_result
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`. `order_by` must be unique across rows."""
    keyed = df.withColumn("_all", lit(0))
    return scan(keyed, ["_all"], order_by, {output_col: RowNumber()}).drop("_all")


def _scan_whole_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], steps: ScanSteps
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: step.within(window) for name, step in steps.items()})
