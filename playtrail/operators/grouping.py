"""Aggregation and ranking operators that reduce each group before the shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, min_by, struct

from playtrail.operators.joins import lookup

# Maps each column to an aggregate that can be reapplied to partial results, such as `sum` or `max`.
Aggregations = Mapping[str, Callable[[str], Column]]


def fold(
    rows: DataFrame, keys: Sequence[Column | str], folds: Aggregations
) -> DataFrame:
    """Group by `keys` and apply the aggregations in `folds`, preserving column names."""
    return rows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in folds.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn: Callable
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_fn(struct(*value_columns), struct(*order_by)).alias("_picked")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(rows, keys, order_by, max_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based row number in `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the per-group
    limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def rank_by_count(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows with the same key and a greater `count_col`.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct
    values, so no task has to process an entire group.
    """
    tie_counts = rows.groupBy(*keys, count_col).agg(count("*").alias("_tied"))
    running_count = F.sum("_tied").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    rank = (running_count - col("_tied") + 1).cast("int").alias("rank")
    return lookup(
        rows, tie_counts.select(*keys, count_col, rank), [*keys, count_col], "inner"
    )
