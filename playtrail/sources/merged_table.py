"""A table with one row per key, maintained incrementally by merging streaming changes.

Parquet cannot be updated in place, so each batch overwrites only the affected partitions. Readers
therefore see an up-to-date table after every batch.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playtrail.operators.grouping import union_by_name
from playtrail.schemas import Table
from playtrail.sources.warehouse import (
    Warehouse,
    partition_filter,
    with_partition_column,
)


@dataclass(frozen=True)
class MergedTable:
    """A table with an order-independent `combine` function that reduces its rows to one per key.

    The key must determine the partition.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        return warehouse.read(self.table)

    def merge(self, warehouse: Warehouse, df: DataFrame, change_id: str) -> None:
        """Merge `df` into the affected partitions, skipping any last written by `change_id`.

        This makes batch retries idempotent, even if only some partitions were updated.
        """
        target = replace(
            self.table, columns={**self.table.columns, "change_id": "string"}
        )
        changes_df = with_partition_column(self.table, self.combine(df))
        affected = partition_filter(self.table, changes_df)
        applied_df = warehouse.read(target, affected & (col("change_id") == change_id))
        pending = affected & ~partition_filter(self.table, applied_df)
        all_df = union_by_name(
            [warehouse.read(self.table, pending), changes_df.filter(pending)]
        )
        warehouse.overwrite(
            target, self.combine(all_df).withColumn("change_id", lit(change_id))
        )
