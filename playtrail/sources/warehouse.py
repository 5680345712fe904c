"""Partitioned Parquet storage for output tables, with one directory per table.

Updates use Spark's dynamic partition overwrite, which stages new files and swaps the partitions
when the job commits. A job that fails before committing leaves the table unchanged, and a job can
read the table it is overwriting. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, substring_index

from playtrail.operators.joins import lookup
from playtrail.schemas import BY_BATCH, SINGLE_PARTITION, Table, to_ddl
from playtrail.session import create_small_dataframe
from playtrail.sources.filesystem import Location
from playtrail.sources.scratch import create_scratch_dir


class Warehouse:
    """Reads and writes Parquet tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, or a temporary one if no root is given."""
        return cls(spark, root) if root else cls.temporary(spark)

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def create(self, table: Table) -> None:
        """Create the table's directory if it does not exist."""
        Location(self.spark, self.path(table)).make_folder()

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path(table)).exists()

    def require(self, table: Table) -> None:
        """Raise if the table is missing, since reading it as empty would wipe downstream tables."""
        if not self.has(table):
            raise FileNotFoundError(f"there is no table {self.path(table)}")

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist.

        `where` may reference the partition column to enable partition pruning.
        """
        df = self.read_with_partition(table)
        return (df if where is None else df.filter(where)).select(*table.columns)

    def read_with_partition(self, table: Table) -> DataFrame:
        """Read the table, including its partition column."""
        columns = {
            **table.columns,
            table.partitioning.column: table.partitioning.data_type,
        }
        if not self.has(table):
            return create_small_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(table))

    def count(self, table: Table) -> int:
        """Return the table's row count."""
        return self.read(table).count()

    def replace(self, table: Table, df: DataFrame, where: Column | None = None) -> None:
        """Overwrite the whole table, or only the partitions matching `where`, with `df`.

        `where` may only reference the partition column. Rows for other partitions are ignored, and
        matching partitions that receive no rows are emptied.
        """
        df = with_partition_column(table, df)
        old_files = {
            path: path.any_name() for path in self._partition_folders(table, where)
        }
        self._write(table, df if where is None else df.filter(where), "overwrite")
        for path, old_file in old_files.items():
            if old_file and (path / old_file).exists():
                empty_df = create_small_dataframe(self.spark, table.columns).drop(
                    table.partitioning.column
                )
                empty_df.write.mode("overwrite").parquet(str(path))
        if where is None and self._changes(table).exists():
            self._changes(table, generations_ahead=1).make_folder()

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._write(table, with_partition_column(table, df), "overwrite")

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        self.replace(table, df)
        return self.read(table)

    def append_batch(self, table: Table, df: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently to a table partitioned by batch."""
        batch_df = table.conform(df).withColumn(BY_BATCH.column, lit(batch_id))
        self._write(table, batch_df, "overwrite")

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` into the table by key.

        The key must determine the partition. If all keys are new, this only appends files, so
        the cost scales with the size of `df` rather than the table. `df` is evaluated several
        times, so it should be materialized first.
        """
        target_df = self.read(table, partition_filter(table, df))
        keys = df.select(*table.key)
        if lookup(
            target_df.filter(_key_range_filter(table, df)), keys, table.key, "left_semi"
        ).isEmpty():
            self._write(table, with_partition_column(table, df), "append")
            return
        unchanged_df = lookup(target_df, keys, table.key, "left_anti")
        self.overwrite(table, unchanged_df.unionByName(df.select(*table.columns)))

    def apply_once(
        self,
        table: Table,
        change_id: str,
        compute_changes: Callable[[], tuple[DataFrame, DataFrame]],
    ) -> bool:
        """Apply a change set idempotently. Return False if `change_id` was already applied.

        `compute_changes` returns the rows to delete and the rows to insert. Both are saved to a
        write-ahead log in the table's `_changes` directory before the table is modified. A retry
        replays the logged changes instead of recomputing them from a partially updated table.
        """
        log_dir = self._changes(table) / f"id-{quote(change_id, '')}"
        if (log_dir / "applied").exists():
            return False
        if not (log_dir / "saved").exists():
            deletes_df, inserts_df = (
                df.select(*table.columns) for df in compute_changes()
            )
            changes_df = deletes_df.withColumn("is_added", lit(False)).unionByName(
                inserts_df.withColumn("is_added", lit(True))
            )
            changes_df.write.mode("overwrite").parquet(str(log_dir / "rows"))
            (log_dir / "saved").touch()

        schema = to_ddl({**table.columns, "is_added": "boolean"})
        changes_df = self.spark.read.schema(schema).parquet(str(log_dir / "rows"))
        affected = partition_filter(table, changes_df)
        unchanged_df = lookup(
            self.read(table, affected),
            changes_df.select(*table.key),
            table.key,
            "left_anti",
        )
        self.replace(
            table,
            unchanged_df.unionByName(changes_df.filter("is_added").drop("is_added")),
            affected,
        )
        (log_dir / "applied").touch()
        return True

    def _changes(self, table: Table, generations_ahead: int = 0) -> Location:
        """Return the change log directory. Each full overwrite starts a new generation."""
        log_root = Location(self.spark, f"{self.path(table)}/_changes")
        return log_root / str(
            max(map(int, log_root.names()), default=0) + generations_ahead
        )

    def _partition_folders(self, table: Table, where: Column | None) -> list[Location]:
        """List the table's existing partition directories, optionally filtered by `where`."""
        column = table.partitioning.column
        root = Location(self.spark, self.path(table))
        names = [name for name in root.names() if name.startswith(f"{column}=")]
        if names and where is not None:
            value = substring_index("name", "=", -1).try_cast(
                table.partitioning.data_type
            )
            names_df = create_small_dataframe(
                self.spark, {"name": "string"}, zip(names)
            )
            names = [
                row.name
                for row in names_df.withColumn(column, value).filter(where).collect()
            ]
        return [root / name for name in names]

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        column = table.partitioning.column
        if table.partitioning not in (SINGLE_PARTITION, BY_BATCH):
            # Rebalance to avoid small files and split partitions that are too large for one task.
            df = df.hint("rebalance", column)
        if table.clustering:
            df = df.sortWithinPartitions(column, *table.clustering)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(self.path(table))


def _partition_value(table: Table) -> Column:
    partitioning = table.partitioning
    return partitioning.derive() if partitioning.derive else col(partitioning.column)


def _key_range_filter(table: Table, df: DataFrame) -> Column:
    """Build a min/max filter from the required key columns of `df` to enable data skipping."""
    key_cols = [name for name in table.key if name in table.required]
    if not key_cols:
        return lit(True)
    # Arrow returns timezone-aware timestamps, regardless of the session and system time zones.
    bounds = df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in key_cols)
    ).toArrow()
    return reduce(
        and_, (col(name).between(*bounds[name][0].as_py()) for name in key_cols)
    )


def with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    """Conform `df` to the table schema and add the partition column."""
    return table.conform(df).withColumn(
        table.partitioning.column, _partition_value(table)
    )


def partition_filter(table: Table, df: DataFrame) -> Column:
    """Build a filter for the partitions present in `df`. Collects only one value per partition."""
    partitions = df.select(_partition_value(table)).distinct().collect()
    return col(table.partitioning.column).isin([value for (value,) in partitions])
