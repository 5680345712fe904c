"""Database-style constraint checks: not-null, data type, unique key and foreign key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from playtrail.errors import ConstraintError
from playtrail.functions.cells import parse_cell
from playtrail.functions.numbers import total
from playtrail.schemas import Table


def type_cells(rows: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's schema, matching by name, and record validation errors.

    Unparseable values become null. `problems` holds a `column_name`, a `problem` and the
    `raw_value` for each invalid cell: `missing` if it is null but required, `bad_value` if it
    cannot be parsed as the column's type.
    """
    typed = rows.withColumn("_cells", struct(*table.columns)).withColumns(
        {name: parse_cell(col(name), dtype) for name, dtype in table.columns.items()}
    )
    columns_to_validate = [
        name
        for name, dtype in table.columns.items()
        if dtype != "string" or name in table.required
    ]
    errors = []
    for name in columns_to_validate:
        expects_value = (
            lit(True) if name in table.required else isnotnull(f"_cells.{name}")
        )
        error = struct(lit(name).alias("name"), col(f"_cells.{name}").alias("cell"))
        errors.append(when(isnull(name) & expects_value, error))

    def format_error(error: Column) -> Column:
        return struct(
            error["name"].alias("column_name"),
            when(error["cell"].isNull(), "missing")
            .otherwise("bad_value")
            .alias("problem"),
            error["cell"].alias("raw_value"),
        )

    error_details = transform(array_compact(array(*errors)), format_error)
    return typed.withColumn("problems", error_details).drop("_cells")


def first_validation_error() -> Column:
    """Return a parsed CSV row's first error, such as `missing user_id`, or null if it is valid."""
    first_error = get("problems", 0)
    message = concat(first_error["problem"], lit(" "), first_error["column_name"])
    return when(col("is_malformed"), "wrong number of cells").otherwise(message)


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct rows (`variants`).

    Rows are compared on all columns, so a single variant means exact duplicates. Rows with a null
    in any key column are ignored.
    """
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return distinct child rows whose non-null key has no parent, with counts in `orphan_rows`."""
    grouped = children.dropna(subset=[key]).groupBy(*children.columns)
    return grouped.agg(count("*").alias("orphan_rows")).join(parents, key, "left_anti")


def enforce_constraints(
    rows: DataFrame, table: Table, key: Sequence[str] | None = None
) -> None:
    """Raise `ConstraintError` if a required value is null or a key is duplicated.

    `key` overrides the table's key for the uniqueness check.
    """
    has_missing_value = array_contains(
        array(*(isnull(name) for name in table.required)), True
    )
    key_counts = rows.groupBy(*(key or table.key)).agg(
        count_if(has_missing_value).alias("incomplete"), count("*").alias("copies")
    )
    num_incomplete, num_duplicate_keys = key_counts.agg(
        total("incomplete"), count_if(col("copies") > 1)
    ).head()
    if num_incomplete or num_duplicate_keys:
        raise ConstraintError(
            f"{table.name}: {num_incomplete} rows lack a required value and {num_duplicate_keys} keys repeat"
        )
