"""Load precomputed summary tables from delivered files. Any validation error rejects the file."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playtrail.functions.numbers import total
from playtrail.operators.constraints import first_validation_error, type_cells
from playtrail.operators.grouping import union_by_name
from playtrail.schemas import ENGAGEMENT, HEATMAP, Table
from playtrail.sources.csv_files import read_csv, parse_csv_records
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each table is delivered as a CSV file named after the table.
SUMMARY_TABLES = (HEATMAP, ENGAGEMENT)


class ValidatedDeliveries(NamedTuple):
    """The typed `rows` delivered for a `table`, with their validation results.

    `verdicts` has one row per `delivery`, with the columns `row_count`, `unfit_rows` (invalid row
    count), `repeated_keys` (duplicate key count) and `is_valid`.
    """

    table: Table
    rows: DataFrame
    verdicts: DataFrame


def validate_deliveries(
    typed_df: DataFrame, deliveries: DataFrame, table: Table
) -> ValidatedDeliveries:
    """Validate every delivery for a table without modifying the table.

    `typed_df` holds the delivered rows after `type_cells`. `deliveries` lists all deliveries,
    including empty ones, which are valid.
    """
    key_counts_df = typed_df.groupBy("delivery", *table.key).agg(
        count("*").alias("copies"), count(first_validation_error()).alias("unfit_rows")
    )
    validation_df = (
        union_by_name([key_counts_df, deliveries])
        .groupBy("delivery")
        .agg(
            total("copies").alias("row_count"),
            total("unfit_rows").alias("unfit_rows"),
            count_if(col("copies") - col("unfit_rows") > 1).alias("repeated_keys"),
        )
    )
    validation_df = validation_df.withColumn(
        "is_valid", col("unfit_rows") + col("repeated_keys") == 0
    )
    return ValidatedDeliveries(
        table, typed_df, materialize(validation_df, "summary-verdicts")
    )


def load_deliveries(deliveries: ValidatedDeliveries, target: Target) -> DataFrame:
    """Overwrite the table with the latest valid delivery, if any; return all validation results.

    Each valid delivery is a full snapshot, so earlier ones do not need to be written.
    """
    table, typed_df, validation_df = deliveries
    valid_deliveries = []
    for result in validation_df.collect():
        if result.is_valid:
            valid_deliveries.append(result.delivery)
            continue
        log.warning(
            "%s: refused %s with %d unfit rows and %d repeated keys",
            table.name,
            result.delivery,
            result.unfit_rows,
            result.repeated_keys,
        )
    if valid_deliveries:
        target.replace(table, typed_df.filter(col("delivery") == max(valid_deliveries)))
        log.info(
            "%s: %d rows loaded from %s",
            table.name,
            target.count(table),
            max(valid_deliveries),
        )
    return validation_df


def read_summary_files(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> ValidatedDeliveries:
    """Read and validate CSV files, treating each file as one delivery.

    Fields are mapped to the table's columns by position. The header is skipped without validation.
    """
    cast_columns = partial(type_cells, table=table)
    contents = read_csv(
        spark, paths, list(table.columns), exact=True, convert=cast_columns
    )
    typed_df = contents.rows.withColumnRenamed("source_path", "delivery")
    deliveries_df = contents.headers.select(col("source_path").alias("delivery"))
    return validate_deliveries(typed_df, deliveries_df, table)


def load_summary_files(
    spark: SparkSession, paths: Sequence[str], table: Table, target: Target
) -> DataFrame:
    """Load CSV files ordered by path, treating each file as one delivery."""
    return load_deliveries(read_summary_files(spark, paths, table), target)


def load_summary_lines(lines: DataFrame, table: Table, target: Target) -> DataFrame:
    """Load the table's deliveries from raw CSV records, ordered by `delivered_on`."""
    table_lines_df = lines.filter(col("source_file") == f"{table.name}.csv")
    table_lines_df = table_lines_df.withColumnRenamed("delivered_on", "delivery")
    typed_df = type_cells(
        parse_csv_records(table_lines_df, "csv_line", list(table.columns)), table
    )
    deliveries_df = table_lines_df.select("delivery").distinct()
    return load_deliveries(validate_deliveries(typed_df, deliveries_df, table), target)


def run_load_summary_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both summary tables and return the validation result of every delivery."""
    lines = read_input(spark, data_dir, "summary_csv_lines")
    warehouse = Warehouse.at(spark, target)
    return union_by_name(
        load_summary_lines(lines, table, warehouse).withColumn(
            "table_name", lit(table.name)
        )
        for table in SUMMARY_TABLES
    )
