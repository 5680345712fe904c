"""Read event CSV files, cast them to the event schema, and load them with row-level validation.

Raw rows include `source_file` and a `row_id` that increases in file order. Files are loaded in
filename order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    trim,
    when,
)

from playtrail.functions.cells import NUMBER_PATTERN, blank_to_null, parse_timestamp
from playtrail.functions.numbers import total
from playtrail.operators.constraints import (
    first_validation_error,
    enforce_constraints,
    type_cells,
)
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.schemas import EVENT_COLUMNS, EVENTS, Table
from playtrail.sources.csv_files import CsvFiles, find_csv, read_csv
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

EVENT_FILE_STEM = "viewing_events_part*"
# The `source_file` value of the grand total row in a load report.
ALL_FILES = "ALL"
FILE_ORDER = ("source_file", "row_id")

EVENT_QUARANTINE = Table(
    "quarantined_events",
    {
        "source_file": "string",
        "row_id": "bigint",
        "reason": "string",
        **dict.fromkeys(EVENT_COLUMNS, "string"),
    },
    key=FILE_ORDER,
)


def define_report_table(name: str, *count_cols: str) -> Table:
    """Define a table for the `build_file_report` output of a loader's latest run."""
    columns = {
        "source_file": "string",
        **dict.fromkeys(("rows_read", *count_cols), "bigint"),
    }
    return Table(name, columns, key=("source_file",))


LOAD_REPORT = define_report_table(
    "event_load_report", "rows_quarantined", "rows_loaded"
)
APPEND_REPORT = define_report_table(
    "event_append_report", "rows_quarantined", "rows_loaded", "rows_known"
)


def scan_event_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read a directory's event files as strings without checking headers. Fails if none exist."""
    return read_csv(
        spark, find_csv(spark, data_dir, EVENT_FILE_STEM), list(EVENT_COLUMNS)
    )


def read_event_files(
    spark: SparkSession, data_dir: str, keep_cells: bool = False
) -> CsvFiles:
    """Read a directory's event files into typed columns, with a `reason` for each invalid row.

    Fails if there are no files or a header does not list the 16 columns in order. If `keep_cells`
    is set, the raw values are preserved in the `cells` struct.
    """

    def validate_rows(df: DataFrame) -> DataFrame:
        if keep_cells:
            df = df.withColumn("cells", struct(*EVENT_COLUMNS))
        return (
            conform_events(df)
            .withColumn("reason", first_validation_error())
            .drop("problems")
        )

    paths = find_csv(spark, data_dir, EVENT_FILE_STEM)
    return read_csv(
        spark, paths, list(EVENT_COLUMNS), convert=validate_rows
    ).require_header()


def conform_events(raw_df: DataFrame) -> DataFrame:
    """Cast the 16 event columns and list errors in `problems`. Empty cells become null."""
    cleaned_df = raw_df.withColumns(
        {name: blank_to_null(col(name)) for name in EVENT_COLUMNS}
    )
    return type_cells(cleaned_df, EVENTS)


def find_invalid_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per cell that is missing a required value or fails its type check."""
    # `inline_outer` keeps Spark from casting every cell a second time just to filter out valid rows.
    errors = conform_events(raw_df).select("row_id", inline_outer("problems"))
    return errors.filter(isnotnull("problem"))


def normalize_event_time(raw_df: DataFrame) -> DataFrame:
    """Return each row's `event_time` and `time_format`: `epoch`, `iso`, `empty` or `invalid`."""
    raw_timestamp = blank_to_null(trim("event_timestamp"))
    time_format = (
        when(raw_timestamp.isNull(), "empty")
        .when(isnull("event_time"), "invalid")
        .when(raw_timestamp.rlike(NUMBER_PATTERN), "epoch")
        .otherwise("iso")
    )
    parsed_df = raw_df.withColumn("event_time", parse_timestamp(col("event_timestamp")))
    return parsed_df.select("row_id", time_format.alias("time_format"), "event_time")


def find_duplicate_id_rows(events: DataFrame) -> DataFrame:
    """Return the valid rows that share an `event_id` with another valid row."""
    valid_df = events.filter(isnull("reason"))
    duplicate_ids = valid_df.groupBy("event_id").count().filter(col("count") > 1)
    return lookup(
        valid_df, materialize(duplicate_ids, "repeated-ids"), ["event_id"], "left_semi"
    )


def find_rejected_rows(events: DataFrame) -> DataFrame:
    """Return the file position and rejection reason (`refusal`) of each rejected row.

    A row is rejected if it is invalid or duplicates the ID of an earlier valid row. The check
    uses only a few narrow columns to avoid shuffling the wide rows.
    """
    duplicates = find_duplicate_id_rows(events)
    position = struct(*FILE_ORDER)
    first_positions = duplicates.groupBy("event_id").agg(
        F.min(position).alias("first_place")
    )
    later_duplicates = lookup(duplicates, first_positions, ["event_id"]).filter(
        position != col("first_place")
    )
    reason = coalesce("reason", lit("repeated event_id")).alias("refusal")
    rejected_df = union_by_name([events.filter(isnotnull("reason")), later_duplicates])
    return materialize(rejected_df.select(*FILE_ORDER, reason), "refused-events")


def build_file_report(batch: CsvFiles, counts: DataFrame) -> DataFrame:
    """Sum `rows_read` and `counts` per `source_file`, with a grand total row labeled `ALL`."""
    combined_df = union_by_name(
        [batch.files.select("source_file", "rows_read"), counts]
    )
    sums = [
        total(name).alias(name) for name in combined_df.columns if name != "source_file"
    ]
    return (
        combined_df.rollup("source_file").agg(*sums).fillna({"source_file": ALL_FILES})
    )


def _build_quarantine_rows(batch: CsvFiles, rejected_df: DataFrame) -> DataFrame:
    raw_df = lookup(
        batch.rows.select(*FILE_ORDER, "cells.*"), rejected_df, FILE_ORDER, "inner"
    )
    return raw_df.withColumnRenamed("refusal", "reason")


def load_events_quarantined(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    """Overwrite the event table from the files in `data_dir`, quarantining bad rows individually.

    The first valid row for each `event_id` is loaded. All other rows go to
    `quarantined_events` with their raw values and a reason. Everything is validated before either
    table is overwritten. Stores and returns the rows read, quarantined and loaded per file.
    """
    batch = read_event_files(spark, data_dir, keep_cells=True)
    rejected_df = find_rejected_rows(batch.rows)
    target.replace(EVENT_QUARANTINE, _build_quarantine_rows(batch, rejected_df))
    target.replace(EVENTS, lookup(batch.rows, rejected_df, FILE_ORDER, "left_anti"))

    counts = rejected_df.select("source_file", lit(1).alias("rows_quarantined"))
    loaded_count = col("rows_read") - col("rows_quarantined")
    report = build_file_report(batch, counts).withColumn("rows_loaded", loaded_count)
    return target.store(LOAD_REPORT, report)


def append_event_files(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    """Like `load_events_quarantined`, but load both tables incrementally instead of overwriting.

    Valid rows whose `event_id` is already stored are skipped and counted in `rows_known`, so
    batches may overlap and a failed run is safe to retry.
    """
    batch = read_event_files(spark, data_dir, keep_cells=True)
    rejected_df = find_rejected_rows(batch.rows)
    valid_df = lookup(batch.rows.drop("cells"), rejected_df, FILE_ORDER, "left_anti")

    target.create(EVENTS)
    # IDs increase in arrival order, so a range filter lets the scan skip most of the stored events.
    min_id, max_id = map(lit, valid_df.agg(F.min("event_id"), F.max("event_id")).head())
    existing_events = target.read(EVENTS).filter(
        col("event_id").between(min_id, max_id)
    )
    new_events = materialize(
        valid_df.join(existing_events, "event_id", "left_anti"), "new-events"
    )
    target.upsert(
        EVENT_QUARANTINE,
        materialize(_build_quarantine_rows(batch, rejected_df), "quarantine"),
    )
    target.upsert(EVENTS, new_events)

    outcomes = {"rows_quarantined": rejected_df, "rows_loaded": new_events}
    counts = (
        df.select("source_file", lit(1).alias(name)) for name, df in outcomes.items()
    )
    existing_count = col("rows_read") - col("rows_quarantined") - col("rows_loaded")
    report = build_file_report(batch, union_by_name(counts)).withColumn(
        "rows_known", existing_count
    )
    return target.store(APPEND_REPORT, report)


def full_refresh(events: DataFrame, target: Target) -> None:
    """Check already typed events against the event table's constraints, then overwrite it."""
    enforce_constraints(events, EVENTS)
    target.replace(EVENTS, events)


def run_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the date-partitioned event table with the event log and return the table."""
    warehouse = Warehouse.at(spark, target)
    full_refresh(read_input(spark, data_dir, "viewing_events"), warehouse)
    return warehouse.read(EVENTS)


def run_normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw event timestamps, which mix epoch seconds and ISO 8601."""
    return normalize_event_time(read_input(spark, data_dir, "event_csv_rows"))


def run_conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw event row to the event schema, setting invalid values to null."""
    typed_df = conform_events(read_input(spark, data_dir, "event_csv_rows"))
    return typed_df.select(
        "row_id", *EVENT_COLUMNS, (size("problems") == 0).alias("is_valid")
    )


def run_check_required_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report for the event file producer of which cells a load would reject, and why."""
    return find_invalid_cells(read_input(spark, data_dir, "event_csv_rows"))
