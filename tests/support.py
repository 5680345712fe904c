"""Test helpers for building small DataFrames and files and collecting results for comparison."""

import csv
import datetime as dt
import gzip
import io
import re
from decimal import Decimal
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest

from playtrail.sources.dataset import INPUT_TABLES

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DAY = 86_400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + dt.timedelta(seconds=seconds)


def day(days):
    """Convert days since the epoch to a date."""
    return EPOCH.date() + dt.timedelta(days=days)


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts with timestamps in epoch seconds. Missing values become null."""
    arrays = {}
    for name, data_type in schema.items():
        column_values = [record.get(name) for record in records]
        if data_type.startswith("decimal"):
            column_values = [
                None if value is None else Decimal(str(value))
                for value in column_values
            ]
            arrays[name] = pa.array(
                column_values, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
            continue
        if data_type == "timestamp":
            column_values = [
                None if value is None else at(value) for value in column_values
            ]
        arrays[name] = pa.array(column_values, _ARROW_TYPES[data_type])
    return pa.table(arrays)


def make_df(spark, schema, data):
    """Build a DataFrame from a column-to-type mapping and tuples in the same column order."""
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema, row)) for row in data])
    )


def make_input_rows(table, column_names, data, **constants):
    """Build an Arrow input table from the named columns. Its first column defaults to the row number."""
    schema = INPUT_TABLES[table]
    records = [
        {
            next(iter(schema)): row_number,
            **constants,
            **dict(zip(column_names.split(), row)),
        }
        for row_number, row in enumerate(data, start=1)
    ]
    return make_arrow_table(schema, records)


def make_input_df(spark, table, column_names, data, **constants):
    """Return the result of `make_input_rows` as a DataFrame."""
    return spark.createDataFrame(
        make_input_rows(table, column_names, data, **constants)
    )


def make_event_log_df(spark, column_names, data, **constants):
    """Build a viewing events DataFrame, defaulting to plays of movie 1 by user 1 in one session."""
    base_event = {"user_id": 1, "movie_id": 1, "session_id": "s", "event_type": "play"}
    defaults = {**base_event, "event_timestamp": 0, **constants}
    return make_input_df(spark, "viewing_events", column_names, data, **defaults)


def _to_tuples(table):
    """Convert an Arrow table to tuples, with timestamps as epoch seconds (exact for test values)."""
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            micros = column.cast(pa.int64()).to_pylist()
            columns.append(
                [None if value is None else value / 10**6 for value in micros]
            )
        else:
            columns.append(column.to_pylist())
    return list(zip(*columns))


def sort_nulls_last(tuples):
    """Return the tuples in ascending order, with nulls last."""
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def rows(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, with timestamps as epoch seconds."""
    return sort_nulls_last(
        _to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def values(df, column):
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Evaluate a single-column expression on each input and return the results in input order."""
    input_df = make_df(spark, {"number": "int", "cell": data_type}, enumerate(inputs))
    return [value for _, value in rows(input_df, "number", column_fn(input_df.cell))]


def query_dataset(data_dir, sql):
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def sql_rows(data_dir, sql):
    """Return the result of `query_dataset` as sorted tuples, in the same format as `rows`."""
    return sort_nulls_last(_to_tuples(query_dataset(data_dir, sql)))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring order and float rounding error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    for field in expected.schema:
        if not (pa.types.is_timestamp(field.type) or pa.types.is_list(field.type)):
            assert actual.schema.field(field.name).type == field.type, field.name

    actual_rows, expected_rows = (
        sort_nulls_last(_to_tuples(table.select(exact_columns + float_columns)))
        for table in (actual, expected)
    )
    assert [row[: len(exact_columns)] for row in actual_rows] == [
        row[: len(exact_columns)] for row in expected_rows
    ]
    for index, name in enumerate(float_columns, start=len(exact_columns)):
        approx_values = [
            row[index] and pytest.approx(row[index], rel=1e-9) for row in expected_rows
        ]
        assert [row[index] for row in actual_rows] == approx_values, name


def write_text(path, text):
    """Write a UTF-8 file, gzipped if the suffix is `.gz`, and return its path as a string."""
    data = text.encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def write_csv(path, header, records, line_end="\n"):
    """Write a CSV file using `csv.writer` and return its path as a string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([header, *records])
    return write_text(path, buffer.getvalue())


def split_at_gaps(timestamps, gap_sec=1800):
    """Sort timestamps and split them into sessions at gaps over `gap_sec` (reference implementation)."""
    sessions = []
    for ts in sorted(timestamps):
        if not sessions or ts - sessions[-1][-1] > gap_sec:
            sessions.append([])
        sessions[-1].append(ts)
    return sessions


def physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMetrics(NamedTuple):
    """The columns and number of rows written by one shuffle."""

    columns: list[str]
    row_count: int


def _iter_shuffle_metrics(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffle_metrics(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffle_metrics(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffle_metrics(node.children().apply(index))
    if node.nodeName() == "Exchange":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield ShuffleMetrics(list(node.schema().fieldNames()), records_written)


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the metrics for each shuffle, upstream first."""
    df.collect()
    return list(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))
