"""Read input CSV files as string columns, tracking each record's source file and position.

Files are UTF-8, plain or gzip, and quoted fields may contain commas, doubled quotes and newlines.
A record ends at LF or CRLF outside quotes; a bare CR is data. A directory named like a file is
treated as one logical file whose part files each have a header, matching Spark's CSV output.

All file sizes use the same code path. Files are first materialized as lines, in Spark's input
splits; only gzip is not splittable. The few lines with an odd number of quotes mark the boundaries
of multiline records. The assembled records are then distributed across all tasks for parsing.
"""

import csv
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_csv,
    isnotnull,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from playtrail.errors import HeaderError
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RowNumber, scan_blocks
from playtrail.schemas import to_ddl
from playtrail.session import create_small_dataframe
from playtrail.sources.filesystem import Location
from playtrail.sources.scratch import materialize

# Records are shuffled in blocks of 512 lines, which compress better than individual lines.
_LINE_BLOCK_BITS = 9

# Flag any field count mismatch. A non-empty `nullValue` keeps quoted empty fields as empty strings.
_STRICT_CSV_OPTIONS = {"columnNameOfCorruptRecord": "surplus", "nullValue": "\0"}
_BYTE_ORDER_MARK = "\ufeff"
_FILE_COLUMNS = ("source_path", "source_file")
_SPLIT_KEY = ("file_url", "first_byte")

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_MULTILINE_START_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'


@dataclass(frozen=True)
class CsvFiles:
    """The parsed rows and header validation results for a set of CSV files.

    `rows` has `source_path`, `source_file` (its basename), `row_id` (the 1-based record number in
    its file), the parsed fields, and `is_malformed` as defined by `parse_csv_records`.
    `headers` has `source_path`, `source_file` and `header_ok` for every non-empty part file.
    """

    paths: Sequence[str]
    header: Sequence[str]
    rows: DataFrame
    headers: DataFrame

    @property
    def files(self) -> DataFrame:
        """Return each file's path, name, `header_ok` and `rows_read`, which may be 0."""
        combined = union_by_name(
            [self.headers, self.rows.select(*_FILE_COLUMNS, "row_id")]
        )
        return combined.groupBy(*_FILE_COLUMNS).agg(
            bool_and("header_ok").alias("header_ok"), count("row_id").alias("rows_read")
        )

    def require_header(self) -> "CsvFiles":
        """Raise `HeaderError` unless every file starts with exactly the expected header."""
        file_rows = ((path, _file_name(path)) for path in self.paths)
        inputs = create_small_dataframe(
            self.rows.sparkSession, dict.fromkeys(_FILE_COLUMNS, "string"), file_rows
        )
        headers = self.headers.withColumnRenamed("source_path", "found_path")
        invalid = lookup(inputs, headers, ["source_file"]).filter(
            ~col("header_ok").eqNullSafe(True)
        )
        invalid_rows = invalid.select(coalesce("found_path", "source_path")).collect()
        if invalid_paths := sorted({path for (path,) in invalid_rows}):
            raise HeaderError(
                f"expected the header {','.join(self.header)} in {', '.join(invalid_paths)}"
            )
        return self


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern; raise `FileNotFoundError` if none match."""
    paths = Location(spark, pattern).matches()
    if not paths:
        raise FileNotFoundError(f"no file matches {pattern}")
    return paths


def find_csv(spark: SparkSession, directory: str, stem: str) -> list[str]:
    """Find `<stem>.csv` and `<stem>.csv.gz` in a directory; `stem` may contain wildcards."""
    return find_files(spark, f"{directory}/{stem}.{{csv,csv.gz}}")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a file's first line."""
    line = spark.read.text(path, recursiveFileLookup=True).head()
    if line is None:
        raise HeaderError(f"{path} is empty")
    return next(csv.reader([line.value.removeprefix(_BYTE_ORDER_MARK)]))


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    header: Sequence[str] | None = None,
    exact: bool = False,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> CsvFiles:
    """Read CSV files, mapping fields by position to the string columns named in `columns`.

    header: the expected header names, if different from `columns`.
    exact: parse strictly (see `parse_csv_records`) and keep blank lines as records.
    convert: a row-wise transformation, applied before materialization so it runs only once.
    """
    lines = materialize(_read_lines(spark, paths, header or columns), "csv-lines")
    splits = materialize(_compute_split_offsets(lines, paths), "csv-pieces")
    numbered_lines = lookup(lines, splits, _SPLIT_KEY, "inner").withColumns(
        {
            "line_no": col("lines_before") + col("serial") - col("first_serial"),
            "is_header": (col("first_byte") == 0)
            & (col("serial") == col("first_serial")),
        }
    )
    records = _assemble_records(numbered_lines).filter(
        ~col("is_header") & (~col("is_blank") | exact)
    )
    block_id = shiftright("line_no", _LINE_BLOCK_BITS)
    numbered_records = scan_blocks(
        records, ["source_path"], ["line_no"], block_id, {"row_id": RowNumber()}
    )
    source_file = substring_index("source_path", "/", -1).alias("source_file")
    parsed = parse_csv_records(numbered_records, "line", columns, exact).select(
        "source_path", source_file, "row_id", "is_malformed", *columns
    )
    headers = splits.filter(col("first_byte") == 0).select(
        "source_path", source_file, "header_ok"
    )
    return CsvFiles(
        paths, header or columns, materialize(convert(parsed), "csv-rows"), headers
    )


def parse_csv_records(
    df: DataFrame, record_col: str, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Parse the CSV records in `record_col`, adding `columns` and an `is_malformed` flag.

    If `exact`, any misplaced quote or field count mismatch makes a record malformed, and a quoted
    empty field is an empty string. Otherwise, only an unclosed quote or a non-empty extra field
    makes it malformed, and empty or missing fields are null.
    """
    text = left(
        record_col, length(record_col) - col(record_col).endswith("\r").cast("int")
    )
    schema = to_ddl(dict.fromkeys([*columns, "surplus"], "string"))
    fields = from_csv(
        text, schema, {"escape": '"', **(_STRICT_CSV_OPTIONS if exact else {})}
    )
    if exact:
        has_syntax_error = (text == "") | ~text.rlike(_COMPLETE_RECORD_PATTERN)
    else:
        has_syntax_error = _has_odd_quotes(col(record_col)) & text.rlike(
            _MULTILINE_START_PATTERN
        )
    return df.withColumn("_cells", fields).select(
        *df.columns,
        *(f"_cells.{name}" for name in columns),
        (isnotnull("_cells.surplus") | has_syntax_error).alias("is_malformed"),
    )


def _has_odd_quotes(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def _read_lines(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read all lines with their input split key; `serial` is consecutive within each split."""
    name_patterns = (
        (re.escape(name), re.escape(name.replace('"', '""'))) for name in header
    )
    header_pattern = ",".join(
        f'(?:{plain}|"{quoted}")' for plain, quoted in name_patterns
    )
    line = col("value")
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_url"),
        col("_metadata.file_block_start").alias("first_byte"),
        monotonically_increasing_id().alias("serial"),
        line.rlike(rf"\A{_BYTE_ORDER_MARK}?{header_pattern}\r?\z").alias(
            "is_like_header"
        ),
        line.isin("", "\r").alias("is_blank"),
        _has_odd_quotes(line).alias("has_odd_quotes"),
        line.alias("line"),
    )


def _compute_split_offsets(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Compute each split's source path, its line offset, and whether it starts with the header."""
    first_header_serial = F.min(when(col("is_like_header"), col("serial")))
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("serial").alias("first_serial"),
        F.min("serial").eqNullSafe(first_header_serial).alias("header_ok"),
        count("*").alias("line_count"),
    )
    file_window = Window.partitionBy("source_path").orderBy(*_SPLIT_KEY)
    with_source = splits.withColumn(
        "source_path", _resolve_source_path(lines.sparkSession, paths)
    )
    return with_source.withColumn(
        "lines_before", F.sum("line_count").over(file_window) - col("line_count")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records, returning one `line` per record with its starting `line_no`."""
    join_keys = ["source_path", "line_no"]
    multiline_index = materialize(
        _find_multiline_record_lines(lines), "csv-line-breaks"
    )
    lines = lines.select(*join_keys, "is_header", "is_blank", "line")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    multiline_records = (
        lookup(lines, multiline_index, join_keys, "inner")
        .groupBy("source_path", "first_line_no")
        .agg(bool_or("is_header"), lit(False), array_join(sorted_lines, "\n"))
    )
    return lookup(lines, multiline_index, join_keys, "left_anti").union(
        multiline_records
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's `first_line_no`.

    A multiline record spans from one line with an odd number of quotes to the next. If the latter
    cannot close it, the lines are not merged, so a stray quote does not corrupt later records.
    """
    odd_quote_lines = lines.filter("has_odd_quotes").select(
        "source_path",
        "file_url",
        "line_no",
        col("line").rlike(_MULTILINE_START_PATTERN).alias("can_open"),
        col("line").rlike(_MULTILINE_END_PATTERN).alias("can_close"),
    )
    file_window = Window.partitionBy("file_url").orderBy("line_no")
    candidates = odd_quote_lines.withColumns(
        {
            "turn": row_number().over(file_window),
            "fits": col("can_close") & lag("can_open", 1, False).over(file_window),
            "first_line_no": lag("line_no").over(file_window),
        }
    )
    # A closing line cannot also open a record, so only every other consecutive match closes one.
    run_start = F.max(when(~col("fits"), col("turn"))).over(file_window)
    closing_lines = candidates.withColumn(
        "closes", (col("turn") - run_start) % 2 == 1
    ).filter("closes")
    line_no = explode(sequence("first_line_no", "line_no")).alias("line_no")
    return closing_lines.select("source_path", "first_line_no", line_no)


def _resolve_source_path(spark: SparkSession, paths: Sequence[str]) -> Column:
    """Return the decoded `file_url` if it shares a parent with any of `paths`, else its directory."""
    parents = {path.rstrip("/").removesuffix(_file_name(path)) or "." for path in paths}
    input_dirs = {Location(spark, parent).from_root() for parent in parents}
    path = url_decode(replace("file_url", lit("+"), lit("%2B")))
    directory = regexp_replace(path, r"/[^/]*\z", "")
    is_input_dir = regexp_replace(directory, r"\A[^:/]+:(?://[^/]*)?", "").isin(
        input_dirs
    )
    return when(is_input_dir, path).otherwise(directory)


def _file_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]
