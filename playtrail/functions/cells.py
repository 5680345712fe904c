"""Strict parsing of string cells into typed values.

Spark's casts are too lenient for a validated load: they accept `3D` as a number, `yes` as a
boolean and `2024` as a timestamp. These parsers validate the format first, ignore leading and
trailing spaces, and return null for invalid values. The check is always nested inside the cast,
because a failed cast incurs exception overhead and Spark may hoist a cast out of an enclosing
condition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    substr,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from playtrail.functions.clock import MIN_EPOCH_SEC, MAX_EPOCH_SEC, MICROS_PER_SEC

INTEGER_PATTERN = r"\A[+-]?\d++\z"
PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)

TRUE_VALUES = ("true", "t", "1")
FALSE_VALUES = ("false", "f", "0")

_DATE_LENGTH = len("2024-01-31")
_DATE_TIME_LENGTH = len("2024-01-31T23:59:59")


def blank_to_null(cell: Column) -> Column:
    """Convert empty strings to null. Other strings, even whitespace-only ones, are unchanged."""
    return when(cell != "", cell)


def parse_integer(cell: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer within the range of `data_type`."""
    text = trim(cell)
    return when(text.rlike(INTEGER_PATTERN), text).try_cast(data_type)


def parse_double(cell: Column) -> Column:
    """Parse decimal or scientific notation to the nearest double, overflowing to infinity."""
    text = trim(cell)
    return when(text.rlike(NUMBER_PATTERN), text).try_cast("double")


def parse_decimal(cell: Column, data_type: str) -> Column:
    """Parse decimal or scientific notation as `data_type`, rounding half away from zero."""
    text = trim(cell)
    magnitude = F.abs(parse_double(cell))
    # Guard against extreme exponents, which exact arithmetic would expand to a billion digits.
    bounded = (
        when(text.rlike(PLAIN_NUMBER_PATTERN), text)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, text)
    )
    return bounded.try_cast(data_type)


def parse_boolean(cell: Column) -> Column:
    """Parse a boolean by matching `TRUE_VALUES` and `FALSE_VALUES` case-insensitively."""

    def matches_any(values: tuple[str, ...]) -> Column:
        return cell.rlike(rf"(?i)\A *(?:{'|'.join(values)}) *\z")

    return when(matches_any(TRUE_VALUES), True).when(matches_any(FALSE_VALUES), False)


def parse_epoch_to_micros(text: Column) -> Column:
    """Parse epoch seconds, with optional fraction or exponent, to the nearest epoch microsecond."""
    return (parse_decimal(text, "decimal(18,6)") * MICROS_PER_SEC).cast("bigint")


def parse_iso_to_micros(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to the nearest epoch microsecond, defaulting to UTC."""
    suffix = substr(text, lit(_DATE_TIME_LENGTH + 1))
    utc_suffix = (
        when(octet_length(text) == _DATE_LENGTH, "T00:00:00Z")
        .when(suffix.rlike("[Z+-]"), "")
        .otherwise("Z")
    )
    truncated = when(text.rlike(ISO_TIME_PATTERN), concat(text, utc_suffix)).try_cast(
        "timestamp"
    )
    rounds_up = suffix.rlike(r"\A\.\d{6}[5-9]").cast("int")
    return unix_micros(truncated) + rounds_up


def micros_to_timestamp(micros: Column, min_epoch_sec: int = MIN_EPOCH_SEC) -> Column:
    """Convert epoch microseconds to a timestamp; null before `min_epoch_sec` or after year 9999."""
    in_range = micros.between(
        min_epoch_sec * MICROS_PER_SEC, (MAX_EPOCH_SEC + 1) * MICROS_PER_SEC - 1
    )
    return when(in_range, timestamp_micros(micros))


def parse_timestamp(cell: Column) -> Column:
    """Parse epoch seconds or an ISO 8601 string as a timestamp in the years 1 to 9999.

    Numeric values are always read as epoch seconds, never as calendar dates.
    """
    return micros_to_timestamp(
        coalesce(parse_epoch_to_micros(cell), parse_iso_to_micros(trim(cell)))
    )


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as `data_type`, returning null if invalid. The string type is a no-op."""
    if data_type == "string":
        return cell
    if data_type in ("int", "bigint"):
        return parse_integer(cell, data_type)
    if data_type.startswith("decimal"):
        return parse_decimal(cell, data_type)
    if data_type == "boolean":
        return parse_boolean(cell)
    if data_type == "timestamp":
        return parse_timestamp(cell)
    raise ValueError(f"text cells cannot be read as {data_type}")
