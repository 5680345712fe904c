"""Serialization and parsing of JSON message payloads."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    to_json,
    trim,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from playtrail.functions.cells import INTEGER_PATTERN, blank_to_null, parse_double

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_BRACED_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}\{{.*\}}{_WHITESPACE_PATTERN}\z"
# Fast path for most payloads: an object whose only closing brace is last has no trailing content.
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{[^}}]*+\}}{_WHITESPACE_PATTERN}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Fast path: most numbers are already valid JSON literals and far too short to overflow.
_SHORT_JSON_NUMBER_PATTERN = r"\A(?:0|-?[1-9]\d{0,17})(?:\.\d{1,17})?\z"


def parse_json(payload_col: str, schema: StructType | str) -> Column:
    """Parse a string column as a JSON object with the given schema.

    A type mismatch nulls only the affected field. A malformed payload nulls every field.
    """
    return from_json(
        when(_is_single_json_object(payload_col), col(payload_col)),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def parse_json_variant(payload_col: str) -> Column:
    """Parse a JSON string column as a variant, returning null if it is malformed."""
    text = col(payload_col)
    return try_parse_json(
        when(text.rlike(_FLAT_OBJECT_PATTERN) | _is_single_json_value(text), text)
    )


def is_json_object(payload_col: str) -> Column:
    """Check whether a string column is exactly one JSON object. The result is never null."""
    return json_object_keys(
        when(_is_single_json_object(payload_col), col(payload_col))
    ).isNotNull()


def _is_single_json_object(payload_col: str) -> Column:
    """Check that the payload looks like a single complete JSON object.

    Without this check, Spark ignores trailing content and throws an exception for each truncated
    payload.
    """
    text = col(payload_col)
    return text.rlike(_FLAT_OBJECT_PATTERN) | (
        text.rlike(_BRACED_PATTERN) & _is_single_json_value(text)
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that there is no trailing content after the first JSON value.

    Only then does the text parse both when wrapped in an array and when wrapped in an object.
    """
    in_array = concat(lit("["), text, lit("]"))
    in_object = concat(lit('{"value":'), text, lit("}"))
    return (json_array_length(in_array) == 1) & json_object_keys(in_object).isNotNull()


def encode_typed_payload(columns: Sequence[str]) -> Column:
    """Serialize typed columns as a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def _normalize_integer(text: Column) -> Column:
    """Normalize an integer string of any length: no plus sign, leading zeros or negative zero."""
    overflow_fallback = regexp_replace(text, r"\A(?:\+|(-))?0*", "$1")
    return coalesce(text.try_cast("bigint").cast("string"), overflow_fallback)


def to_message_key(cell: Column) -> Column:
    """Build a message key, normalizing integers so that `007` and `7` map to the same key.

    Empty strings become null and other strings are unchanged.
    """
    text = trim(cell)
    return when(text.rlike(INTEGER_PATTERN), _normalize_integer(text)).otherwise(
        blank_to_null(cell)
    )


def _to_json_string(cell: Column) -> Column:
    escaped = btrim(to_json(array(cell)), lit("[]"))
    quoted = concat(lit('"'), cell, lit('"'))
    return when(cell.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(quoted)


def _to_json_value(cell: Column) -> Column:
    text, number = trim(cell), parse_double(cell)
    return (
        when(blank_to_null(cell).isNull(), "null")
        .when(cell.rlike(_SHORT_JSON_NUMBER_PATTERN), cell)
        .when(text.rlike(INTEGER_PATTERN), _normalize_integer(text))
        .when(F.abs(number) < float("inf"), number.cast("string"))
        .otherwise(_to_json_string(cell))
    )


def encode_inferred_payload(cells: Mapping[str, Column]) -> Column:
    """Serialize named string cells as a JSON object, inferring each value's type from its format.

    Empty cells become null, integers of any length stay exact, other finite numbers become floats,
    and everything else is kept as a string.
    """
    # One expression per cell would generate a method too large for the JVM to JIT-compile.
    fields = zip_with(
        lit([json.dumps(name) + ":" for name in cells]),
        array(*cells.values()),
        lambda key_prefix, cell: concat(key_prefix, _to_json_value(cell)),
    )
    return concat(lit("{"), array_join(fields, ","), lit("}"))
