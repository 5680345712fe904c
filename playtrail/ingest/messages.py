"""Decode topic messages of both event schema versions, in batch or streaming DataFrames.

Decoders keep the message columns and add the event columns. A field with the wrong JSON type
becomes null without affecting the others. A malformed payload yields null for every field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    when,
)

from playtrail.functions.cells import (
    parse_epoch_to_micros,
    parse_iso_to_micros,
    micros_to_timestamp,
)
from playtrail.functions.clock import from_epoch
from playtrail.functions.evaluation import evaluate_once, with_column_evaluated_once
from playtrail.functions.payloads import is_json_object, parse_json
from playtrail.schemas import EVENT_COLUMNS, SHORT_EVENT_COLUMNS, to_ddl
from playtrail.sources.dataset import read_input

# Unified schema for both versions: the 16 columns, with `event_timestamp` renamed to `event_time`.
UNIFIED_COLUMNS = (
    "schema_version",
    *("event_time" if name == "event_timestamp" else name for name in EVENT_COLUMNS),
)

_DECIMAL_FIELDS = ("position_sec", "value")
# Variants preserve the JSON type (number or string), which determines how these fields are parsed.
_ANY_VERSION_FIELDS = {
    **SHORT_EVENT_COLUMNS,
    **EVENT_COLUMNS,
    **dict.fromkeys(("event_timestamp", *_DECIMAL_FIELDS), "variant"),
}


def _with_parsed_body(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return with_column_evaluated_once(
        messages, "body", parse_json("payload", to_ddl(fields))
    )


def _parse_decimal_field(name: str) -> Column:
    """Cast any JSON number to the field's decimal type, rounding half away from zero."""
    field = col(f"body.{name}")
    is_number = ~schema_of_variant(field).isin("STRING", "BOOLEAN")
    return when(is_number, field).try_cast(EVENT_COLUMNS[name])


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time` to six-column events; null unless `event_ts` is in the years 1970 to 9999."""
    return events.withColumn("event_time", from_epoch(col("event_ts")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the six event columns and `event_time`. Other payload fields are ignored."""
    decoded_df = _with_parsed_body(messages, SHORT_EVENT_COLUMNS)
    return with_event_time(decoded_df.select(*messages.columns, "body.*"))


def decode_any_version(messages: DataFrame, min_epoch_sec: int = 0) -> DataFrame:
    """Add `UNIFIED_COLUMNS` to messages of either schema version.

    Payloads with a non-null `event_timestamp` (numeric epoch seconds or an ISO 8601 string) are
    version 2. All others are version 1. Version 2 timestamps before `min_epoch_sec` become null.
    """
    raw_timestamp = col("body.event_timestamp")
    is_v1 = raw_timestamp.isNull() | is_variant_null(raw_timestamp)
    is_string = schema_of_variant(raw_timestamp) == "STRING"
    epoch_micros = evaluate_once(
        raw_timestamp.cast("string"),
        lambda text: when(is_string, parse_iso_to_micros(text)).otherwise(
            parse_epoch_to_micros(text)
        ),
    )
    event_time = when(is_v1, from_epoch(col("body.event_ts"))).otherwise(
        evaluate_once(
            epoch_micros, lambda micros: micros_to_timestamp(micros, min_epoch_sec)
        )
    )
    parsed_df = with_column_evaluated_once(
        _with_parsed_body(messages, _ANY_VERSION_FIELDS), "event_time", event_time
    )

    derived_cols = {
        "schema_version": when(is_v1, 1).otherwise(2),
        "event_time": col("event_time"),
        **{name: _parse_decimal_field(name) for name in _DECIMAL_FIELDS},
    }
    return parsed_df.select(
        *messages.columns,
        *(
            derived_cols.get(name, col(f"body.{name}")).alias(name)
            for name in UNIFIED_COLUMNS
        ),
    )


def rejection_reason() -> Column:
    """Return a decoded message's rejection reason, or null if it has a user, movie and timestamp."""
    required_cols = ("user_id", "movie_id", "event_time")
    first_error = coalesce(
        *(when(isnull(name), f"no usable {name}") for name in required_cols)
    )
    is_object = is_json_object("payload")
    return when(first_error.isNull() | is_object, first_error).otherwise(
        "not a JSON object"
    )


def unify_event_versions(v1_events: DataFrame, v2_events: DataFrame) -> DataFrame:
    """Union six-column and 16-column events into `UNIFIED_COLUMNS`, keeping all rows."""
    position = col("position_sec").try_cast(EVENT_COLUMNS["position_sec"])
    v1_conformed = with_event_time(v1_events).withColumns(
        {"schema_version": lit(1), "position_sec": position}
    )
    v2_conformed = v2_events.withColumns(
        {"schema_version": lit(2), "event_time": col("event_timestamp")}
    )
    return v2_conformed.unionByName(v1_conformed, allowMissingColumns=True).select(
        *UNIFIED_COLUMNS
    )


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message as a six-column event."""
    decoded_df = decode_messages(read_input(spark, data_dir, "topic_messages"))
    return decoded_df.select("receipt_id", *SHORT_EVENT_COLUMNS, "event_time")


def run_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message, of either version, into the unified schema."""
    decoded_df = decode_any_version(read_input(spark, data_dir, "topic_messages"))
    return decoded_df.select("receipt_id", *UNIFIED_COLUMNS)


def run_unify_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the published and logged events into the unified schema."""
    return unify_event_versions(
        read_input(spark, data_dir, "sent_events"),
        read_input(spark, data_dir, "viewing_events"),
    )
