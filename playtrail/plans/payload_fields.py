"""Profile the fields in each sender's JSON payloads to detect schema drift.

Decoders silently return null for a renamed or retyped field. This profile exposes such changes
through first-seen and last-seen timestamps, and lists the paths needed to map an unknown platform.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    map_entries,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    when,
)

from playtrail.functions.evaluation import evaluate_once, with_column_evaluated_once
from playtrail.functions.payloads import parse_json_variant
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize

# Path of the payload root. Field paths append dot-separated field names to it.
ROOT_PATH = "$"
# Sender label for messages on the service's own topic.
EVENT_TOPIC_SENDER = "event topic"

# Maps Spark type name prefixes to JSON types. Any other type is a non-integer number.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _json_type(spark_type: Column) -> Column:
    json_type = when(spark_type.isNull(), "broken")
    for prefix, type_name in _JSON_TYPES.items():
        json_type = json_type.when(spark_type.startswith(prefix), type_name)
    return json_type.otherwise("number")


def _field_struct(path: Column, value: Column) -> Column:
    json_type = evaluate_once(schema_of_variant(value), _json_type)
    return struct(
        path.alias("path"), json_type.alias("json_type"), value.alias("value")
    )


def _child_fields(field: Column) -> Column:
    """Return the direct children of an object or array field."""
    object_fields = transform(
        map_entries(field["value"].try_cast("map<string, variant>")),
        lambda entry: _field_struct(
            concat_ws(".", field["path"], entry.key), entry.value
        ),
    )
    array_elements = transform(
        field["value"].try_cast("array<variant>"),
        lambda element: _field_struct(concat(field["path"], lit("[]")), element),
    )
    return coalesce(object_fields, array_elements)


def _filter_container_fields(fields: Column) -> Column:
    return F.filter(fields, lambda field: field["json_type"].isin("object", "array"))


def _iter_nesting_levels(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame per nesting level, with a row per payload and distinct `<type>:<path>`."""
    payloads = with_column_evaluated_once(
        messages, "body", parse_json_variant("payload")
    )
    fields = col("fields")
    fields_expr = array(_field_struct(lit(ROOT_PATH), col("body")))
    typed_paths = transform(
        fields, lambda field: concat_ws(":", field["json_type"], field["path"])
    )
    while True:
        level = with_column_evaluated_once(payloads, "fields", fields_expr).select(
            "sender",
            "received_at",
            array_distinct(typed_paths).alias("names"),
            _filter_container_fields(fields).alias("containers"),
        )
        level = materialize(level, "payload-level")
        yield level.select("sender", "received_at", explode("names").alias("name"))
        payloads = level.filter(size("containers") > 0)
        if payloads.isEmpty():
            return
        fields_expr = flatten(transform("containers", _child_fields))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Compute payload count, share and first/last seen times per `sender`, `path` and `json_type`.

    Every payload is counted under `ROOT_PATH`, as `broken` if it is invalid JSON or has duplicate
    keys. Objects and arrays are traversed to any depth. Array elements share the array's path with
    a `[]` suffix, and a payload is counted once per path and type regardless of array length.
    """
    type_and_path = split("name", ":", 2)
    field_stats = (
        union_by_name(_iter_nesting_levels(messages))
        .groupBy(
            "sender",
            type_and_path[1].alias("path"),
            type_and_path[0].alias("json_type"),
        )
        .agg(
            count("*").alias("payload_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    field_stats = materialize(field_stats, "payload-fields")
    roots_by_sender = field_stats.filter(col("path") == ROOT_PATH).groupBy("sender")
    totals = roots_by_sender.agg(F.sum("payload_count").alias("all_payloads"))
    share = (col("payload_count") / col("all_payloads")).alias("share")
    return lookup(field_stats, totals, ["sender"]).select(*field_stats.columns, share)


def run_payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event topic and platform payloads to detect added, dropped or retyped fields."""
    topic_messages = read_input(spark, data_dir, "topic_messages").withColumn(
        "platform", lit(EVENT_TOPIC_SENDER)
    )
    messages = union_by_name(
        [topic_messages, read_input(spark, data_dir, "platform_events")]
    )
    return payload_field_profile(messages.withColumnRenamed("platform", "sender"))
