"""Map platform-specific JSON events to the standard event schema."""

import json
import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playtrail.errors import InputError
from playtrail.functions.clock import MICROS_PER_SEC, from_epoch
from playtrail.functions.evaluation import evaluate_once, with_column_evaluated_once
from playtrail.functions.numbers import floor_div
from playtrail.functions.payloads import parse_json
from playtrail.operators.grouping import union_by_name
from playtrail.operators.sessions import SESSION_GAP_SEC
from playtrail.schemas import Table, by_date
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_OK = "ok"

STANDARD_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "event_type": "string",
    "event_time": "timestamp",
    "position_sec": "bigint",
}
_RECEIPT_COLUMNS = {"receipt_id": "bigint", "platform": "string"}

STANDARD_EVENTS = Table(
    "standard_platform_events",
    {**_RECEIPT_COLUMNS, **STANDARD_COLUMNS},
    key=("receipt_id",),
    required=("receipt_id",),
    partitioning=by_date("event_date", of_time="event_time"),
)
REJECTED_EVENTS = Table(
    "refused_platform_events",
    {**_RECEIPT_COLUMNS, "status": "string", "payload": "string"},
)
REPLAY_REPORT = Table(
    "platform_replay_report",
    {"platform": "string", "rows_recovered": "bigint", "rows_still_refused": "bigint"},
    key=("platform",),
)


@dataclass(frozen=True)
class Platform:
    """Field paths for a platform's payload, using dots for nested fields and `[0]` for array items.

    Timestamps (since the epoch) and positions are integer ticks at `ticks_per_second` resolution.
    `gap_sec` is the platform's session inactivity timeout. If `user_prefix` is set, the user ID
    is a string of that prefix followed by digits instead of a number.
    """

    user: str
    movie: str
    event_type: str
    time: str
    position: str | None = None
    ticks_per_second: int = 1
    gap_sec: int = SESSION_GAP_SEC
    user_prefix: str = ""

    def __post_init__(self):
        if self.ticks_per_second < 1 or MICROS_PER_SEC % self.ticks_per_second:
            raise InputError("a tick must be a whole number of microseconds")
        if self.gap_sec < 1:
            raise InputError("the session gap must be positive")


Platforms = Mapping[str, Platform]

PLATFORMS: Platforms = {
    "alder": Platform("user_id", "movie_id", "event_type", "event_ts", "position_sec"),
    "birch": Platform("uid", "content", "action", "ts_ms", "pos_ms", 1000, gap_sec=900),
    "cedar": Platform(
        "viewer.id", "media.id", "kind", "time", "media.at", gap_sec=3600
    ),
}
# Mappings inferred from rejected payloads, used to replay them.
ADDED_PLATFORMS: Platforms = {
    "damson": Platform(
        "who", "what[0]", "what[1]", "tick", ticks_per_second=1000, user_prefix="u"
    )
}


def platforms_from_json(config_json: str) -> Platforms:
    """Return the built-in platforms, extended or overridden by JSON settings keyed by name."""
    return {
        **PLATFORMS,
        **{
            name: Platform(**config) for name, config in json.loads(config_json).items()
        },
    }


def per_platform(
    platforms: Platforms, build_expr: Callable[[Platform], Column]
) -> Column:
    """Apply `build_expr` for each row's platform, matched by exact name; null if it is unknown."""
    platform_col = col("platform")
    return coalesce(
        *(
            when(platform_col == name, build_expr(config))
            for name, config in platforms.items()
        )
    )


def _build_nested_schema(fields: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from a mapping of dotted paths to data types."""
    leaf_fields, children = [], {}
    for path, data_type in fields.items():
        name, _, subpath = path.partition(".")
        if subpath:
            children.setdefault(name, {})[subpath] = data_type
        else:
            leaf_fields.append(StructField(name, data_type))
    nested_fields = [
        StructField(name, _build_nested_schema(subfields))
        for name, subfields in children.items()
    ]
    return StructType(leaf_fields + nested_fields)


def _resolve_parse_field(path: str, data_type: DataType) -> tuple[str, DataType]:
    """Return the field and type to parse for a path. Arrays may mix types, so they use variant."""
    field_path, bracket, _ = path.partition("[")
    return field_path, VariantType() if bracket else data_type


def _extract_path_value(body: Column, path: str, data_type: DataType) -> Column:
    field_path, bracket, index_path = path.partition("[")
    value = reduce(lambda parent, name: parent[name], field_path.split("."), body)
    if not bracket:
        return value
    element = try_variant_get(value, f"$[{index_path}", "variant")
    has_expected_type = schema_of_variant(element) == data_type.simpleString().upper()
    return when(has_expected_type, element).cast(data_type)


def standard_event(platform: Platform) -> Column:
    """Parse the platform's payload into a struct of `STANDARD_COLUMNS`."""
    numeric_paths = filter(
        None, (platform.user, platform.movie, platform.time, platform.position)
    )
    string_paths = (
        [platform.event_type, platform.user]
        if platform.user_prefix
        else [platform.event_type]
    )
    fields = {
        **dict.fromkeys(numeric_paths, LongType()),
        **dict.fromkeys(string_paths, StringType()),
    }

    def standardize(body: Column) -> Column:
        values = {
            path: _extract_path_value(body, path, data_type)
            for path, data_type in fields.items()
        }
        user_id = values[platform.user]
        if platform.user_prefix:
            digits = regexp_extract(
                user_id, rf"\A{re.escape(platform.user_prefix)}([0-9]+)\z", 1
            )
            user_id = digits.try_cast("bigint")
        position = values.get(platform.position, lit(None).cast("bigint"))
        return struct(
            user_id.alias("user_id"),
            values[platform.movie].alias("movie_id"),
            lower(values[platform.event_type]).alias("event_type"),
            from_epoch(values[platform.time], platform.ticks_per_second).alias(
                "event_time"
            ),
            floor_div(position, platform.ticks_per_second).alias("position_sec"),
        )

    schema = _build_nested_schema(
        dict(_resolve_parse_field(*field) for field in fields.items())
    )
    return evaluate_once(parse_json("payload", schema), standardize)


def normalize_platforms(
    raw_df: DataFrame, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Add `status` and `STANDARD_COLUMNS` to rows with a `platform` and a `payload`.

    The status is `unknown_platform`, `bad_payload` (no valid user, movie or timestamp), or `ok`.
    Standard columns are populated only for `ok` rows. Supports batch and streaming DataFrames.
    """
    mapped_df = with_column_evaluated_once(
        raw_df, "event", per_platform(platforms, standard_event)
    )
    has_ids = isnotnull("event.user_id") & isnotnull("event.movie_id")
    is_complete = has_ids & isnotnull("event.event_time")
    status = (
        when(isnull("event"), "unknown_platform")
        .when(is_complete, STATUS_OK)
        .otherwise("bad_payload")
    )
    standard_cols = (
        when(is_complete, col("event")[name]).alias(name) for name in STANDARD_COLUMNS
    )
    return mapped_df.select(*raw_df.columns, status.alias("status"), *standard_cols)


def load_platform_events(
    raw_df: DataFrame, target: Target, platforms: Platforms = PLATFORMS
) -> None:
    """Overwrite the standard and rejected event tables. Rejected rows keep their raw payload."""
    events = normalize_platforms(raw_df, platforms)
    target.replace(REJECTED_EVENTS, events.filter(col("status") != STATUS_OK))
    target.replace(STANDARD_EVENTS, events.filter(col("status") == STATUS_OK))


def replay_rejected_events(
    target: Target,
    platforms: Platforms,
    standard_table: Table = STANDARD_EVENTS,
    rejected_table: Table = REJECTED_EVENTS,
) -> DataFrame:
    """Reprocess the stored rejected rows and move those that are now valid to the standard table.

    Rows are upserted by `receipt_id` before removal from the rejected table, so an interrupted or
    repeated replay neither loses nor duplicates them. Per-platform counts of recovered and still
    rejected rows go to `platform_replay_report`. Returns every replayed row with its new status.
    """
    events = normalize_platforms(target.read(rejected_table).drop("status"), platforms)
    events = materialize(events, "replayed")
    is_ok = col("status") == STATUS_OK
    target.upsert(standard_table, events.filter(is_ok))
    target.replace(rejected_table, events.filter(~is_ok))
    conditions = {"rows_recovered": is_ok, "rows_still_refused": ~is_ok}
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    target.replace(REPLAY_REPORT, events.groupBy("platform").agg(*counts))
    log.info("%d rows recovered, %d still refused", *events.agg(*counts).head())
    return events


def run_normalize_platforms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the platform events and return each one with its status."""
    warehouse = Warehouse.at(spark, target)
    load_platform_events(read_input(spark, data_dir, "platform_events"), warehouse)
    accepted_df = warehouse.read(STANDARD_EVENTS).withColumn("status", lit(STATUS_OK))
    outcomes = union_by_name([accepted_df, warehouse.read(REJECTED_EVENTS)])
    return outcomes.select(*_RECEIPT_COLUMNS, "status", *STANDARD_COLUMNS)


def run_replay_refused_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the platform events, then replay the rejected rows with an additional platform mapping."""
    warehouse = Warehouse.at(spark, target)
    load_platform_events(read_input(spark, data_dir, "platform_events"), warehouse)
    replayed_df = replay_rejected_events(warehouse, {**PLATFORMS, **ADDED_PLATFORMS})
    return replayed_df.select(*_RECEIPT_COLUMNS, "status", *STANDARD_COLUMNS).drop(
        "position_sec"
    )
