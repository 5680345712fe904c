"""Schemas and readers for raw input tables, stored as `<table>.parquet` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playtrail.schemas import (
    EVENT_COLUMNS,
    METADATA_COLUMNS,
    SHORT_EVENT_COLUMNS,
    to_ddl,
)

INPUT_TABLES = {
    # The stored event log.
    "viewing_events": EVENT_COLUMNS,
    # Unvalidated rows from incoming event files; `row_id` increases in file order.
    "event_csv_rows": {
        "row_id": "bigint",
        "source_file": "string",
        **dict.fromkeys(EVENT_COLUMNS, "string"),
    },
    # Unparsed records from incoming summary files.
    "summary_csv_lines": {
        "row_id": "bigint",
        "delivered_on": "date",
        "source_file": "string",
        "csv_line": "string",
    },
    # Producer log of published events.
    "sent_events": {"send_id": "bigint", **SHORT_EVENT_COLUMNS, "sent_at": "timestamp"},
    # Consumer log of received messages, one row per delivery.
    "topic_messages": {
        "receipt_id": "bigint",
        "topic_partition": "int",
        "topic_offset": "bigint",
        "message_key": "string",
        "payload": "string",
        "sent_at": "timestamp",
        "received_at": "timestamp",
    },
    # Fault injection periods for the topic or its consumer.
    "failure_drills": {
        "experiment_id": "bigint",
        "scenario": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "notes": "string",
    },
    # Events from other platforms, each with its own JSON schema.
    "platform_events": {
        "receipt_id": "bigint",
        "platform": "string",
        "payload": "string",
        "received_at": "timestamp",
    },
    # Unvalidated rows from the four catalog files.
    "catalog_movies": {
        "row_id": "bigint",
        "movie_id": "bigint",
        "title": "string",
        "genres": "string",
    },
    "catalog_links": {
        "row_id": "bigint",
        "movie_id": "bigint",
        "imdb_id": "string",
        "tmdb_id": "string",
    },
    "user_tags": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "epoch_sec": "bigint",
    },
    "user_ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_sec": "bigint",
    },
    # All responses from the external metadata service.
    "metadata_fetches": {
        "fetch_id": "bigint",
        "movie_id": "bigint",
        "tmdb_id": "string",
        "is_removed": "boolean",
        **METADATA_COLUMNS,
    },
}


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of `INPUT_TABLES` as a file stream. The table must be stored as a directory."""
    return spark.readStream.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of `INPUT_TABLES` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )
