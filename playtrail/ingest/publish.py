"""Publish events as JSON messages, keyed by user to preserve per-user ordering."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct

from playtrail.functions.payloads import (
    to_message_key,
    encode_inferred_payload,
    encode_typed_payload,
)
from playtrail.operators.ordered import RowNumber, integer_block, scan, scan_blocks
from playtrail.schemas import EVENT_COLUMNS, SEND_ORDER, SHORT_EVENT_COLUMNS
from playtrail.sources.csv_files import find_files, read_csv, read_header
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import create_scratch_dir
from playtrail.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

KEY_FIELD = "user_id"
# Columns set by the producer, as opposed to metadata added by the topic.
MESSAGE_COLUMNS = ("message_key", "key_seq", "payload")


class PublishReport(NamedTuple):
    """Publish counts. `failed` counts records skipped for having more fields than the header."""

    sent: int
    failed: int


def encode_events(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `message_key` and a `payload` that losslessly serializes the typed `fields`."""
    key = col(KEY_FIELD).cast("string")
    return events.withColumns(
        {"message_key": key, "payload": encode_typed_payload(fields)}
    )


def publish_events(
    events: DataFrame, fields: Sequence[str], order_cols: Sequence[str], topic: Topic
) -> None:
    """Publish typed events, ordered per user by `order_cols`, which must be a unique sort key."""
    sequenced_df = scan(events, [KEY_FIELD], order_cols, {"key_seq": RowNumber()})
    topic.publish(encode_events(sequenced_df, fields).select(*MESSAGE_COLUMNS))


def build_csv_messages(
    df: DataFrame, source_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Build one message per row from the string `source_cols`, with `key_seq` in file order.

    `fields` gives the payload field name for each source column. The message key is the `user_id`
    field if present, otherwise the first field. Rows are not validated.
    """
    key_col = source_cols[fields.index(KEY_FIELD) if KEY_FIELD in fields else 0]
    payload = encode_inferred_payload(
        {field: col(name) for field, name in zip(fields, source_cols)}
    )
    order_cols = ["source_path", "row_id"]
    messages = df.select(
        *order_cols,
        to_message_key(col(key_col)).alias("message_key"),
        payload.alias("payload"),
    )
    block = struct("source_path", integer_block("row_id").alias("stretch"))
    return scan_blocks(
        messages, ["message_key"], order_cols, block, {"key_seq": RowNumber()}
    )


def publish_csv(spark: SparkSession, csv_path: str, topic: Topic) -> PublishReport:
    """Publish every row of a CSV file, or of all files that match a glob pattern.

    The files may have any schema as long as they share the same header. A message that the topic
    still rejects after retries fails the job rather than being skipped.
    """
    paths = find_files(spark, csv_path)
    fields = read_header(spark, paths[0])
    source_cols = [f"cell_{index}" for index in range(len(fields))]
    files = read_csv(spark, paths, source_cols, fields).require_header()

    is_malformed = col("is_malformed")
    topic.publish(
        build_csv_messages(files.rows.filter(~is_malformed), source_cols, fields)
    )
    counts = files.rows.agg(count_if(~is_malformed), count_if(is_malformed))
    report = PublishReport(*counts.head())
    log.info("%d messages sent, %d failed", report.sent, report.failed)
    return report


def run_encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the event log as keyed JSON messages."""
    events = read_input(spark, data_dir, "viewing_events")
    return encode_events(events, list(EVENT_COLUMNS)).select(
        "event_id", "message_key", "payload"
    )


def run_publish_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the producer's recorded events in send order and return the topic's messages."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    sent_events = read_input(spark, data_dir, "sent_events")
    publish_events(sent_events, list(SHORT_EVENT_COLUMNS), SEND_ORDER, topic)
    return topic.read(spark).select(*MESSAGE_COLUMNS)
