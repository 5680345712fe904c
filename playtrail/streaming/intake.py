"""Ingest a topic into tables, retaining every message whether or not it is valid."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from playtrail.ingest.messages import decode_any_version, rejection_reason
from playtrail.schemas import BY_BATCH, Table
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.topics import as_records
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    Batch,
    StreamJob,
    StreamSettings,
    is_end_of_input,
    start_append_query,
    start_query,
    nullify_future_timestamps,
)

MESSAGE_ARCHIVE = Table(
    "message_archive",
    {
        "receipt_id": "bigint",
        "message_key": "string",
        "payload": "string",
        "sent_at": "timestamp",
    },
    key=("receipt_id",),
    partitioning=BY_BATCH,
)
ACCEPTED_EVENTS = Table(
    "accepted_events",
    {
        "receipt_id": "bigint",
        "schema_version": "int",
        "user_id": "bigint",
        "movie_id": "bigint",
        "session_id": "string",
        "event_type": "string",
        "event_time": "timestamp",
        "position_sec": "decimal(10,1)",
    },
    key=("receipt_id",),
    partitioning=BY_BATCH,
)
DEAD_LETTERS = Table(
    "dead_letters",
    {
        "receipt_id": "bigint",
        "message_key": "string",
        "payload": "string",
        "reason": "string",
    },
    partitioning=BY_BATCH,
)


def _with_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(~is_end_of_input(decoded_df)).withColumn(
        "reason", rejection_reason()
    )


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return decoded messages missing a user, movie or event time, with a rejection `reason`."""
    return (
        _with_rejection_reason(decoded_df)
        .filter(isnotnull("reason"))
        .select(*DEAD_LETTERS.columns)
    )


def start_archive(
    messages: DataFrame, target: Target, settings: StreamSettings
) -> StreamJob:
    """Append every raw message to `message_archive` to keep it beyond the topic's retention."""
    archive_df = messages.filter(~is_end_of_input(messages)).select(
        *MESSAGE_ARCHIVE.columns
    )
    return StreamJob(
        [start_append_query(archive_df, MESSAGE_ARCHIVE, target, settings)]
    )


def start_event_intake(
    messages: DataFrame, target: Target, settings: StreamSettings
) -> StreamJob:
    """Route valid messages to `accepted_events` and the rest, with payloads, to `dead_letters`.

    No watermark is applied, so late and duplicate messages are retained.
    """

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append_batch(
            ACCEPTED_EVENTS, batch_df.filter(isnull("reason")), batch.token
        )
        target.append_batch(
            DEAD_LETTERS, batch_df.filter(isnotnull("reason")), batch.token
        )

    events_df = nullify_future_timestamps(decode_any_version(messages), settings)
    classified_df = _with_rejection_reason(events_df).select(
        *ACCEPTED_EVENTS.columns,
        "message_key",
        when(isnotnull("reason"), col("payload")).alias("payload"),
        "reason",
    )
    return StreamJob(
        [start_query(ACCEPTED_EVENTS.name, classified_df, route_batch, settings)]
    )


def _build_receipt_order_replay(spark: SparkSession, data_dir: str) -> Replay:
    messages_df = read_input(spark, data_dir, "topic_messages").select(
        *MESSAGE_ARCHIVE.columns
    )
    return Replay(as_records(assign_deliveries(messages_df, col("receipt_id"))))


def run_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into the message archive and return the archive."""
    replay = _build_receipt_order_replay(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    play(partial(start_archive, replay.messages(), warehouse), replay)
    return warehouse.read(MESSAGE_ARCHIVE)


def run_stream_mixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the intake job and return the accepted events."""
    replay = _build_receipt_order_replay(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    play(partial(start_event_intake, replay.messages(), warehouse), replay)
    return warehouse.read(ACCEPTED_EVENTS)
