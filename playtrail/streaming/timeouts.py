"""Alerts for published events that the consumer did not receive in time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, unix_seconds

from playtrail.functions.clock import add_seconds
from playtrail.ingest.messages import decode_messages
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.schemas import BY_BATCH, Table
from playtrail.sources.database import Target
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import ScratchTable
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    Batch,
    StreamJob,
    StreamSettings,
    start_query,
    filter_timestamped_rows,
    with_watermark,
)

DEADLINE_SEC = 600

DELIVERY_ALERTS = Table(
    "delivery_alerts",
    {
        "send_id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "event_ts": "bigint",
        "sent_at": "timestamp",
    },
    key=("send_id",),
    partitioning=BY_BATCH,
)

# A received message must match a published event on these columns to confirm its delivery.
_JOIN_KEYS = ["user_id", "movie_id", "event_ts", "sent_at"]


def settled_records(
    sent: DataFrame, reads: DataFrame, delay_sec: int, deadline_sec: int = DEADLINE_SEC
) -> DataFrame:
    """Union sent events and on-time reads (null `send_id`), buffered until their deadline passes.

    Both streams are watermarked on `sent_at`, which an on-time read lags by at most the deadline.
    Once both have advanced by the deadline plus `delay_sec`, all rows with the same timestamp are
    emitted from state in one batch. A stalled stream therefore delays alerts.
    """
    has_keys = isnotnull("user_id") & isnotnull("movie_id") & isnotnull("event_ts")
    is_on_time = col("received_at") <= add_seconds("sent_at", deadline_sec)
    sent_df = filter_timestamped_rows(sent, "sent_at", has_keys).select(
        "send_id", *_JOIN_KEYS
    )
    on_time_df = filter_timestamped_rows(
        decode_messages(reads), "sent_at", has_keys & is_on_time
    )

    streams = (sent_df, on_time_df.select(*_JOIN_KEYS))
    union_df = union_by_name(
        with_watermark(df, "sent_at", deadline_sec + delay_sec) for df in streams
    )
    # Unlike a stream-stream join, this spreads one event's sends across partitions and
    # deduplicates its reads.
    return union_df.groupBy("send_id", *_JOIN_KEYS).count().drop("count")


def start_delivery_alerts(
    sent: DataFrame,
    reads: DataFrame,
    target: Target,
    settings: StreamSettings,
    deadline_sec: int = DEADLINE_SEC,
) -> StreamJob:
    """Append one row to `delivery_alerts` for each sent event not read within the deadline."""
    scratch = ScratchTable(sent.sparkSession, "settled-records")

    def write_alerts(batch_df: DataFrame, batch: Batch) -> None:
        records_df = scratch.fill(batch_df)
        sent_df = records_df.filter(isnotnull("send_id"))
        on_time_df = records_df.filter(isnull("send_id"))
        unmatched_df = lookup(sent_df, on_time_df, _JOIN_KEYS, "left_anti")
        target.append_batch(DELIVERY_ALERTS, unmatched_df, batch.token)

    finalized_df = settled_records(sent, reads, settings.delay_sec, deadline_sec)
    return StreamJob(
        [start_query(DELIVERY_ALERTS.name, finalized_df, write_alerts, settings)]
    )


def run_stream_delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the producer and consumer logs together and return the delivery alerts."""
    sent, reads = (
        Replay(
            assign_deliveries(
                read_input(spark, data_dir, table), unix_seconds("sent_at")
            )
        )
        for table in ("sent_events", "topic_messages")
    )
    warehouse = Warehouse.temporary(spark)
    play(
        partial(start_delivery_alerts, sent.stream(), reads.stream(), warehouse),
        sent,
        reads,
    )
    return warehouse.read(DELIVERY_ALERTS)
