"""Message topics backed by Kafka or a directory of Parquet files.

Internally, a message has the string columns `message_key` and `payload`. Publishing also requires
`key_seq`, which orders messages per key within one publish call. Consumed messages include a
`sent_at` timestamp and a unique `receipt_id`, which orders all messages with the same key.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    now,
    shiftleft,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.listener import SourceProgress

from playtrail.sources.filesystem import Location

# True on the sentinel row that ends a bounded input. Streams then close all open windows.
END_OF_INPUT = "end_of_input"

# Require acks from all replicas; idempotence keeps retries from duplicating or reordering messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.retry.backoff.ms": "500",
    "kafka.linger.ms": "20",
    "kafka.enable.idempotence": "true",
}


class Backlog(NamedTuple):
    """A topic's unread message count and latest publish time in epoch seconds."""

    messages: int
    newest_sec: int | None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector; `options` are passed through to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, intake: int | None = None) -> dict[str, str]:
        """Return options to read from the earliest offset; `intake` caps the offsets per batch."""
        limit = {"maxOffsetsPerTrigger": str(intake)} if intake else {}
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **limit,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options for this topic."""
        destination = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**destination, **KAFKA_PRODUCER_OPTIONS, **self.options}

    def read_stream(self, spark: SparkSession, intake: int | None = None) -> DataFrame:
        """Read the topic as a stream; `intake` caps the messages per batch."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.reader_options(intake))
            .load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages to the topic."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def backlog(
        self, spark: SparkSession, source: SourceProgress, messages_read: int
    ) -> Backlog:
        """Compute consumer lag from the offsets in a stream's progress report."""
        ends, latest = (
            json.loads(s)[self.name] for s in (source.endOffset, source.latestOffset)
        )
        lag = {
            partition: offset - ends.get(partition, 0)
            for partition, offset in latest.items()
        }
        starts = {
            partition: offset - min(lag[partition], 1)
            for partition, offset in latest.items()
        }
        bounds = {"startingOffsets": starts, "endingOffsets": latest}
        options = {
            name: json.dumps({self.name: offsets}) for name, offsets in bounds.items()
        }
        latest_df = (
            spark.read.format("kafka").options(**self.reader_options() | options).load()
        )
        (latest_sec,) = from_kafka_records(latest_df).agg(newest_sec()).head()
        return Backlog(sum(lag.values()), latest_sec)


class _TopicFileTotals:
    """Running totals over a `FolderTopic`'s files, which are immutable once published."""

    def __init__(self):
        self._counted = frozenset(), 0, None

    def update(self, records: DataFrame) -> tuple[int, int | None]:
        """Return the record count and latest publish time, scanning only new files if possible."""
        spark, (seen, total, latest_sec) = records.sparkSession, self._counted
        # Fetch the paths as one string, because `inputFiles` makes a JVM call per file.
        listing = spark._jvm.scala.Predef.genericWrapArray(
            records._jdf.inputFiles()
        ).mkString(" ")
        files = frozenset(listing.split(" ") if listing else ())
        if files == seen:
            return total, latest_sec
        if seen and seen < files:
            records = spark.read.schema(records.schema).parquet(
                *map(_escape_file_path, files - seen)
            )
        else:
            total, latest_sec = 0, None
        latest_sec_expr = greatest(newest_sec(), lit(latest_sec))
        total, latest_sec = records.agg(count("*") + total, latest_sec_expr).head()
        self._counted = files, total, latest_sec
        return total, latest_sec


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files with `key` and `value` columns."""

    path: str
    _tally: _TopicFileTotals = field(
        default_factory=_TopicFileTotals, init=False, repr=False, compare=False
    )

    _SCHEMA = (
        "key string, value string, key_seq bigint, receipt_id bigint, sent_at timestamp, "
        f"{END_OF_INPUT} boolean"
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, including any extra columns written with them."""
        records = spark.read.parquet(
            self.path, recursiveFileLookup=True, mergeSchema=True
        )
        if END_OF_INPUT in records.columns:
            records = records.filter(isnull(END_OF_INPUT)).drop(END_OF_INPUT)
        return _as_messages(records)

    def read_stream(self, spark: SparkSession, intake: int | None = None) -> DataFrame:
        """Read the topic as a stream, oldest files first; `intake` caps the files per batch."""
        reader = spark.readStream.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        if intake:
            reader = reader.option("maxFilesPerTrigger", intake)
        return _as_messages(reader.parquet(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append messages sorted by key and `key_seq`; a hot key may span consecutive files.

        Each message gets the current time as `sent_at` and a `receipt_id` that increases in sort
        order and across publish calls. Concurrent publishers are not supported.
        """
        spark, next_id = messages.sparkSession, 0
        if Location(spark, self.path).names():
            (next_id,) = (
                self._records(spark).agg(zeroifnull(F.max("receipt_id") + 1)).head()
            )
        metadata = {
            "receipt_id": next_id + monotonically_increasing_id(),
            "sent_at": now(),
        }
        sorted_df = messages.orderBy("message_key", "key_seq").withColumns(metadata)
        as_records(sorted_df).write.mode("append").parquet(self.path)

    def backlog(
        self, spark: SparkSession, source: SourceProgress, messages_read: int
    ) -> Backlog:
        """Compute consumer lag from the total number of messages a stream has read."""
        published_count, latest_sec = self._tally.update(self._records(spark))
        return Backlog(max(published_count - messages_read, 0), latest_sec)

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def close(self, spark: SparkSession) -> None:
        """Signal end of input. Streams close all sessions and treat subsequent messages as late."""
        end_of_input(spark).write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the internal message schema."""
    # Offsets stay well below 2**48, so the partition and offset can be packed into one bigint.
    receipt_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        receipt_id.alias("receipt_id"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("sent_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, preserving per-key order.

    Kafka only guarantees ordering per producer, so each key is written by a single task. Messages
    with a null key have no ordering guarantee, so they are salted across all tasks.
    """
    salt = when(isnull("message_key"), col("key_seq"))
    sorted_df = messages.repartition("message_key", salt).sortWithinPartitions(
        "key_seq"
    )
    return as_records(sorted_df).select(
        col("key").cast("binary"), col("value").cast("binary")
    )


def newest_sec() -> Column:
    """Return an aggregate expression for the latest publish time in epoch seconds."""
    return F.max(unix_seconds("sent_at")).alias("newest_sec")


def end_of_input(spark: SparkSession) -> DataFrame:
    """Return the sentinel row that marks the end of a bounded input."""
    return spark.range(0, 1, numPartitions=1).select(lit(True).alias(END_OF_INPUT))


def as_records(messages: DataFrame) -> DataFrame:
    """Rename the message columns to the `key` and `value` columns stored in topics."""
    return messages.withColumnsRenamed({"message_key": "key", "payload": "value"})


def _escape_file_path(uri: str) -> str:
    """URL-decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _as_messages(records: DataFrame) -> DataFrame:
    return records.withColumnsRenamed({"key": "message_key", "value": "payload"})
