"""Shared settings, watermark handling and micro-batch writers for streaming jobs."""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, now, timestamp_seconds, when
from pyspark.sql.streaming.listener import StreamingQueryProgress

from playtrail.functions.clock import DAY_SEC, MAX_EPOCH_SEC, add_seconds
from playtrail.functions.payloads import encode_typed_payload
from playtrail.operators.sessions import SESSION_GAP_SEC
from playtrail.schemas import BY_BATCH, Table
from playtrail.session import get_shuffle_partitions
from playtrail.sources.database import Target
from playtrail.sources.topics import END_OF_INPUT
from playtrail.streaming.progress import ReportingQuery

log = logging.getLogger(__name__)

WATERMARK_DELAY_SEC = 600
TRIGGER_SEC = 30
MAX_RESTARTS = 5
# Must not exceed the watermark delay, or a fast client clock could make on-time events late.
MAX_CLOCK_SKEW_SEC = WATERMARK_DELAY_SEC

# Quarantine table for future-dated events, each stored with all its columns as JSON.
FUTURE_EVENTS = Table(
    "future_events",
    {"event_time": "timestamp", "event": "string"},
    partitioning=BY_BATCH,
)

# Far enough past any event that this watermark closes every window, regardless of gap or delay.
_END_OF_INPUT_EPOCH_SEC = 2 * MAX_EPOCH_SEC

# Coalesce small batches to avoid one file or database connection per state partition.
_ROWS_PER_FILE = 20_000
_UNLIMITED_PARTITIONS = 10_000_000
_MAX_BACKOFF_SEC = 60
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Keep state off-heap and upload only its changelog, unless the session config overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """Metadata for a non-empty micro-batch. `token` is unique and stable across retries."""

    query_name: str
    number: int
    token: str
    row_count: int


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    checkpoint: shared directory that stores offsets and state so a restarted job can resume.
    trigger_sec: trigger interval in seconds; None processes the available data and then stops.
    delay_sec: how far the watermark lags behind the latest event time.
    gap_sec: inactivity gap that ends a session.
    state_partitions: number of state partitions, fixed at the first start; defaults to the number
        of shuffle partitions.
    max_ahead_sec: how far in the future an event time may be; None disables the check.
    head_start_days: forward offset applied to event times in session and trend windows. Spark's
        initial watermark is 1970, so older events need it to be accepted. Results keep the
        original timestamps.
    close_when_idle: whether to close windows immediately instead of waiting for the next input.
    in_time_order: caller's guarantee that no event is late, so tasks may merge a key's events into
        whole sessions before the shuffle. Otherwise only events with the same timestamp are merged,
        and lateness is evaluated per event, regardless of its source file or partition.
    after_batch: callback invoked after a batch is written and before it is committed.
    """

    checkpoint: str
    trigger_sec: int | None = TRIGGER_SEC
    delay_sec: int = WATERMARK_DELAY_SEC
    gap_sec: int = SESSION_GAP_SEC
    state_partitions: int | None = None
    max_ahead_sec: int | None = MAX_CLOCK_SKEW_SEC
    head_start_days: int = 0
    close_when_idle: bool = True
    in_time_order: bool = False
    after_batch: Callable[[Batch], None] = field(default=lambda batch: None)


@dataclass(frozen=True)
class StreamJob:
    """The running queries of one job."""

    queries: Sequence[ReportingQuery]

    def wait(
        self,
        on_progress: Callable[[StreamingQueryProgress], None] = lambda batch: None,
        after_progress: Callable[[], None] = lambda: None,
    ) -> "StreamJob":
        """Block until all queries terminate, logging a warning for each batch that drops late data.

        `on_progress` receives each completed batch's progress report once and in order, however
        far it lags; a missing report raises `ProgressLostError`. `after_progress` is called after
        every poll, even if there were no new reports. If a query fails, the others are stopped and
        its error is raised.
        """

        def report_progress() -> None:
            try:
                for query in self.queries:
                    for progress in query.finished_batches():
                        _warn_of_late_input(progress)
                        on_progress(progress)
            finally:
                after_progress()

        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                report_progress()
        finally:
            self.stop()
            report_progress()
        return self

    def stop(self) -> None:
        """Stop all queries. They can be resumed later from their checkpoints."""
        for query in self.queries:
            query.stop()


def run_with_restarts(
    run_job: Callable[[], object], restarts: int = MAX_RESTARTS
) -> None:
    """Call `run_job`, which starts and awaits a job, and retry it if a streaming query fails.

    Task retries cannot survive a source or target outage, or repair a state store whose task was
    killed mid-commit. Resuming from the checkpoint handles both. Retries use exponential backoff,
    and a failure after the last restart is raised.
    """
    for attempt in range(restarts):
        try:
            run_job()
            return
        except StreamingQueryException as exc:
            log.warning("restart %d of %d after: %s", attempt + 1, restarts, exc)
            sleep(min(2**attempt, _MAX_BACKOFF_SEC))
    run_job()


def end_of_input_timestamp() -> Column:
    """Return the sentinel event time of the end-of-input marker."""
    return timestamp_seconds(lit(_END_OF_INPUT_EPOCH_SEC))


def is_end_of_input(df: DataFrame) -> Column:
    """Return a non-null boolean column that flags the end-of-input marker of a bounded stream."""
    return (
        col(END_OF_INPUT).eqNullSafe(True) if END_OF_INPUT in df.columns else lit(False)
    )


def filter_timestamped_rows(
    df: DataFrame, time_col: str, condition: Column | None = None
) -> DataFrame:
    """Return rows that have a non-null `time_col` and satisfy the optional `condition`.

    The end-of-input marker is always retained and is assigned the sentinel timestamp.
    """
    is_end = is_end_of_input(df)
    is_valid = (
        isnotnull(time_col) if condition is None else isnotnull(time_col) & condition
    )
    filtered_df = df.filter(is_valid | is_end)
    return filtered_df.withColumn(
        time_col, when(is_end, end_of_input_timestamp()).otherwise(col(time_col))
    )


def nullify_future_timestamps(
    events_df: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Set `event_time` to null where it is more than `max_ahead_sec` in the future.

    The watermark follows the latest event and never moves back, so one player with a skewed clock
    would make all other events late. A retried batch reuses the current time of its first attempt.
    """
    if settings.max_ahead_sec is None:
        return events_df
    return events_df.withColumn(
        "event_time", when(~_is_future_event(settings), col("event_time"))
    )


def _is_future_event(settings: StreamSettings) -> Column:
    return col("event_time") > add_seconds(now(), settings.max_ahead_sec)


def filter_timestamped_events(
    events_df: DataFrame, settings: StreamSettings, condition: Column | None = None
) -> DataFrame:
    """Apply `filter_timestamped_rows` to `event_time`, also dropping future-dated events."""
    return filter_timestamped_rows(
        nullify_future_timestamps(events_df, settings), "event_time", condition
    )


def with_watermark(df: DataFrame, time_col: str, delay_sec: int) -> DataFrame:
    """Set the watermark on the output of `filter_timestamped_rows`.

    The end-of-input marker advances the watermark and is then filtered out.
    """
    # Only a filter on the time column stays above the watermark; Spark pushes others below it.
    return df.withWatermark(time_col, f"{delay_sec} seconds").filter(
        col(time_col) < end_of_input_timestamp()
    )


def with_event_watermark(df: DataFrame, settings: StreamSettings) -> DataFrame:
    """Shift `event_time` forward by `head_start_days` and set the watermark on it.

    Expects the output of `filter_timestamped_events`.
    """
    shifted_time = add_seconds("event_time", settings.head_start_days * DAY_SEC)
    return with_watermark(
        df.withColumn("event_time", shifted_time), "event_time", settings.delay_sec
    )


def start_query(
    name: str,
    df: DataFrame,
    write_fn: Callable[[DataFrame, Batch], None],
    settings: StreamSettings,
) -> ReportingQuery:
    """Start a query that calls `write_fn` on each non-empty batch and logs its row count.

    A batch may be retried after a failure, so `write_fn` should be idempotent. The batch is cached,
    but Spark misses the cache when one plan references it twice; in that case, `write_fn` should
    materialize it in a `ScratchTable`. The query is checkpointed in the `name` subdirectory.
    """
    spark = df.sparkSession
    # Stateful streams disable adaptive query execution, but the write is a regular batch query.
    batch_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with _cached_batch(batch_df) as cached_df:
            batch = Batch(
                name, batch_id, f"{query_id}-{batch_id:010d}", cached_df.count()
            )
            if not batch.row_count:
                return
            with _temporary_spark_conf(batch_df.sparkSession, batch_conf):
                write_fn(cached_df, batch)
        log.info("%s: batch %d of %d rows written", name, batch_id, batch.row_count)
        settings.after_batch(batch)

    writer = df.writeStream.outputMode("append")
    writer = writer.option("checkpointLocation", f"{settings.checkpoint}/{name}")
    if settings.trigger_sec is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_sec} seconds")
    # A query copies the session config when it starts.
    with _query_start_lock, _temporary_spark_conf(
        spark, _build_query_conf(spark, settings)
    ):
        return ReportingQuery(spark, writer, write_batch)


def start_append_query(
    df: DataFrame, table: Table, target: Target, settings: StreamSettings
) -> ReportingQuery:
    """Start a query that appends each micro-batch of `df` to a table partitioned by batch."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        num_files = math.ceil(batch.row_count / _ROWS_PER_FILE)
        target.append_batch(table, batch_df.coalesce(num_files), batch.token)

    return start_query(table.name, df, append_batch, settings)


def with_future_event_quarantine(
    query: ReportingQuery,
    events_df: DataFrame,
    target: Target,
    settings: StreamSettings,
) -> StreamJob:
    """Wrap `query` in a job that also appends future-dated events to `future_events`.

    `query` is expected to exclude them with `filter_timestamped_events`. A second query is needed
    because any row entering the first would advance its watermark.
    """
    if settings.max_ahead_sec is None:
        return StreamJob([query])
    event_json = encode_typed_payload(events_df.columns).alias("event")
    future_df = events_df.filter(_is_future_event(settings)).select(
        "event_time", event_json
    )
    return StreamJob(
        [query, start_append_query(future_df, FUTURE_EVENTS, target, settings)]
    )


def _warn_of_late_input(batch: StreamingQueryProgress) -> None:
    if num_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in batch.stateOperators
    ):
        log.warning(
            "batch %d dropped %d runs of events as late", batch.batchId, num_dropped
        )


def _build_query_conf(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str | int | bool]:
    return {
        **{
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        },
        "spark.sql.shuffle.partitions": settings.state_partitions
        or get_shuffle_partitions(spark),
        "spark.sql.streaming.noDataMicroBatches.enabled": settings.close_when_idle,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": (
            settings.in_time_order
        ),
    }


@contextmanager
def _cached_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a batch so that counting and writing it compute it only once."""
    # Spark 4.1 fails on a cached micro-batch that has an output ordering; coalesce drops it.
    cached_df = batch.coalesce(_UNLIMITED_PARTITIONS).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def _temporary_spark_conf(spark: SparkSession, values: Mapping) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
