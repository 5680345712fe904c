"""Topic and consumer health metrics: lag, backlog, offsets, ordering and partition load.

A topic has few partitions, so each holds a large share of the messages. To avoid sorting a whole
partition in one task, running aggregates are computed in blocks of offsets or minutes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from playtrail.functions.clock import (
    HOUR_SEC,
    MICROS_PER_SEC,
    MINUTE_SEC,
    hour_start,
    micros_between,
    time_bucket,
    utc_date,
    whole_seconds_between,
)
from playtrail.functions.numbers import floor_div, total
from playtrail.ingest.messages import with_event_time
from playtrail.operators.grouping import first_per_key
from playtrail.operators.intervals import has_many_ties, hourly_peaks
from playtrail.operators.ordered import (
    Lag,
    RowNumber,
    RunningMax,
    preceding_frame,
    integer_block,
    scan,
    scan_blocks,
)
from playtrail.operators.sessions import SESSION_GAP_SEC
from playtrail.schemas import SEND_ORDER
from playtrail.sources.dataset import read_input

# Partition and offset uniquely identify a message, even if it was read more than once.
MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")

SLOW_LAG_SEC = 600
CANDIDATE_DELAYS_SEC = (0, 60, 600, 1800, 3600, 21600, 86400)
CANDIDATE_RETENTIONS_HOURS = (1, 3, 6, 12, 24, 72, 168)


def deduplicate_reads(reads: DataFrame) -> DataFrame:
    """Deduplicate reads, keeping the row with the lowest `receipt_id` for each message."""
    return first_per_key(reads, MESSAGE_ID_COLUMNS, ["receipt_id"])


def aggregate_message_times(reads: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each message's earliest `sent_at` and `received_at`, plus any `extra_aggs`."""
    min_times = (F.min(name).alias(name) for name in ("sent_at", "received_at"))
    return reads.groupBy(*MESSAGE_ID_COLUMNS).agg(*min_times, *extra_aggs)


def ingest_lag(reads: DataFrame, slow_sec: int = SLOW_LAG_SEC) -> DataFrame:
    """Aggregate the send-to-receive lag, in whole seconds, per UTC hour of receipt."""
    lag = whole_seconds_between("sent_at", "received_at")
    return reads.groupBy(hour_start("received_at").alias("hour_start")).agg(
        count("*").alias("message_count"),
        F.max(lag).alias("max_lag_seconds"),
        avg(lag).alias("mean_lag_seconds"),
        count_if(lag > slow_sec).alias("slow_messages"),
    )


def lag_percentiles(reads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the approximate p50, p95 and p99 lag in milliseconds per UTC date of receipt.

    The approximation bounds memory use. Its rank error is at most 1/`accuracy` of the date's reads.
    """
    lag_ms = floor_div(micros_between("sent_at", "received_at"), 1000)
    quantiles = percentile_approx(lag_ms, [0.5, 0.95, 0.99], accuracy)
    return reads.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("message_count"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ),
    )


def consumer_backlog(reads: DataFrame) -> DataFrame:
    """Compute the peak number of sent but unread messages per partition and UTC hour."""
    intervals = aggregate_message_times(reads).filter(
        col("received_at") > col("sent_at")
    )
    keys = ["topic_partition"]
    start = unix_micros("sent_at")
    end = unix_micros("received_at")
    # Check for ties on the raw reads: they contain every interval endpoint and need no shuffle.
    peaks = hourly_peaks(
        intervals, keys, start, end, fold_ties=has_many_ties(reads, keys, start, end)
    )
    return peaks.withColumnsRenamed({"begun": "waits_begun", "peak": "peak_backlog"})


def offset_audit(reads: DataFrame) -> DataFrame:
    """Find contiguous offset ranges that were `skipped` or `reread`, with their read counts."""
    offset = col("topic_offset")
    offsets = reads.groupBy(*MESSAGE_ID_COLUMNS).agg(count("*").alias("reads"))
    scan_args = (["topic_partition"], ["topic_offset"], integer_block("topic_offset"))

    expected_offset = col("previous.topic_offset") + 1
    skipped = (
        scan_blocks(offsets, *scan_args, {"previous": Lag(["topic_offset"])})
        .filter(offset > expected_offset)
        .select(
            "topic_partition",
            lit("skipped").alias("problem"),
            expected_offset.alias("first_offset"),
            (offset - 1).alias("last_offset"),
            lit(0).cast("bigint").alias("read_count"),
        )
    )
    # Gaps and islands: offset minus row number is constant across consecutive offsets.
    reread = (
        scan_blocks(
            offsets.filter(col("reads") > 1), *scan_args, {"place": RowNumber()}
        )
        .groupBy("topic_partition", (offset - col("place")).alias("run"))
        .agg(
            lit("reread").alias("problem"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum("reads").alias("read_count"),
        )
    )
    return skipped.unionByName(reread.drop("run"))


def user_order_audit(reads: DataFrame) -> DataFrame:
    """Count the partitions and out-of-order messages for each message key.

    A message is out of order if one with the same key and partition has a lower offset but a later
    `sent_at`. `max_setback_sec` is the largest such time difference.
    """
    messages = deduplicate_reads(
        reads.select(*MESSAGE_ID_COLUMNS, "receipt_id", "message_key", "sent_at")
    )
    ordered = scan_blocks(
        messages.filter(isnotnull("message_key")),
        ["message_key", "topic_partition"],
        ["topic_offset"],
        integer_block("topic_offset"),
        {"latest_sent_at": RunningMax("sent_at")},
    )
    lateness_micros = micros_between("sent_at", "latest_sent_at")
    return ordered.groupBy("message_key").agg(
        count("*").alias("message_count"),
        count_distinct("topic_partition").alias("partition_count"),
        count_if(lateness_micros > 0).alias("out_of_order"),
        (F.max(lateness_micros) / MICROS_PER_SEC).alias("max_setback_sec"),
    )


def partition_load(reads: DataFrame) -> DataFrame:
    """Compute each partition's message and byte counts, hottest key, peak rate and load ratio."""
    sized_reads = reads.select(
        *MESSAGE_ID_COLUMNS,
        "receipt_id",
        "message_key",
        zeroifnull(octet_length("payload")).alias("bytes"),
        time_bucket("sent_at", MINUTE_SEC).alias("minute"),
    )
    by_key = ("topic_partition", "message_key")
    by_minute = ("topic_partition", "minute")
    groups = (
        deduplicate_reads(sized_reads)
        .groupingSets([by_key, by_minute], "topic_partition", "message_key", "minute")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
    )
    message_count = col("messages")
    is_minute = isnotnull("minute")
    is_key = isnotnull("message_key")
    top_key_order = struct((-message_count).alias("quietness"), "message_key")
    partitions = groups.groupBy("topic_partition").agg(
        F.sum(when(is_minute, message_count)).alias("message_count"),
        F.sum(when(is_minute, col("bytes"))).alias("payload_bytes"),
        count_if(is_key).alias("key_count"),
        min_by("message_key", when(is_key, top_key_order)).alias("top_key"),
        zeroifnull(F.max(when(is_key, message_count))).alias("top_key_messages"),
        F.max(when(is_minute, message_count)).alias("peak_per_minute"),
    )
    mean_count = avg("message_count").over(Window.partitionBy())
    return partitions.withColumn("load_ratio", col("message_count") / mean_count)


def with_lateness(sent_events: DataFrame) -> DataFrame:
    """Compute `lateness`, the seconds each event lags behind the maximum event time sent so far.

    Events without an event time are dropped. Send order is global, so the running maximum is
    computed per minute in parallel and carried forward using one aggregate row per minute.
    """
    timestamped = with_event_time(sent_events).filter(isnotnull("event_time"))
    events = timestamped.select(
        "send_id",
        "sent_at",
        "event_ts",
        time_bucket("sent_at", MINUTE_SEC).alias("minute"),
    )
    max_per_minute = events.groupBy("minute").agg(F.max("event_ts").alias("newest"))
    prior_max_ts = F.max("newest").over(preceding_frame(Window.orderBy("minute")))
    prior_maxima = max_per_minute.select("minute", prior_max_ts.alias("newest_before"))

    running_maxima = scan(
        events, ["minute"], SEND_ORDER, {"newest": RunningMax("event_ts")}
    )
    lateness = greatest("newest", "newest_before") - col("event_ts")
    return running_maxima.join(prior_maxima, "minute").select(
        "send_id", lateness.alias("lateness")
    )


def watermark_delay_sweep(
    sent_events: DataFrame,
    delays_sec: Sequence[int] = CANDIDATE_DELAYS_SEC,
    gap_sec: int = SESSION_GAP_SEC,
) -> DataFrame:
    """Count the events that would be late or dropped for each candidate watermark delay.

    A session window drops a late event only once its own window has closed, `gap_sec` later.
    """
    lateness = col("lateness")
    delay_metrics = [
        struct(
            lit(delay).alias("delay_sec"),
            count("*").alias("event_count"),
            count_if(lateness > delay).alias("behind_events"),
            count_if(lateness >= delay + gap_sec).alias("dropped_events"),
        )
        for delay in delays_sec
    ]
    sweep = (
        with_lateness(sent_events)
        .agg(array(*delay_metrics).alias("all"))
        .select(inline("all"))
    )
    return sweep.withColumn(
        "dropped_share", try_divide("dropped_events", "event_count")
    )


def topic_retention_sweep(
    reads: DataFrame, retentions_hours: Sequence[int] = CANDIDATE_RETENTIONS_HOURS
) -> DataFrame:
    """Compute peak storage and the messages that would expire unread per candidate retention.

    `peak_bytes` is the maximum total payload sent in a rolling window of that many UTC hours.
    Both metrics are derived from hourly aggregates.
    """
    messages = aggregate_message_times(
        reads, F.max(octet_length("payload")).alias("bytes")
    )
    lag = micros_between("sent_at", "received_at")
    candidates = sorted(set(retentions_hours))
    hourly = messages.groupBy(time_bucket("sent_at", HOUR_SEC).alias("hour")).agg(
        count("*").alias("messages"),
        F.sum("bytes").alias("bytes"),
        array(
            *(count_if(lag > n * HOUR_SEC * MICROS_PER_SEC) for n in candidates)
        ).alias("expired"),
    )
    retained_bytes = (
        F.sum("bytes").over(Window.orderBy("hour").rangeBetween(1 - n, 0))
        for n in candidates
    )
    retention_metrics = [
        struct(
            lit(retention).alias("retention_hours"),
            total("messages").alias("message_count"),
            total(col("expired")[i]).alias("expired_messages"),
            zeroifnull(F.max(col("held")[i])).alias("peak_bytes"),
        )
        for i, retention in enumerate(candidates)
    ]
    sweep = hourly.withColumn("held", array(*retained_bytes)).agg(
        array(*retention_metrics).alias("all")
    )
    expired_share = try_divide("expired_messages", "message_count")
    return sweep.select(inline("all")).withColumn("expired_share", expired_share)


def run_dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consumed messages, keeping the first read of each."""
    return deduplicate_reads(read_input(spark, data_dir, "topic_messages"))


def run_ingest_lag(
    spark: SparkSession, data_dir: str, slow_sec: int = SLOW_LAG_SEC
) -> DataFrame:
    """Report hourly ingest lag to identify when the consumer fell behind."""
    return ingest_lag(read_input(spark, data_dir, "topic_messages"), slow_sec)


def run_approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and tail message latency per day."""
    return lag_percentiles(read_input(spark, data_dir, "topic_messages"))


def run_consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer's peak backlog per partition and hour."""
    return consumer_backlog(read_input(spark, data_dir, "topic_messages"))


def run_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges skipped or reread in each partition after consumer restarts."""
    return offset_audit(read_input(spark, data_dir, "topic_messages"))


def run_user_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether consumers receive each user's messages in send order."""
    return user_order_audit(read_input(spark, data_dir, "topic_messages"))


def run_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across topic partitions and the hottest key in each."""
    return partition_load(read_input(spark, data_dir, "topic_messages"))


def run_watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between watermark delay and dropped late events."""
    return watermark_delay_sweep(read_input(spark, data_dir, "sent_events"))


def run_topic_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between topic retention and message loss for a slow consumer."""
    return topic_retention_sweep(read_input(spark, data_dir, "topic_messages"))
