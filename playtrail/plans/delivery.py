"""Delivery reconciliation: check that every sent event was received exactly once.

Six-column events have no ID, so they are matched on all six columns using null-safe equality.
Counts are compared per event, because a loss and a duplicate would cancel out in overall totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from playtrail.functions.clock import (
    DAY_SEC,
    time_bucket,
    utc_date,
    whole_seconds_between,
)
from playtrail.functions.numbers import total
from playtrail.ingest.messages import decode_messages, with_event_time
from playtrail.ingest.publish import MESSAGE_COLUMNS, publish_events
from playtrail.operators.grouping import union_by_name
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RowNumber, scan
from playtrail.operators.sessions import SESSION_GAP_SEC, merge_spans
from playtrail.plans.sessions import sessionize
from playtrail.plans.topic_health import aggregate_message_times
from playtrail.schemas import (
    FAILURE_EXPERIMENTS,
    USER_MOVIE_KEY,
    SEND_ORDER,
    SESSION_COLUMNS,
    SHORT_EVENT_COLUMNS,
)
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize, create_scratch_dir
from playtrail.sources.topics import FolderTopic
from playtrail.sources.warehouse import Warehouse

DELIVERY_COUNT_COLUMNS = (
    "events_sent",
    "events_received",
    "duplicate_count",
    "lost_count",
)


def union_sent_and_received(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the sent and received events, dropping rows with a null `event_ts`."""
    received = decode_messages(messages).withColumn("is_received", lit(True))
    combined = union_by_name([sent.withColumn("is_received", lit(False)), received])
    columns = [*SHORT_EVENT_COLUMNS, "sent_at", "received_at", "is_received"]
    return combined.filter(isnotnull("event_ts")).select(*columns)


def event_copies(
    events: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count sent and received copies by event and `group_cols` in `union_sent_and_received` output."""
    return events.groupBy(*group_cols, *SHORT_EVENT_COLUMNS).agg(
        count_if(~col("is_received")).alias("sent_copies"),
        count_if("is_received").alias("received_copies"),
        *extra_aggs,
    )


def _delivery_count_aggregates() -> list[Column]:
    """Build the aggregates that compute `DELIVERY_COUNT_COLUMNS` from `event_copies` output."""
    sent = col("sent_copies")
    received = col("received_copies")
    matched = least(sent, received)
    values = (sent, received, received - matched, sent - matched)
    return [
        total(value).alias(name) for name, value in zip(DELIVERY_COUNT_COLUMNS, values)
    ]


def delivery_discrepancies(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Return events with mismatched counts as `lost`, `duplicated` or `unexpected` (never sent)."""
    sent_copies = col("sent_copies")
    received_copies = col("received_copies")
    status = (
        when(received_copies < sent_copies, "lost")
        .when(sent_copies == 0, "unexpected")
        .otherwise("duplicated")
    )
    copy_counts = event_copies(union_sent_and_received(sent, messages))
    return copy_counts.filter(sent_copies != received_copies).withColumn(
        "status", status
    )


def lost_sends(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows of `sent` to republish so that each event is received as often as sent.

    There is no way to tell which copies were lost, so the earliest are treated as received.
    """
    event_key = list(SHORT_EVENT_COLUMNS)
    lost_events = delivery_discrepancies(sent, messages).filter(col("status") == "lost")
    candidates = lookup(
        sent, materialize(lost_events, "lost-events"), event_key, "inner"
    )
    numbered = scan(candidates, event_key, SEND_ORDER, {"copy_no": RowNumber()})
    return numbered.filter(col("copy_no") > col("received_copies")).select(
        *sent.columns
    )


def reconcile_delivery(
    sent: DataFrame, messages: DataFrame, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Count sent, received, duplicated, lost and sessionized events per UTC event date.

    `session_events` counts the received events in sessions that start on the date. Its total
    over all dates equals the total received, confirming that sessionization drops no events.
    """
    timestamped = with_event_time(
        event_copies(union_sent_and_received(sent, messages))
    ).filter(isnotnull("event_time"))
    copy_counts = timestamped.select(
        *USER_MOVIE_KEY, "event_time", "sent_copies", "received_copies"
    )
    copy_counts = materialize(copy_counts, "event-copies")

    spans = copy_counts.filter(col("received_copies") > 0).select(
        *USER_MOVIE_KEY,
        col("event_time").alias("start_ts"),
        col("event_time").alias("end_ts"),
        col("received_copies").alias("event_count"),
    )
    sessions = merge_spans(spans, USER_MOVIE_KEY, {"event_count": F.sum}, gap_sec)
    return (
        union_by_name(
            [copy_counts, sessions.withColumnRenamed("start_ts", "event_time")]
        )
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            *_delivery_count_aggregates(), total("event_count").alias("session_events")
        )
    )


def audit_sessions(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Diff two session tables on the columns of `expected`, using null-safe equality.

    Returns one row per `missing` or `surplus` session. A changed session produces one of each,
    and every extra duplicate of a session is reported as surplus.
    """
    columns = expected.columns
    weighted_dfs = [
        expected.withColumn("excess", lit(-1)),
        actual.withColumn("excess", lit(1)),
    ]
    count_diffs = (
        union_by_name(weighted_dfs)
        .groupBy(*columns)
        .agg(F.sum("excess").alias("excess"))
    )
    status = when(col("excess") < 0, "missing").otherwise("surplus")
    return (
        count_diffs.filter(col("excess") != 0)
        .withColumn("copy", explode(sequence(lit(1), F.abs("excess"))))
        .select(status.alias("status"), *columns)
    )


def _explode_drill_days(drills: DataFrame, records: DataFrame) -> DataFrame:
    """Explode each drill into one row per `day` it spans, clipped to the date range of `records`."""
    day = time_bucket("sent_at", DAY_SEC)
    first_day, last_day = records.agg(F.min(day), F.max(day)).head()
    from_day = greatest(time_bucket("started_at", DAY_SEC), lit(first_day))
    to_day = least(time_bucket("ended_at", DAY_SEC), lit(last_day))
    days = when(from_day <= to_day, sequence(from_day, to_day))
    return drills.withColumn("day", explode(days))


def _join_active_drills(records: DataFrame, drill_days: DataFrame) -> DataFrame:
    """Join each record to every drill that was active when it was sent.

    A drill covers [started_at, ended_at) and is ongoing if `ended_at` is null. Using the day as
    the join key turns the range join into an equi-join with a range filter.
    """
    sent_at = col("sent_at")
    ended_at = col("ended_at")
    return (
        records.withColumn("day", time_bucket(sent_at, DAY_SEC))
        .join(drill_days, "day")
        .filter(
            (sent_at >= col("started_at")) & (ended_at.isNull() | (sent_at < ended_at))
        )
    )


def failure_experiment_report(
    drills: DataFrame, sent: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report delivery counts and maximum lag for the events sent during each drill."""
    drill_days = _explode_drill_days(drills, union_by_name([sent, messages]))
    drill_events = _join_active_drills(
        union_sent_and_received(sent, messages), drill_days
    )
    max_lag = F.max(whole_seconds_between("sent_at", "received_at")).alias("lag")
    drill_metrics = (
        event_copies(drill_events, ["experiment_id"], max_lag)
        .groupBy("experiment_id")
        .agg(*_delivery_count_aggregates(), F.max("lag").alias("max_lag_seconds"))
    )
    report = drills.join(drill_metrics, "experiment_id", "left").fillna(
        0, list(DELIVERY_COUNT_COLUMNS)
    )
    return report.select(*FAILURE_EXPERIMENTS.columns)


def drill_recovery(drills: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute the count, ending backlog and recovery time of the messages sent during each drill.

    `recovery_seconds` is the time from the end of the drill until every backlog message has been
    read once, or 0 if there was no backlog. It and `backlog_at_end` are null for ongoing drills.
    """
    ended_at = col("ended_at")
    received_at = col("received_at")
    drill_metrics = (
        _join_active_drills(
            aggregate_message_times(reads), _explode_drill_days(drills, reads)
        )
        .groupBy("experiment_id")
        .agg(
            count("*").alias("messages"),
            count_if(received_at > ended_at).alias("unread"),
            F.max(whole_seconds_between(ended_at, received_at)).alias("overrun"),
        )
    )
    return drills.join(drill_metrics, "experiment_id", "left").select(
        "experiment_id",
        "scenario",
        zeroifnull("messages").alias("message_count"),
        when(ended_at.isNotNull(), zeroifnull("unread")).alias("backlog_at_end"),
        when(ended_at.isNotNull(), greatest("overrun", lit(0))).alias(
            "recovery_seconds"
        ),
    )


def _read_sent_and_received(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "sent_events"), read_input(
        spark, data_dir, "topic_messages"
    )


def run_reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer and consumer logs for each event date."""
    return reconcile_delivery(*_read_sent_and_received(spark, data_dir))


def run_delivery_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual events that fail reconciliation so they can be corrected."""
    return delivery_discrepancies(*_read_sent_and_received(spark, data_dir))


def run_resend_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish lost events and return the published messages."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    lost = materialize(
        lost_sends(*_read_sent_and_received(spark, data_dir)), "lost-sends"
    )
    publish_events(lost, list(SHORT_EVENT_COLUMNS), SEND_ORDER, topic)
    return topic.read(spark).select(*MESSAGE_COLUMNS)


def run_audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessions built from received events with those built from sent events."""
    sent, messages = _read_sent_and_received(spark, data_dir)
    expected = sessionize(with_event_time(sent), "event_time").select(*SESSION_COLUMNS)
    return audit_sessions(expected, sessionize(decode_messages(messages), "event_time"))


def run_failure_experiment_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the failure experiment table."""
    drills = read_input(spark, data_dir, "failure_drills")
    report = failure_experiment_report(
        drills, *_read_sent_and_received(spark, data_dir)
    )
    return Warehouse.at(spark, target).store(FAILURE_EXPERIMENTS, report)


def run_drill_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long the consumer took to catch up after each failure drill."""
    drills = read_input(spark, data_dir, "failure_drills")
    return drill_recovery(drills, read_input(spark, data_dir, "topic_messages"))
