"""Drills that put the session stream through a round trip, lateness and a crash, and audit it."""

import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, unix_date, unix_seconds

from playtrail.functions.clock import MIN_EPOCH_SEC, week_start
from playtrail.functions.numbers import total
from playtrail.ingest.messages import decode_any_version, with_event_time
from playtrail.ingest.publish import encode_events
from playtrail.plans.delivery import audit_sessions
from playtrail.plans.sessions import sessionize
from playtrail.schemas import EVENT_COLUMNS, SESSION_COLUMNS, SESSIONS_STAGING
from playtrail.sources.dataset import read_input
from playtrail.sources.topics import as_records
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.replay import DELIVERY_COLUMN, Replay, assign_deliveries, play
from playtrail.streaming.runner import (
    Batch,
    StreamJob,
    StreamSettings,
    start_append_query,
)
from playtrail.streaming.sessions import (
    LOG_SESSIONS,
    start_log_sessions,
    stream_sessionize,
)

log = logging.getLogger(__name__)


class DrillError(RuntimeError):
    """The stream did not come through a drill with the sessions that it should have."""


class PlannedCrash(RuntimeError):
    """The failure that a recovery drill causes on purpose."""


class EventBalance(NamedTuple):
    """The events that went into a stream, and those that its sessions count."""

    sent: int
    counted: int

    @property
    def dropped(self) -> int:
        """The events that reached no session."""
        return self.sent - self.counted


def _reconcile_event_counts(events: DataFrame, sessions: DataFrame) -> EventBalance:
    balance = EventBalance(events.count(), sessions.agg(total("event_count")).head()[0])
    level = logging.WARNING if balance.dropped else logging.INFO
    log.log(
        level, "%d events sent, %d in sessions, %d dropped", *balance, balance.dropped
    )
    return balance


def _start_staging(
    replay: Replay, warehouse: Warehouse, settings: StreamSettings
) -> StreamJob:
    sessions = stream_sessionize(with_event_time(replay.stream()), settings)
    return StreamJob(
        [start_append_query(sessions, SESSIONS_STAGING, warehouse, settings)]
    )


def replay_log_to_sessions(events: DataFrame, warehouse: Warehouse) -> EventBalance:
    """Publish the 16-column log as keyed messages, consume them, and fill `log_sessions`."""
    encoded = encode_events(events, list(EVENT_COLUMNS))
    messages = assign_deliveries(encoded, unix_seconds("event_timestamp"))
    records = as_records(messages.select("message_key", "payload", DELIVERY_COLUMN))
    replay = Replay(records, in_time_order=True)
    decoded = decode_any_version(replay.messages(), MIN_EPOCH_SEC)
    play(partial(start_log_sessions, decoded, warehouse), replay)
    return _reconcile_event_counts(events, warehouse.read(LOG_SESSIONS))


def late_data_drill(sent_events: DataFrame, warehouse: Warehouse) -> EventBalance:
    """Fill `sessions_staging` in true order of sending, one delivery per UTC week.

    Events that come after the watermark has closed their window are dropped, and the balance
    counts them exactly. A late event that is accepted never reopens a closed session.
    """
    replay = Replay(
        sent_events.withColumn(DELIVERY_COLUMN, unix_date(week_start("sent_at")))
    )
    play(partial(_start_staging, replay, warehouse), replay)
    usable = with_event_time(sent_events).filter(isnotnull("event_time"))
    return _reconcile_event_counts(usable, warehouse.read(SESSIONS_STAGING))


def restart_recovery_drill(sent_events: DataFrame, warehouse: Warehouse) -> list[Batch]:
    """Fill `sessions_staging`, crashing once between writing a batch and recording it as done.

    The job is restarted from its checkpoint and so writes that batch a second time. Raises
    `DrillError` unless the table then equals the sessions of one batch run. Returns all writes.
    """
    replay = Replay(assign_deliveries(sent_events, col("event_ts")), in_time_order=True)
    writes: list[Batch] = []

    def crash_after_first(batch: Batch) -> None:
        writes.append(batch)
        if len(writes) == 1:
            raise PlannedCrash(
                f"stopping on purpose after writing batch {batch.number}"
            )

    def start(settings: StreamSettings) -> StreamJob:
        watched = replace(settings, after_batch=crash_after_first)
        try:
            return _start_staging(replay, warehouse, watched).wait()
        except StreamingQueryException as failure:
            if PlannedCrash.__name__ not in str(failure):
                raise
            return _start_staging(replay, warehouse, watched)

    play(start, replay)
    expected = sessionize(with_event_time(sent_events), "event_time")
    findings = audit_sessions(expected, warehouse.read(SESSIONS_STAGING))
    if faults := dict(findings.groupBy("status").count().collect()):
        raise DrillError(f"sessions differ after the restart: {faults}")
    return writes


def run_replay_log_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the event log through messages and the stream, and return the stored sessions."""
    warehouse = Warehouse.temporary(spark)
    replay_log_to_sessions(read_input(spark, data_dir, "viewing_events"), warehouse)
    return warehouse.read(LOG_SESSIONS)


def run_stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that remain when the published events arrive as late as they did."""
    warehouse = Warehouse.temporary(spark)
    late_data_drill(read_input(spark, data_dir, "sent_events"), warehouse)
    return warehouse.read(SESSIONS_STAGING).select(*SESSION_COLUMNS)


def run_stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of the published events as stored by a job that crashed on the way."""
    warehouse = Warehouse.temporary(spark)
    restart_recovery_drill(read_input(spark, data_dir, "sent_events"), warehouse)
    return warehouse.read(SESSIONS_STAGING)
