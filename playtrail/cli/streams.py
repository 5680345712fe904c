"""Streaming subcommands. Each runs until stopped or, with `--once`, until it has caught up."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtrail.cli.options import (
    DATA_DIR_OPTION,
    SESSION_GAP_OPTION,
    PLATFORMS_OPTION,
    TARGET_OPTIONS,
    TOPIC_OPTIONS,
    WAREHOUSE_OPTION,
    Option,
    target_from_args,
    topic_from_args,
)
from playtrail.ingest.messages import decode_any_version
from playtrail.plans.movies import stored_catalog
from playtrail.sources.dataset import stream_input
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming import (
    current_state,
    intake,
    platforms,
    sessions,
    timeouts,
    trends,
)
from playtrail.streaming.catchup import drain_backlog
from playtrail.streaming.runner import (
    MAX_CLOCK_SKEW_SEC,
    MAX_RESTARTS,
    TRIGGER_SEC,
    WATERMARK_DELAY_SEC,
    StreamSettings,
)
from playtrail.streaming.user_sessions import start_user_sessions

_STREAM_OPTIONS = (
    Option(
        "--checkpoint", "the shared folder that a restart resumes from", required=True
    ),
    Option("--trigger-sec", "the time between batches", type=int, default=TRIGGER_SEC),
    Option("--once", "process what is available and stop", action="store_true"),
    Option(
        "--restarts",
        "how often to resume after a failure",
        type=int,
        default=MAX_RESTARTS,
    ),
    Option(
        "--delay-sec", "the watermark's delay", type=int, default=WATERMARK_DELAY_SEC
    ),
    Option(
        "--state-partitions",
        "tasks that hold state; fixed at the first start",
        type=int,
    ),
    Option(
        "--max-ahead-sec",
        "how far ahead events may be timed",
        type=int,
        default=MAX_CLOCK_SKEW_SEC,
    ),
    SESSION_GAP_OPTION,
)
_TOPIC_STREAM_OPTIONS = (
    *TOPIC_OPTIONS,
    Option("--intake", "the most Kafka messages or topic files per batch", type=int),
    *_STREAM_OPTIONS,
)
_DATASET_STREAM_OPTIONS = (DATA_DIR_OPTION, *_STREAM_OPTIONS)


def _settings_from_args(args: Namespace) -> StreamSettings:
    return StreamSettings(
        checkpoint=args.checkpoint,
        trigger_sec=None if args.once else args.trigger_sec,
        delay_sec=args.delay_sec,
        gap_sec=args.gap_sec,
        state_partitions=args.state_partitions,
        max_ahead_sec=args.max_ahead_sec,
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return topic_from_args(args).read_stream(spark, args.intake)


def stream_staging(spark: SparkSession, args: Namespace) -> None:
    """Sessionize six-column messages and append closed sessions to the staging table."""
    start = (
        sessions.start_deduplicated_staging
        if args.dedup
        else sessions.start_session_staging
    )
    start(
        _read_message_stream(spark, args),
        target_from_args(spark, args),
        _settings_from_args(args),
    ).wait()


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Stage sessions from the message backlog, recording each micro-batch in catchup_progress."""
    drain_backlog(
        topic_from_args(args),
        Warehouse(spark, args.warehouse),
        _settings_from_args(args),
        args.intake,
    )


def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Upsert closed sessions into --target, enriched with genres and runtimes from --warehouse."""
    read_catalog = partial(stored_catalog, Warehouse(spark, args.warehouse))
    messages = _read_message_stream(spark, args)
    target = target_from_args(spark, args)
    sessions.start_session_upsert(
        messages, read_catalog, target, _settings_from_args(args)
    ).wait()


def stream_log_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize messages of either version and append closed sessions with exact positions."""
    events = decode_any_version(_read_message_stream(spark, args))
    sessions.start_log_sessions(
        events, target_from_args(spark, args), _settings_from_args(args)
    ).wait()


def stream_user_sessions(spark: SparkSession, args: Namespace) -> None:
    """Emit an update when a user's session starts, is extended or ends."""
    events = decode_any_version(_read_message_stream(spark, args))
    start_user_sessions(
        events, target_from_args(spark, args), _settings_from_args(args)
    ).wait()


def stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid messages of either version as events and dead-letter the rest."""
    start = intake.start_archive if args.raw else intake.start_event_intake
    start(
        _read_message_stream(spark, args),
        target_from_args(spark, args),
        _settings_from_args(args),
    ).wait()


def stream_genre_trend(spark: SparkSession, args: Namespace) -> None:
    """Update daily genre popularity as sessions close."""
    warehouse = Warehouse(spark, args.warehouse)
    events = decode_any_version(_read_message_stream(spark, args))
    read_catalog = partial(stored_catalog, warehouse)
    trends.start_genre_trend(
        events, read_catalog, warehouse, _settings_from_args(args)
    ).wait()


def stream_trending(spark: SparkSession, args: Namespace) -> None:
    """Rank the ten most-played movies over a six-hour window that slides hourly."""
    events = decode_any_version(_read_message_stream(spark, args))
    trends.start_trending_movies(
        events, target_from_args(spark, args), _settings_from_args(args)
    ).wait()


def stream_progress(spark: SparkSession, args: Namespace) -> None:
    """Upsert viewing progress per user and movie from a stream of events."""
    events = stream_input(spark, args.data_dir, "viewing_events")
    warehouse = Warehouse(spark, args.warehouse)
    current_state.start_progress_upsert(
        events, warehouse, _settings_from_args(args)
    ).wait()


def stream_metadata(spark: SparkSession, args: Namespace) -> None:
    """Sync each movie's latest metadata from a stream of metadata fetches."""
    fetches = stream_input(spark, args.data_dir, "metadata_fetches")
    warehouse = Warehouse(spark, args.warehouse)
    current_state.start_metadata_sync(
        fetches, warehouse, _settings_from_args(args)
    ).wait()


def stream_platforms(spark: SparkSession, args: Namespace) -> None:
    """Sessionize events from other platforms, using a per-platform session gap."""
    raw_events = stream_input(spark, args.data_dir, "platform_events")
    target = target_from_args(spark, args)
    platforms.start_platform_sessions(
        raw_events, target, _settings_from_args(args), args.platforms
    ).wait()


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each published event that is not received within the timeout."""
    sent = stream_input(spark, args.data_dir, "sent_events")
    received = stream_input(spark, args.data_dir, "topic_messages")
    timeouts.start_delivery_alerts(
        sent, received, target_from_args(spark, args), _settings_from_args(args)
    ).wait()


COMMANDS = {
    stream_staging: [
        *_TOPIC_STREAM_OPTIONS,
        *TARGET_OPTIONS,
        Option("--dedup", "count redelivered messages once", action="store_true"),
    ],
    catch_up: [*_TOPIC_STREAM_OPTIONS, WAREHOUSE_OPTION],
    stream_sessions: [*_TOPIC_STREAM_OPTIONS, WAREHOUSE_OPTION, *TARGET_OPTIONS],
    stream_log_sessions: [*_TOPIC_STREAM_OPTIONS, *TARGET_OPTIONS],
    stream_user_sessions: [*_TOPIC_STREAM_OPTIONS, *TARGET_OPTIONS],
    stream_intake: [
        *_TOPIC_STREAM_OPTIONS,
        *TARGET_OPTIONS,
        Option("--raw", "archive the messages undecoded instead", action="store_true"),
    ],
    stream_genre_trend: [*_TOPIC_STREAM_OPTIONS, WAREHOUSE_OPTION],
    stream_trending: [*_TOPIC_STREAM_OPTIONS, *TARGET_OPTIONS],
    stream_progress: [*_DATASET_STREAM_OPTIONS, WAREHOUSE_OPTION],
    stream_metadata: [*_DATASET_STREAM_OPTIONS, WAREHOUSE_OPTION],
    stream_platforms: [*_DATASET_STREAM_OPTIONS, *TARGET_OPTIONS, PLATFORMS_OPTION],
    stream_alerts: [*_DATASET_STREAM_OPTIONS, *TARGET_OPTIONS],
}
