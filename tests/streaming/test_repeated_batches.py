"""Streaming jobs are idempotent when a batch is reprocessed after a post-write failure."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playtrail.ingest.catalog import prepare_movies
from playtrail.ingest.messages import decode_any_version
from playtrail.plans.movies import Catalog, stored_catalog
from playtrail.schemas import MOVIE_METADATA
from playtrail.streaming.current_state import (
    current_metadata,
    current_progress,
    start_metadata_sync,
    start_progress_upsert,
)
from playtrail.streaming.intake import ACCEPTED_EVENTS, DEAD_LETTERS, start_event_intake
from playtrail.streaming.runner import run_with_restarts
from playtrail.streaming.timeouts import DELIVERY_ALERTS, start_delivery_alerts
from playtrail.streaming.trends import (
    LIVE_GENRE_TREND,
    TRENDING_MOVIES,
    start_genre_trend,
    start_trending_movies,
)
from tests.streaming.feeds import (
    TableFeed,
    TopicFeed,
    crash_after_writing,
    make_event_payload,
)
from tests.support import day, make_df, make_input_df, rows, values


def run_with_crash_and_restart(start_job, settings):
    crash_after_writing(start_job, settings)
    return start_job(settings).wait()


def test_event_intake_is_idempotent(spark, tmp_path, warehouse, settings):
    topic = TopicFeed(spark, tmp_path)
    topic.add(
        make_event_payload(1, 60),
        make_event_payload(1, None, event_timestamp=60.5),
        make_event_payload(1, None),
        "ping",
    )
    run_with_crash_and_restart(
        partial(start_event_intake, topic.stream, warehouse), settings
    )

    accepted_df = warehouse.read(ACCEPTED_EVENTS)
    assert rows(accepted_df, "schema_version", "event_time") == [(1, 60), (2, 60.5)]
    assert rows(warehouse.read(DEAD_LETTERS), "payload", "reason") == [
        ("ping", "not a JSON object"),
        (make_event_payload(1, None), "no usable event_time"),
    ]


def test_failing_stream_respects_restart_limit(spark, tmp_path, warehouse, settings):
    topic = TopicFeed(spark, tmp_path)
    outages = ["third", "second", "first"]
    topic.add(make_event_payload(1, 60))

    def simulate_outage(batch):
        if outages:
            raise OSError(f"{outages.pop()} outage")

    def run_intake():
        flaky_settings = replace(settings, after_batch=simulate_outage)
        start_event_intake(topic.stream, warehouse, flaky_settings).wait()

    with pytest.raises(StreamingQueryException, match="second outage"):
        run_with_restarts(run_intake, restarts=1)
    run_with_restarts(run_intake, restarts=1)
    assert not outages and warehouse.count(ACCEPTED_EVENTS) == 1


def test_metadata_sync_is_idempotent(spark, tmp_path, warehouse, settings):
    column_names = "movie_id fetched_at is_removed runtime_min"
    feed = TableFeed(spark, tmp_path, "metadata_fetches", column_names)
    start_job = partial(start_metadata_sync, feed.stream, warehouse)
    feed.add((1, 50, None, 90), (2, 50, True, None), (3, 50, True, None))
    start_job(settings).wait()
    feed.add((1, 40, False, 1), (2, 40, False, 2), (3, 60, False, 3))
    run_with_crash_and_restart(start_job, settings)
    assert rows(current_metadata(warehouse), "movie_id", "runtime_min") == [
        (1, 90),
        (3, 3),
    ]

    loaded_rows = [
        (movie_id, None, None, 77, None, None, None, None, 55) for movie_id in (1, 3, 4)
    ]
    warehouse.replace(
        MOVIE_METADATA, make_df(spark, MOVIE_METADATA.columns, loaded_rows)
    )
    assert rows(stored_catalog(warehouse).runtimes) == [
        (1, 77),
        (2, None),
        (3, 3),
        (4, 77),
    ]


def test_progress_upsert_is_idempotent(spark, tmp_path, warehouse, settings):
    column_names = "event_timestamp position_sec event_type"
    feed = TableFeed(
        spark, tmp_path, "viewing_events", column_names, user_id=1, movie_id=1
    )
    start_job = partial(start_progress_upsert, feed.stream, warehouse)
    feed.add((500_000, 20, "play"), (600_000, None, "drop"))
    start_job(settings).wait()
    feed.add((10, 99, "complete"))
    run_with_crash_and_restart(start_job, settings)
    assert rows(current_progress(warehouse)) == [
        (1, 1, 3, 10, 600_000, Decimal(99), Decimal(20), True)
    ]


def test_genre_trend_is_idempotent(spark, tmp_path, warehouse, settings):
    raw_movies_df = make_input_df(
        spark, "catalog_movies", "movie_id title genres", [(1, "A", "War|War")]
    )
    topic = TopicFeed(spark, tmp_path)
    catalog = Catalog(prepare_movies(raw_movies_df), None)
    start_job = partial(
        start_genre_trend, decode_any_version(topic.stream), lambda: catalog, warehouse
    )
    topic.add(
        make_event_payload(1, 60, event_type="complete"), make_event_payload(2, 9000)
    )
    start_job(settings).wait()
    topic.add(make_event_payload(2, 9001), make_event_payload(3, 20_000))
    run_with_crash_and_restart(start_job, settings)
    assert rows(LIVE_GENRE_TREND.read(warehouse)) == [(day(0), "War", 2, 1, 0.5)]


def test_trending_movies_is_idempotent(spark, tmp_path, warehouse, settings):
    topic = TopicFeed(spark, tmp_path)
    plays = [(1, 3599), (2, 3600), (2, 3601), (3, 7800)]
    topic.add(
        *(
            make_event_payload(1, ts, movie_id=movie_id, event_type="play")
            for movie_id, ts in plays
        )
    )
    events_df = decode_any_version(topic.stream)
    run_with_crash_and_restart(
        partial(start_trending_movies, events_df, warehouse), settings
    )
    rankings_df = warehouse.read(TRENDING_MOVIES).drop("period_start")
    assert rows(rankings_df) == [(3600, 1, 1, 1), (7200, 1, 2, 2), (7200, 2, 1, 1)]


def test_delivery_alerts_are_idempotent(spark, tmp_path, warehouse, settings):
    column_names = "send_id user_id sent_at"
    sent_feed = TableFeed(
        spark, tmp_path, "sent_events", column_names, movie_id=1, event_ts=5
    )
    received_feed = TableFeed(
        spark, tmp_path, "topic_messages", "payload sent_at received_at"
    )
    start_job = partial(
        start_delivery_alerts, sent_feed.stream, received_feed.stream, warehouse
    )

    sent_feed.add((1, 1, 100), (2, 1, 100), (3, 2, 100), (4, 3, 100), (5, 4, 650))
    received_feed.add((make_event_payload(4, 5), 650, 640))
    start_job(settings).wait()
    assert warehouse.count(DELIVERY_ALERTS) == 0

    sent_feed.add((6, 5, 9000))
    received_feed.add(
        (make_event_payload(1, 5), 100, 700),
        (make_event_payload(2, 5), 100, 700.5),
        (make_event_payload(5, 5), 9000, 9001),
    )
    job = run_with_crash_and_restart(start_job, settings)
    assert values(warehouse.read(DELIVERY_ALERTS), "send_id") == [3, 4]
    assert (
        sum(
            operator.numRowsTotal
            for operator in job.queries[0].lastProgress.stateOperators
        )
        == 2
    )
