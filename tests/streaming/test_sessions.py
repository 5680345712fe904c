from dataclasses import replace

import pytest
from playtrail.ingest.platforms import PLATFORMS
from playtrail.streaming.platforms import (
    PLATFORM_DEAD_LETTERS,
    PLATFORM_SESSIONS,
    start_platform_sessions,
)
from playtrail.streaming.runner import StreamSettings
from tests.streaming.feeds import TableFeed, make_event_payload
from tests.support import rows, values

SESSION_SUMMARY_COLUMNS = ("user_id", "start_ts", "end_ts", "event_count")
YEAR_3000 = 32_503_680_000


def test_stream_settings_defaults():
    defaults = StreamSettings("checkpoint")
    assert (defaults.gap_sec, defaults.delay_sec, defaults.trigger_sec) == (
        1800,
        600,
        30,
    )


def test_session_gap_is_configured_per_platform(spark, tmp_path, warehouse, settings):
    platforms = {**PLATFORMS, "brief": replace(PLATFORMS["alder"], gap_sec=59)}
    feed = TableFeed(spark, tmp_path, "platform_events", "platform payload")
    platform_names = ("alder", "brief", "other")
    timestamps = (10, 70, 9000)
    feed.add(
        *(
            (name, make_event_payload(1, ts))
            for name in platform_names
            for ts in timestamps
        )
    )
    start_platform_sessions(feed.stream, warehouse, settings, platforms).wait()

    sessions = rows(warehouse.read(PLATFORM_SESSIONS), "platform", "start_ts", "end_ts")
    assert sessions == [("alder", 10, 70), ("brief", 10, 10), ("brief", 70, 70)]
    assert (
        values(warehouse.read(PLATFORM_DEAD_LETTERS), "status")
        == ["unknown_platform"] * 3
    )


def test_future_dated_platform_event_is_dead_lettered(
    spark, tmp_path, warehouse, settings
):
    feed = TableFeed(spark, tmp_path, "platform_events", "payload", platform="alder")
    feed.add((make_event_payload(1, 60),), (make_event_payload(2, YEAR_3000),))
    start_platform_sessions(feed.stream, warehouse, settings).wait()

    assert warehouse.count(PLATFORM_SESSIONS) == 0
    assert values(warehouse.read(PLATFORM_DEAD_LETTERS), "status") == ["future_time"]
