from collections import Counter
from dataclasses import replace

import pytest

from playtrail.ingest.messages import with_event_time
from playtrail.streaming.user_sessions import USER_SESSION_REPORTS, start_user_sessions
from tests.streaming.feeds import TableFeed
from tests.support import sort_nulls_last, rows

# Enough users that most share a state group, with IDs spanning the full bigint range.
USERS = [-(2**63), *range(-300, 700), 2**63 - 1]


@pytest.fixture
def deliver(spark, tmp_path, warehouse, settings):
    """Provide a function that adds events, resumes the job and returns (new reports, state row count)."""
    feed = TableFeed(spark, tmp_path, "sent_events", "user_id event_ts event_type")
    seen_reports = Counter()

    def process_events(events, settings=settings, **options):
        feed.add(*events)
        events_df = with_event_time(feed.stream)
        job = start_user_sessions(events_df, warehouse, settings, **options).wait()
        new_reports = Counter(rows(warehouse.read(USER_SESSION_REPORTS))) - seen_reports
        seen_reports.update(new_reports)
        state_operator = job.queries[0].lastProgress.stateOperators[0]
        return sort_nulls_last(new_reports.elements()), state_operator.numRowsTotal

    return process_events


def test_session_is_reported_on_open_merge_and_close(
    spark, tmp_path, warehouse, settings
):
    feed = TableFeed(spark, tmp_path, "sent_events", "user_id event_ts event_type")
    seen_reports = []

    def process_events(*events):
        feed.add(*events)
        job = start_user_sessions(
            with_event_time(feed.stream), warehouse, settings
        ).wait()
        new_reports = rows(warehouse.read(USER_SESSION_REPORTS))
        for report in seen_reports:
            new_reports.remove(report)
        seen_reports.extend(new_reports)
        return new_reports, job.queries[0].lastProgress.stateOperators[0].numRowsTotal

    assert process_events((1, 1000, "complete"), (1, 3000, None), (None, 5, None)) == (
        [(1, 1000, 1000, 1, True, False), (1, 3000, 3000, 1, False, False)],
        1,
    )
    assert process_events((1, 2500, "play")) == ([(1, 1000, 3000, 3, True, False)], 1)
    assert process_events((2, 9000, "play")) == (
        [(1, 1000, 3000, 3, True, True), (2, 9000, 9000, 1, False, False)],
        1,
    )


def test_multiple_users_share_a_state_row(deliver):
    reports, state_row_count = deliver([(user_id, 1000, "play") for user_id in USERS])
    assert reports == [(user_id, 1000, 1000, 1, False, False) for user_id in USERS]
    assert state_row_count < len(USERS) / 4


def test_sessions_in_same_state_group_extend_and_close_independently(deliver):
    idle_users, active_users = USERS[::2], USERS[1::2]
    deliver([(user_id, 1000, "play") for user_id in USERS])

    reports, _ = deliver([(user_id, 2500, "complete") for user_id in active_users])
    assert reports == [
        (user_id, 1000, 2500, 2, True, False) for user_id in active_users
    ]

    reports, _ = deliver([(5000, 3401, "play")])
    closed_sessions = [(user_id, 1000, 1000, 1, False, True) for user_id in idle_users]
    assert reports == sort_nulls_last(
        [*closed_sessions, (5000, 3401, 3401, 1, False, False)]
    )

    reports, state_row_count = deliver([(5000, 4901, "play")])
    closed_sessions = [(user_id, 1000, 2500, 2, True, True) for user_id in active_users]
    assert reports == sort_nulls_last(
        [*closed_sessions, (5000, 3401, 4901, 2, False, False)]
    )
    assert state_row_count == 1


def test_sessions_resume_when_requested_partition_and_group_counts_change(
    deliver, settings
):
    _, state_row_count = deliver(
        [(user_id, 1000, "play") for user_id in USERS], min_groups=1000
    )
    assert state_row_count > len(USERS) / 2

    updated_settings = replace(settings, state_partitions=3)
    assert deliver(
        [(user_id, 1100, "play") for user_id in USERS], updated_settings
    ) == (
        [(user_id, 1000, 1100, 2, False, False) for user_id in USERS],
        state_row_count,
    )


def test_counts_duplicates_and_drops_invalid_or_late_events(deliver):
    assert deliver([]) == ([], 0)
    invalid_events = [
        (None, 9000, "play"),
        (1, None, "play"),
        (1, -1, "play"),
        (1, 10**12, "play"),
    ]
    assert deliver(
        [*invalid_events, (1, 9000, None), (1, 9000, None), (1, 9001, "COMPLETE")]
    ) == (
        [(1, 9000, 9001, 3, False, False)],
        1,
    )
    assert deliver([(1, 1000, "complete"), (2, 1000, "play")]) == ([], 1)
