"""Small test cases covering ties, nulls and boundary values, with hand-computed results."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from playtrail.jobs import discover_dataset_jobs
from playtrail.plans.engagement import engagement_summary
from playtrail.sources.dataset import INPUT_TABLES, read_input
from tests.streaming.feeds import make_event_payload
from tests.support import DAY, day, make_input_rows, physical_plan, rows

HOUR = 3600
MONDAY = 4 * DAY


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name on tables passed as (column names, rows). Other input tables are empty."""

    def run_job(job_name, **tables):
        for table in INPUT_TABLES:
            defaults = {"user_id": 1, "movie_id": 1}
            if table == "viewing_events":
                defaults |= {"session_id": "s", "event_type": "play"}
            arrow_table = make_input_rows(
                table, *tables.get(table, ("", [])), **defaults
            )
            pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
        return discover_dataset_jobs()[job_name](spark, str(tmp_path))

    return run_job


def test_engagement_summary(run):
    columns = "user_id session_id event_timestamp position_sec duration_sec movie_title"
    events = [
        *[(1, "a", 0, 90, 100, "Z"), (1, "b", 0, 10, 30, "a")],
        *[(2, "a", 0, 500, 100, None), (2, "b", 1, 5, 0, None)],
        *[(3, "a", 0, -5, 100, None), (3, "b", 9, 8999.4, 10_000, "T")],
    ]
    ratings = [(1, 5.0, 1), (1, 2.0, 2), (1, 3.25, 2), (1, 9.0, 3), (2, 4.0, -1)]
    result = run(
        "engagement_summary",
        viewing_events=(columns, events),
        user_ratings=("user_id rating epoch_sec", ratings),
    )
    assert rows(result) == [
        (
            1,
            1,
            "a",
            None,
            2,
            Decimal("0.6167"),
            Decimal("0.3333"),
            Decimal("3.3"),
            True,
            False,
        ),
        (2, 1, None, None, 2, Decimal(1), None, None, True, True),
        (3, 1, "T", None, 2, Decimal("0.45"), Decimal("0.8999"), None, False, False),
    ]


def test_engagement_summary_does_not_sort_events_before_shuffle(spark, small_dataset):
    inputs = (
        read_input(spark, small_dataset, name)
        for name in ("viewing_events", "user_ratings")
    )
    stages = physical_plan(engagement_summary(*inputs)).split("Exchange")
    scan_stages = [
        stage.split("FileScan")[0] for stage in stages if "FileScan" in stage
    ]
    assert len(scan_stages) == 2
    assert "Sort" not in scan_stages[0]


TRAFFIC = {
    "sent_events": (
        "user_id event_ts sent_at",
        [
            (1, DAY - 1, 10),
            (1, DAY - 1, 19),
            (1, DAY + 1799, 20),
            (None, 5, 30),
            (2, None, 10),
        ],
    ),
    "topic_messages": (
        "payload sent_at received_at",
        [
            (make_event_payload(1, DAY - 1), 10, 9.5),
            *[(make_event_payload(1, DAY + 1799, trace="x"), 20, 22.9)] * 2,
            (make_event_payload(None, 5), 30, 31),
            (make_event_payload(3, -1), 40, 41),
            ("ping", 10, 9000),
        ],
    ),
}


def test_reconcile_delivery(run):
    assert rows(run("reconcile_delivery", **TRAFFIC)) == [
        (day(0), 3, 2, 0, 1, 4),
        (day(1), 1, 2, 1, 0, 0),
    ]


def test_delivery_discrepancies(run):
    assert rows(run("delivery_discrepancies", **TRAFFIC)) == [
        (1, 1, None, None, DAY - 1, None, 2, 1, "lost"),
        (1, 1, None, None, DAY + 1799, None, 1, 2, "duplicated"),
        (3, 1, None, None, -1, None, 0, 1, "unexpected"),
    ]


def test_resend_lost_events(run):
    ((key, payload),) = rows(
        run("resend_lost_events", **TRAFFIC), "message_key", "payload"
    )
    assert (key, json.loads(payload)["event_ts"]) == ("1", DAY - 1)


def test_failure_experiment_report(run):
    drills = (
        "scenario started_at ended_at",
        [("a", 10, 20), ("b", 19, None), ("c", 50, 60)],
    )
    assert rows(run("failure_experiment_report", failure_drills=drills, **TRAFFIC)) == [
        (1, "a", 10, 20, 2, 1, 0, 1, -1, None),
        (2, "b", 19, None, 3, 4, 2, 1, 2, None),
        (3, "c", 50, 60, 0, 0, 0, 0, None, None),
    ]


READS = (
    "topic_partition topic_offset payload sent_at received_at",
    [
        (0, 1, "é", 0, 600.9),
        (0, 1, "é", 0, 2 * HOUR),
        (0, 2, None, 10, 9.5),
        (1, 1, "abc", 0, HOUR),
        (1, 2, "abcd", HOUR, 2 * HOUR + 0.5),
    ],
)


def test_ingest_lag(run):
    assert rows(run("ingest_lag", topic_messages=READS)) == [
        (0, 2, 600, 299.5, 0),
        (HOUR, 1, 3600, 3600, 1),
        (2 * HOUR, 2, 7200, 5400, 2),
    ]


def test_drill_recovery(run):
    drills = (
        "scenario started_at ended_at",
        [("a", 0, 10), ("b", 0, HOUR), ("c", 10, None)],
    )
    assert rows(run("drill_recovery", failure_drills=drills, topic_messages=READS)) == [
        (1, "a", 2, 2, 3590),
        (2, "b", 3, 0, 0),
        (3, "c", 2, None, None),
    ]


def test_topic_retention_sweep(run):
    sweep = rows(run("topic_retention_sweep", topic_messages=READS))
    assert sweep[:2] == [(1, 4, 1, 5, 0.25), (3, 4, 0, 9, 0)]


def test_offset_audit(run):
    offsets = [(0, offset) for offset in (5, 5, 6, 6, 6, 7, 8, 8, 11)] + [
        (1, 9),
        (1, 10),
    ]
    assert rows(
        run("offset_audit", topic_messages=("topic_partition topic_offset", offsets))
    ) == [
        (0, "reread", 5, 6, 5),
        (0, "reread", 8, 8, 2),
        (0, "skipped", 9, 10, 0),
    ]


def test_watermark_delay_sweep(run):
    events = [(7600, 1), (10_000, 0), (9940, 0), (None, 2), (8200, 3)]
    assert rows(run("watermark_delay_sweep", sent_events=("event_ts sent_at", events)))[
        :5
    ] == [
        (0, 4, 3, 2, 0.5),
        (60, 4, 2, 1, 0.25),
        (600, 4, 2, 1, 0.25),
        (1800, 4, 1, 0, 0),
        (3600, 4, 0, 0, 0),
    ]


def test_hourly_genre_trend(run):
    movies = [(1, "", "Horror"), (1, "A", "War||War"), (2, "B", "(no genres listed)")]
    events = [
        (1, HOUR - 1),
        (1, HOUR + 1799),
        (1, DAY),
        (1, DAY + HOUR),
        (2, 0),
        (3, 0),
    ]
    result = run(
        "hourly_genre_trend",
        catalog_movies=("movie_id title genres", movies),
        viewing_events=("movie_id event_timestamp", events),
    )
    assert rows(result) == [(0, "War", 2, 1, 2 / 3), (1, "War", 1, 1, 1 / 3)]


def test_check_foreign_keys(run):
    result = run(
        "check_foreign_keys",
        catalog_movies=("movie_id title", [(1, None), (1, "A"), (2, "")]),
        catalog_links=("movie_id", [(1,), (2,), (2,), (None,)]),
        user_tags=("movie_id", [(3,)]),
    )
    assert rows(result) == [("catalog_links", 2, 2), ("user_tags", 3, 1)]


def test_check_unique_keys(run):
    movies = [(1, "A"), (1, "A"), (1, None), (2, "B"), (None, "C"), (None, "C")]
    result = run(
        "check_unique_keys",
        catalog_movies=("movie_id title", movies),
        catalog_links=("movie_id", [(2,), (2,)]),
    )
    assert rows(result) == [("catalog_links", "2", 2, 1), ("catalog_movies", "1", 3, 2)]


def test_unify_event_versions(run):
    result = run(
        "unify_event_versions",
        sent_events=(
            "event_ts position_sec",
            [(0, 999_999_999), (-1, 10**9), (-1, 10**9)],
        ),
        viewing_events=("event_timestamp position_sec", [(0.5, 1.5)]),
    )
    assert rows(result, "schema_version", "event_id", "event_time", "position_sec") == [
        (1, None, 0, Decimal(999_999_999)),
        (1, None, None, None),
        (1, None, None, None),
        (2, 1, 0.5, Decimal("1.5")),
    ]


def test_cohort_retention(run):
    events = [
        (1, MONDAY - 0.5),
        (1, MONDAY),
        (2, MONDAY),
        (3, MONDAY),
        (3, MONDAY + 14 * DAY),
    ]
    assert rows(
        run("cohort_retention", viewing_events=("user_id event_timestamp", events))
    ) == [
        (day(-3), 0, 1, 1, 1),
        (day(-3), 1, 1, 1, 1),
        (day(4), 0, 2, 2, 1),
        (day(4), 2, 2, 1, 0.5),
    ]


def test_rolling_active_users(run):
    visits = [(1, 0), (1, 0), (2, 0), (3, 1), (1, 7), (2, 8), (4, 35)]
    events = (
        "user_id event_timestamp",
        [(user, epoch_day * DAY) for user, epoch_day in visits],
    )
    assert rows(run("rolling_active_users", viewing_events=events)) == [
        (day(0), 2, 2, 2, 2, 0),
        (day(1), 1, 3, 3, 1, 0),
        (day(7), 1, 2, 3, 0, 0),
        (day(8), 1, 2, 3, 0, 1),
        (day(35), 1, 1, 2, 1, 0),
    ]


def test_ranking_movers(run):
    plays = [(user, movie, 0) for user in (1, 2) for movie in range(1, 12)]
    plays += [(1, 12, 0), (1, 12, DAY), (2, 12, DAY), (1, 1, DAY), (1, 1, 3 * DAY)]
    result = run(
        "ranking_movers", viewing_events=("user_id movie_id event_timestamp", plays)
    )
    assert rows(result) == [
        *((day(0), movie, 1, 2, None, None, 1) for movie in range(1, 12)),
        (day(1), 1, 2, 1, 1, -1, 2),
        (day(1), 12, 1, 2, 12, 11, 1),
        (day(3), 1, 1, 1, None, None, 1),
    ]
