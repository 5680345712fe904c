from decimal import Decimal

from playtrail.plans import session_ids
from playtrail.plans.logged_sessions import session_accuracy
from playtrail.plans.movies import load_dataset_catalog
from playtrail.plans.playback import watched_coverage
from playtrail.plans.sessions import (
    SessionWriter,
    build_sessions_table,
    run_sessionize,
    sessionize,
    user_sittings,
)
from playtrail.schemas import SESSIONS
from playtrail.sources.warehouse import Warehouse
from tests.support import DAY, make_event_log_df, physical_plan, rows


def test_session_gap_threshold_is_inclusive(spark):
    events = make_event_log_df(
        spark, "event_timestamp", [(0,), (0,), (1800,), (3600.000001,), (None,)]
    )
    assert rows(sessionize(events), "start_ts", "end_ts", "event_count") == [
        (0, 1800, 3),
        (3600.000001, 3600.000001, 1),
    ]


def test_session_continues_after_completion_or_movie_switch(spark):
    events = make_event_log_df(
        spark,
        "movie_id event_timestamp event_type position_sec",
        [(1, 0, "complete", 900), (2, 60, None, None), (1, 120, "play", 100)],
    )
    assert rows(sessionize(events)) == [
        (1, 1, 0, 120, 2, True, Decimal(900)),
        (1, 2, 60, 60, 1, False, None),
    ]
    assert rows(user_sittings(events)) == [(1, 0, 120, 3, 2, 1, 1, 1)]


def test_sessionize_prunes_columns_and_preaggregates_before_shuffle(
    spark, small_dataset
):
    plan = physical_plan(run_sessionize(spark, small_dataset))
    assert plan.count("Exchange") == 2
    assert "partial_min" in plan.split("Exchange")[-1]
    assert "movie_title" not in plan and "session_id" not in plan


def test_session_accuracy_reports_each_verdict(spark):
    events = make_event_log_df(
        spark,
        "user_id session_id event_timestamp event_type",
        [
            *[(1, "exact", ts, "play") for ts in (0, 10)],
            *[(2, "split", ts, "play") for ts in (0, 5000)],
            (2, "merged", 5010, "play"),
            *[(3, "missed", 0, "session_end"), (3, "missed", 5000, "session_start")],
            *[(4, "partial", 0, "play"), (4, "partial", 10, "session_start")],
        ],
    )
    assert rows(session_accuracy(events)) == [
        (verdict, 1, 0.2)
        for verdict in ("exact", "merged", "missed", "partial", "split")
    ]


def test_coverage_counts_replayed_intervals_once_and_excludes_skips(spark):
    records = [
        ("play", 0),
        ("play", 30),
        ("seek", 10),
        ("pause", 40),
        ("play", 50),
        ("seek", 90),
    ]
    events = make_event_log_df(
        spark, "event_type position_sec", records, duration_sec=100
    )
    assert rows(watched_coverage(events)) == [(1, 1, Decimal(60), Decimal(40), 0.4)]


def test_backfill_is_idempotent(spark, warehouse, awkward_dataset):
    events = make_event_log_df(spark, "event_timestamp", [(0,), (DAY,)])
    catalog = load_dataset_catalog(spark, awkward_dataset)
    build_sessions_table(events, catalog, warehouse)
    initial_rows = rows(warehouse.read(SESSIONS).drop("ingested_at"))
    build_sessions_table(events, catalog, warehouse)
    assert len(initial_rows) == 2
    assert (
        rows(warehouse.read(SESSIONS).dropna(subset="ingested_at").drop("ingested_at"))
        == initial_rows
    )


def test_id_collisions_are_resolved_without_changing_existing_ids(
    spark, warehouse, awkward_dataset, monkeypatch, caplog
):
    # Allow only 32 IDs per hour to force collisions among the 12 sessions.
    monkeypatch.setattr(session_ids, "_HASH_BITS", 5)
    catalog = load_dataset_catalog(spark, awkward_dataset).prepared()

    def backfill_and_get_ids(user_ids, target=warehouse):
        build_sessions_table(
            make_event_log_df(spark, "user_id", zip(user_ids)), catalog, target
        )
        return dict(rows(target.read(SESSIONS), "user_id", "session_id"))

    first_ids = backfill_and_get_ids(range(8, 20))
    assert "ids clash" in caplog.text
    assert first_ids == backfill_and_get_ids(
        range(19, 7, -1), Warehouse.temporary(spark)
    )
    second_ids = backfill_and_get_ids(range(4, 20))
    SessionWriter(warehouse).upsert(
        sessionize(make_event_log_df(spark, "user_id", zip(range(9)))), catalog
    )
    third_ids = dict(rows(warehouse.read(SESSIONS), "user_id", "session_id"))
    assert first_ids.items() < second_ids.items() < third_ids.items()
    assert len(set(third_ids.values())) == warehouse.count(SESSIONS) == 20


def test_upserting_unchanged_sessions_does_not_rewrite_files(
    spark, warehouse, awkward_dataset
):
    sessions = sessionize(
        make_event_log_df(spark, "event_timestamp", [(-DAY,), (0,), (DAY,)])
    )
    writer = SessionWriter(warehouse)
    files_per_run = []
    for _ in range(2):
        writer.upsert(sessions, load_dataset_catalog(spark, awkward_dataset))
        files_per_run.append(sorted(warehouse.read(SESSIONS).inputFiles()))
    assert files_per_run[0] == files_per_run[1] and len(files_per_run[0]) == 3
