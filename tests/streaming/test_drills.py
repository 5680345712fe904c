import math
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from playtrail.crosscheck import load_statements
from playtrail.jobs import discover_dataset_jobs
from playtrail.schemas import SESSIONS_STAGING
from playtrail.sources.dataset import INPUT_TABLES, read_input
from playtrail.streaming.drills import (
    DrillError,
    late_data_drill,
    replay_log_to_sessions,
    restart_recovery_drill,
)
from playtrail.streaming.intake import start_event_intake
from tests.support import (
    DAY,
    assert_same_table,
    make_df,
    sort_nulls_last,
    make_input_df,
    make_input_rows,
    make_event_log_df,
    query_dataset,
    rows,
    split_at_gaps,
)


def reference_watermarked_sessions(sent_events):
    """Sessionize (sent_at, user_id, movie_id, event_ts) rows in weekly batches with a watermark."""
    weekly_batches = groupby(
        sent_events, key=lambda row: (row[0] - 4 * DAY) // (7 * DAY)
    )
    open_times, closed_sessions, watermark = {}, [], -math.inf
    for batch in [*(list(week) for _, week in weekly_batches), None]:
        for _, user, movie, ts in batch or []:
            if ts + 1800 > watermark:
                open_times.setdefault((user, movie), []).append(ts)
        watermark = (
            max(watermark, *(row[3] - 600 for row in batch)) if batch else math.inf
        )
        for key, times in open_times.items():
            sessions = split_at_gaps(times)
            closed_sessions += [
                (*key, s[0], s[-1], len(s))
                for s in sessions
                if s[-1] + 1800 <= watermark
            ]
            open_times[key] = [
                ts for s in sessions if s[-1] + 1800 > watermark for ts in s
            ]
    return sort_nulls_last(closed_sessions)


def test_late_event_handling_matches_python_reference(
    spark, warehouse, awkward_dataset
):
    sent_events = read_input(spark, awkward_dataset, "sent_events").filter(
        "event_ts BETWEEN 0 AND 2e9"
    )
    counts = late_data_drill(sent_events, warehouse)

    expected = reference_watermarked_sessions(
        rows(sent_events, "sent_at", "user_id", "movie_id", "event_ts")
    )
    assert [row[:5] for row in rows(warehouse.read(SESSIONS_STAGING))] == expected
    assert counts.dropped == sent_events.count() - sum(row[-1] for row in expected) > 0


def test_late_event_is_dropped_despite_adjacent_on_time_event(spark, warehouse):
    records = [(2, 10_000, 0), (1, 7600, 7 * DAY), (1, 7601, 7 * DAY)]
    sent_events = make_input_df(
        spark, "sent_events", "user_id event_ts sent_at", records
    ).coalesce(1)
    assert late_data_drill(sent_events, warehouse) == (3, 2)


def test_restart_rewrites_only_the_interrupted_batch(spark, warehouse, small_dataset):
    writes = restart_recovery_drill(
        read_input(spark, small_dataset, "sent_events"), warehouse
    )
    assert writes[0] == writes[1]
    assert len(set(writes)) == len(writes) - 1 >= 2


def test_recovery_drill_detects_unexpected_session(spark, warehouse):
    unexpected_df = make_df(
        spark, SESSIONS_STAGING.columns, [(9, 9, 0, 0, 1, False, None)]
    )
    warehouse.append_batch(SESSIONS_STAGING, unexpected_df, "earlier")
    with pytest.raises(DrillError, match="'surplus': 1"):
        restart_recovery_drill(
            make_input_df(spark, "sent_events", "event_ts", [(60,)]), warehouse
        )


@pytest.mark.parametrize("job", ["replay_log_to_sessions", "stream_trending_movies"])
def test_replay_preserves_pre_epoch_events(spark, tmp_path, job):
    events = make_event_log_df(
        spark, "event_timestamp", [(-1000 * DAY,), (-DAY,), (60 - DAY,), (DAY,)]
    )
    for table in INPUT_TABLES:
        pq.write_table(make_input_rows(table, "", []), tmp_path / f"{table}.parquet")
    pq.write_table(events.toArrow(), tmp_path / "viewing_events.parquet")
    replayed = discover_dataset_jobs()[job](spark, str(tmp_path))
    assert_same_table(
        replayed.toArrow(), query_dataset(tmp_path, load_statements()[job])
    )
