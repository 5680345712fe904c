from playtrail.ingest.messages import with_event_time
from playtrail.plans.delivery import audit_sessions
from playtrail.plans.heatmap import merge_heatmap_increment, select_peak_segments
from playtrail.plans.late_sessions import MERGED_SESSIONS, merge_increment
from playtrail.schemas import HEATMAP
from tests.support import (
    DAY,
    day,
    make_df,
    make_input_df,
    make_event_log_df,
    physical_plan,
    rows,
)


def test_late_event_merges_stored_sessions_idempotently(spark, warehouse):
    def merge(day_offset, *timestamps):
        event_rows = [(ts,) for ts in timestamps]
        sent_events = make_input_df(
            spark, "sent_events", "event_ts", event_rows, user_id=1, movie_id=1
        )
        return merge_increment(warehouse, with_event_time(sent_events), day(day_offset))

    def list_first_day_files():
        return [
            file
            for file in warehouse.read(MERGED_SESSIONS).inputFiles()
            if "01-01" in file
        ]

    assert merge(0, 0, 3 * DAY - 1800, 3 * DAY + 1800)
    original_files = list_first_day_files()
    assert merge(7, 3 * DAY)
    assert merge(14, None)
    assert not merge(7, 3 * DAY)

    stored = warehouse.read(MERGED_SESSIONS)
    assert rows(stored, "start_ts", "end_ts", "event_count", "last_increment") == [
        (0, 0, 1, day(0)),
        (3 * DAY - 1800, 3 * DAY + 1800, 3, day(7)),
    ]
    assert list_first_day_files() == original_files


def test_heatmap_merge_is_idempotent_and_preserves_other_movies(spark, warehouse):
    existing_rows = [
        (1, "old", "War", 0, 1, True),
        (1, "old", "War", 1, 1, False),
        (2, "", "", 0, 1, True),
    ]
    warehouse.replace(HEATMAP, make_df(spark, HEATMAP.columns, existing_rows))
    events = make_event_log_df(
        spark, "segment_index movie_title", [(1, "new"), (1, None), (None, "z")]
    )

    assert merge_heatmap_increment(warehouse, events, "monday")
    assert not merge_heatmap_increment(warehouse, events, "monday")
    assert rows(warehouse.read(HEATMAP)) == [
        (1, "new", "War", 1, 3, True),
        (1, "old", "War", 0, 1, False),
        (2, "", "", 0, 1, True),
    ]
    peaks = select_peak_segments(warehouse.read(HEATMAP), [1])
    assert rows(peaks, "movie_id", "segment_index") == [(1, 1)]
    assert "EqualTo(is_peak_segment,true)" in physical_plan(peaks)


def test_audit_reports_each_duplicate_session(spark):
    columns = {"user_id": "bigint", "event_count": "bigint"}
    expected = make_df(spark, columns, [(None, 1), (1, 1), (2, 5)])
    actual = make_df(spark, columns, [(None, 1), (1, 1), (1, 1), (1, 1), (2, 4)])
    assert rows(audit_sessions(expected, actual)) == [
        ("missing", 2, 5),
        ("surplus", 1, 1),
        ("surplus", 1, 1),
        ("surplus", 2, 4),
    ]
