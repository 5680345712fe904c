from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_millis

from playtrail.operators.sessions import aggregate_by_slot, merge_spans
from tests.support import make_df, sort_nulls_last, rows, split_at_gaps

SPAN_COLUMNS = {
    "key": "int",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "events": "bigint",
}
AGGREGATIONS = {"events": F.sum}
GAP = 10

keyed_timestamps = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(-60, 60)), max_size=25
)


def reference_sessions(events):
    return sort_nulls_last(
        (key, session[0], session[-1], len(session))
        for key in {key for key, _ in events}
        for session in split_at_gaps(
            [time for event_key, time in events if event_key == key], GAP
        )
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(stored=keyed_timestamps, arriving=keyed_timestamps)
def test_incremental_session_merge_matches_full_recompute(spark, stored, arriving):
    spans = reference_sessions(stored) + [
        (key, time, time, 1) for key, time in arriving
    ]
    merged = merge_spans(
        make_df(spark, SPAN_COLUMNS, spans), ["key"], AGGREGATIONS, GAP
    )
    assert rows(merged) == reference_sessions(stored + arriving)


def test_event_burst_is_preaggregated_by_slot_before_sort(spark):
    time = timestamp_millis("id")
    events = spark.range(100_000).select(lit(1), time, time, lit(1)).toDF(*SPAN_COLUMNS)
    assert aggregate_by_slot(events, ["key"], AGGREGATIONS, GAP).count() == 10
    assert rows(merge_spans(events, ["key"], AGGREGATIONS, GAP)) == [
        (1, 0, 99.999, 100_000)
    ]
