import random
from itertools import pairwise

from playtrail.operators.ordered import MIN_ROWS_TO_SPLIT
from playtrail.plans.playback import watched_coverage
from tests.support import (
    make_event_log_df,
    physical_plan,
    rows,
    collect_shuffle_metrics,
)


def test_coverage_does_not_shuffle_event_type(spark):
    events = make_event_log_df(spark, "position_sec", [(0,), (10,)])
    assert (
        "event_type" not in collect_shuffle_metrics(watched_coverage(events))[0].columns
    )


def test_contiguous_intervals_are_merged_before_second_shuffle(spark):
    events = [
        (event_type, position)
        for position in range(101)
        for event_type in ("pause", "play")
    ]
    coverage = watched_coverage(
        make_event_log_df(spark, "event_type position_sec", events)
    )
    # The second row represents the events with no played interval.
    assert [shuffle.row_count for shuffle in collect_shuffle_metrics(coverage)] == [
        len(events),
        2,
        2,
    ]
    assert rows(coverage) == [(1, 1, 100, 100, None)]


def test_skewed_session_coverage_matches_played_seconds(spark):
    rng, events = random.Random(1), [("play", 1000)]
    for _ in range(MIN_ROWS_TO_SPLIT):
        event_type = rng.choice([*["play"] * 7, "pause", "seek", None])
        events.append((event_type, events[-1][1] + rng.choice([-9, 0, 1, 2, 3, 5, 8])))
    played_seconds = [
        second
        for (start_type, start), (end_type, end) in pairwise(events)
        if start_type not in ("pause", None) and end_type not in ("seek", None)
        for second in range(start, end)
    ]

    coverage = watched_coverage(
        make_event_log_df(spark, "event_type position_sec", events)
    )
    assert "_range" in physical_plan(coverage)
    assert rows(coverage) == [
        (1, 1, len(played_seconds), len(set(played_seconds)), None)
    ]


def test_coverage_handles_nulls_duplicates_and_empty_input(spark):
    events = make_event_log_df(
        spark,
        "user_id session_id event_type position_sec duration_sec",
        [
            *[
                (1, "s", "play", position, 100)
                for position in (0, None, 10, -5, -2, 20.5)
            ],
            *[
                (2, "s", event_type, 10 * n, 0)
                for n, event_type in enumerate(["play", None, "PAUSE", "Seek"])
            ],
            (3, "s", "rate", None, 100),
            *[(None, None, "play", position, None) for position in (5, 8)],
        ],
    )
    expected = [(1, 1, 20.5, 20.5, 0.205), (2, 1, 10, 10, None), (3, 1, 0, 0, 0)]
    expected.append((None, 1, 3, 3, None))
    assert rows(watched_coverage(events)) == expected
    assert rows(watched_coverage(events.union(events))) == expected
    assert rows(watched_coverage(events.limit(0))) == []
