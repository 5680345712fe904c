import random

import pytest
from pyspark.sql.functions import unix_micros

from playtrail.operators.intervals import hourly_peaks
from playtrail.plans.topic_health import consumer_backlog
from tests.support import (
    make_df,
    sort_nulls_last,
    make_input_df,
    rows,
    collect_shuffle_metrics,
)


def make_topic_messages_df(spark, records):
    columns = "topic_partition topic_offset sent_at received_at"
    return make_input_df(spark, "topic_messages", columns, records)


def make_constant_rate_reads(count):
    """Return messages sent once per second, each consumed with a lag of 2.5 seconds."""
    return [(0, offset, offset, offset + 2.5) for offset in range(count)]


def test_interval_endpoints_are_shuffled_once_without_ties(spark):
    backlog = consumer_backlog(
        make_topic_messages_df(spark, make_constant_rate_reads(500))
    )
    messages, endpoints, minutes = 500, 1000, 9
    assert [shuffle.row_count for shuffle in collect_shuffle_metrics(backlog)] == [
        messages,
        endpoints,
        minutes,
    ]
    assert rows(backlog) == [(0, 0, 500, 3, 2)]


def test_skewed_timestamp_is_preaggregated(spark):
    tied_messages = [(1, offset, 30, 100 + offset) for offset in range(1000)]
    backlog = consumer_backlog(
        make_topic_messages_df(spark, [*make_constant_rate_reads(500), *tied_messages])
    )
    assert max(shuffle.row_count for shuffle in collect_shuffle_metrics(backlog)) < 2100
    assert rows(backlog) == [(0, 0, 500, 3, 2), (1, 0, 1000, 1000, 30)]


@pytest.mark.parametrize("fold_ties", [True, False])
def test_deltas_with_same_timestamp_are_applied_together(spark, fold_ties):
    rng = random.Random(1)
    start_times = [rng.randrange(-4000, 4000, 100) for _ in range(600)]
    spans = [
        (rng.choice([1, None]), ts, ts + rng.randrange(100, 900, 100))
        for ts in start_times
    ]
    samples_by_hour = {}
    for key, ts, _ in spans:
        concurrency = sum(
            span_key == key and start <= ts < end for span_key, start, end in spans
        )
        samples_by_hour.setdefault((key, ts // 3600 * 3600), []).append(
            (-concurrency, ts)
        )
    expected = [
        (*hour, len(samples), -min(samples)[0], min(samples)[1])
        for hour, samples in samples_by_hour.items()
    ]

    intervals = make_df(
        spark, {"key": "int", "begin": "timestamp", "end": "timestamp"}, spans
    )
    bounds = unix_micros("begin"), unix_micros("end")
    assert rows(
        hourly_peaks(intervals, ["key"], *bounds, fold_ties)
    ) == sort_nulls_last(expected)


def test_backlog_handles_redeliveries_nulls_and_non_positive_lag(spark):
    redelivered = [(0, 1, 12, 20), (0, 1, 10, 90), (0, 2, 20, 30), (0, 2, 20, 30)]
    no_positive_lag = [
        (0, 3, 15, 15),
        (0, 4, 15, 11),
        (0, 5, None, 16),
        (0, 6, 16, None),
    ]
    null_partition = [(None, None, 5, 9), (None, None, 6, 8), (None, 1, 7, 9)]
    backlog = consumer_backlog(
        make_topic_messages_df(spark, [*redelivered, *no_positive_lag, *null_partition])
    )
    assert rows(backlog) == [(0, 0, 2, 1, 10), (None, 0, 2, 2, 7)]
    assert rows(consumer_backlog(make_topic_messages_df(spark, []))) == []
