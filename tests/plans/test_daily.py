import datetime as dt

import pytest

from playtrail.errors import ConstraintError, InputError
from playtrail.functions.clock import DateRange
from playtrail.plans.daily import refresh_daily_metrics, refresh_ranking
from playtrail.plans.movies import load_dataset_catalog
from playtrail.plans.sessions import build_sessions_table, sessions_starting_on
from playtrail.schemas import DAILY_MOVIE_RANKING, DAILY_RETENTION, SESSIONS
from tests.support import DAY, day, make_df, make_event_log_df, rows


def test_default_date_is_yesterday_in_utc():
    before = dt.datetime.now(dt.timezone.utc).date()
    start_date, end_date = DateRange.of()
    assert start_date == end_date
    assert (
        before
        <= start_date + dt.timedelta(days=1)
        <= dt.datetime.now(dt.timezone.utc).date()
    )
    with pytest.raises(InputError):
        DateRange.of(day(2), day(1))


def test_refresh_overwrites_only_requested_dates_and_logs_volume_spike(
    spark, warehouse, awkward_dataset, caplog
):
    catalog = load_dataset_catalog(spark, awkward_dataset)
    baseline_rows = [(1, offset * DAY) for offset in range(6)]
    events = make_event_log_df(spark, "user_id event_timestamp", baseline_rows)
    refresh_daily_metrics(events, catalog, warehouse, DateRange(day(0), day(5)))
    assert "recent mean" not in caplog.text

    late_rows = [(2, 3 * DAY), (2, 4 * DAY), (3, 4 * DAY)]
    events = make_event_log_df(
        spark, "user_id event_timestamp", baseline_rows + late_rows
    )
    summary = refresh_daily_metrics(events, catalog, warehouse, DateRange.of(day(4)))

    assert rows(summary.drop("genre_rows")) == [(day(4), 3, 1, 1, 3, 1)]
    ranking = rows(warehouse.read(DAILY_MOVIE_RANKING), "trend_date", "session_count")
    assert ranking == [(day(offset), 3 if offset == 4 else 1) for offset in range(6)]
    assert "1970-01-05 has 3 sessions, after a recent mean of 1.0" in caplog.text


def test_multi_day_session_is_not_truncated(spark):
    events = make_event_log_df(
        spark, "event_timestamp", [(time,) for time in range(0, 3 * DAY + 1, 1800)]
    )
    sessions = sessions_starting_on(events, DateRange.of(day(0)))
    assert rows(sessions, "start_ts", "end_ts") == [(0, 3 * DAY)]


def test_retention_is_zero_when_next_day_is_empty_and_later_events_exist(
    spark, warehouse, awkward_dataset
):
    events = make_event_log_df(spark, "event_timestamp", [(0,), (5 * DAY,)])
    catalog = load_dataset_catalog(spark, awkward_dataset)
    refresh_daily_metrics(events, catalog, warehouse, DateRange.of(day(0)))
    assert rows(warehouse.read(DAILY_RETENTION)) == [(day(0), 1, 0, 0.0)]


def test_null_key_fails_batch_before_any_write(spark, warehouse, awkward_dataset):
    events = make_event_log_df(spark, "movie_id", [(None,)])
    catalog = load_dataset_catalog(spark, awkward_dataset)
    with pytest.raises(ConstraintError, match=DAILY_MOVIE_RANKING.name):
        refresh_daily_metrics(events, catalog, warehouse, DateRange.of(day(0)))
    assert warehouse.count(DAILY_RETENTION) == 0


def test_refresh_deletes_stale_rows_when_session_moves_to_earlier_date(
    spark, warehouse
):
    stored = [(day(0), 9, 1, 1), (day(1), 1, 1, 1)]
    warehouse.replace(
        DAILY_MOVIE_RANKING, make_df(spark, DAILY_MOVIE_RANKING.columns, stored)
    )
    events = make_event_log_df(spark, "event_timestamp", [(DAY - 1800,), (DAY,)])
    for _ in range(2):
        refresh_ranking(warehouse, events, day(1))
        assert rows(warehouse.read(DAILY_MOVIE_RANKING)) == stored[:1]


def test_single_date_backfill_preserves_other_dates(spark, warehouse, awkward_dataset):
    def backfill(timestamps, dates):
        events = make_event_log_df(spark, "event_timestamp", list(zip(timestamps)))
        build_sessions_table(events, catalog, warehouse, dates=dates)

    catalog = load_dataset_catalog(spark, awkward_dataset)
    backfill([0, DAY, 3 * DAY], None)
    backfill([60, 2 * DAY - 60, 2 * DAY], DateRange.of(day(1)))
    stored = rows(warehouse.read(SESSIONS), "start_ts", "end_ts")
    assert stored == [(0, 0), (2 * DAY - 60, 2 * DAY), (3 * DAY, 3 * DAY)]
