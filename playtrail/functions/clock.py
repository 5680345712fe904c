"""UTC calendar arithmetic on epoch microseconds."""

import datetime as dt
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from playtrail.errors import InputError
from playtrail.functions.numbers import floor_div

MICROS_PER_SEC = 1_000_000
MINUTE_SEC = 60
HOUR_SEC = 3_600
DAY_SEC = 86_400

# The first second of year 1 and the last second of year 9999.
MIN_EPOCH_SEC = -62_135_596_800
MAX_EPOCH_SEC = 253_402_300_799


def from_epoch(ticks: Column, per_second: int = 1) -> Column:
    """Convert integer epoch ticks to a timestamp, or null outside the years 1970 to 9999.

    The upper bound catches values sent in milliseconds when seconds are expected.
    """
    in_range = ticks.between(0, (MAX_EPOCH_SEC + 1) * per_second - 1)
    return when(
        in_range,
        timestamp_micros(ticks.cast("bigint") * (MICROS_PER_SEC // per_second)),
    )


def start_of_day(day: dt.date, plus_days: int = 0) -> Column:
    """Return the timestamp of midnight UTC on `day`, offset by `plus_days`."""
    return timestamp_seconds(
        lit(((day - dt.date(1970, 1, 1)).days + plus_days) * DAY_SEC)
    )


class DateRange(NamedTuple):
    """An inclusive range of UTC dates from `first` to `last`."""

    first: dt.date
    last: dt.date

    @classmethod
    def of(
        cls, first: dt.date | None = None, last: dt.date | None = None
    ) -> "DateRange":
        """Build a range from optional bounds. One bound selects that day; none, yesterday."""
        yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        dates = cls(first or last or yesterday, last or first or yesterday)
        if dates.last < dates.first:
            raise InputError(f"{dates.last} lies before {dates.first}")
        return dates

    def holds_date(self, date: str) -> Column:
        """Return a range predicate on a date column."""
        return col(date).between(self.first, self.last)

    def holds_time(self, time: str) -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to scans."""
        return (col(time) >= start_of_day(self.first)) & (
            col(time) < start_of_day(self.last, 1)
        )


def time_bucket(time: Column | str, width_sec: int) -> Column:
    """Return the index, counted from the epoch, of the `width_sec` bucket containing `time`."""
    return floor_div(unix_micros(time), width_sec * MICROS_PER_SEC)


def hour_start(time: Column | str) -> Column:
    """Truncate `time` to the UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR_SEC) * HOUR_SEC)


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of `time`, from 0 to 23."""
    return pmod(time_bucket(time, HOUR_SEC), lit(24)).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(time_bucket(time, DAY_SEC).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    return trunc(utc_date(time), "week")


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add a number of elapsed seconds, which may be negative, to `time`."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SEC)


def time_id_sort_key(time: str, row_id: str) -> Column:
    """Build a numeric sort key that orders rows by `time`, then by a 64-bit `row_id`.

    Spark can use hash aggregation on a number, whereas a struct forces a sort-based aggregation.
    """
    id_range = lit(Decimal(2**64))
    return unix_micros(time).cast("decimal(18,0)") * id_range + col(row_id)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SEC)
