"""Reporting periods and calendar expressions, none of which depend on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_from_unix_date,
    explode,
    floor,
    hour,
    lit,
    minute,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        return cls(month_start(day), month_start(day, 1))

    @classmethod
    def last_full_months(cls, months: int, as_of: date) -> Period:
        """Return the ``months`` calendar months before the month containing ``as_of``."""
        if months < 1:
            raise ValueError(f"months must be at least 1, got {months}")
        return cls(month_start(as_of, -months), month_start(as_of))

    @property
    def days(self) -> int:
        """The length in days."""
        return (self.end - self.start).days

    @property
    def months(self) -> int:
        """The length in calendar months."""
        return (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )

    def holds(self, column: str) -> Column:
        """Check whether a date or local timestamp falls within the period.

        Uses a plain range predicate, which is pushed down to the Parquet scan, unlike a filter
        such as ``year(column) = 2019``.
        """
        return (col(column) >= lit(self.start)) & (col(column) < lit(self.end))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_of(date_col: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date_col, "week")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for month differences and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def explode_month_offsets(month: Column | str, offsets: range) -> Column:
    """Explode each row into one row per offset, with ``month`` shifted by that many months."""
    return explode(array(*(add_months(month, offset) for offset in offsets)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def wall_clock_minute(local_time: Column | str) -> Column:
    """Convert a local timestamp to minutes since 1970-01-01, ignoring daylight saving time."""
    epoch_days = unix_date(to_date(local_time)).cast("long")
    return (epoch_days * 24 + hour(local_time)) * 60 + minute(local_time)


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Check whether ``end`` is between 0 and ``max_gap`` after ``start``, inclusive.

    Adding an interval instead would depend on daylight saving time in the session time zone.
    """
    return _micros_between(start, end).between(0, max_gap // timedelta(microseconds=1))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, rounded down."""
    return floor(_micros_between(start, end) / 1_000_000)
