"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def holds(self, column: str) -> Column:
        """Check whether the date in ``column`` falls within the period."""
        return col(column).between(date_literal(self.first), date_literal(self.last))


def year_period(year: int) -> Period:
    """Return the period covering the calendar year."""
    return Period(date(year, 1, 1), date(year, 12, 31))


def half_year_periods(year: int) -> tuple[Period, Period]:
    """Return the January-June and July-December periods of the year."""
    return Period(date(year, 1, 1), date(year, 6, 30)), Period(
        date(year, 7, 1), date(year, 12, 31)
    )


def month_ends(year: int) -> list[date]:
    """Return the last day of each month of the year."""
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]


def quarter_ends(year: int) -> list[date]:
    """Return the last day of each quarter of the year."""
    return month_ends(year)[2::3]


def date_literal(day: date) -> Column:
    """Build a date literal via an ISO string to avoid calendar and time zone conversion."""
    return lit(day.isoformat()).cast("date")


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(column, "month").alias("month")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def trailing_days_window(days: int) -> WindowSpec:
    """Return a per-customer window over the current and preceding ``days - 1`` calendar days.

    Intended for DataFrames with one row per ``customer_id`` and ``day_no`` (days since the Unix
    epoch), so partition size is bounded by the number of days even for high-volume customers.
    """
    return Window.partitionBy("customer_id").orderBy("day_no").rangeBetween(1 - days, 0)
