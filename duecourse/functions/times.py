"""Elapsed time and calendar helpers.

Timestamps have no time zone and are never converted to instants, so results do not depend on the
session time zone and a day always has 24 hours.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecourse.functions.values import ColumnOrName, as_column

_MAX_TIME_SPAN = timedelta(days=10_000_000)


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the whole units from ``start`` to ``end``, floored using exact integer arithmetic."""
    interval = as_column(end) - as_column(start)
    # div truncates toward zero, so shift the interval positive by whole units to get floor division.
    offset = _MAX_TIME_SPAN // unit
    return F.call_function("div", interval + offset * unit, F.lit(unit)) - offset


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour days, floored: 23 hours gives 0 and -1 hour gives -1."""
    return elapsed_units(start, end, timedelta(days=1))


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours, floored."""
    return elapsed_units(start, end, timedelta(hours=1))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the first day of each month from ``start`` through ``end``, or null if there are none."""
    start_month = truncate_to_month(start)
    end_month = truncate_to_month(end)
    offsets = F.sequence(F.lit(0), F.months_between(end_month, start_month).cast("int"))
    return F.when(
        start_month <= end_month,
        F.transform(offsets, lambda offset: F.add_months(start_month, offset)),
    )


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as an abbreviated English month and two-digit year, such as ``sep_23``."""
    return F.lower(F.date_format(date_col, "MMM_yy"))


def is_between_dates(
    timestamp: ColumnOrName, start_date: date, end_date: date
) -> Column:
    """Check whether the timestamp falls between ``start_date`` and ``end_date``, inclusive.

    The timestamp is compared directly, without a cast to date, to allow predicate pushdown.
    """
    return (as_column(timestamp) >= F.lit(start_date)) & (
        as_column(timestamp) < F.date_add(F.lit(end_date), 1)
    )
