"""Sliding windows of whole calendar months, starting one month apart."""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.functions.parsing import MONTH_NAMES
from duecourse.functions.times import is_between_dates, truncate_to_day, month_label
from duecourse.functions.values import literal_struct_array, alias_columns
from duecourse.storage.scratch import materialize

WINDOW_COLUMNS = ("window_key", "window_start", "window_end")


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


class MonthWindow(NamedTuple):
    """A labelled date range, inclusive of both ends."""

    key: str
    start: date
    end: date

    @classmethod
    def opening(cls, start: date, months: int) -> MonthWindow:
        """Create a window of ``months`` months from ``start``, with a key like ``sep_23``."""
        key = f"{MONTH_NAMES[start.month - 1]}_{start:%y}"
        return cls(key, start, add_months(start, months) - timedelta(days=1))

    def month_after(self) -> MonthWindow:
        """Return the one-month window that follows this one, with the same key."""
        return MonthWindow.opening(self.end + timedelta(days=1), 1)._replace(
            key=self.key
        )

    def columns(self) -> list[Column]:
        """Return the window as literal columns named by ``WINDOW_COLUMNS``."""
        return alias_columns(
            {name: F.lit(value) for name, value in zip(WINDOW_COLUMNS, self)}
        )


@dataclass(frozen=True)
class WindowPlan:
    """A series of ``count`` windows of ``months`` months each, beginning on ``start``."""

    start: date
    count: int
    months: int

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError("a window must be at least one month long")
        if not 1 <= self.count <= 1200:
            raise ValueError(
                "a plan has 1 to 1200 windows: labels repeat after a century"
            )

    def window(self, offset: int) -> MonthWindow:
        """Return the window starting ``offset`` months after ``start``, even beyond ``count``."""
        return MonthWindow.opening(add_months(self.start, offset), self.months)

    def covers(self, time: str) -> Column:
        """Check that ``time`` is between the first window's start and the last's end, inclusive."""
        return is_between_dates(time, self.start, self.window(self.count - 1).end)

    def __iter__(self) -> Iterator[MonthWindow]:
        return map(self.window, range(self.count))


Windows = WindowPlan | Sequence[MonthWindow]


def assign_windows(df: DataFrame, time: str, windows: Windows) -> DataFrame:
    """Explode each row into every window containing its date, with one scan and no shuffle.

    Rows with a null date and rows outside all windows are dropped.
    """
    min_date = min(w.start for w in windows)
    max_date = max(w.end for w in windows)
    bounds = literal_struct_array(
        dict(zip(WINDOW_COLUMNS, ("string", "date", "date"))), windows
    )
    return (
        df.filter(is_between_dates(time, min_date, max_date))
        .withColumn("_day", truncate_to_day(time))
        .select(F.inline(bounds), "*")
        .filter("_day BETWEEN window_start AND window_end")
        .drop("_day")
    )


def transform_per_window(
    df: DataFrame,
    time: str,
    windows: Windows,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each window's rows separately, and union the labelled results.

    The source is read once and materialised once, partitioned at the window boundaries, so
    partition pruning limits each window to its own rows. Pass only the columns that are needed. For
    an aggregate, ``assign_windows`` and grouping by ``window_key`` is cheaper.
    """
    boundaries = sorted(
        {day for w in windows for day in (w.start, w.end + timedelta(days=1))}
    )
    interval_index = (
        F.array_size(
            F.filter(
                F.lit(boundaries), lambda boundary: boundary <= truncate_to_day(time)
            )
        )
        - 1
    )
    in_range_df = df.filter(
        is_between_dates(time, boundaries[0], boundaries[-1] - timedelta(days=1))
    )
    partitioned_df = materialize(
        in_range_df.withColumn("_stretch", interval_index), ["_stretch"]
    )

    def transform_window(window: MonthWindow) -> DataFrame:
        intervals = [
            index
            for index, boundary in enumerate(boundaries)
            if window.start <= boundary <= window.end
        ]
        window_df = partitioned_df.filter(F.col("_stretch").isin(intervals)).drop(
            "_stretch"
        )
        # Spark would run the matching partitions of all unioned windows in one task, which then holds
        # all their sorts at once. The inline() generator keeps each window in separate tasks.
        return transform(window_df).select(
            *window.columns(), F.inline(F.array(F.struct("*")))
        )

    results = run_concurrently(
        df.sparkSession, *(partial(transform_window, window) for window in windows)
    )
    return reduce(DataFrame.unionByName, results)


def expand_plans(plans: DataFrame) -> DataFrame:
    """Explode a table of plans into one row per window, with the same bounds as ``WindowPlan``."""
    offsets = F.sequence(F.lit(0), F.col("num_intervals") - 1)
    start = F.add_months("start_date", F.col("window_no"))
    return (
        plans.filter(F.col("num_intervals") >= 1)
        .withColumn("window_no", F.explode(offsets))
        .select(
            "plan_name",
            F.col("window_no").cast("long"),
            month_label(start).alias("window_key"),
            start.alias("window_start"),
            F.date_sub(F.add_months(start, F.col("interval_magnitude")), 1).alias(
                "window_end"
            ),
        )
    )
