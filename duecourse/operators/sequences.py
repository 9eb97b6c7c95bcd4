"""Time gap, run and streak scans for ``OrderedGroups.annotate``.

accounts = OrderedGroups.of(dues, ["lan"], ["due_date", "due_id"])
accounts.annotate(dues, gap=gap_days("due_date"), misses=streak_position(missed))
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.times import elapsed_days
from duecourse.functions.values import (
    ColumnOrName,
    as_column,
    to_flag,
    alias_columns,
    coalesce_zero,
)
from duecourse.operators.ordered import (
    OrderedGroups,
    Scan,
    first_after,
    last_before,
    max_before,
    previous,
    running_sum,
    streak_before,
)


def gap_days(time: ColumnOrName) -> Scan:
    """Return whole days since the previous row; null on the first row or if either time is null."""
    return previous(time).then(lambda prev_time: elapsed_days(prev_time, time))


def gap_days_among(time: ColumnOrName, condition: Column) -> Scan:
    """Return whole days since the previous row matching the condition; null on non-matching rows.

    Non-matching rows are skipped, so gaps for several categories can share a single sort.
    """
    matched_time = F.when(condition, as_column(time))
    return max_before(matched_time).then(
        lambda prev_time: elapsed_days(prev_time, matched_time)
    )


def run_number(value: ColumnOrName) -> Scan:
    """Number runs of consecutive equal values from 1, using null-safe equality."""
    wrapped = F.struct(as_column(value).alias("value"))
    return last_before(wrapped).then(
        lambda prev: running_sum(to_flag(~wrapped.eqNullSafe(prev)))
    )


def streak_position(condition: Column) -> Scan:
    """Return the 1-based position within a streak of matching rows; 0 on non-matching rows."""
    return streak_before(condition).then(
        lambda prev_length: to_flag(condition) * (prev_length + 1)
    )


def streak_start(condition: Column) -> Scan:
    """Return 1 on the first row of each streak, otherwise 0."""
    in_streak = to_flag(condition)
    return last_before(in_streak).then(
        lambda prev_flag: in_streak * (1 - coalesce_zero(prev_flag))
    )


def streak_end(condition: Column) -> Scan:
    """Return 1 on the last row of each streak, otherwise 0."""
    in_streak = to_flag(condition)
    return first_after(in_streak).then(
        lambda next_flag: in_streak * (1 - coalesce_zero(next_flag))
    )


def summarize_streaks(
    df: DataFrame, groups: OrderedGroups, condition: Column, **aggregates: Column
) -> DataFrame:
    """Compute ``streaks``, ``longest_streak`` and ``open_streak`` for each group.

    ``open_streak`` is the length of the streak that includes the group's last row. Each metric is
    0 if there is no such streak. Additional ``aggregates`` are computed in the same pass.
    """
    annotated = groups.annotate(
        df, _place=streak_position(condition), _more=first_after(F.lit(1))
    )
    position = F.col("_place")
    return annotated.groupBy(*groups.keys).agg(
        F.count_if(position == 1).alias("streaks"),
        F.max(position).alias("longest_streak"),
        F.max(F.when(F.col("_more").isNull(), position)).alias("open_streak"),
        *alias_columns(aggregates),
    )
