"""Due-level sequence features derived from each account's ordered history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.values import equals_or_false, to_flag, all_not_null
from duecourse.operators.ordered import OrderedGroups
from duecourse.operators.sequences import (
    gap_days,
    run_number,
    streak_end,
    streak_position,
)
from duecourse.operators.timeline import TimedTable
from duecourse.schema import PAY_LATER

TIME_ORDER = ("due_date", "due_id")
LOAD_ORDER = ("due_id",)

DUE_SEQUENCE_COLUMNS = ("time_since_last_due", "current_pl_streak", "is_pl_streak_end")


def is_pay_later() -> Column:
    """Return true for dues billing only pay-later purchases. The stored ``fl_pl_only`` is stale."""
    return equals_or_false("due_level_tenor_type", PAY_LATER)


def filter_dated_dues(dues: DataFrame) -> DataFrame:
    """Keep dues with a non-null account and due date."""
    return dues.filter(all_not_null("lan", "due_date"))


def to_timed_dues(dues: DataFrame) -> TimedTable:
    """Wrap dues as a ``TimedTable`` for temporal joins."""
    return TimedTable(dues, *TIME_ORDER)


def group_dues_by_account(
    dues: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> OrderedGroups:
    """Group dues by account, ordered by default by due date (nulls last), then by id."""
    return OrderedGroups.of(dues, ["lan"], order_by)


def enrich_dues(dues: DataFrame, accounts: OrderedGroups | None = None) -> DataFrame:
    """Add the days since the previous due, the pay-later streak position, and a streak-end flag.

    Pass ``accounts`` to reuse group statistics when ``dues`` is a subset of an already grouped
    table.
    """
    return (accounts or group_dues_by_account(dues)).annotate(
        dues,
        time_since_last_due=gap_days("due_date"),
        current_pl_streak=streak_position(is_pay_later()),
        is_pl_streak_end=streak_end(is_pay_later()),
    )


def summarize_tenor_runs(dues: DataFrame) -> DataFrame:
    """Return the length, bounce count and date range of each run of pay-later or other dues."""
    flagged_df = dues.filter(all_not_null("lan")).withColumn(
        "is_pl", to_flag(is_pay_later())
    )
    return (
        group_dues_by_account(flagged_df)
        .annotate(flagged_df, run_no=run_number("is_pl"))
        .groupBy("lan", "run_no", "is_pl")
        .agg(
            F.count("*").alias("run_length"),
            F.count_if(F.col("fl_bounce") == 1).alias("bounced_dues"),
            F.min("due_date").alias("first_due_date"),
            F.max("due_date").alias("last_due_date"),
        )
    )
