"""Training examples: features computed within each window, with labels from the following month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import (
    GAP_CHANNELS,
    group_contacts_by_account,
    is_channel,
)
from duecourse.features.dues import TIME_ORDER, group_dues_by_account, is_pay_later
from duecourse.features.profiles import due_aggregates, profile_contacts
from duecourse.functions.times import truncate_to_day, elapsed_days
from duecourse.functions.values import to_flag, alias_columns, all_not_null
from duecourse.operators.month_windows import WindowPlan, assign_windows
from duecourse.operators.ordered import max_before
from duecourse.operators.sequences import gap_days, streak_start

TRAINING_WINDOWS = WindowPlan(start=date(2023, 9, 5), count=6, months=12)
"""The default split: six 12-month windows starting on consecutive billing dates."""

EXAMPLE_KEY = ["window_key", "lan"]


def build_training_set(
    dues: DataFrame, contacts: DataFrame, plan: WindowPlan
) -> DataFrame:
    """Build one example per window and billed account, with the 42 features and the label.

    Features use only rows inside the window, so no data leaks in from outside it. Each table is
    still sorted once rather than once per window: the previous row within a window is the previous
    row in the full history, unless that row precedes the window start.
    """
    return (
        _build_window_local_due_profiles(dues, plan)
        .join(_build_window_local_contact_profiles(contacts, plan), EXAMPLE_KEY, "left")
        .join(build_next_month_labels(dues, plan), EXAMPLE_KEY, "left")
    )


def build_next_month_labels(dues: DataFrame, plan: WindowPlan) -> DataFrame:
    """Label each window and account with the outcome of its first due in the following month."""
    label_months = [window.month_after() for window in plan]
    first_due = F.min(F.struct(*TIME_ORDER, "fl_bounce_tp3", "fl_bounce_tp5"))
    return (
        assign_windows(dues.filter(all_not_null("lan")), "due_date", label_months)
        .groupBy(*EXAMPLE_KEY)
        .agg(
            first_due["due_id"].alias("label_due_id"),
            first_due["fl_bounce_tp3"].alias("label_tp3"),
            first_due["fl_bounce_tp5"].alias("label_tp5"),
        )
    )


def _build_window_local_due_profiles(dues: DataFrame, plan: WindowPlan) -> DataFrame:
    in_range_df = dues.filter(all_not_null("lan") & plan.covers("due_date"))
    lagged_df = group_dues_by_account(in_range_df).annotate(
        in_range_df,
        gap=gap_days("due_date"),
        gap_from=max_before(truncate_to_day("due_date")),
        opens_streak=streak_start(is_pay_later()),
    )
    prev_in_window = F.col("gap_from") >= F.col("window_start")
    num_streaks = F.sum(
        F.when(prev_in_window, F.col("opens_streak")).otherwise(to_flag(is_pay_later()))
    )
    aggregates = due_aggregates() | {
        "avg_duration_between_dues": F.avg(F.when(prev_in_window, F.col("gap"))),
        "num_pl_streaks": num_streaks,
        "avg_pl_streak_length": F.try_divide(F.count_if(is_pay_later()), num_streaks),
    }
    return (
        assign_windows(lagged_df, "due_date", plan)
        .groupBy(*EXAMPLE_KEY)
        .agg(*alias_columns(aggregates))
    )


def _build_window_local_contact_profiles(
    contacts: DataFrame, plan: WindowPlan
) -> DataFrame:
    in_range_df = contacts.filter(all_not_null("lan") & plan.covers("created_at"))
    contact_times = {
        gap: F.when(is_channel(channel), F.col("created_at"))
        for gap, channel in GAP_CHANNELS.items()
    }
    lagged_df = group_contacts_by_account(in_range_df).annotate(
        in_range_df, **{gap: max_before(time) for gap, time in contact_times.items()}
    )
    gaps_df = lagged_df.withColumns(
        {gap: elapsed_days(gap, time) for gap, time in contact_times.items()}
        | {f"{gap}_from": truncate_to_day(gap) for gap in contact_times}
    )
    window_start = F.col("window_start")
    in_window_gaps = {
        gap: F.when(F.col(f"{gap}_from") >= window_start, F.col(gap))
        for gap in contact_times
    }
    windowed_df = assign_windows(gaps_df, "created_at", plan).withColumns(
        in_window_gaps
    )
    return profile_contacts(windowed_df, within=["window_key"])
