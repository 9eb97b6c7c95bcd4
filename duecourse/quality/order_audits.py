"""Audit features for sensitivity to row order and for look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import with_next_due
from duecourse.features.dues import (
    LOAD_ORDER,
    TIME_ORDER,
    filter_dated_dues,
    group_dues_by_account,
    is_pay_later,
)
from duecourse.functions.times import truncate_to_day
from duecourse.functions.values import alias_columns, all_not_null
from duecourse.operators.grouping import fill_missing_groups
from duecourse.operators.month_windows import WindowPlan, assign_windows
from duecourse.operators.ordered import following
from duecourse.operators.sequences import gap_days, streak_start


def compare_load_order(dues: DataFrame) -> DataFrame:
    """Compare each account's mean gap and streak count in load order and chronological order."""
    account_dues = dues.filter(all_not_null("lan"))

    def summarize(order_by: Sequence[str], suffix: str) -> DataFrame:
        annotated = group_dues_by_account(account_dues, order_by).annotate(
            account_dues, gap=gap_days("due_date"), opens=streak_start(is_pay_later())
        )
        return annotated.groupBy("lan").agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.count_if(F.col("gap") < 0).alias(f"backward_{suffix}"),
            F.avg("gap").alias(f"avg_gap_{suffix}"),
            F.sum("opens").alias(f"streaks_{suffix}"),
        )

    comparison = summarize(LOAD_ORDER, "loaded").join(
        summarize(TIME_ORDER, "sorted"), "lan"
    )
    return comparison.select(
        "lan",
        F.col("rows_loaded").alias("due_rows"),
        F.col("backward_loaded").alias("backward_steps"),
        "avg_gap_loaded",
        "avg_gap_sorted",
        "streaks_loaded",
        "streaks_sorted",
    )


def measure_leakage(
    dues: DataFrame, contacts: DataFrame, plan: WindowPlan
) -> DataFrame:
    """Count the rows in each window that depend on a due dated after the window ends.

    Two features look ahead when they are computed before the split: a contact's label comes from
    the next due, and a pay-later due does not end its streak if the next due is pay-later too.
    """
    dues_from_start = filter_dated_dues(dues).filter(
        F.col("due_date") >= F.lit(plan.start)
    )
    labels = (
        with_next_due(
            contacts.filter(plan.covers("created_at")), dues_from_start, columns=()
        )
        .filter(all_not_null("due_id"))
        .select("lan", "created_at", "due_date", F.lit(True))
    )
    next_pay_later_date = following(F.when(is_pay_later(), F.col("due_date")))
    streaks = (
        group_dues_by_account(dues_from_start)
        .annotate(dues_from_start, continued_on=next_pay_later_date)
        .filter(is_pay_later())
        .select("lan", "due_date", "continued_on", F.lit(False))
    )
    events = labels.union(streaks).toDF("lan", "time", "decided_at", "is_label")

    is_label = F.col("is_label")
    is_leaked = truncate_to_day("decided_at") > F.col("window_end")
    counts = {
        "labelled_contacts": F.count_if(is_label),
        "leaked_labels": F.count_if(is_label & is_leaked),
        "pl_dues": F.count_if(~is_label),
        "hidden_streak_ends": F.count_if(~is_label & is_leaked),
        "affected_accounts": F.count_distinct(F.when(is_leaked, F.col("lan"))),
    }
    report = (
        assign_windows(events, "time", plan)
        .groupBy("window_key")
        .agg(*alias_columns(counts))
    )
    return fill_missing_groups(
        report, ["window_key"], [[window.key] for window in plan]
    ).fillna(0)
