"""Portfolio reports that aggregate bounces and balances by month, segment, cohort and account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.contacts import filter_dated_contacts
from duecourse.features.dues import TIME_ORDER, filter_dated_dues
from duecourse.functions.times import truncate_to_month, month_range
from duecourse.functions.values import (
    alias_columns,
    number,
    coalesce_zero,
    all_not_null,
    safe_divide,
)

SEGMENT_COLUMNS = ("experian_bucket", "due_level_tenor_type", "line_bucket")

# Maps each stage of a failed payment to its flag column.
FUNNEL_STAGES = {
    "bounced": "fl_bounce",
    "open_tp3": "fl_bounce_tp3",
    "open_tp5": "fl_bounce_tp5",
    "unresolved": "fl_unresolved",
}


def bounce_funnel(dues: DataFrame) -> DataFrame:
    """Compute monthly due counts per funnel stage, and bounce rates by count and by balance."""
    stage_counts = {
        stage: F.count_if(F.col(flag) == 1) for stage, flag in FUNNEL_STAGES.items()
    }
    due_balance, bounced_balance = (
        coalesce_zero(F.sum(number(name))) for name in ("pre_due_pos", "bounce_pos")
    )
    return (
        dues.filter(all_not_null("due_date"))
        .groupBy(truncate_to_month("due_date").alias("due_month"))
        .agg(
            F.count("*").alias("due_rows"),
            F.count_distinct("lan").alias("accounts"),
            *alias_columns(stage_counts),
            due_balance.alias("due_balance"),
            bounced_balance.alias("bounced_balance"),
            safe_divide(stage_counts["bounced"], F.count("fl_bounce")).alias(
                "bounce_rate"
            ),
            safe_divide(bounced_balance, due_balance).alias("value_bounce_rate"),
        )
    )


def segment_cube(dues: DataFrame) -> DataFrame:
    """Compute exposure and bounce rates for every subset of ``SEGMENT_COLUMNS``.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up column, which distinguishes
    a subtotal from a null value. Dues are pre-aggregated by account and segment, so the cube
    expands only those rows into its eight grouping sets.
    """
    flags = ("fl_bounce", "fl_bounce_tp5", "fl_unresolved")
    account_totals = dues.groupBy(*SEGMENT_COLUMNS, "lan").agg(
        F.count("*").alias("due_rows"),
        F.sum(number("pre_due_pos")).alias("due_balance"),
        *(F.sum(number(flag)).alias(flag) for flag in flags),
        *(F.count(flag).alias(f"known_{flag}") for flag in flags),
    )
    measures = {
        "due_rows": F.sum("due_rows"),
        "accounts": F.count_distinct("lan"),
        "due_balance": coalesce_zero(F.sum("due_balance")),
        **{
            f"prop_{flag}": safe_divide(F.sum(flag), F.sum(f"known_{flag}"))
            for flag in flags
        },
    }
    return (
        account_totals.cube(*SEGMENT_COLUMNS)
        .agg(F.grouping_id().cast("long").alias("rolled_up"), *alias_columns(measures))
        .select("rolled_up", *SEGMENT_COLUMNS, *measures)
    )


def cohort_curves(dues: DataFrame) -> DataFrame:
    """Compute the cumulative share of accounts with an unresolved due by cohort and age in months.

    Partial aggregation reduces each account to its set of billed months before any shuffle.
    After the second aggregation there is at most one row per pair of calendar months.
    """
    month = truncate_to_month("due_date")
    accounts = (
        filter_dated_dues(dues)
        .groupBy("lan")
        .agg(
            F.min(month).alias("cohort_month"),
            F.min(F.when(F.col("fl_unresolved") == 1, month)).alias("bad_month"),
            F.collect_set(month).alias("months"),
        )
    )
    cohort_activity = (
        accounts.select("cohort_month", "bad_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("billed"),
            F.count_if(F.col("bad_month") == F.col("month")).alias("turned_bad"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    last_month = (
        filter_dated_dues(dues).agg(truncate_to_month(F.max("due_date"))).scalar()
    )
    intervals = cohort_activity.withColumns(
        {
            "cohort_accounts": F.first("billed").over(cohort_window),
            "bad_accounts": F.sum("turned_bad").over(cohort_window),
            "holds_until": F.add_months(F.lead("month").over(cohort_window), -1),
        }
    ).withColumn("holds_until", F.coalesce("holds_until", last_month))
    forward_filled = intervals.withColumn(
        "at", F.explode(month_range("month", "holds_until"))
    )
    billed_accounts = F.when(F.col("at") == F.col("month"), F.col("billed")).otherwise(
        0
    )
    return forward_filled.select(
        "cohort_month",
        F.months_between("at", "cohort_month").cast("long").alias("month_no"),
        "cohort_accounts",
        billed_accounts.alias("billed_accounts"),
        "bad_accounts",
        (F.col("bad_accounts") / F.col("cohort_accounts")).alias("bad_share"),
    )


def monthly_panel(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build a panel with one row per account for every month from its first due to its last.

    Missing balances are forward-filled. Both tables are pre-aggregated by month, so the size of
    an account's window partition is bounded by the number of calendar months.
    """
    balance = number("monthend_pos")
    monthly_dues = (
        filter_dated_dues(dues)
        .groupBy("lan", truncate_to_month("due_date").alias("month"))
        .agg(
            F.count("*").alias("due_rows"),
            F.count_if(F.col("fl_bounce") == 1).alias("bounced"),
            F.max_by(
                balance, F.when(all_not_null(balance), F.struct(*TIME_ORDER))
            ).alias("balance"),
        )
    )
    account_window = Window.partitionBy("lan").orderBy("month")
    intervals = monthly_dues.withColumns(
        {
            "monthend_pos": F.last("balance", ignorenulls=True).over(account_window),
            "holds_until": F.coalesce(
                F.add_months(F.lead("month").over(account_window), -1), "month"
            ),
        }
    )
    monthly_contacts = (
        filter_dated_contacts(contacts)
        .groupBy("lan", truncate_to_month("created_at").alias("panel_month"))
        .count()
    )
    is_billed_month = F.col("panel_month") == F.col("month")
    return (
        intervals.withColumn(
            "panel_month", F.explode(month_range("month", "holds_until"))
        )
        .join(monthly_contacts, ["lan", "panel_month"], "left")
        .select(
            "lan",
            "panel_month",
            F.when(is_billed_month, F.col("due_rows")).otherwise(0).alias("due_rows"),
            F.when(is_billed_month, F.col("bounced")).otherwise(0).alias("bounced"),
            coalesce_zero("count").alias("contact_rows"),
            "monthend_pos",
        )
    )
