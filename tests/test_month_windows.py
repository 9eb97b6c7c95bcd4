"""Tests for month windows: boundaries, row assignment and per-window transforms."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duecourse.operators.month_windows import (
    WindowPlan,
    assign_windows,
    expand_plans,
    transform_per_window,
)
from duecourse.schema import WINDOW_PLANS
from duecourse.sources.tables import read_dues
from tests.support import at, make_df, get_physical_plan, sorted_rows

MONTH_END_PLAN = WindowPlan(date(2024, 1, 31), count=3, months=1)


def test_bounds_are_clamped_to_month_end():
    assert list(MONTH_END_PLAN) == [
        ("jan_24", date(2024, 1, 31), date(2024, 2, 28)),
        ("feb_24", date(2024, 2, 29), date(2024, 3, 28)),
        ("mar_24", date(2024, 3, 31), date(2024, 4, 29)),
    ]


@pytest.mark.parametrize("count, months", [(0, 12), (6, 0), (1201, 1)])
def test_rejects_invalid_plans(count, months):
    with pytest.raises(ValueError):
        WindowPlan(date(2024, 1, 5), count, months)


def test_expand_plans_matches_window_plan(spark):
    start_dates = [date(2023, 12, 25) + timedelta(days=days) for days in range(70)]
    plans_df = make_df(
        spark,
        WINDOW_PLANS,
        [(str(start), start, 14, start.day) for start in start_dates],
    )
    assert sorted_rows(expand_plans(plans_df)) == [
        (str(start), window_index, *window)
        for start in start_dates
        for window_index, window in enumerate(WindowPlan(start, 14, start.day))
    ]


def test_drops_rows_between_or_outside_windows(spark):
    timestamps = [
        "2024-01-30 23:59",
        "2024-02-28 23:59",
        "2024-02-29",
        "2024-03-30",
        "2024-04-30",
    ]
    df = make_df(
        spark, {"time": "timestamp_ntz"}, [(None,), *((at(ts),) for ts in timestamps)]
    )
    assert sorted_rows(
        assign_windows(df, "time", MONTH_END_PLAN), "time", "window_key"
    ) == [
        (at("2024-02-28 23:59"), "jan_24"),
        (at("2024-02-29"), "feb_24"),
    ]


def test_transform_is_applied_to_each_window_separately(spark):
    df = make_df(
        spark, {"day": "date"}, [(date(2024, month, 10),) for month in (1, 2, 2)]
    )
    plan = WindowPlan(date(2024, 1, 1), count=3, months=2)
    counts_df = transform_per_window(
        df, "day", plan, lambda window_df: window_df.agg(F.count("*").alias("n"))
    )
    assert sorted_rows(counts_df, "n", "window_key") == [
        (0, "mar_24"),
        (2, "feb_24"),
        (3, "jan_24"),
    ]


def test_assign_windows_uses_one_scan_with_filter_pushdown_and_no_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        assign_windows(read_dues(spark, sample_dir), "due_date", MONTH_END_PLAN)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
    assert "GreaterThanOrEqual(due_date" in plan


def test_no_partition_spans_multiple_windows(spark):
    df = spark.range(400).selectExpr(
        "id % 7 AS lan", "timestampadd(DAY, id, TIMESTAMP_NTZ '2024-01-01') AS seen"
    )
    row_number = F.expr("row_number() OVER (PARTITION BY lan ORDER BY seen)")
    plan = WindowPlan(date(2024, 1, 5), 3, 6)
    ranked_df = transform_per_window(
        df, "seen", plan, lambda window_df: window_df.withColumn("place", row_number)
    )
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({(row.task, row.window_key) for row in rows}) == len(
        {row.task for row in rows}
    )
