"""Check file scans, joins and partitioning in the main jobs, including large-table plans."""

import re

from pyspark.sql import functions as F

from duecourse.catalog import JOBS
from duecourse.features.contacts import join_call_gaps
from duecourse.operators import month_windows
from duecourse.schema import CSV_LINES
from duecourse.storage.scratch import materialize
from tests.support import get_physical_plan, setting


def wrap_with_plan_capture(func, plans):
    """Wrap `func` so each call appends the physical plan of its input DataFrame to `plans`."""

    def wrapper(df, *args):
        plans.append(get_physical_plan(df))
        return func(df, *args)

    return wrapper


def test_sliced_gaps_and_streaks_add_one_scan_of_skewed_accounts(
    spark, awkward_dir, as_if_huge
):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_physical_plan(JOBS["due_enrichment"](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
    assert re.search(r"PushedFilters: .*EqualTo\(lan,", plan)


def test_all_windows_share_one_scan_of_dues(
    spark, awkward_dir, as_if_huge, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        month_windows, "materialize", wrap_with_plan_capture(materialize, plans)
    )
    result_df = JOBS["window_local_due_features"](spark, awkward_dir)
    assert [plan.count("FileScan") for plan in plans] == [1]
    assert not any("dues.parquet" in file for file in result_df.inputFiles())


def test_plan_window_counts_avoids_account_level_joins(spark, awkward_dir):
    plan = get_physical_plan(JOBS["plan_window_counts"](spark, awkward_dir))
    plan_above_accounts = plan[: plan.index("lan#")]
    assert plan_above_accounts.count("Join") == plan.count("Join") == 2
    assert plan.count("FileScan parquet [lan#") == 2


def test_call_gap_join_spreads_tied_timestamps_across_partitions(spark):
    contacts = spark.range(4000).selectExpr(
        "id AS contact_id",
        "id DIV 4000 AS lan",
        "timestampadd(DAY, id DIV 4000, TIMESTAMP_NTZ '1970-01-01') AS created_at",
        "if(id % 2 = 0, 'CALL', 'SMS') AS type",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        partition_sizes = dict(
            join_call_gaps(contacts).groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_sizes.values()) == 8_000_000
        and max(partition_sizes.values()) < 2_500_000
    )


def test_feeds_are_not_sorted_by_delivery(spark, one_label_dir, open_files):
    JOBS["stream_unworked_bounces"](spark, one_label_dir, deliveries=2)
    assert open_files["delivery"] > 2
