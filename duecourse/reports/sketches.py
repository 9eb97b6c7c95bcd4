"""Approximate reports that use fixed-size sketches to avoid shuffling every account."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import (
    channel_or_other,
    filter_dated_contacts,
    is_customer_reached,
)
from duecourse.features.dues import filter_dated_dues
from duecourse.functions.times import truncate_to_day, truncate_to_month, month_range
from duecourse.functions.values import number, all_not_null
from duecourse.operators.grouping import fill_missing_groups
from duecourse.operators.month_windows import Windows, assign_windows
from duecourse.schema import CHANNELS
from duecourse.storage.scratch import materialize

QUANTILE_MEASURES = (
    "pre_due_pos",
    "monthend_pos",
    "bounce_pos",
    "emi_amount_expected_retro",
    "proportion_of_payment",
    "credit_utilization",
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

ALL_CHANNELS = "ALL"

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 4_000


def daily_reach(contacts: DataFrame) -> DataFrame:
    """Aggregate contact counts and account sketches by day and channel.

    The HyperLogLog sketches track the distinct accounts contacted and reached.
    """
    reached_account = F.when(is_customer_reached(), F.col("lan"))
    return (
        contacts.filter(all_not_null("created_at"))
        .groupBy(
            truncate_to_day("created_at").alias("day"),
            channel_or_other().alias("channel"),
        )
        .agg(
            F.count("*").alias("contact_rows"),
            F.hll_sketch_agg("lan", _LOG_SKETCH_SIZE).alias("contacted"),
            F.hll_sketch_agg(reached_account, _LOG_SKETCH_SIZE).alias("answered"),
        )
    )


def reach_in_windows(daily_sketches: DataFrame, windows: Windows) -> DataFrame:
    """Merge ``daily_reach`` counts and sketches over date windows, per channel and overall."""
    group_keys = ["window_key", "channel"]
    reach = (
        assign_windows(daily_sketches, "day", windows)
        .withColumn("channel", F.explode(F.array("channel", F.lit(ALL_CHANNELS))))
        .groupBy(*group_keys)
        .agg(
            F.sum("contact_rows").alias("contact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("contacted")).alias(
                "contacted_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("answered")).alias(
                "answered_accounts"
            ),
        )
    )
    expected_groups = list(
        product([window.key for window in windows], [*CHANNELS, ALL_CHANNELS])
    )
    return fill_missing_groups(reach, group_keys, expected_groups).fillna(0)


def measure_quantiles(
    dues: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``QUANTILE_MEASURES`` per tenor type, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(number(name)).alias("value_count"),
            F.percentile_approx(number(name), fractions, _RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in QUANTILE_MEASURES
    )
    percentile_keys = F.lit(list(percentiles)).cast("array<long>")
    exploded_estimates = F.explode(F.map_from_arrays(percentile_keys, "estimates"))
    return (
        dues.groupBy("due_level_tenor_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("due_level_tenor_type", F.inline("summaries"))
        .select("*", exploded_estimates.alias("percentile_no", "estimate"))
        .select(
            "due_level_tenor_type",
            "measure_name",
            "percentile_no",
            "value_count",
            "estimate",
        )
    )


def heavy_hitter_accounts(contacts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every account with at least ``min_share`` of a month's contacts.

    Accounts below the threshold may be included, but none below half of it. Each task keeps one
    frequent-items sketch per month, whose error is a small fraction of ``min_share`` regardless
    of row order, and only the sketches are shuffled.
    """
    num_candidates = ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(lan, {num_candidates}, {20 * num_candidates})")
    return (
        filter_dated_contacts(contacts)
        .groupBy(truncate_to_month("created_at").alias("contact_month"))
        .agg(top_k.alias("top"), F.count("*").alias("month_contacts"))
        .select("contact_month", F.inline("top"), "month_contacts")
        .toDF("contact_month", "lan", "estimated_contacts", "month_contacts")
        .filter(
            F.col("estimated_contacts") >= 0.75 * min_share * F.col("month_contacts")
        )
    )


def bounce_overlap(dues: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of bounced accounts for each pair of months.

    Each month is aggregated to one theta sketch and joined to the sketches of later months,
    which avoids an account-level self-join.
    """
    monthly_sketches = materialize(
        filter_dated_dues(dues)
        .filter(F.col("fl_bounce") == 1)
        .groupBy(truncate_to_month("due_date").alias("month"))
        .agg(F.theta_sketch_agg("lan", _LOG_SKETCH_SIZE).alias("accounts"))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _LOG_SKETCH_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        monthly_sketches.toDF("month_a", "a")
        .withColumn("last", monthly_sketches.agg(F.max("month")).scalar())
        .withColumn(
            "month_b", F.explode(month_range(F.add_months("month_a", 1), "last"))
        )
        .join(monthly_sketches.toDF("month_b", "b"), "month_b")
        .select(
            "month_a",
            "month_b",
            union_size.alias("either_accounts"),
            F.least(intersection_size, union_size).alias("both_accounts"),
        )
    )
