"""Feature screening reports: pairwise correlation, weight of evidence and information value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.profiles import FEATURES
from duecourse.operators.correlation import pairwise_correlations

ATTRIBUTES = (
    "experian_bucket",
    "fl_amz_thin",
    "line_bucket",
    "annual_limit",
    "due_loan_count",
    "due_level_tenor_type",
    "due_level_interest_type",
    "cust_level_tenor_type",
    "cust_level_interest_type",
)


def feature_correlations(profiles: DataFrame) -> DataFrame:
    """Compute the correlation of each feature pair over the accounts that have both values."""
    correlations = pairwise_correlations(profiles, FEATURES)
    return correlations.toDF("feature_a", "feature_b", "accounts", "correlation")


def information_values(
    dues: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the weight of evidence per attribute value and the information value per attribute.

    A due is good if it is paid within five days. Additive smoothing of 0.5 on the good and bad
    counts keeps the results finite for rare values.
    """
    unpaid_flag = F.col("fl_bounce_tp5")
    counts = (
        dues.filter(unpaid_flag.isin(0, 1))
        .select(unpaid_flag, *(F.col(name).cast("string") for name in attributes))
        .unpivot("fl_bounce_tp5", list(attributes), "attribute_name", "attribute_value")
        .groupBy("attribute_name", "attribute_value")
        .agg(
            F.count_if(unpaid_flag == 0).alias("goods"),
            F.count_if(unpaid_flag == 1).alias("bads"),
        )
    )
    goods = F.col("goods") + 0.5
    bads = F.col("bads") + 0.5
    log_odds = F.log(goods / bads)
    # The good and bad distributions each sum to 1, so the overall log odds cancel out.
    information_value = F.sum(goods * log_odds) / F.sum(goods) - F.sum(
        bads * log_odds
    ) / F.sum(bads)
    attribute_stats = counts.groupBy("attribute_name").agg(
        F.log(F.sum(goods) / F.sum(bads)).alias("overall"),
        information_value.alias("information_value"),
    )
    return counts.join(F.broadcast(attribute_stats), "attribute_name").select(
        *counts.columns,
        (log_odds - F.col("overall")).alias("weight_of_evidence"),
        "information_value",
    )
