"""Grouping, deduplication and key filtering helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.values import literal_struct_array
from duecourse.operators.skew import (
    find_skewed_groups,
    repartition_by_row_count,
    lookup_join,
)
from duecourse.storage.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using an aggregate to deduplicate map-side."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Run ``groupBy(*keys).agg(*aggs)`` on a materialised table with nearly unique keys.

    Map-side aggregation saves little here, and holds all rows of a scan task in memory. So only
    skewed groups are pre-aggregated; the rest are shuffled into small partitions first.
    """
    # Spark normalises floating-point grouping keys, which would trigger a second shuffle.
    partition_keys = [
        key
        for key, dtype in df.select(*keys).dtypes
        if dtype not in ("float", "double")
    ]
    skewed = find_skewed_groups(df, partition_keys)
    unskewed_df = (
        repartition_by_row_count(df.filter(~skewed.holds_row()), partition_keys)
        .groupBy(*keys)
        .agg(*aggs)
    )
    return (
        unskewed_df.union(df.filter(skewed.holds_row()).groupBy(*keys).agg(*aggs))
        if skewed
        else unskewed_df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df`` (a left semi join)."""
    distinct_keys = materialize(keys_df.select(*keys).distinct())
    return lookup_join(df, distinct_keys, keys, "left_semi").select(*df.columns)


def materialize_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialise ``filter_by_keys``, so later steps can reuse it without rescanning ``df``."""
    return materialize(filter_by_keys(df, keys_df, keys))


def fill_missing_groups(
    report: DataFrame, keys: Sequence[str], expected_keys: Sequence[Sequence[object]]
) -> DataFrame:
    """Add null-filled rows for missing ``expected_keys`` to a report with at most one row per key."""
    key_rows = F.inline(
        literal_struct_array(dict(report.select(*keys).dtypes), expected_keys)
    )
    groups = report.sparkSession.range(1, numPartitions=1).select(key_rows)
    return groups.join(F.broadcast(report), list(keys), "left")
