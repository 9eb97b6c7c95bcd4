"""Deduplicate rows that were loaded or logged more than once under different ids."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.functions.values import replace_nan_with_null
from duecourse.operators.grouping import aggregate_high_cardinality
from duecourse.operators.skew import salted_join


def deduplicate_rows(
    df: DataFrame, id_column: str, fields: Collection[str]
) -> DataFrame:
    """Deduplicate on ``fields``, keeping the lowest id and recording the row count in ``copies``.

    Comparison is null-safe and treats NaN as null. Strings must match exactly.
    """
    aggregates = F.min(id_column).alias(id_column), F.count("*").alias("copies")
    deduplicated = aggregate_high_cardinality(
        replace_nan_with_null(df), list(fields), *aggregates
    )
    return deduplicated.select(id_column, *fields, "copies")


def map_dropped_duplicates(
    df: DataFrame, deduplicated: DataFrame, id_column: str, fields: Collection[str]
) -> DataFrame:
    """Map each id dropped by ``deduplicate_rows`` to the retained id, in ``kept_<id_column>``."""
    join_key = F.struct(*fields).alias("content")
    kept_id_column = f"kept_{id_column}"
    originals = deduplicated.filter(F.col("copies") > 1).select(
        join_key, F.col(id_column).alias(kept_id_column)
    )
    return (
        salted_join(
            replace_nan_with_null(df).select(join_key, id_column),
            originals,
            ["content"],
            "inner",
        )
        .filter(F.col(id_column) != F.col(kept_id_column))
        .select(id_column, kept_id_column)
    )
