"""DataFrame helpers shared by the corpus operators.

The operators compute results on narrow tables and join them back to the input rows at the end.
These helpers tolerate skew: none sends an entire group to a single task, however large it is.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecourse.operators.skew import get_shuffle_partitions
from duecourse.storage.scratch import temporary_steps

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override Spark session config inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap ``temporary_steps``, deleting each step's shuffle files as soon as it is materialized."""
    with session_settings(
        spark, {_SHUFFLE_CLEANUP_CONF: "true"}
    ), temporary_steps() as keep:
        yield keep


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting existing columns with the same names.

    Passing the struct through a generator prevents a downstream filter from re-evaluating it.
    """
    struct_col = get_unused_column_name(df, "_values")
    return _flatten_struct(
        df.withColumn(struct_col, F.explode(F.array(struct_expr))), struct_col
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents even when IDs are null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def join_results(
    df: DataFrame, join_key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``results.key`` and add its other columns, overwriting any with the same names.

    Uses a shuffle hash join with the narrow results as the build side, so the wide rows of ``df``
    are shuffled but never sorted.
    """
    key_col = get_unused_column_name(df, "_key")
    struct_col = get_unused_column_name(df, "_values")
    fields = [name for name in results.columns if name != "key"]
    packed_df = results.select(
        F.col("key").alias(key_col), F.struct(*fields).alias(struct_col)
    )
    joined_df = df.join(packed_df.hint("shuffle_hash"), join_key == F.col(key_col), how)
    return _flatten_struct(joined_df.drop(key_col), struct_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, each given as ``(F.min, F.max or F.sum, value)``.

    Groups are pre-aggregated, then joined back using a salt derived from ``salt_by``. Keys must be
    non-null.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    salted_df = df.withColumn("_salt", salt)
    agg_exprs = (
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    )
    aggregated_df = salted_df.groupBy(key).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    aggregated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(aggregated_df, [key, "_salt"]).drop("_salt")


def with_prefix_sum(
    df: DataFrame, output_col: str, amount: Column, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group. Keys must be non-null.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into
    slices, and each slice's running sum is offset by the total of the preceding slices.
    """
    slice_bits = get_shuffle_partitions(df).bit_length()
    sliced_df = df.withColumn("_slice", F.shiftright(order_by[0], 64 - slice_bits))
    slice_window = Window.partitionBy(key).orderBy("_slice")
    slice_offsets = (
        sliced_df.groupBy(key, "_slice")
        .agg(F.sum(amount).alias("total"))
        .select(
            key,
            "_slice",
            (F.sum("total").over(slice_window) - F.col("total")).alias("_carried"),
        )
    )
    running_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.join(slice_offsets.hint("shuffle_hash"), [key, "_slice"])
        .withColumn(
            output_col, F.col("_carried") + F.sum(amount).over(running_window) - amount
        )
        .drop("_slice", "_carried")
    )


def with_range_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    boundaries: Sequence[int] | Sequence[bytes],
) -> DataFrame:
    """Add the number of sorted ``boundaries`` less than or equal to a bigint or binary column.

    Implemented as a binary search with one projection per level, so it supports Spark codegen.
    """
    array_type = f"array<{df.schema[value_col].dataType.simpleString()}>"
    indexed_df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 1 << power
        pivots_json = json.dumps(
            boundaries[stride - 1 :: 2 * stride],
            default=lambda b: b64encode(b).decode(),
        )
        at_or_above_pivot = F.get(
            F.from_json(F.lit(pivots_json), array_type), output_col
        ) <= F.col(value_col)
        indexed_df = indexed_df.withColumn(
            output_col,
            F.col(output_col) * 2 + at_or_above_pivot.eqNullSafe(True).cast("int"),
        )
    return indexed_df


def explode_range(count: Column | str) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0), count.cast("long") - 1))
