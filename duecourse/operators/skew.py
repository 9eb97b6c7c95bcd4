"""Skewed key detection and skew-aware joins.

Sampling only affects how work is partitioned. Every row is processed, and results are exact
regardless of the sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# When set, every group with more than this many rows is split into slices of that size.
SLICE_ROWS_SETTING = "spark.duecourse.sliceRows"

# Otherwise, a group is skewed if it exceeds half an average shuffle partition, and is split into
# slices of one eighth of a partition. Below this row count, slicing is not worth the extra pass.
LEAST_SLICE_ROWS = 50_000

# Maximum total number of slices across skewed groups; beyond this, the slice size increases.
MAX_SLICES = 32_768

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = 200_000

# Target rows per task for steps that hold the whole partition in memory.
TASK_ROWS = 250_000

_SAMPLED_ROWS_PER_SLICE = 200


class SkewedGroup(NamedTuple):
    """A skewed group's estimated row count, whether any of its keys is null, and its first key."""

    size: float
    keyless: bool
    first_key: int | str | None


@dataclass(frozen=True)
class SkewStats:
    """A table's skewed groups by key hash, and its estimated row count (0 for small tables)."""

    keys: tuple[str, ...]
    groups: dict[int, SkewedGroup]
    slice_rows: float
    table_rows: float

    def __bool__(self) -> bool:
        return bool(self.groups)

    def only(self, *, keyless: bool) -> SkewStats:
        """Keep only the groups with a null key if ``keyless``, otherwise only those without."""
        selected = {
            key_hash: group
            for key_hash, group in self.groups.items()
            if group.keyless == keyless
        }
        return replace(self, groups=selected)

    def holds_row(self) -> Column:
        """Return a predicate matching rows in these groups. Null keys form a regular group."""
        return _is_in_groups(self.keys, self.groups)

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in these groups, also filtering by key value for predicate pushdown."""
        first_keys = {group.first_key for group in self.groups.values()}
        candidates = (
            df
            if None in first_keys
            else df.filter(F.col(self.keys[0]).isin(sorted(first_keys)))
        )
        return candidates.filter(self.holds_row())

    def most_slices(self) -> int:
        """Return the number of slices needed for the largest group."""
        return ceil(max(group.size for group in self.groups.values()) / self.slice_rows)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], small_tasks: bool = False
) -> SkewStats:
    """Estimate the sizes of skewed groups with a single query that reads only the key columns.

    At most ``MAX_SLICES`` groups are collected. If there are more, the slice size increases to
    their mean size, so each smaller, uncollected group fits in one slice. With ``small_tasks``,
    groups are compared against the partition size used by ``repartition_for_sort``.
    """
    configured_slice_rows = df.sparkSession.conf.get(SLICE_ROWS_SETTING, None)
    min_slice_rows = int(configured_slice_rows or LEAST_SLICE_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_slice_rows)
    supports_pushdown = keys and dict(df.dtypes)[keys[0]] in ("int", "bigint", "string")
    estimates = (
        df.selectExpr(
            f"{_group_hash(keys)} AS hash",
            f"{' OR '.join(f'`{key}` IS NULL' for key in keys) or False} AS keyless",
            f"{f'`{keys[0]}`' if supports_pushdown else 'int(NULL)'} AS first_key",
        )
        .sample(fraction, seed=0)
        .rollup("hash")
        .agg(
            (F.count("*") / fraction).alias("size"),
            F.min("keyless"),
            F.min("first_key"),
        )
        .filter(f"size > {min_slice_rows}")
        .orderBy(F.desc("size"))
        .take(MAX_SLICES + 1)
    )
    total_rows = sum(size for key_hash, size, *_ in estimates if key_hash is None)
    groups = {
        key_hash: SkewedGroup(*stats)
        for key_hash, *stats in estimates
        if key_hash is not None
    }
    partition_rows = (
        0 if configured_slice_rows else total_rows / get_shuffle_partitions(df)
    )
    if small_tasks:
        partition_rows = min(partition_rows, TASK_ROWS)
    fetched_rows = sum(group.size for group in groups.values())
    slice_rows = max(min_slice_rows, partition_rows / 8, fetched_rows / MAX_SLICES)
    threshold = max(slice_rows, partition_rows / 2)
    skewed_groups = {
        key_hash: group for key_hash, group in groups.items() if group.size > threshold
    }
    return SkewStats(tuple(keys), skewed_groups, slice_rows, total_rows)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(row_count: int) -> int:
    """Return the number of partitions needed to process ``row_count`` rows in memory."""
    return ceil(row_count / TASK_ROWS)


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition by non-skewed keys, targeting at most ``TASK_ROWS`` per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, num_partitions_for(df.count())), *keys)


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], estimated_rows: float
) -> DataFrame:
    """Repartition into tasks of about ``TASK_ROWS`` rows before sorting within the given keys.

    This replaces the sort's own shuffle. Spark sizes that shuffle by compressed bytes and caps it
    at the session's partition count, so each sort would grow with the table and spill.
    """
    num_partitions = num_partitions_for(ceil(estimated_rows))
    default_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return (
        df.repartition(num_partitions, *keys)
        if keys and num_partitions > default_partitions
        else df
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _is_in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return (
        F.expr(f"{_group_hash(keys)} IN ({hash_literals})")
        if hash_literals
        else F.lit(False)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    small_tasks: bool = False,
) -> DataFrame:
    """Equi-join, salting the skewed keys of ``left`` (including null) across multiple tasks.

    Only right rows with those keys are replicated. The salt is a hash of the row's content, which
    keeps it deterministic across task retries; ``left`` should therefore include a row id.
    ``small_tasks`` limits the left rows per task, for joins that need to sort them.
    """
    _validate_salted_join(left, right, keys, how)
    skew_stats = find_skewed_groups(left, keys, small_tasks)
    salt_cols = ["_salt"] if skew_stats else []
    if skew_stats:
        left, right = _add_salt(
            left, right, F.when(skew_stats.holds_row(), skew_stats.most_slices())
        )
    if small_tasks:
        left = repartition_for_sort(left, [*keys, *salt_cols], skew_stats.table_rows)
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on keys that repeat on both sides, salting each key by its number of output pairs.

    Unlike ``salted_join``, this counts keys exactly: a few hundred rows per side already produce
    too many pairs, and sampling would miss them. The partition count is fixed because Spark would
    otherwise coalesce partitions based on their input size.
    """
    _validate_salted_join(left, right, keys, how)
    slice_rows = int(
        left.sparkSession.conf.get(SLICE_ROWS_SETTING, None) or LEAST_SLICE_ROWS
    )
    num_partitions = get_shuffle_partitions(left)
    skewed_keys = (
        left.selectExpr(f"{_group_hash(keys)} AS hash", "true AS is_left")
        .union(right.selectExpr(_group_hash(keys), "false"))
        .groupBy("hash")
        .agg(
            F.expr(
                "double(count_if(is_left)) * greatest(count_if(NOT is_left), 1) AS pairs"
            )
        )
        .filter(f"pairs > {slice_rows}")
        .orderBy(F.desc("pairs"))
        .take(MAX_SLICES)
    )
    if not skewed_keys:
        return left.join(right, list(keys), how)
    # Round salt counts up to powers of two so that each row evaluates only a few cases.
    hashes_by_salt_count = defaultdict(list)
    for key_hash, pairs in skewed_keys:
        hashes_by_salt_count[
            1 << ceil(log2(min(pairs / slice_rows, 8 * num_partitions)))
        ].append(key_hash)
    cases = (
        F.when(_is_in_groups(keys, hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    )
    left, right = _add_salt(left, right, F.coalesce(*cases))
    repartitioned = left.repartition(num_partitions, *keys, "_salt")
    return repartitioned.join(right, [*keys, "_salt"], how).drop("_salt")


def _validate_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched right rows"
        )
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise ValueError(f"join key {key} must have the same type on both sides")


def _add_salt(
    left: DataFrame, right: DataFrame, salt_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row one salt and replicate right rows per salt. A null count means 1."""
    salt_count = F.coalesce(salt_count, F.lit(1)).cast("long")
    hashable_cols = (name for name, dtype in left.dtypes if "map<" not in dtype)
    return (
        left.withColumn("_salt", F.pmod(F.xxhash64(*hashable_cols), salt_count)),
        right.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def lookup_join(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow lookup table: a broadcast join if its row count is small, else a salted join.

    ``lookup`` is read twice, so materialize it first if computing it requires a shuffle.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(lookup), list(keys), how)
    return salted_join(left, lookup.hint("merge"), keys, how, small_tasks=True)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to at least one partition per core before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
