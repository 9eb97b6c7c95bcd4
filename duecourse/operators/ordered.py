"""Skew-tolerant window functions for groups of any size.

``Window.partitionBy(key)`` sends a whole group to one task, and adaptive query execution cannot
split it. Here a skewed group is range-partitioned into consecutive slices of its sort order. The
window runs within each slice, and a summary table with one row per slice carries values across
slice boundaries. Boundaries may fall between rows with equal timestamps, so even a million rows
with the same timestamp can be split.

The table is shuffled and sorted once, and without skewed groups the plan is a plain window. With
them, the summaries require a second read of the skewed rows, and a chained scan sorts those rows
once more. Rows with a null key are single-row groups, so they are salted across partitions and need
no summaries. The task count scales with the table size, which keeps each task small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duecourse.functions.values import (
    ColumnOrName,
    as_column,
    to_flag,
    alias_columns,
    coalesce_zero,
    all_not_null,
)
from duecourse.operators.skew import SkewStats, find_skewed_groups, repartition_for_sort

_SLICE = "_slice"
_SAMPLED_ROWS_PER_CUT = 20
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Scan:
    """A window computation that derives a row's value from the other rows of its group.

    ``lag`` and ``lead`` find the nearest non-null ``value`` before or after the row; ``max`` and
    ``sum`` aggregate it over the preceding rows; ``streak`` counts the consecutive preceding rows
    on which it is true. ``finish`` maps that output to the final column, or to a chained scan.
    """

    function: Literal["lag", "lead", "max", "sum", "streak"]
    value: Column
    finish: Callable[[Column], Column | Scan] = lambda output: output

    def then(self, transform: Callable[[Column], Column | Scan]) -> Scan:
        """Chain an expression or a second scan onto this scan's result."""

        def finish(output: Column) -> Column | Scan:
            result = self.finish(output)
            return (
                result.then(transform)
                if isinstance(result, Scan)
                else transform(result)
            )

        return replace(self, finish=finish)


def last_before(value: ColumnOrName) -> Scan:
    """Return the last non-null value among the preceding rows of the group."""
    return Scan("lag", as_column(value))


def first_after(value: ColumnOrName) -> Scan:
    """Return the first non-null value among the following rows of the group."""
    return Scan("lead", as_column(value))


def previous(value: ColumnOrName) -> Scan:
    """Return the previous row's value, even if it is null."""
    return last_before(F.struct(as_column(value).alias("value"))).then(
        lambda wrapper: wrapper["value"]
    )


def following(value: ColumnOrName) -> Scan:
    """Return the next row's value, even if it is null."""
    return replace(previous(value), function="lead")


def max_before(value: ColumnOrName) -> Scan:
    """Return the maximum over the preceding rows; a faster ``last_before`` for increasing values."""
    return Scan("max", as_column(value))


def running_sum(value: ColumnOrName) -> Scan:
    """Return the group's cumulative sum including the current row, treating nulls as 0."""
    current = coalesce_zero(value)
    return Scan("sum", current).then(
        lambda preceding_sum: coalesce_zero(preceding_sum) + current
    )


def streak_before(condition: Column) -> Scan:
    """Count the consecutive rows immediately before the current one that meet the condition."""
    return Scan("streak", condition.eqNullSafe(True)).then(
        lambda streak: streak["length"]
    )


def row_number() -> Scan:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys and a sort order, with the slice boundaries (``cuts``) that keep tasks small.

    The order is ascending with nulls last, and its last column should break all ties. A row with
    a null key forms its own group. An instance gives exact results on any table with these
    columns, so it can be reused for subsets of the table that it was sampled from. The table may
    be read twice, so non-deterministic ids must be materialised first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    heavy: SkewStats
    keyless: SkewStats
    cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Profile ``df`` with one sampling job, plus a second if it has skewed groups."""
        skew_stats = find_skewed_groups(df, keys, small_tasks=True)
        unsliced = cls(
            tuple(keys),
            tuple(order_by),
            skew_stats.only(keyless=False),
            skew_stats.only(keyless=True),
        )
        return (
            replace(unsliced, cuts=unsliced._sample_cuts(df))
            if unsliced.heavy
            else unsliced
        )

    def annotate(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add or replace one column per scan. All of them share one shuffle and one sort."""
        result_df = self._with_slice(df) if self.cuts or self.keyless else df
        pending = dict(scans)
        results: dict[str, Column | Scan] = {}
        depth = 0
        while pending:
            prefix = f"_scan{depth}_"
            prefixed_scans = {prefix + name: scan for name, scan in pending.items()}
            result_df = self._scan(result_df, prefixed_scans, shuffled=depth > 0)
            results |= {
                name: scan.finish(F.col(prefix + name))
                for name, scan in pending.items()
            }
            pending = {
                name: scan for name, scan in results.items() if isinstance(scan, Scan)
            }
            depth += 1
        return result_df.select(
            *(name for name in df.columns if name not in scans), *alias_columns(results)
        )

    def _scan(
        self, df: DataFrame, scans: Mapping[str, Scan], shuffled: bool
    ) -> DataFrame:
        """Add each scan's raw output, before ``finish`` is applied."""
        has_key = all_not_null(*self.keys)
        input_df = df.withColumns(
            {name: F.when(has_key, scan.value) for name, scan in scans.items()}
        )
        partition_keys = (
            [*self.keys, _SLICE] if self.cuts or self.keyless else list(self.keys)
        )
        window = Window.partitionBy(*partition_keys).orderBy(
            *map(F.asc_nulls_last, self.order)
        )
        streak_states = {
            name: _streak_state(to_flag(F.col(name)), ~F.col(name))
            for name in _streaks(scans)
        }
        partitioned_df = (
            input_df
            if shuffled
            else repartition_for_sort(input_df, partition_keys, self.heavy.table_rows)
        )
        scanned_df = _apply_scans(
            partitioned_df.withColumns(streak_states), window, scans
        )
        if not self.cuts:
            return scanned_df
        return scanned_df.join(
            self._carried(input_df, scans), partition_keys, "left"
        ).withColumns(
            {
                name: _combine_with_carry(scan.function, name, f"{name}_carried")
                for name, scan in scans.items()
            }
        )

    def _carried(self, input_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice of a skewed group from its other slices."""
        sort_key = _sort_key(self.order)
        slice_window = Window.partitionBy(*self.keys, _SLICE)
        last_breaks = {
            f"{name}_break": F.max(F.when(~F.col(name), sort_key)).over(slice_window)
            for name in _streaks(scans)
        }
        aggs = {
            name: _slice_aggregate(scan.function, name, sort_key)
            for name, scan in scans.items()
        }
        skewed_df = self.heavy.rows(input_df).withColumns(last_breaks)
        summaries = skewed_df.groupBy(*self.keys, _SLICE).agg(*alias_columns(aggs))
        carry_df = _apply_scans(
            summaries, Window.partitionBy(*self.keys).orderBy(_SLICE), scans
        )
        return carry_df.withColumnsRenamed({name: f"{name}_carried" for name in scans})

    def _sample_cuts(self, df: DataFrame) -> tuple[str, ...]:
        """Sample up to about ``MAX_SLICES`` slice boundaries, as JSON sort keys in order."""
        step = int(min(_SAMPLED_ROWS_PER_CUT, self.heavy.slice_rows))
        sample = (
            self.heavy.rows(df)
            .select(*self.keys, *self.order)
            .sample(step / self.heavy.slice_rows, seed=0)
            .select(*self.keys, _sort_key(self.keys + self.order).alias("_position"))
        )
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("_position")
        )
        boundaries = (
            sample.withColumn("_place", row_num)
            .filter(F.col("_place") % step == 0)
            .orderBy("_position")
            .select(F.to_json("_position", _JSON_TIMESTAMP_OPTIONS))
        )
        return tuple(boundary for (boundary,) in boundaries.collect())

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before the row.

        The index is 0 outside skewed groups, and an arbitrary salt for rows with a null key.

        This is a binary search with one projection per level, so it supports code generation. Each
        level embeds only the boundaries it can probe, so each boundary appears in the plan once.
        """
        sort_key = F.when(self.heavy.holds_row(), _sort_key(self.keys + self.order))
        key_type = df.select(sort_key).schema[0].dataType.toNullable()
        sliced_df = df.withColumns(
            {"_position": sort_key.cast(key_type), _SLICE: F.lit(0)}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << level
            boundaries_json = ",".join(self.cuts[stride - 1 :: 2 * stride])
            boundary = F.get(
                F.from_json(
                    F.lit(f"[{boundaries_json}]"),
                    ArrayType(key_type),
                    _JSON_TIMESTAMP_OPTIONS,
                ),
                _SLICE,
            )
            reached_boundary = (
                (boundary <= F.col("_position")).eqNullSafe(True).cast("int")
            )
            sliced_df = sliced_df.withColumn(
                _SLICE, F.col(_SLICE) * 2 + reached_boundary
            )
        if self.keyless:
            salted_slice = F.when(all_not_null(*self.keys), F.col(_SLICE)).otherwise(
                F.hash(*self.order)
            )
            sliced_df = sliced_df.withColumn(_SLICE, salted_slice)
        return sliced_df.drop("_position")


def _streaks(scans: Mapping[str, Scan]) -> list[str]:
    return [name for name, scan in scans.items() if scan.function == "streak"]


def _streak_state(length: Column, has_break: Column) -> Column:
    """Build the state for a range of rows: its trailing streak length and whether it has a break."""
    return F.struct(length.alias("length"), has_break.eqNullSafe(True).alias("broken"))


def _apply_scans(
    df: DataFrame, window: WindowSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    """Evaluate the scans over a window of either a slice's rows or a group's slice summaries."""
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)

    def build_window_expr(function: str, name: str) -> Column:
        if function == "streak":
            total = F.col(name)["total"]
            total_at_break = F.max(F.when(F.col(name)["broken"], total)).over(
                preceding_frame
            )
            return _streak_state(
                total - coalesce_zero(total_at_break), total_at_break.isNotNull()
            )
        if function in ("max", "sum"):
            return F.expr(f"{function}(`{name}`)").over(preceding_frame)
        # Unlike a frame that ends at "unbounded following", this looks ahead in linear time.
        return F.expr(f"{function}(`{name}`) IGNORE NULLS").over(window)

    streak_totals = {
        name: F.col(name).withField(
            "total", coalesce_zero(F.sum(F.col(name)["length"]).over(preceding_frame))
        )
        for name in _streaks(scans)
    }
    outputs = {
        name: build_window_expr(scan.function, name) for name, scan in scans.items()
    }
    return df.withColumns(streak_totals).withColumns(outputs)


def _slice_aggregate(function: str, name: str, sort_key: Column) -> Column:
    """Return the aggregate expression that summarises a whole slice."""
    if function == "streak":
        last_break = F.col(f"{name}_break")
        trailing_length = F.count_if(last_break.isNull() | (sort_key > last_break))
        return _streak_state(trailing_length, F.count(last_break) > 0)
    if function in ("max", "sum"):
        return F.expr(f"{function}(`{name}`)")
    agg_fn = F.max_by if function == "lag" else F.min_by
    return agg_fn(name, F.when(F.col(name).isNotNull(), sort_key))


def _combine_with_carry(function: str, local_col: str, carry_col: str) -> Column:
    """Combine a row's within-slice result with the value carried from the other slices."""
    if function == "streak":
        carried_length = F.when(~F.col(local_col)["broken"], F.col(carry_col)["length"])
        return F.col(local_col).withField(
            "length", F.col(local_col)["length"] + coalesce_zero(carried_length)
        )
    if function == "sum":
        return coalesce_zero(local_col) + coalesce_zero(carry_col)
    return (
        F.greatest(local_col, carry_col)
        if function == "max"
        else F.coalesce(local_col, carry_col)
    )


def _sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = {}
    for index, name in enumerate(columns):
        fields[f"n{index}"] = F.col(name).isNull()
        fields[f"v{index}"] = F.col(name)
    return F.struct(*alias_columns(fields))
