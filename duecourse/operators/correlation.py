"""Pearson correlations of all pairs of columns, each over the rows where both are known."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.functions.values import clip, number
from duecourse.operators.grouping import fill_missing_groups

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "spread_a",
    "spread_b",
    "spread_ab",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per pair: ``column_a`` before ``column_b`` by name, ``rows`` and ``correlation``.

    The correlation is null unless both columns vary over the shared rows. Each task reduces its
    rows to centred moments per pair, which stay accurate beside huge outliers, and only those are
    shuffled. Hundreds of ``corr`` aggregates would be too wide for generated code.
    """
    names = sorted(columns)
    moments = df.select(*(number(name).alias(name) for name in names)).mapInArrow(
        _make_partition_moments_fn(names),
        "column_a string, column_b string, "
        + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    pair, n = ["column_a", "column_b"], F.col("n")
    tasks = Window.partitionBy(*pair)

    def from_overall(mean: str) -> Column:
        return F.col(mean) - F.sum(n * F.col(mean)).over(tasks) / F.sum(n).over(tasks)

    def spread(of: str) -> Column:
        return F.sum(
            F.col(f"spread_{of}") + n * F.col(f"off_{of[0]}") * F.col(f"off_{of[-1]}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    pearson = F.try_divide(spread("ab"), F.sqrt(spread("a")) * F.sqrt(spread("b")))
    found = (
        moments.filter(n > 0)
        .withColumns({"off_a": from_overall("mean_a"), "off_b": from_overall("mean_b")})
        .groupBy(*pair)
        .agg(
            F.sum(n).cast("long").alias("rows"),
            F.when(both_vary, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    return fill_missing_groups(found, pair, list(combinations(names, 2))).fillna(
        0, "rows"
    )


def _make_partition_moments_fn(names: list[str]) -> Callable:
    """The function that a task runs. It is self-contained, so executors need not import it."""
    first, second = np.triu_indices(len(names), 1)

    def against_later_columns(own: np.ndarray, others: np.ndarray) -> np.ndarray:
        known = ~np.isnan(own + others)
        n = known.sum(axis=1)
        sides = np.stack(np.broadcast_arrays(own, others))
        means = sides.sum(axis=2, where=known) / np.maximum(n, 1)
        a, b = np.where(known, sides - means[:, :, None], 0.0)
        spreads = [np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b))]
        lows = sides.min(axis=2, where=known, initial=np.inf)
        highs = sides.max(axis=2, where=known, initial=-np.inf)
        return np.vstack([n, means, spreads, lows, highs])

    def merged(old: np.ndarray, new: np.ndarray) -> np.ndarray:
        n = old[0] + new[0]
        share = new[0] / np.maximum(n, 1)
        step = new[1:3] - old[1:3]
        spreads = (
            old[3:6]
            + new[3:6]
            + old[0] * share * np.vstack([step**2, step.prod(axis=0)])
        )
        extremes = np.minimum(old[6:8], new[6:8]), np.maximum(old[8:], new[8:])
        return np.vstack([n, old[1:3] + share * step, spreads, *extremes])

    def reduce_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            part = np.hstack(
                [
                    against_later_columns(values[i], values[i + 1 :])
                    for i in range(len(names) - 1)
                ]
            )
            total = part if total is None else merged(total, part)
        if total is not None:
            labels = {
                "column_a": np.take(names, first),
                "column_b": np.take(names, second),
            }
            yield pa.record_batch(labels | dict(zip(_MOMENTS, total)))

    return reduce_task
