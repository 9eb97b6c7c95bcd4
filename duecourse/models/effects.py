"""Decompose bounce rates into account effects and calendar month effects.

The model is ``bounce = mean + account effect + month effect`` with a ridge penalty on all effects.
Given the month effects, each account effect has a closed form. Substituting it leaves one equation
per month, whose coefficients Spark aggregates in a single pass, so the solution is exact and needs
no iteration regardless of the number of accounts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.dues import filter_dated_dues
from duecourse.functions.times import truncate_to_month
from duecourse.functions.values import array_sum, coalesce_zero
from duecourse.storage.scratch import materialize


class BounceEffects(NamedTuple):
    """Raw, adjusted and calendar bounce rates per account, and the ``effect`` of each month."""

    accounts: DataFrame
    months: DataFrame


def fit_bounce_effects(dues: DataFrame, penalty: float = 5.0) -> BounceEffects:
    """Fit account and month effects on the dated dues whose bounce flag is 0 or 1.

    ``penalty`` is the ridge strength, expressed as an equivalent number of dues.
    """
    account_months = materialize(
        filter_dated_dues(dues)
        .filter(F.col("fl_bounce").isin(0, 1))
        .groupBy("lan", truncate_to_month("due_date").alias("month"))
        .agg(F.count("*").alias("due_rows"), F.sum("fl_bounce").alias("bounces"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("due_rows", "bounces")]
    months = account_months.groupBy("month").agg(*sum_exprs)
    month_rows = sorted(months.collect())
    month_dues, month_bounces = (
        np.array([row[i] for row in month_rows], float) for i in (1, 2)
    )
    mean = float(month_bounces.sum() / max(month_dues.sum(), 1))

    month_array = F.lit([row["month"] for row in month_rows]).cast("array<date>")
    due_count_map = F.map_from_entries(
        F.collect_list(F.struct("month", "due_rows"))
    ).alias("billed")
    accounts = account_months.groupBy("lan").agg(*sum_exprs, due_count_map)
    dues_by_month = F.transform(
        month_array, lambda month: coalesce_zero(F.col("billed")[month])
    )
    residual = F.col("bounces") - mean * F.col("due_rows")
    weight = F.col("due_rows") + penalty

    effects = []
    if month_rows:
        row = F.transform(
            F.concat(dues_by_month, F.array(residual)), lambda x: x / F.sqrt(weight)
        )
        gramian = _compute_gramian(accounts.select(array_to_vector(row).alias("row")))
        effects = np.linalg.solve(
            np.diag(month_dues + penalty) - gramian[:-1, :-1],
            month_bounces - mean * month_dues - gramian[:-1, -1],
        ).tolist()

    effect_array = F.lit(effects).cast("array<double>")
    weighted_effects = F.zip_with(
        dues_by_month, effect_array, lambda count, effect: count * effect
    )
    return BounceEffects(
        accounts.withColumn("from_months", array_sum(weighted_effects)).select(
            "lan",
            "due_rows",
            (F.col("bounces") / F.col("due_rows")).alias("raw_rate"),
            (mean + (residual - F.col("from_months")) / weight).alias("adjusted_rate"),
            (mean + F.col("from_months") / F.col("due_rows")).alias("calendar_rate"),
        ),
        months.withColumn(
            "effect", F.map_from_arrays(month_array, effect_array)[F.col("month")]
        ),
    )


def _compute_gramian(vectors: DataFrame) -> np.ndarray:
    """Sum the outer products of the vectors, using tree aggregation in the JVM."""
    return (
        RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
        .computeGramianMatrix()
        .toArray()
    )
