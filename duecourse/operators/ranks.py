"""Exact rank statistics, computed from value counts with skew-tolerant cumulative sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.operators.ordered import OrderedGroups, running_sum
from duecourse.operators.skew import lookup_join
from duecourse.storage.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Return each group's cut points for ``num_buckets`` equal buckets, as ``cut_no`` and ``value_col``.

    Cut point ``k`` is the non-null value of rank ``ceil(k * n / num_buckets)``, so two buckets give
    the lower median. Unlike Spark's ``percentile``, this never holds a group's values in memory.
    Groups with a null key are excluded.
    """
    counts = materialize(
        df.dropna(subset=[*keys, value_col]).groupBy(*keys, value_col).count()
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = OrderedGroups.of(counts, keys, [value_col]).annotate(
        lookup_join(counts, group_sizes, keys, "inner"), _through=running_sum("count")
    )
    target_rank = F.expr(f"(cut_no * _size + {num_buckets - 1}) div {num_buckets}")
    return (
        ranked.withColumn(
            "cut_no", F.explode(F.sequence(F.lit(1), F.lit(num_buckets - 1)))
        )
        .filter(
            target_rank.between(
                F.col("_through") - F.col("count") + 1, F.col("_through")
            )
        )
        .select(*keys, "cut_no", value_col)
    )


def ranking_metrics(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute binary ranking metrics per group, ignoring labels other than 0 and 1.

    ``auc`` is the fraction of correctly ordered positive-negative pairs, with ties counting half,
    and ``ks`` is the Kolmogorov-Smirnov statistic of the two score distributions. Both are exact,
    and null unless both labels occur. ``mean_score`` and ``mean_label`` show calibration.
    """
    counts = materialize(
        df.filter(F.col(label_col).isin(0, 1))
        .groupBy(*keys, score_col)
        .agg(
            F.count_if(F.col(label_col) == 1).alias("pos"),
            F.count_if(F.col(label_col) == 0).alias("neg"),
        )
    )
    pos, neg = F.col("pos"), F.col("neg")
    class_totals = counts.groupBy(*keys).agg(
        F.sum(pos).alias("positives"), F.sum(neg).alias("negatives")
    )
    ranked = OrderedGroups.of(counts, keys, [score_col]).annotate(
        lookup_join(counts, class_totals, keys, "inner"),
        pos_through=running_sum(pos),
        neg_through=running_sum(neg),
    )
    neg_fraction_below = F.try_divide(F.col("neg_through") - neg / 2, "negatives")
    cdf_diff = F.try_divide("pos_through", "positives") - F.try_divide(
        "neg_through", "negatives"
    )
    return ranked.groupBy(*keys, "positives", "negatives").agg(
        F.try_divide(F.sum(pos * neg_fraction_below), F.sum(pos)).alias("auc"),
        F.max(F.abs(cdf_diff)).alias("ks"),
        (F.sum(F.col(score_col) * (pos + neg)) / F.sum(pos + neg)).alias("mean_score"),
        (F.sum(pos) / F.sum(pos + neg)).alias("mean_label"),
    )
