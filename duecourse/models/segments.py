"""K-means segmentation of accounts by repayment behaviour."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from duecourse.functions.values import (
    array_sum,
    to_flag,
    number,
    coalesce_zero,
    all_not_null,
)
from duecourse.operators.ordered import OrderedGroups, row_number
from duecourse.storage.scratch import materialize

BEHAVIOUR_FEATURES = (
    "fl_bounce",
    "fl_bounce_tp5",
    "fl_unresolved",
    "credit_utilization",
    "proportion_of_payment",
)

# Converged once this fraction of accounts has no other centroid closer by more than _TOLERANCE.
_CONVERGENCE_RATIO = 0.99
_TOLERANCE = 0.01


class Segmentation(NamedTuple):
    """Segment assignments per account, standardised centroids, and feature scaling statistics."""

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def segment_accounts(dues: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster accounts by their standardised means of ``BEHAVIOUR_FEATURES``.

    Missing values are mean-imputed. Segments are numbered from 1 by ascending bounce rate, so the
    numbers are comparable across runs. No segment is empty if there are enough distinct accounts,
    and the within-cluster sum of squares is no worse than for equal-sized bounce rate buckets.
    """
    account_means = materialize(
        dues.filter(all_not_null("lan"))
        .groupBy("lan")
        .agg(*(F.avg(number(name)).alias(name) for name in BEHAVIOUR_FEATURES))
    )
    has_variance = F.min("value") < F.max("value")
    scaling = (
        account_means.unpivot("lan", list(BEHAVIOUR_FEATURES), "measure_name", "value")
        .groupBy("measure_name")
        .agg(
            F.avg("value").alias("mean"),
            F.when(has_variance, F.stddev_pop("value")).alias("deviation"),
        )
    )
    standardised = {
        name: coalesce_zero(F.try_divide(F.col(name) - mean, F.lit(stddev)))
        for name, mean, stddev in scaling.collect()
    }
    points = account_means.withColumns(standardised).withColumn(
        "features", array_to_vector(F.array(*BEHAVIOUR_FEATURES))
    )
    clustered = _fit_clusters(points, num_segments)
    centroids = materialize(_build_centroid_table(clustered))

    squared_diffs = F.zip_with(
        F.array(*BEHAVIOUR_FEATURES), "centre", lambda x, c: (x - c) * (x - c)
    )
    members = clustered.join(F.broadcast(centroids), "cluster").select(
        "lan", "segment_no", F.sqrt(array_sum(squared_diffs)).alias("centre_distance")
    )
    coordinates = (
        F.col("centre")[index].alias(name)
        for index, name in enumerate(BEHAVIOUR_FEATURES)
    )
    return Segmentation(
        members, centroids.select("segment_no", "accounts", *coordinates), scaling
    )


def _fit_clusters(points: DataFrame, num_segments: int) -> DataFrame:
    """Refine the better of k-means and quantile buckets, as k-means can hit a poor local optimum."""
    num_clusters = (
        points.select(*BEHAVIOUR_FEATURES).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return points.withColumn("cluster", F.lit(0))
    # One initialisation step per segment finds enough distinct centroids even with extreme outliers.
    k_means = KMeans(
        k=num_clusters, initSteps=num_segments, tol=2e-3, maxIter=300, seed=1
    )
    fitted = k_means.setPredictionCol("cluster").fit(points).transform(points)
    candidates = (
        _collect_cluster_stats(fitted),
        _collect_cluster_stats(_assign_quantile_clusters(points, num_clusters)),
    )
    clusters = min(
        candidates, key=lambda candidate: sum(cluster.squares for cluster in candidate)
    )
    return _run_lloyd_iterations(
        points, [cluster.centre for cluster in clusters], num_clusters
    )


def _assign_quantile_clusters(points: DataFrame, num_buckets: int) -> DataFrame:
    """Split points into near-equal buckets by the first feature, with the larger buckets first."""
    bucket_size, remainder = divmod(points.count(), num_buckets)
    ordered_groups = OrderedGroups.of(points, [], [BEHAVIOUR_FEATURES[0], "lan"])
    bucket_sql = f"greatest((place - 1) DIV {bucket_size + 1}, (place - 1 - {remainder}) DIV {bucket_size})"
    return ordered_groups.annotate(points, place=row_number()).withColumn(
        "cluster", F.expr(bucket_sql)
    )


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm until few accounts would be reassigned.

    No iteration increases the sum of squared distances. An empty cluster is reseeded at the
    account that is farthest from its nearest centroid.
    """
    while True:
        distances = _centroid_distances(centroids)
        nearest_cluster = F.array_position(distances, F.array_min(distances))
        clustered = points.withColumn("cluster", nearest_cluster)
        centroids = [cluster.centre for cluster in _collect_cluster_stats(clustered)]
        distances_df = clustered.withColumn("distances", _centroid_distances(centroids))
        min_distance = F.array_min("distances")
        if len(centroids) < num_clusters:
            centroids.append(
                distances_df.agg(
                    F.max_by(F.array(*BEHAVIOUR_FEATURES), min_distance)
                ).first()[0]
            )
            continue
        assigned_distance = F.get("distances", F.col("cluster").cast("int") - 1)
        if (
            distances_df.agg(
                F.avg(to_flag(assigned_distance <= min_distance + _TOLERANCE))
            ).first()[0]
            >= _CONVERGENCE_RATIO
        ):
            return clustered


def _collect_cluster_stats(clustered: DataFrame) -> list[Row]:
    """Collect each cluster's centroid (``centre``) and sum of ``squares``, sorted by cluster."""
    centroid = F.array(*(F.avg(name) for name in BEHAVIOUR_FEATURES)).alias("centre")
    sum_of_squares = (
        F.count("*") * sum(F.var_pop(name) for name in BEHAVIOUR_FEATURES)
    ).alias("squares")
    return sorted(clustered.groupBy("cluster").agg(centroid, sum_of_squares).collect())


def _centroid_distances(centroids: list[list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({mean}D), 2)"
            for name, mean in zip(BEHAVIOUR_FEATURES, centroid)
        )

    return F.array(
        *(F.sqrt(F.expr(squared_distance_sql(centroid))) for centroid in centroids)
    )


def _build_centroid_table(clustered: DataFrame) -> DataFrame:
    centroid = F.array(*(F.avg(name) for name in BEHAVIOUR_FEATURES)).alias("centre")
    sorted_centroids = F.sort_array(
        F.collect_list(F.struct("centre", "cluster", "accounts"))
    )
    return (
        clustered.groupBy("cluster")
        .agg(centroid, F.count("*").alias("accounts"))
        .agg(F.posexplode(sorted_centroids))
        .select((F.col("pos") + 1).cast("long").alias("segment_no"), "col.*")
    )
