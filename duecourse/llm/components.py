"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecourse.llm.frames import explode_range, with_group_aggregates
from duecourse.operators.skew import lookup_join, salted_join
from duecourse.storage.scratch import materialize

# Up to this many edges, each iteration runs as a single task, which is faster than six shuffles.
FEW_LINKS = 100_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    Component roots have no output row. Edges with a null endpoint, self-loops and duplicates are
    ignored. The edge count never grows, and each iteration is materialized, so losing an executor
    only requires recomputing one iteration.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low"))
    is_small_graph = edges.count() <= FEW_LINKS
    while not _is_star_forest(graph := edges.coalesce(1) if is_small_graph else edges):
        large_star = _apply_large_star(graph, is_small_graph)
        edges = materialize(
            _apply_small_star(
                large_star if is_small_graph else materialize(large_star),
                is_small_graph,
            )
        )
    return edges.toDF("node", "component")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the components with new edges, contracting each existing component to a single node."""
    edges = materialize(new_edges.toDF("node", "other"))
    if edges.isEmpty():
        return components
    for _ in range(2):
        joined_df = lookup_join(edges, components, ["node"], "left")
        edges = joined_df.selectExpr(
            "other AS node", "coalesce(component, node) AS other"
        )
    merged_df = connected_components(edges.distinct())
    remapped_df = lookup_join(
        components, merged_df.toDF("component", "into"), ["component"], "left"
    )
    return materialize(
        merged_df.union(remapped_df.select("node", F.coalesce("into", "component")))
    )


def with_component(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    joined_df = df.join(components.withColumnRenamed("node", node), node, "left")
    return joined_df.withColumn("component", F.coalesce("component", node))


def filter_unresolved_buckets(members: DataFrame, bucket_col: str) -> DataFrame:
    """Return the members of buckets that still contain more than one component.

    ``members`` must have the columns ``component``, ``weight``, ``blocks`` (the bucket's block
    count) and ``block``. Adds ``outsider``, true for rows outside the bucket's highest-weight
    component, and ``outside_weight``, the total weight of those rows. Any edge that could still
    merge two components has at least one ``outsider`` endpoint.
    """
    heaviest_component = F.max(F.struct("weight", "component"))
    unresolved_buckets = (
        members.groupBy(bucket_col, "blocks", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(bucket_col, "blocks")
        .agg(
            heaviest_component.alias("main"),
            F.sum("weight").alias("all"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .select(
            bucket_col,
            explode_range("blocks").alias("block"),
            F.col("main.component").alias("main"),
            (F.col("all") - F.col("main.weight")).alias("outside_weight"),
        )
    )
    is_outside_main = F.col("component") != F.col("main")
    return (
        members.join(unresolved_buckets, [bucket_col, "block"])
        .withColumn("outsider", is_outside_main)
        .drop("main")
    )


def _with_min_neighbor(
    edges: DataFrame, node: str, other: str, is_small_graph: bool
) -> DataFrame:
    if is_small_graph:
        return edges.withColumn("smallest", F.min(other).over(Window.partitionBy(node)))
    return with_group_aggregates(edges, node, other, smallest=(F.min, other))


def _apply_large_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    join_func = DataFrame.join if is_small_graph else salted_join
    return join_func(edges, min_neighbors, ["low"], "left").selectExpr(
        "high", "least(low, smallest) AS low"
    )


def _apply_small_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return (
        _with_min_neighbor(edges, "high", "low", is_small_graph)
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single outgoing edge or only incoming edges."""
    return (
        edges.selectExpr(
            "stack(2, high, 1, 0, low, 0, 1) AS (node, points, pointed_at)"
        )
        .groupBy("node")
        .agg((F.sum("points") + F.max("pointed_at")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
