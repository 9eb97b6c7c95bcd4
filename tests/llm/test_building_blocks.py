"""Test the shared operators against plain Python reference implementations."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from duecourse.llm import components
from duecourse.llm.components import connected_components, merge_components
from duecourse.llm.frames import (
    with_group_aggregates,
    with_prefix_sum,
    with_range_index,
)
from tests.llm.corpus import smallest_reachable
from tests.support import make_df, sorted_rows


@pytest.mark.parametrize("few_links", [0, 1000], ids=["salted", "in_one_task"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, few_links
):
    monkeypatch.setattr(components, "FEW_LINKS", few_links)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(12)] + [(500, n) for n in range(400, 460)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    degenerate_edges = [(7, 7), (3, None), (None, None), (1, 2)]
    result = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges + degenerate_edges)
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert sorted_rows(result) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_merge_components_contracts_existing_components_to_single_nodes(
    spark, monkeypatch
):
    star_edges = [(n, n - n % 50) for n in range(200) if n % 50]
    new_edges = [(a, b) for a in range(51, 70) for b in range(101, 120)] + [
        (149, 300),
        (300, 7),
    ]
    edge_counts = []

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    schema = {"node": "bigint", "component": "bigint"}
    result = merge_components(
        make_df(spark, schema, star_edges), make_df(spark, schema, new_edges)
    )
    expected = smallest_reachable({*range(200), 300}, star_edges + new_edges)
    assert sorted_rows(result) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )
    assert edge_counts == [3]


def test_group_totals_and_prefix_sums_are_correct_across_salts_and_slices(spark):
    df = spark.range(300).selectExpr(
        "id", "least(id % 7, 2) AS key", "xxhash64(id) AS draw"
    )
    summed_df = with_prefix_sum(df, "before", F.col("id"), "key", ["draw"])
    result = with_group_aggregates(summed_df, "key", "id", total=(F.sum, "id"))
    running_sums, totals = {}, {}
    for key, _, amount, prefix_sum, total in sorted_rows(
        result, "key", "draw", "id", "before", "total"
    ):
        assert prefix_sum == running_sums.get(key, 0)
        running_sums[key], totals[key] = prefix_sum + amount, total
    assert running_sums == totals


def test_range_index_matches_binary_search(spark):
    boundaries = [-3, 0, 0, 4, 9]
    result = with_range_index(spark.range(-5, 12), "range", "id", boundaries)
    assert sorted_rows(result) == [
        (value, bisect_right(boundaries, value)) for value in range(-5, 12)
    ]
