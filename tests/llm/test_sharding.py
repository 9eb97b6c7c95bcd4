"""Test consistent-hash sharding against a sequential reference implementation."""

from bisect import bisect_right
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from duecourse.llm.jobs import document_shards
from duecourse.llm.sharding import HashRing, assign_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents
from tests.support import sorted_rows


def _assign_shards_sequentially(keys, ring):
    points = ring.points()
    capacities = ring.capacities(len(keys))
    loads = Counter()
    for position, key in sorted(keys):
        start = bisect_right(points, position, key=lambda point: point[0])
        clockwise_shards = (points[i % len(points)][1] for i in count(start))
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        yield key, shard, loads[shard]
        loads[shard] += 1


def _assert_balanced_and_contiguous(sharded, num_shards):
    assignments = sorted_rows(sharded, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    "ring", [HashRing(7, virtual_nodes=3), HashRing(5, virtual_nodes=2, slack=0.1)]
)
def test_assignments_match_sequential_reference(spark, ring):
    keys = spark.range(1003)
    positions = sorted_rows(keys.select(F.xxhash64("id"), "id"))
    assert sorted_rows(assign_shards(keys, ring, "id")) == sorted(
        _assign_shards_sequentially(positions, ring)
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys = spark.range(40_000)
    before, after = (
        sorted_rows(assign_shards(keys, HashRing(n), "id"), "id", "shard")
        for n in (40, 41)
    )
    assert len(set(before) - set(after)) < 0.07 * 40_000


def test_null_and_duplicate_keys_overflow_to_other_shards(spark, as_if_huge):
    docs = documents(spark, [(None,)] * 100 + [(5,)] * 100 + [(n,) for n in range(50)])
    sharded = assign_shards(
        docs.withColumns({"Shard": F.lit("x"), "rank": F.lit(7)}), HashRing(6)
    )
    assert sharded.columns == [*docs.columns, "rank", "shard", "slot"]
    assert sharded.filter("rank = 7").count() == 250
    _assert_balanced_and_contiguous(sharded, 6)


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS * 6, "é" * 2_000_000], []], ids=["odd", "none"]
)
def test_computes_document_sizes_and_balances_shards(spark, tmp_path, texts):
    sharded = document_shards(spark, write_corpus(tmp_path, list(enumerate(texts))))
    sizes = [(n, len((text or "").encode()) + 16) for n, text in enumerate(texts)]
    assert sorted_rows(sharded, "doc_id", "size") == sizes
    _assert_balanced_and_contiguous(sharded, 40)
