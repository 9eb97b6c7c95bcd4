"""Test mix targets against iterative reallocation, and splits against the hypergeometric distribution."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecourse.llm import mixing
from duecourse.llm.jobs import source_mix
from duecourse.llm.mixing import MixConfig, mix_sources, split_quotas
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, make_text
from tests.support import make_df, get_physical_plan, sorted_rows


def _expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def test_sampled_size_is_close_to_target_for_each_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "URNS", 3)
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "c", "é", "", None], [9, 1, 6, 2, 1, 4], k=400)
    rows = [
        (make_text(rng.randint(1, 80), n), source) for n, source in enumerate(sources)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "blank"),
        (make_text(9000, 1), "one long"),
    ]
    docs = [(n, text, None, source) for n, (text, source) in enumerate(rows)]
    actual = source_mix(spark, write_corpus(tmp_path, docs)).orderBy("doc_id").collect()

    by_source = defaultdict(list)
    for row, (text, source) in zip(actual, rows, strict=True):
        assert row.size == len((text or "").encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in _expected_targets(sizes).items():
        group = by_source[source]
        assert (group[0].source_size, group[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_quota_split_is_exact_and_follows_hypergeometric_distribution(spark):
    quotas = {0: 30_000, 1: 9000, 2: 1000, 3: 1}
    num_shards = 300
    urns = make_df(spark, {"urn": "int", "count": "bigint"}, quotas.items())
    counts = np.zeros((num_shards, len(quotas)), int)
    for shard, urn, offset, count in sorted_rows(
        split_quotas(urns, num_shards, seed=1)
    ):
        assert offset == counts[:, urn].sum()
        counts[shard, urn] = count
    assert counts.sum(axis=0).tolist() == list(quotas.values())
    assert np.ptp(counts.sum(axis=1)) <= 1
    shares = counts.sum(axis=0)[:3] / counts.sum()
    expected_variance = counts.sum() / num_shards * shares * (1 - shares)
    assert counts.var(axis=0)[:3] == pytest.approx(expected_variance, rel=0.25)


def test_mixing_preserves_columns_and_is_deterministic(spark):
    rows = [
        (n, make_text(10, n), "en", "kept" if n % 4 else "unwanted") for n in range(200)
    ]
    rows += [(None, "no id", None, "kept"), *[(900, "twice", None, "kept")] * 2]
    docs = documents(spark, rows).withColumns({"shard": F.lit("x"), "key": F.lit(7)})
    weight = F.when(F.col("source") == "kept", 1)
    config = MixConfig(volume=9, shards=4, block_words=10)
    mixed = mix_sources(docs, weight, config)
    assert "Python" not in get_physical_plan(mixed)
    actual = mixed.collect()
    expected = {n: 2 for n in range(200) if n % 4} | {None: 2, 900: 4}
    assert Counter(row.doc_id for row in actual if row.key == 7) == expected
    for shard in range(4):
        keys = [row.shuffle_key for row in actual if row.shard == shard]
        assert keys == sorted(keys) and abs(len(keys) - len(actual) / 4) < 6
    assert Counter(
        mix_sources(docs.repartition(5), weight, config).collect()
    ) == Counter(actual)
