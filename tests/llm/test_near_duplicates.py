"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecourse.llm import near_duplicates
from duecourse.llm.minhash import MinHashConfig
from duecourse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_text,
    smallest_reachable,
)
from tests.support import sorted_rows


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def _expected(rows, width):
    shingles = {doc_id: _shingles(text, width) for doc_id, text in rows}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    )
    roots = smallest_reachable(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], n == roots[n]) for n in shingles)


def test_clusters_match_brute_force(spark, monkeypatch):
    """The variants are near the similarity threshold, so many of their edges cross the small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    base = make_text(100, 1)
    chain = [make_text(100, 2)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 4, step))
    variants = [replace_random_words(base, 3 + n % 6, n) for n in range(90)]
    boilerplate = [f"{make_text(60, 3)} {make_text(25, 100 + n)}" for n in range(30)]
    at_threshold = ["a b c d e f", "A B C D E", "a b c d x"]
    long_text = make_text(30_000, 4)
    texts = [base, *variants, *chain, *boilerplate, *at_threshold, *EDGE_CASE_TEXTS * 2]
    texts += [
        long_text,
        replace_random_words(long_text, 500, 5),
        "école",
        "ÉCOLE",
        *[make_text(40, 6)] * 40,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    result = find_near_duplicates(documents(spark, rows), MinHashConfig(words=2))
    assert sorted_rows(result) == _expected(rows, 2)


def test_star_shaped_cluster_shuffles_each_document_few_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    candidate_counts = []
    original_confirm = near_duplicates._confirm

    def spy_confirm(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    original = make_text(200, 1)
    rows = list(
        enumerate(
            [*(replace_random_words(original, 9, n) for n in range(300)), original]
        )
    )
    result = find_near_duplicates(documents(spark, rows), MinHashConfig(words=2))
    assert sorted_rows(result, "component_id") == [(0,)] * len(rows)
    assert sum(candidate_counts) <= 4 * len(rows)


def test_finds_edges_outside_main_cluster_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    variants = [
        replace_random_words(make_text(100, 1), 4 + n % 3, n) for n in range(60)
    ]
    rows = list(
        enumerate(
            [
                *variants,
                *(
                    replace_random_words(text, 5, -n)
                    for n, text in enumerate(variants, 1)
                ),
            ]
        )
    )
    rows += [
        (200 + n, replace_random_words(make_text(100, 1), 1, 200 + n)) for n in range(6)
    ]
    result = find_near_duplicates(documents(spark, rows), MinHashConfig(words=2))
    assert sorted_rows(result) == _expected(rows, 2)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_text(200, 1)
    other_text = make_text(200, 2)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 2, 1)),
        (4, replace_random_words(text, 30, 2)),
    ]
    rows += [
        (None, text),
        (5, None),
        (6, None),
        (7, other_text),
        (7, "two words"),
        (8, "TWO  words"),
    ]
    docs = documents(spark, rows).withColumns(
        {"kept": F.lit("mine"), "_copy": F.lit(9)}
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted_rows(deduped, "doc_id", "kept", "_copy") == [
        (doc_id, "mine", 9) for doc_id in (2, 4, 5, 6, 7, 7, None)
    ]


def test_collisions_follow_binomial_distribution():
    """The match threshold assumes that MinHash signature positions collide independently."""
    config, counts = MinHashConfig(words=1), []
    for trial in range(2000):
        words = [f"{trial}-{n}" for n in range(50)]
        shingle_sets = (
            config.shingles(" ".join(subset).encode())
            for subset in (words[:45], words[5:])
        )
        counts.append(np.count_nonzero(np.equal(*map(config.signature, shingle_sets))))
    assert np.mean(counts) == pytest.approx(128 * 0.8, rel=0.01)
    assert np.std(counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.1)
    assert min(counts) >= config.least_collisions > 64


@pytest.mark.parametrize(
    "settings", [{"words": 0}, {"percent": 101}, {"coordinates": 4}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MinHashConfig(**settings)
