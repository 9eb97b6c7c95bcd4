"""Test closed syncmer selection against its definition, and fingerprint matching."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecourse.llm.hashing import rolling_hashes
from duecourse.llm.syncmers import (
    FingerprintMatch,
    Syncmers,
    fingerprint_texts,
    match,
    find_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tests.support import get_physical_plan, sorted_rows


def _code_points(text):
    return np.array([ord(character) for character in text], np.uint32)


@pytest.mark.parametrize("k, s", [(24, 6), (8, 7), (9, 1)])
@pytest.mark.parametrize(
    "text", [make_text(60, 1), "ab" * 30, "日本😀" + make_text(9, 2), "short"]
)
def test_selects_kmers_with_minimum_smer_at_either_end(k, s, text):
    def is_closed(kmer):
        smer_hashes = [
            rolling_hashes(_code_points(kmer[i : i + s]), s)[0]
            for i in range(k - s + 1)
        ]
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    expected = [i for i in range(len(text) - k + 1) if is_closed(text[i : i + k])]
    assert Syncmers(k, s).positions(_code_points(text)).tolist() == expected


def test_density_and_window_guarantee():
    text = make_text(20_000, 3)
    positions = Syncmers(24, 6).positions(_code_points(text))
    assert len(positions) / len(text) == pytest.approx(2 / 19, rel=0.05)
    assert np.diff(positions).max() <= 24 - 6


def test_anchors_are_context_independent():
    passage = make_text(80, 4)
    prefix = make_text(33, 5)
    passage_anchors, doc_anchors = map(
        Syncmers().anchors, (passage, prefix + passage + make_text(50, 6))
    )
    assert match(passage_anchors, doc_anchors)[1:] == (
        len(prefix),
        len(passage_anchors.hashes),
    )
    assert match(passage_anchors, passage_anchors).likeness == 1
    assert match(passage_anchors, Syncmers().anchors(prefix)) == FingerprintMatch(
        0.0, None, 0
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(400_000, 7)]
    docs = documents(spark, [*enumerate(texts), (None, "one"), (4, "one")])
    docs = docs.withColumns(
        {"fingerprint": F.lit(1), "_values": F.lit(2), "other": F.lit("one")}
    )
    result = fingerprint_texts(docs, against=["other"])
    assert "Exchange" not in get_physical_plan(result)
    rows = result.toArrow().to_pylist()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row["fingerprint"]["hashes"]
            == Syncmers().anchors(row["text"]).hashes.tolist()
        )
        assert bool(row["fingerprint"]["hashes"]) == bool(row["text"])
        assert (row["other_match"]["likeness"], row["_values"]) == (
            row["text"] == "one",
            2,
        )
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_attributes_repeated_passages_to_first_document(spark):
    passage = make_text(100, 8)
    prefixes = {n: make_text(10 * n, 10 + n) for n in (1, 2, 3)}
    rows = [(n, f"{prefix} {passage}") for n, prefix in prefixes.items()]
    docs = documents(
        spark, [*rows, rows[1], (4, make_text(100, 9)), (None, passage), (5, None)]
    )
    actual = sorted_rows(
        find_repeated_passages(fingerprint_texts(docs)), "doc_id", "source_id", "shift"
    )
    assert actual == [(n, 1, len(prefixes[1]) - len(prefixes[n])) for n in (2, 3)]
