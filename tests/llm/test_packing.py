"""Test that sequence packing round-trips token IDs and that packing plans meet their bounds."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duecourse.llm.jobs import TRAINING_VOCABULARY, packed_pieces
from duecourse.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    plan_packing,
)
from duecourse.llm.vocabularies import VocabularyFile
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, make_text
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(VocabularyFile.read(TRAINING_VOCABULARY).content)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def _count_packed_sequences(counts, capacity):
    plan = plan_packing(counts, capacity)
    packed_counts = Counter()
    for lengths, repeats in plan:
        assert repeats > 0 and 0 < sum(lengths.elements()) <= capacity
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert packed_counts == Counter(counts)
    return sum(repeats for _, repeats in plan)


@pytest.mark.parametrize("seed", range(40))
def test_plan_uses_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 30, 100])
    max_length = rng.randint(1, capacity)
    counts = {
        rng.randint(1, max_length): rng.choice([1, 2, 3, 10**12]) for _ in range(9)
    }
    _count_packed_sequences(counts, capacity)


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    """On these lengths, best-fit decreasing needs 11/9 of the optimal number of sequences."""
    assert _count_packed_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


def test_typical_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    assert _count_packed_sequences(Counter(lengths.tolist()), 2048) <= ceil(
        1.001 * lengths.sum() / 2048
    )


def test_packed_sequences_preserve_all_token_ids(spark, ids_of):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(n, n) for n in range(60)),
                make_text(20_000, 1),
            ]
        )
    ]
    rows += [(None, "no id"), (100, "twice"), (100, "twice")]
    vocabulary = VocabularyFile.read(TRAINING_VOCABULARY)
    pieces = tokenize_and_chunk(documents(spark, rows), vocabulary, 64, id_bytes=2)
    packed = pack_pieces(
        pieces.withColumns({"offset": F.lit("x"), "rank": F.lit(7)}), 64
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    ids_by_doc = defaultdict(list)
    for piece in packed.orderBy("piece").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u2")
        assert (
            len(ids) <= 64
            and piece.rank == 7
            and (piece.length == 64 or piece.piece == 0)
        )
        ids_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert ids_by_doc == {n: ids_of(text) * (2 if n == 100 else 1) for n, text in rows}
    assert len(sequences) <= ceil(sum(map(len, ids_by_doc.values())) / 64) + 1


def test_splits_only_oversized_documents_with_remainder_first(spark, tmp_path, ids_of):
    texts = [" the" * 2047, " the" * 2048]
    result = packed_pieces(spark, write_corpus(tmp_path, list(enumerate(texts))))
    expected = [(0, 0, 0, 2048), (1, 0, 0, 1), (1, 1, 1, 2048)]
    assert sorted_rows(result, "doc_id", "piece", "start", "length", "ids_crc32") == [
        (
            n,
            piece,
            start,
            length,
            zlib.crc32(np.array(ids_of(texts[n]), "<u4")[start:][:length]),
        )
        for n, piece, start, length in expected
    ]


def test_rejects_pieces_with_invalid_length(spark):
    pieces = spark.range(3).selectExpr("id AS doc_id", "0 AS piece", "id * 5 AS length")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, capacity=8)
