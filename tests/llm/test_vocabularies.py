"""Test that tokenizing deduplicated chunks gives the same token IDs as tokenizing whole texts."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duecourse.llm import batches
from duecourse.llm.vocabularies import VocabularyFile
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text

_TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t'sa1.é日😀▁  　\x85\x1c¡Á",
    "the",
    "'ll",
    "<|endoftext|>",
]


def _sample_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    return [*EDGE_CASE_TEXTS, make_text(500, 1), *random_texts]


def _encode_unchunked(vocab_file, texts):
    if vocab_file.name.endswith(".model"):
        return SentencePieceProcessor(model_proto=vocab_file.content).encode(texts)
    tokenizer = Tokenizer.from_buffer(vocab_file.content)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize(
    "texts", [_sample_texts(), [None, ""]], ids=["jumbled", "blank"]
)
def test_token_ids_match_reference_tokenizer(name, texts, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5000)
    vocab_file = VocabularyFile.read(name)
    actual = [
        ids
        for batch in vocab_file.load().encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == _encode_unchunked(vocab_file, [text or "" for text in texts])


def test_peak_memory_does_not_grow_with_batch_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5000)
    vocabulary = VocabularyFile.read("byte_bpe_50k.json").load()

    def measure_peak_bytes(num_texts):
        texts = pa.array([make_text(200, n) for n in range(num_texts)])
        baseline_bytes = pa.total_allocated_bytes()
        return max(
            pa.total_allocated_bytes() - baseline_bytes
            for _ in vocabulary.encode(texts)
        )

    assert measure_peak_bytes(400) < 2 * measure_peak_bytes(40)


def test_rejects_vocabulary_that_does_not_support_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        VocabularyFile.read("word_bpe_49k.json").load()
