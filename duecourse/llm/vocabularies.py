"""Public tokenizer vocabularies, applied to whole Arrow batches.

No token of these vocabularies spans a single space between two words. A batch is therefore cut at
such spaces, a few slices at a time, and each distinct chunk of them is tokenised once, which gives
the ids of tokenising every text whole at a fraction of the cost.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duecourse.llm.batches import iter_batch_slices

# The largest vocabulary file that is sent along with tasks.
MAX_FILE_BYTES = 64 << 20

# So many slices share one table of distinct chunks. It bounds a task's memory, whatever the batch.
_SLICES_PER_BATCH = 4

_SPACE = ord(" ")
_CHUNKS_PER_STRING = 128
_STRINGS_PER_CALL = 64

# Bytes beside which a space is not cut: those that may begin or end white space or the word mark
# of SentencePiece (U+2581).
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_WORD_END_BYTE = ~np.isin(np.arange(256), [_SPACE, 0x81])


@dataclass(frozen=True)
class VocabularyFile:
    """A vocabulary's bytes, read where the application starts, so executors need no copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> VocabularyFile:
        """Read a file of ``folder``, or of the folder that ``TOKENIZER_DIR`` names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        return cls(name, path.read_bytes())

    def load(self) -> Vocabulary:
        """A ``.json`` file is byte-level BPE; any other is a SentencePiece model."""
        kind = BpeVocabulary if self.name.endswith(".json") else SentencePieceVocabulary
        return kind(self.content)


class Vocabulary(ABC):
    """Turns texts into ids. The spelling of a special token in a text is ordinary text."""

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Each text's ids, for one of the batch's ``slices`` after another. Null has no ids."""
        parts = (texts[rows] for rows in iter_batch_slices(texts))
        while some := list(islice(parts, _SLICES_PER_BATCH)):
            yield from self._encode_slices(some)

    def _encode_slices(self, parts: list[pa.Array]) -> Iterator[pa.LargeListArray]:
        cut = [_split_at_spaces(self._prepare(texts.fill_null(""))) for texts in parts]
        coded = pa.chunked_array(
            [chunks for chunks, _ in cut], pa.string()
        ).dictionary_encode()
        coded = coded.combine_chunks()
        known = self._encode_chunks(coded.dictionary)
        done = 0
        for chunks, first_chunks in cut:
            ids = known.take(coded.indices[done : done + len(chunks)])
            done += len(chunks)
            yield pa.LargeListArray.from_arrays(
                ids.offsets.take(first_chunks), ids.values
            )

    def _prepare(self, texts: pa.Array) -> pa.StringArray:
        return texts.cast(pa.string())

    @abstractmethod
    def __len__(self) -> int:
        """The number of ids."""

    @abstractmethod
    def fallback_ids(self) -> np.ndarray:
        """For each id, whether it holds bytes of a character that has no token of its own."""

    @abstractmethod
    def _encode_chunks(self, chunks: pa.StringArray) -> pa.LargeListArray:
        """The ids of each chunk."""


class BpeVocabulary(Vocabulary):
    """Byte-level BPE in the format of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        splitter = self._tokenizer.pre_tokenizer
        plain = isinstance(splitter, ByteLevel) and not splitter.add_prefix_space
        if (
            not plain
            or not splitter.use_regex
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(
                "only plain byte-level BPE without a normaliser is supported"
            )
        # A byte-level token is spelt with one character for each of its bytes.
        tokens = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(len(self), np.int32)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))

    def __len__(self) -> int:
        return self._tokenizer.get_vocab_size()

    def fallback_ids(self) -> np.ndarray:
        spellings = self._tokenizer.decode_batch(
            [[token] for token in range(len(self))]
        )
        return np.array(
            ["\N{REPLACEMENT CHARACTER}" in spelling for spelling in spellings]
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.LargeListArray:
        """Chunks that begin with a word's space are tokenised in runs, and told apart by bytes."""
        offsets, data = _to_buffers(chunks)
        starts = offsets[:-1]
        follows = (np.diff(offsets) > 1) & (data[starts] == _SPACE)
        follows[follows] = _IS_WORD_START_BYTE[data[starts[follows] + 1]]
        follows[::_CHUNKS_PER_STRING] = False
        runs = _from_buffers(np.append(starts[~follows], len(data)), data)
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for some in _iter_string_batches(runs, _STRINGS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(ends, offsets, side="right"), ids
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model that splits at white space and falls back on bytes."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def __len__(self) -> int:
        return self._model.get_piece_size()

    def fallback_ids(self) -> np.ndarray:
        fallback = np.array(self._model.is_byte(list(range(len(self)))))
        # Tabs and line breaks are layout, although such models spell them as bytes.
        fallback[self._model.piece_to_id(["<0x09>", "<0x0A>", "<0x0D>"])] = False
        return fallback

    def _prepare(self, texts: pa.Array) -> pa.StringArray:
        """With a space before each text, every chunk begins with the one that the model adds."""
        texts = texts.cast(pa.string())
        return pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.LargeListArray:
        kind = pa.large_list(pa.int32())
        bare = pc.utf8_slice_codeunits(chunks, 1)
        calls = _iter_string_batches(bare, _CHUNKS_PER_STRING * _STRINGS_PER_CALL)
        ids = [
            pa.array(self._model.encode(some, num_threads=1), kind) for some in calls
        ]
        return pa.chunked_array(ids, kind).combine_chunks()


def _split_at_spaces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All chunks in order, and the place among them at which each text begins or the last ends."""
    offsets, data = _to_buffers(texts)
    spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces] = (
        _IS_WORD_END_BYTE[data[spaces - 1]] & _IS_WORD_START_BYTE[data[spaces + 1]]
    )
    is_cut[offsets - 1] = False
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return _from_buffers(cuts, data), np.searchsorted(cuts, offsets)


def _to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins, from 0, and the bytes of all."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    if not offsets[-1]:
        return offsets, np.zeros(0, np.uint8)
    _, starts, data = texts.buffers()
    first = np.frombuffer(starts, np.int32)[texts.offset]
    return offsets, np.frombuffer(data, np.uint8)[first : first + offsets[-1]]


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    starts = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, starts, pa.py_buffer(data))


def _iter_string_batches(texts: pa.Array, size: int) -> Iterator[list[str]]:
    return (
        texts[start : start + size].to_pylist() for start in range(0, len(texts), size)
    )
