"""Pack tokenized documents into training sequences using exact fills, then best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` entries regardless of corpus size. The plan is global, so no space is
wasted at partition boundaries. Spark ranks the chunks within each length and joins them to the
placements that the plan assigns to that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.llm.batches import iter_batch_slices
from duecourse.llm.frames import with_prefix_sum
from duecourse.llm.vocabularies import VocabularyFile
from duecourse.storage.scratch import materialize

SEQUENCE_CAPACITY = 2048

_EXACT_FILL_FRACTIONS = (1.0, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)


class PackingPattern(NamedTuple):
    """A sequence layout (chunk count per length) shared by ``repeats`` sequences."""

    lengths: Counter[int]
    repeats: int


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: VocabularyFile,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    id_bytes: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian unsigned integers of ``id_bytes``
    bytes). Every chunk except the first is full. A null or empty text yields only the EOS token.
    Rows with null or duplicate ids are chunked like any other. Other columns are dropped, and empty
    input returns an empty DataFrame.
    """
    if id_bytes not in (2, 4):
        raise ValueError("id_bytes must be 2 or 4")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.load()
        if max(len(tokenizer) - 1, eos_id) >> 8 * id_bytes:
            raise ValueError(
                f"{vocabulary.name} has ids that need more than {id_bytes} bytes"
            )
        for batch in batches:
            texts = batch["text"]
            for row_slice, tokens in zip(
                iter_batch_slices(texts), tokenizer.encode(texts)
            ):
                offsets = tokens.offsets.to_numpy()
                ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    doc_lengths,
                    ids.astype(f"<u{id_bytes}"),
                    capacity,
                )

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, doc_lengths: np.ndarray, ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    length = np.minimum(end, capacity)
    byte_offsets = np.append(0, np.cumsum(length) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any
    other length raises an error. Extra columns pass through, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Chunks of equal length are ordered by a seeded hash, so the
    result is deterministic. Null ids are packed like any other, duplicate rows are placed
    separately, and empty input returns an empty DataFrame.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_packing(counts, capacity))
    )

    hashed = chunks.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "piece", F.lit(seed)).alias("draw"),
        "length",
    )
    ranked = with_prefix_sum(hashed, "rank", F.lit(1), "length", ["draw", "row"])
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and chunk ``doc_ids`` and ``offsets``.

    A sequence has at most ``capacity`` chunks, so group size is bounded regardless of corpus size.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover a length histogram, using exact fills and then best fit.

    The last exact fills can consume short chunks that are better used on the residual. Several
    cutoffs for switching to best fit are therefore tried, and the plan with the fewest sequences is
    returned. Ties go to the latest cutoff.
    """
    exact_fills = _plan_exact_fills(counts, capacity)
    plans = []
    for fraction in _EXACT_FILL_FRACTIONS:
        fills = exact_fills[: ceil(fraction * len(exact_fills))]
        residual = Counter(counts)
        for lengths, repeats in fills:
            residual.subtract(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in lengths.items()
                }
            )
        plans.append(fills + _plan_best_fit(residual, capacity))
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _plan_exact_fills(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Greedily fill sequences exactly, completing the longest chunk with up to three others.

    Each pattern is repeated as often as the counts allow and nearly exhausts one length, so the
    number of patterns is a small multiple of ``capacity``.
    """
    index = _SubsetSumIndex(counts, capacity)
    patterns = []
    while longest := index.longest():
        selected, gap = Counter(), capacity
        # With short chunks, several must be added before three more can fill the remaining gap.
        while (length := index.longest()) and (not selected or gap > 3 * length):
            num_chunks = (
                min(index.count(length), max(1, gap // length - 2)) if selected else 1
            )
            index.take({length: num_chunks})
            selected[length] += num_chunks
            gap -= length * num_chunks
        complement = index.complement(gap)
        if complement is None:
            index.take({longest: index.count(longest)})
            continue
        index.take(Counter(complement))
        selected.update(complement)
        extra_repeats = min(
            index.count(length) // num_chunks for length, num_chunks in selected.items()
        )
        index.take(
            {
                length: num_chunks * extra_repeats
                for length, num_chunks in selected.items()
            }
        )
        patterns.append(PackingPattern(selected, 1 + extra_repeats))
    return patterns


class _SubsetSumIndex:
    """Tracks the remaining chunks and how many pairs and triples of their lengths give each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        self._singles = np.minimum(self._counts, 1)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def longest(self) -> int:
        """Return the longest remaining chunk length, or 0 if no chunks remain."""
        return int(np.flatnonzero(self._singles).max(initial=0))

    def take(self, counts: Mapping[int, int]) -> None:
        for length, num_chunks in counts.items():
            self._counts[length] -= num_chunks
            if num_chunks and not self._counts[length]:
                self._forget(length)

    def _forget(self, length: int) -> None:
        """Remove an exhausted length from the sum tables.

        The tables are powers of one polynomial, so the binomial theorem gives the update.
        """

        def shift_right(table: np.ndarray, multiple: int) -> np.ndarray:
            return np.append(np.zeros(multiple * length, np.int64), table)[: len(table)]

        identity = np.zeros_like(self._singles)
        identity[0] = 1
        self._triples -= 3 * shift_right(self._pairs, 1) - 3 * shift_right(
            self._singles, 2
        )
        self._triples -= shift_right(identity, 3)
        self._pairs -= 2 * shift_right(self._singles, 1) - shift_right(identity, 2)
        self._singles[length] = 0

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return up to three available chunk lengths that sum to ``gap``, or None.

        Prefers fewer chunks of similar length, to conserve the short ones.
        """
        if not gap:
            return ()
        if self._singles[gap]:
            return (gap,)
        if self._pairs[gap] and (pair := _find_balanced_pair(self._counts, gap)):
            return pair
        if self._triples[gap]:
            candidates = np.flatnonzero(self._singles[: gap + 1] * self._pairs[gap::-1])
            for length in candidates[candidates <= gap // 3][::-1].tolist():
                remaining_counts = self._counts.copy()
                remaining_counts[length] -= 1
                if pair := _find_balanced_pair(remaining_counts, gap - length):
                    return (length, *pair)
        return None


def _find_balanced_pair(counts: np.ndarray, total: int) -> tuple[int, int] | None:
    shorter = np.arange(1, total // 2 + 1)
    required_counts = 1 + (2 * shorter == total)
    feasible = shorter[
        (counts[shorter] >= required_counts) & (counts[total - shorter] > 0)
    ]
    return (int(feasible[-1]), total - int(feasible[-1])) if len(feasible) else None


def _plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing, updating all sequences with the same pattern in one step."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []

    def insert_pattern(gap: int, pattern: PackingPattern) -> None:
        if pattern.lengths and pattern.repeats:
            insort(patterns_by_gap, (gap, pattern), key=lambda entry: entry[0])

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(patterns_by_gap, length, key=lambda entry: entry[0])
            empty_entry = (capacity, PackingPattern(Counter(), remaining))
            gap, (lengths, repeats) = (
                patterns_by_gap.pop(best_idx)
                if best_idx < len(patterns_by_gap)
                else empty_entry
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            insert_pattern(gap, PackingPattern(lengths, repeats - num_filled))
            insert_pattern(
                gap - per_sequence * length,
                PackingPattern(lengths + Counter({length: per_sequence}), num_filled),
            )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in patterns_by_gap]


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table assigning a range of chunk ranks to each length in each pattern."""
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * repeats,
            )
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
