"""Fingerprint documents using closed syncmers (Edgar, PeerJ 2021).

A k-mer (substring of ``k`` characters) is a closed syncmer if its minimum-hash s-mer is its first
or last. Selection is context-independent, so a passage yields the same anchors (selected k-mers)
wherever it appears. Anchors that two texts share at a constant offset locate a passage copied from
one into the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duecourse.llm.batches import list_array, iter_batch_slices
from duecourse.llm.frames import with_group_aggregates, with_struct_fields
from duecourse.llm.hashing import rolling_hashes
from duecourse.storage.scratch import materialize

_FINGERPRINT_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int32())}
)
_MATCH_TYPE = pa.struct(
    {"likeness": pa.float64(), "shift": pa.int32(), "aligned": pa.int32()}
)


class Anchors(NamedTuple):
    """A text's sorted, distinct anchor hashes and the code point offset where each first occurs."""

    hashes: np.ndarray
    positions: np.ndarray


class FingerprintMatch(NamedTuple):
    """The result of comparing two fingerprints.

    ``likeness`` is the Jaccard similarity of the anchor sets, or 1 if both are empty. ``shift`` is
    the most common character offset of shared anchors in the other text (the smallest on ties), or
    null if none are shared. ``aligned`` is the number of anchors with that shift.
    """

    likeness: float
    shift: int | None
    aligned: int


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers from text.

    About 2 in ``k - s + 1`` k-mers are selected, and every window of ``2k - s - 1`` characters
    contains at least one.
    """

    k: int = 24
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def positions(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start offsets of closed syncmers. A tied minimum at either end qualifies."""
        if len(code_points) < self.k:
            return np.zeros(0, np.intp)
        smer_hashes = rolling_hashes(code_points, self.s)
        window_min = smer_hashes
        covered = 1
        span = self.k - self.s + 1
        while covered < span:
            step = min(covered, span - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered += step
        return np.flatnonzero(
            (smer_hashes[: 1 - span] == window_min)
            | (smer_hashes[span - 1 :] == window_min)
        )

    def anchors(self, text: str | None) -> Anchors:
        """Return the text's anchors.

        A text too short to contain a syncmer is hashed as a single anchor. An empty text has none.
        """
        code_points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        starts = self.positions(code_points)
        width = self.k
        if text and not len(starts):
            starts, width = np.zeros(1, np.intp), len(text)
        hashes = rolling_hashes(code_points, width)[starts].view(np.int64)
        unique_hashes, first_idx = np.unique(hashes, return_index=True)
        return Anchors(unique_hashes, starts[first_idx].astype(np.int32))


def match(own: Anchors, other: Anchors) -> FingerprintMatch:
    """Compare two texts by their anchors."""
    other_idx = np.searchsorted(other.hashes, own.hashes)
    shared_idx = np.flatnonzero(other_idx < len(other.hashes))
    shared_idx = shared_idx[
        other.hashes[other_idx[shared_idx]] == own.hashes[shared_idx]
    ]
    union_size = len(own.hashes) + len(other.hashes) - len(shared_idx)
    if not len(shared_idx):
        return FingerprintMatch(0.0 if union_size else 1.0, None, 0)
    position_deltas = other.positions[other_idx[shared_idx]] - own.positions[shared_idx]
    shifts, counts = np.unique(position_deltas, return_counts=True)
    return FingerprintMatch(
        len(shared_idx) / union_size, int(shifts[counts.argmax()]), int(counts.max())
    )


def fingerprint_texts(
    docs: DataFrame,
    syncmers: Syncmers = Syncmers(),
    text_col: str = "text",
    against: Sequence[str] = (),
) -> DataFrame:
    """Add a ``fingerprint`` column with the anchor ``hashes`` and ``positions`` of each full text.

    For each text column ``c`` in ``against``, also adds ``c_fingerprint`` and ``c_match`` (see
    ``FingerprintMatch``). Null text is treated as empty. Rows are processed independently, so
    identical texts get identical fingerprints. Existing columns with the output names are replaced,
    and empty input returns an empty DataFrame. Does not shuffle.
    """
    fields = {"fingerprint": _FINGERPRINT_TYPE}
    for name in against:
        fields |= {
            f"{name}_fingerprint": _FINGERPRINT_TYPE,
            f"{name}_match": _MATCH_TYPE,
        }

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            for row_slice in iter_batch_slices(*columns):
                texts = (column[row_slice].to_pylist() for column in columns)
                own, *others = (
                    [*map(syncmers.anchors, column_texts)] for column_texts in texts
                )
                arrays = [_fingerprints_to_arrow(own)]
                for other in others:
                    arrays += [
                        _fingerprints_to_arrow(other),
                        pa.array(map(match, own, other), _MATCH_TYPE),
                    ]
                yield pa.StructArray.from_arrays(arrays, list(fields))

    udf = F.arrow_udf(fingerprint_batches, from_arrow_type(pa.struct(fields)))
    texts = (
        F.col(name).alias(f"text{i}") for i, name in enumerate([text_col, *against])
    )
    return with_struct_fields(docs, udf(F.struct(*texts)))


def find_repeated_passages(
    fingerprinted: DataFrame, min_anchors: int = 10, id_col: str = "doc_id"
) -> DataFrame:
    """Find passages duplicated from earlier documents, given the output of ``fingerprint_texts``.

    Each anchor is attributed to the smallest document id containing it, so output grows linearly
    with the number of copies of a passage, not quadratically. Returns ``doc_id``, ``source_id``,
    the ``shift`` from the document to its source, the number of ``anchors`` with that shift, and
    their ``first`` and ``last`` positions. Rows with a null id are dropped, and duplicate rows are
    counted once.
    """
    anchors = materialize(
        fingerprinted.select(F.col(id_col).alias("doc_id"), "fingerprint.*")
        .where("doc_id IS NOT NULL")
        .select(
            "doc_id",
            F.inline(F.arrays_zip("hashes", "positions")).alias("hash", "position"),
        )
    )
    return (
        with_group_aggregates(
            anchors, "hash", "doc_id", source=(F.min, F.struct("doc_id", "position"))
        )
        .where("source.doc_id < doc_id")
        .groupBy(
            "doc_id",
            F.col("source.doc_id").alias("source_id"),
            F.expr("source.position - position AS shift"),
        )
        .agg(
            F.count_distinct("hash").alias("anchors"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        .where(F.col("anchors") >= min_anchors)
    )


def _fingerprints_to_arrow(fingerprints: Sequence[Anchors]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [*map(list_array, zip(*fingerprints))], Anchors._fields
    )
