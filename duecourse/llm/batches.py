"""Helpers for processing Arrow text batches within a task, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def iter_batch_slices(*columns: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``SLICE_BYTES`` of text. Oversized texts are never split."""
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    byte_offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
    _, starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_sizes)]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a ``ListArray`` with one list per NumPy array. ``rows`` must not be empty."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))
