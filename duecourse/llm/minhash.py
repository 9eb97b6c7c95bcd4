"""Shingling, MinHash signatures and posting-list merging within a tile (a comparison group)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import accumulate
from math import comb
from operator import or_
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from duecourse.llm.hashing import mix64, rolling_hashes

# Apply permutations in batches of roughly this many values so that they fit in the CPU cache.
_MAX_VALUES_PER_BATCH = 1 << 17


class MinHashConfig:
    """Shingling, signature and threshold settings for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. Signatures have ``coordinates`` values. The required number of collisions
    is the largest for which a pair exactly at the threshold has a false negative probability of at
    most ``miss_rate``.
    """

    def __init__(
        self,
        words: int = 5,
        percent: int = 80,
        coordinates: int = 128,
        miss_rate: float = 1e-6,
    ):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")
        self.words = words
        self.percent = percent
        self.coordinates = coordinates
        n, p = coordinates, percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        self.least_collisions = sum(
            probability <= miss_rate for probability in binomial_cdf
        )
        if not 1 <= self.least_collisions <= coordinates:
            raise ValueError("this miss rate cannot be met with so few coordinates")
        seeds = mix64(np.arange(1, coordinates + 1, dtype=np.uint64))
        self._multipliers = _high_32_bits(seeds)[:, None] | np.uint32(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated 64-bit shingle hashes of the text.

        The text is ASCII-lowercased and split on ASCII whitespace. If it has fewer words than the
        shingle size, those words form a single shingle.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        sorted_hashes = np.sort(
            rolling_hashes(word_hashes, min(self.words, len(words))).view(np.int64)
        )
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each permutation, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        keys = _high_32_bits(shingles.view(np.uint64)) | np.uint32(1)
        batch_size = max(1, _MAX_VALUES_PER_BATCH // len(keys))
        batches = (
            self._multipliers[i : i + batch_size]
            for i in range(0, self.coordinates, batch_size)
        )
        return shingles[
            np.concatenate([(batch * keys).argmin(axis=1) for batch in batches])
        ]

    def confirms(
        self, shingles: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidate sets that meet the Jaccard threshold with ``shingles``.

        All sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


class TileMember(NamedTuple):
    """A shingle set assigned to a tile.

    ``posts`` adds the set to the posting lists of its ``prefix``; ``probes`` searches those lists.

    ``marks`` is the signature compressed to one byte per value. This preserves every true collision
    and adds a false one for 1 in 256 of the other coordinates, which only sends a few extra pairs
    to verification.
    """

    tile: int
    label: int
    posts: bool
    probes: bool
    prefix: np.ndarray
    marks: bytes
    shingles: np.ndarray | None = None


def find_candidate_labels(
    members: Sequence[TileMember], config: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Return ``(tile, label)`` for each label meeting the collision threshold with another label."""
    labels = np.array([member.label for member in members])
    matched = np.zeros(len(members), bool)
    for member_idx, candidates in _find_collisions(members, config):
        if len(candidates := candidates[labels[candidates] != labels[member_idx]]):
            matched[member_idx] = matched[candidates] = True
    return ((members[0].tile, label) for label in set(labels[matched].tolist()))


def find_verified_edges(
    members: Sequence[TileMember], config: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Return an edge to its component's smallest label from every other label in that component.

    Components are formed by the tile's verified pairs. Candidates are verified in descending order
    of collisions, skipping any already in the same component. Long candidate lists are first pruned
    with parity sketches, which never discard a true match.
    """
    get_sketches = cache(
        lambda: _ParitySketches([member.shingles for member in members], config.percent)
    )
    original_labels = np.array([member.label for member in members])
    labels = original_labels.copy()
    for member_idx, candidates in _find_collisions(members, config):
        batch_size = 1
        while len(candidates := candidates[labels[candidates] != labels[member_idx]]):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            shingle_sets = [members[candidate].shingles for candidate in batch]
            merged_labels = labels[
                [
                    member_idx,
                    *batch[config.confirms(members[member_idx].shingles, shingle_sets)],
                ]
            ]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
            if (
                batch_size == 1
                and np.count_nonzero(labels[candidates] != labels[member_idx]) > 16
            ):
                candidates = get_sketches().close_to(member_idx, candidates)
            batch_size *= 16
    return (
        edge
        for edge in set(zip(original_labels.tolist(), labels.tolist()))
        if edge[0] != edge[1]
    )


class _ParitySketches:
    """One bit vector per set, in which each shingle toggles a single bit.

    The Hamming distance between two vectors is a lower bound on the size of the sets' symmetric
    difference.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray], percent: int):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._percent = percent
        num_bits = 64 * (1 + int(self._sizes.mean()) // 16)
        parities = (
            np.bincount((shingles >> 32) % num_bits, minlength=num_bits) & 1
            for shingles in shingle_sets
        )
        self._rows = np.stack([np.packbits(row) for row in parities]).view(np.uint64)

    def close_to(self, member_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that could still meet the Jaccard threshold with this member."""
        distances = np.bitwise_count(
            self._rows[candidates] ^ self._rows[member_idx]
        ).sum(1, dtype=np.int64)
        combined_sizes = self._sizes[candidates] + self._sizes[member_idx]
        return candidates[
            (100 + self._percent) * distances <= (100 - self._percent) * combined_sizes
        ]


def _find_collisions(
    members: Sequence[TileMember], config: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probing member's index with the earlier members meeting the collision threshold.

    Candidates are sorted by descending collision count. Only the prefix's posting lists are merged;
    collisions in the skipped long lists are counted by comparing signatures. Each posting list is
    an integer bitmap with one bit per tile member.
    """
    signatures = np.stack([np.frombuffer(member.marks, np.uint8) for member in members])
    posting_lists: dict[tuple[int, int], int] = defaultdict(int)
    for member_idx, member in enumerate(members):
        prefix_keys = [
            (coordinate, member.marks[coordinate])
            for coordinate in member.prefix.tolist()
        ]
        if member.probes and (
            bitmap := reduce(or_, map(posting_lists.__getitem__, prefix_keys))
        ):
            packed_bits = np.frombuffer(
                bitmap.to_bytes(member_idx // 8 + 1, "little"), np.uint8
            )
            candidates = np.unpackbits(packed_bits, bitorder="little").nonzero()[0]
            collision_counts = np.count_nonzero(
                signatures[candidates] == signatures[member_idx], axis=1
            )
            if num_matches := np.count_nonzero(
                collision_counts >= config.least_collisions
            ):
                yield member_idx, candidates[
                    np.argsort(-collision_counts)[:num_matches]
                ]
        if member.posts:
            for key in prefix_keys:
                posting_lists[key] |= 1 << member_idx


def _high_32_bits(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32)
