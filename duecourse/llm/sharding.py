"""Shard rows using consistent hashing with virtual nodes and bounded loads.

Each shard owns many points on a ring of 64-bit hashes. A key maps to the next point clockwise. If
that point's shard is full, it overflows clockwise to the first shard with spare capacity (Mirrokni,
Thorup and Zadimoghaddam, SODA 2018). Keys are assigned in ring order, so planning needs only the
key count per arc: the plan has one row per point, regardless of the number of keys.
Spark ranks the keys within each arc, splitting skewed arcs into slices.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from duecourse.llm.frames import with_range_index
from duecourse.operators.ordered import OrderedGroups, row_number
from duecourse.storage.scratch import materialize

# Maximum number of points on a ring. Bounds the data collected to the driver and broadcast.
MAX_RING_POINTS = 1 << 20


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of ``shards`` shards with ``virtual_nodes`` points each.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, shard
    sizes differ by at most one. With more slack, fewer rows move when a shard is added.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of 0 or more"
            )
        if self.shards * self.virtual_nodes > MAX_RING_POINTS:
            raise ValueError(
                f"a ring has at most {MAX_RING_POINTS} points: use fewer virtual nodes"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` pairs in ring order.

        A shard's points are independent of the other shards.
        """
        return sorted(
            (xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's maximum row count, given ``num_rows`` rows in total."""
        if self.slack:
            return [ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        base_size, remainder = divmod(num_rows, self.shards)
        return [base_size + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key_col: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, contiguous from 0.

    Existing ``shard`` and ``slot`` columns are replaced; other columns pass through uninspected.
    With unique keys, the result depends only on the keys and the ring. Null is treated as a regular
    key. Rows with duplicate keys share a ring position, are assigned in storage order and overflow
    like any other, so the load bound still holds. Empty input returns an empty DataFrame.
    """
    points = ring.points()
    hashed = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(key_col).alias("position"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    hashed = materialize(
        with_range_index(
            hashed, "arc", "position", [position for position, _ in points]
        )
    )
    arc_counts = dict(hashed.groupBy("arc").count().collect())
    allocations = _allocate_slots(
        arc_counts,
        [shard for _, shard in points],
        ring.capacities(sum(arc_counts.values())),
    )
    passthrough_cols = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    arc_groups = OrderedGroups.of(hashed, ["arc"], ["position", "arrival"])
    return (
        arc_groups.annotate(hashed, rank=row_number().then(lambda row_num: row_num - 1))
        .join(F.broadcast(df.sparkSession.createDataFrame(allocations)), "arc")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            F.col("shard").cast("int"),
            (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        )
    )


def _allocate_slots(
    arc_counts: Mapping[int, int], point_shards: list[int], capacities: list[int]
) -> pa.Table:
    """Map each arc's rank ranges to shard slots.

    A range ends when its arc is exhausted or its shard is full.
    """
    columns = ["arc", "first_rank", "end_rank", "shard", "first_slot"]
    allocations = []
    shard_sizes = [0] * len(capacities)
    for arc, num_rows in sorted(arc_counts.items()):
        point, next_rank = arc, 0
        while next_rank < num_rows:
            shard = point_shards[point % len(point_shards)]
            if num_slots := min(
                num_rows - next_rank, capacities[shard] - shard_sizes[shard]
            ):
                allocations.append(
                    (arc, next_rank, next_rank + num_slots, shard, shard_sizes[shard])
                )
                shard_sizes[shard] += num_slots
                next_rank += num_slots
            point += 1
    return pa.table(
        list(np.array(allocations, np.int64).reshape(-1, len(columns)).T), columns
    )
