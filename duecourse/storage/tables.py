"""Versioned Parquet tables stored as a sequence of numbered commits.

A commit contains only the rows it adds or changes, partitioned by hash bucket of the table's lookup
column, and lists the segments that make up each bucket at that version. A batch therefore reads,
writes and compacts only the buckets it touches, and its cost does not depend on the history length.

Each commit has a tag that acts as an idempotency key: an existing tag is not committed again, so
replaying a batch is a no-op. Only one writer at a time is supported; readers never see a partial
commit.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecourse.functions.values import all_of
from duecourse.operators.skew import lookup_join
from duecourse.schema import Columns, to_ddl
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize

# Number of buckets for a new table. Defaults to the cluster's core count (default parallelism).
BUCKETS_SETTING = "spark.duecourse.tableBuckets"

COMPACT_AFTER = 8
"""Maximum segments per bucket before compaction, for tables that are read in every batch."""

_COMMITS_PER_SHELF = 1000

Segments = list[tuple[str, int]]
"""A bucket's segments, oldest first, as (commit path, size in bytes) pairs."""


class Commit(NamedTuple):
    """Metadata for one commit, including the resulting snapshot of the table's buckets."""

    number: int
    tag: str
    parent: str | None
    buckets: list[Segments]

    @property
    def path(self) -> str:
        """The commit's path relative to the table folder."""
        return f"commits/{self.number // _COMMITS_PER_SHELF:07d}/{self.number:010d}-{self.tag}"


class CommittedTable(ABC):
    """Base class for versioned tables. Given ``columns``, a table with no commits reads as empty."""

    def __init__(
        self,
        folder: Folder,
        columns: Columns | None = None,
        compact_after: int | None = None,
        lookup: str | None = None,
    ):
        self.folder = folder
        self.columns = columns
        self._compact_after = compact_after
        self._lookup = lookup

    def read(
        self, before: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding the commit tagged ``before``.

        If ``near`` is given, prune the scan to the buckets containing its lookup column values.
        """
        snapshot = self.state(before)
        if not snapshot and self.columns:
            return (
                self.folder.spark.read.schema(to_ddl(self.columns)).parquet().limit(0)
            )
        if not snapshot:
            raise FileNotFoundError(f"{self.folder.path} holds no table")
        bucket_ids = range(len(snapshot.buckets))
        if near is not None:
            bucket_ids_df = near.select(self._bucket(len(bucket_ids))).distinct()
            bucket_ids = [bucket for (bucket,) in bucket_ids_df.collect()]
        return self._rows(
            snapshot, {bucket: snapshot.buckets[bucket] for bucket in bucket_ids}
        )

    def look_up(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows whose lookup column value appears in ``keys_df``."""
        distinct_keys_df = materialize(keys_df.select(self._lookup).dropna().distinct())
        df = self.read(before, near=distinct_keys_df)
        return lookup_join(df, distinct_keys_df, [self._lookup], "left_semi").select(
            *df.columns
        )

    def state(self, before: str | None = None) -> Commit | None:
        """Return the parent of the commit tagged ``before``, or the latest if there is no such tag."""
        tagged_commit = before and self._tagged(before)
        if not tagged_commit:
            return self._newest()
        return tagged_commit.parent and self._load(tagged_commit.parent)

    def written(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        return (self.folder / self._tagged(tag).path / "rows").read().drop("_bucket")

    def superseded(self) -> list[str]:
        """Return the commit folders no longer needed to read the table or replay the last batch."""
        snapshots = [self._newest()]
        while snapshots[-1] and (
            len(snapshots) == 1 or snapshots[-2].tag.startswith("_after-")
        ):
            snapshots.append(self.state(before=snapshots[-1].tag))
        live_paths = {commit.path for commit in snapshots if commit}
        live_paths |= {
            path for commit in snapshots if commit for path, _ in chain(*commit.buckets)
        }
        shards = (f"commits/{name}" for name in (self.folder / "commits").names())
        paths = (
            f"{shard}/{name}"
            for shard in shards
            for name in (self.folder / shard).names()
        )
        return [(self.folder / path).path for path in paths if path not in live_paths]

    @abstractmethod
    def _rows(self, snapshot: Commit, buckets: dict[int, Segments]) -> DataFrame:
        """Read the given buckets, each specified by its complete list of segments."""

    @abstractmethod
    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        """Merge the rows of consecutive segments into one segment.

        ``is_full_compaction`` is true for buckets that have no older segment.
        """

    def _commit(self, df: DataFrame, tag: str, by_bucket: bool = False) -> DataFrame:
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"a tag consists of letters, digits, '_', '.' and '-', not {tag!r}"
            )
        if not self._tagged(tag):
            self._write(df, tag, {}, by_bucket)
        if self._compact_after:
            self._compact()
        return self.written(tag)

    def _compact(self) -> None:
        """Merge the newest segments of each bucket that exceeds the compaction threshold."""
        snapshot = self._newest()
        starts = {
            bucket: _find_compaction_start(segments)
            for bucket, segments in enumerate(snapshot.buckets)
            if len(segments) > self._compact_after
        }
        if starts:
            df = self._scan(
                snapshot,
                ((n, snapshot.buckets[n][start:]) for n, start in starts.items()),
            )
            fully_compacted = [bucket for bucket, start in starts.items() if start == 0]
            merged_df = self._merged(
                df, self._bucket(len(snapshot.buckets)).isin(fully_compacted)
            )
            self._write(merged_df, f"_after-{snapshot.number}", starts, by_bucket=False)

    def _write(
        self, df: DataFrame, tag: str, kept: dict[int, int], by_bucket: bool
    ) -> None:
        """Commit ``df`` as new segments.

        ``kept`` maps a bucket to how many of its oldest segments to retain. Other buckets keep all.
        """
        if parent := self._newest():
            self._marker(parent.tag).create_once(
                lambda file: file.write_json({"path": parent.path})
            )
            buckets = [
                segments[: kept.get(n)] for n, segments in enumerate(parent.buckets)
            ]
            commit = Commit(parent.number + 1, tag, parent.path, buckets)
        else:
            commit = Commit(0, tag, None, [[] for _ in range(self._buckets_at_first())])
        bucketed_df = df.withColumn("_bucket", self._bucket(len(commit.buckets)))
        if self._lookup and not by_bucket:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")

        def write_commit(staging: Folder) -> None:
            (staging / "rows").publish(bucketed_df, ["_bucket"])
            for name in (staging / "rows").names():
                size = (staging / "rows" / name).size()
                commit.buckets[int(name.removeprefix("_bucket="))].append(
                    (commit.path, size)
                )
            (staging / "commit.json").write_json(commit._asdict())

        (self.folder / commit.path).create_once(write_commit)

    def _scan(
        self, snapshot: Commit, buckets: Iterable[tuple[int, Segments]]
    ) -> DataFrame:
        stored_schema = (self.folder / snapshot.path / "rows").schema()
        schema = StructType(
            [field for field in stored_schema if field.name != "_bucket"]
        )
        paths = (
            f"{path}/rows/_bucket={n}"
            for n, segments in buckets
            for path, _ in segments
        )
        patterns = [(self.folder / path).pattern for path in paths]
        df = self.folder.spark.read.schema(schema).parquet(*patterns)
        return df if patterns else df.limit(0)

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(self._lookup), F.lit(num_buckets))
            if self._lookup
            else F.lit(0)
        )

    def _buckets_at_first(self) -> int:
        spark = self.folder.spark
        num_buckets = (
            spark.conf.get(BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        return int(num_buckets) if self._lookup else 1

    def _newest(self) -> Commit | None:
        for shard in reversed((self.folder / "commits").names()):
            if name := (self.folder / "commits" / shard).last_name():
                return self._load(f"commits/{shard}/{name}")
        return None

    def _tagged(self, tag: str) -> Commit | None:
        """Find a commit by tag. Marker files are written by the next commit, so the latest has none."""
        if self._marker(tag).exists():
            return self._load(self._marker(tag).read_json()["path"])
        latest = self._newest()
        return latest if latest and latest.tag == tag else None

    def _marker(self, tag: str) -> Folder:
        return self.folder / "tags" / f"{tag}.json"

    def _load(self, path: str) -> Commit:
        return Commit(**(self.folder / path / "commit.json").read_json())


class AppendTable(CommittedTable):
    """An append-only table."""

    def append(self, df: DataFrame, tag: str) -> DataFrame:
        """Append the rows unless ``tag`` is already committed, and return them as stored."""
        return self._commit(df, tag)

    def _rows(self, snapshot: Commit, buckets: dict[int, Segments]) -> DataFrame:
        return self._scan(snapshot, buckets.items())

    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        return df


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key.

    Each bucket's oldest segment is the base, and later segments are applied to it as deltas.
    A key's lookup column value must never change, unless that column is part of the key.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        columns: Columns | None = None,
        compact_after: int = COMPACT_AFTER,
        lookup: str | None = None,
    ):
        super().__init__(folder, columns, compact_after, lookup)
        self.keys = list(keys)

    def create(self, df: DataFrame, by_bucket: bool = False) -> KeyedTable:
        """Create the table from ``df``, which may be empty, unless it already exists.

        Set ``by_bucket`` to skip the shuffle when ``df`` comes from an identically bucketed table.
        """
        if not self.state():
            self._apply(df.withColumn("_live", F.lit(True)), "_created", by_bucket)
        return self

    def merge(self, df: DataFrame, tag: str, remove: Column | None = None) -> DataFrame:
        """Upsert rows in one commit. Rows matching ``remove`` delete their key instead.

        Returns the upserted rows as stored. Creates the table if it does not exist.
        """
        is_live = F.lit(True) if remove is None else ~remove.eqNullSafe(True)
        return self._apply(
            df.select(*(self.columns or df.columns), is_live.alias("_live")), tag
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, tag: str) -> DataFrame:
        """Delete the keys in ``old_df`` and then upsert ``new_df``, in a single commit."""
        key_cols = [
            name for name in new_df.columns if name in (*self.keys, self._lookup)
        ]
        tombstones_df = old_df.select(*key_cols, F.lit(False).alias("_live"))
        upserts_df = new_df.withColumn("_live", F.lit(True))
        return self._apply(
            upserts_df.unionByName(tombstones_df, allowMissingColumns=True), tag
        )

    def add_up(
        self, increments_df: DataFrame, tag: str, remove: Column | None = None
    ) -> DataFrame:
        """Increment the stored totals for each key. ``remove`` is evaluated on the new totals."""
        stored_df = self.read(before=tag, near=increments_df if self._lookup else None)
        matched_df = stored_df.join(increments_df, self.keys, "left_semi")
        sums = (
            F.sum(name).alias(name)
            for name in matched_df.columns
            if name not in self.keys
        )
        return self.merge(
            matched_df.unionByName(increments_df).groupBy(*self.keys).agg(*sums),
            tag,
            remove,
        )

    def _apply(
        self, changes_df: DataFrame, tag: str, by_bucket: bool = False
    ) -> DataFrame:
        latest = self.state()
        versioned_df = changes_df.withColumn(
            "_commit", F.lit(latest.number + 1 if latest else 0)
        )
        return (
            self._commit(versioned_df, tag, by_bucket)
            .filter("_live")
            .drop("_live", "_commit")
        )

    def _rows(self, snapshot: Commit, buckets: dict[int, Segments]) -> DataFrame:
        df = self._scan(
            snapshot, ((n, segments[:1]) for n, segments in buckets.items())
        )
        if any(len(segments) > 1 for segments in buckets.values()):
            changes_df = self._scan(
                snapshot, ((n, segments[1:]) for n, segments in buckets.items())
            )
            join_cond = all_of(df[key].eqNullSafe(changes_df[key]) for key in self.keys)
            df = self._latest(changes_df).unionByName(
                df.join(changes_df, join_cond, "left_anti")
            )
        return df.filter("_live").drop("_live", "_commit")

    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        return self._latest(df).filter(F.col("_live") | ~is_full_compaction)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        # A key has at most one tombstone and one upsert per segment, so this window is bounded.
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_commit"), F.desc("_live")
        )
        ranked_df = changes_df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter("_age = 1").drop("_age")


def _find_compaction_start(segments: Segments) -> int:
    """Return the index of the first segment whose successors total at least half its size.

    Falls back to the second-to-last segment.
    """
    sizes = [size for _, size in segments]
    candidates = (
        index for index, size in enumerate(sizes) if size <= 2 * sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes) - 2)
