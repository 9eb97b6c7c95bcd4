"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Identical shingle sets are deduplicated, and each distinct set is indexed under every
   (coordinate, value) pair of its signature.
2. Prefix filtering: a pair needs T collisions, so each set can skip its T - 1 longest posting lists
   and any such pair still shares one of the rest, its prefix. Boilerplate produces long lists, so
   it adds no cost.
3. Each posting list's leader is its most typical set. Lists with the same leader are merged into a
   bucket (the ``bundle`` column), so a set is shuffled once per bucket instead of once per list.
   Collisions are counted there. Full shingle sets are recomputed from the text and sent only to the
   tiles (comparison groups) in which they have a candidate match.
4. An oversized bucket is split into blocks by two different hashes, with its leader replicated to
   every block, which connects a cluster of near duplicates at linear cost. After that, only the
   sets outside the bucket's main component are compared with the others, in large tiles.

Pairs are never materialized: a tile emits one edge per set that it connects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from duecourse.llm.batches import list_array, iter_batch_slices, to_utf8_bytes
from duecourse.llm.components import (
    connected_components,
    filter_unresolved_buckets,
    with_component,
)
from duecourse.llm.frames import (
    explode_range,
    with_group_aggregates,
    get_unused_column_name,
    working_space,
)
from duecourse.llm.minhash import (
    TileMember,
    MinHashConfig,
    find_verified_edges,
    find_candidate_labels,
)
from duecourse.operators.skew import salted_join
from duecourse.storage.scratch import materialize, temporary_steps

# Target number of sets per block. A set counts as one extra for every SHINGLES_PER_UNIT shingles.
BLOCK_SETS = 96
SHINGLES_PER_UNIT = 1024

# Sets outside an oversized bucket's main component are compared with the bucket this many blocks
# at a time, which is at most about 12 MB of shingles.
BLOCKS_PER_PARTY = 16

_ROWS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Texts are compared in full, regardless of length. A text without words (null or empty)
    matches nothing. A row with a null id also matches nothing; it is kept and has no component.
    Rows with the same id get the same ``component_id`` and ``kept``. Other columns are not read,
    and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    with working_space(docs.sparkSession) as persist_result:
        with temporary_steps() as persist_intermediate:
            doc_digests, signatures = _compute_signatures(texts, similarity)
            doc_digests, members = persist_intermediate(
                doc_digests
            ), persist_intermediate(_build_bucket_members(signatures, similarity))
        candidates = materialize(
            _filter_candidates(_build_block_tiles(members), similarity)
        )
        oversized_buckets = members.filter(F.col("total") > BLOCK_SETS)
        required_ids = candidates.select("doc_id").union(
            oversized_buckets.select("doc_id")
        )
        shingle_sets = materialize(_recompute_shingles(required_ids, texts, similarity))

        eligible_docs = doc_digests.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_matches = with_group_aggregates(
            eligible_docs, "digest", "doc_id", first=(F.min, "doc_id")
        )
        edges = _confirm(candidates, shingle_sets, similarity)
        components = connected_components(
            edges.union(exact_matches.select("doc_id", "first"))
        )

        candidates = _filter_candidates(
            _build_cross_component_tiles(oversized_buckets, components), similarity
        )
        cross_component_edges = materialize(
            _confirm(candidates, shingle_sets, similarity)
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(components.union(cross_component_edges))
        return persist_result(
            with_component(doc_digests, "doc_id", components).selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving the input schema.

    Rows with the same id and text are deduplicated to a single row.
    """
    results = find_near_duplicates(docs, similarity, id_col, text_col)
    temp_col = get_unused_column_name(docs, "_copy")
    duplicate_keys = results.filter("NOT kept").select(
        F.array("doc_id", F.lit(0)).alias(temp_col)
    )
    # Salt null ids with the text hash to avoid skew on a single null key.
    doc_id = F.col(id_col).cast("long")
    text_hash = F.xxhash64(text_col)
    join_key = F.array(doc_id, F.when(doc_id.isNull(), text_hash).otherwise(0))
    key_col = get_unused_column_name(docs, "_key")
    return (
        docs.withColumn(key_col, join_key)
        .join(
            duplicate_keys.hint("shuffle_hash"),
            F.col(key_col) == F.col(temp_col),
            "left_anti",
        )
        .withColumn(
            temp_col,
            F.row_number().over(Window.partitionBy(key_col, text_hash).orderBy(id_col)),
        )
        .filter(F.col(temp_col) == 1)
        .drop(temp_col, key_col)
    )


def _compute_signatures(
    texts: DataFrame, similarity: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set digest, and each distinct set's signature and smallest id."""

    def build_signature_columns(shingle_sets: list[np.ndarray]) -> dict[str, Sequence]:
        signatures = [similarity.signature(shingles) for shingles in shingle_sets]
        byte_signatures = [
            (signature >> 16).astype(np.uint8).tobytes() for signature in signatures
        ]
        return {"signature": list_array(signatures), "marks": byte_signatures}

    with temporary_steps() as persist_result:
        doc_signatures = _summarize_shingle_sets(
            texts,
            similarity,
            build_signature_columns,
            "signature array<long>, marks binary",
        )
        doc_signatures = materialize(doc_signatures)
        distinct_sets = (
            doc_signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature", "marks")
            .agg(F.min("doc_id").alias("doc_id"))
            # Every posting includes this id, and sequential ids compress far better than digests.
            .withColumn("set", F.monotonically_increasing_id())
        )
        return persist_result(
            doc_signatures.drop("signature", "marks")
        ), persist_result(distinct_sets)


def _summarize_shingle_sets(
    texts: DataFrame,
    similarity: MinHashConfig,
    derive_columns: Callable,
    derived_schema: str,
) -> DataFrame:
    """Return the digest and size of each text's shingle set, plus the ``derive_columns`` output."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                shingle_sets = [
                    similarity.shingles(text)
                    for text in to_utf8_bytes(batch["text"][row_slice])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "digest": [
                            xxh3_128_digest(shingles) for shingles in shingle_sets
                        ],
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        **derive_columns(shingle_sets),
                    }
                )

    return texts.mapInArrow(
        summarize_batches,
        f"doc_id long, digest binary, n_shingles long, {derived_schema}",
    )


def _build_prefix_index(signatures: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return one row per ``set`` and posting ``list`` in its prefix.

    ``typical`` is the total length of the set's prefix lists. Lists are ordered by length and then
    coordinate, so the order is consistent across sets. Singleton lists cannot produce a collision
    and are dropped.
    """
    postings = signatures.select(
        "set", F.posexplode("signature").alias("coordinate", "value")
    )

    def filter_shared_postings(postings_subset: DataFrame) -> DataFrame:
        with temporary_steps() as persist_result:
            list_stats = materialize(
                postings_subset.groupBy("value", "coordinate")
                .agg(F.count("*").alias("length"), F.min("set").alias("first"))
                .filter("length > 1")
            ).hint("shuffle_hash")
            return persist_result(
                salted_join(
                    postings_subset, list_stats, ["value", "coordinate"], "inner"
                ).drop("value")
            )

    length_desc_window = Window.partitionBy("set").orderBy(
        F.desc("length"), "coordinate"
    )
    with temporary_steps() as persist_result:
        # Process in two passes so that only half of the unfiltered postings are on disk at a time.
        even, odd = (
            filter_shared_postings(postings.filter(F.col("coordinate") % 2 == parity))
            for parity in (0, 1)
        )
        return persist_result(
            even.union(odd)
            .withColumn("place", F.row_number().over(length_desc_window))
            .filter(F.col("place") >= similarity.least_collisions)
            .withColumn("typical", F.sum("length").over(Window.partitionBy("set")))
            .selectExpr(
                "set", "typical", "coordinate", "xxhash64(first, coordinate) AS list"
            )
        )


def _build_bucket_members(
    signatures: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return one row per ``set`` and bucket, with the ``prefix`` coordinates in that bucket.

    ``bundle`` identifies the bucket by its leader's set id, and ``total`` is the summed ``weight``
    of its sets. ``at_home`` flags a set's primary buckets, those with the largest share of its
    prefix. Buckets with a single set are dropped.
    """
    leader_agg = (F.max, F.struct("typical", "set"))
    weight = (1 + F.col("n_shingles") / SHINGLES_PER_UNIT).cast("long").alias("weight")
    members = materialize(
        with_group_aggregates(
            _build_prefix_index(signatures, similarity),
            "list",
            "set",
            leader=leader_agg,
        )
        .groupBy("set", F.col("leader.set").alias("bundle"))
        .agg(F.collect_list("coordinate").alias("prefix"))
        .join(signatures.select("set", weight), "set")
        .withColumn(
            "at_home",
            F.expr("size(prefix) = max(size(prefix)) OVER (PARTITION BY set)"),
        )
    )
    shared_buckets = with_group_aggregates(
        members, "bundle", "set", total=(F.sum, "weight")
    ).filter("total > weight")
    return shared_buckets.join(
        signatures.select("set", "doc_id", "digest", "marks"), "set"
    )


def _recompute_shingles(
    doc_ids: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Recompute ``shingles`` from the text of the given documents, deduplicated by ``digest``."""
    selected_texts = texts.join(
        doc_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
    )

    def build_shingles_column(shingle_sets: list[np.ndarray]) -> dict[str, Sequence]:
        return {"shingles": list_array(shingle_sets)}

    doc_shingles = _summarize_shingle_sets(
        selected_texts, similarity, build_shingles_column, "shingles array<long>"
    )
    return doc_shingles.select("digest", "shingles").dropDuplicates(["digest"])


def _hash_to_block(salt: Column | int, num_blocks: Column | str = "blocks") -> Column:
    return F.pmod(F.xxhash64("set", "bundle", F.lit(salt)), num_blocks)


def _assign_to_tiles(
    members: DataFrame, group_col: str, label: str, *, posts: bool, probes: bool
) -> DataFrame:
    """Assign each member to the tile keyed by its bucket, ``group_col`` and block."""
    return members.select(
        F.xxhash64("bundle", group_col, "block").alias("tile"),
        F.col(label).alias("label"),
        F.lit(posts).alias("posts"),
        F.lit(probes).alias("probes"),
        *("prefix", "marks", "doc_id", "digest"),
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's leader to each.

    An oversized bucket is split twice with different salts so that its blocks overlap, and includes
    only the sets for which it is a primary bucket (``at_home``). Most other sets get connected in
    another bucket, and the rest are handled by the cross-component pass.
    """
    salted = members.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SETS))
    salted = salted.withColumn("deal", explode_range(F.least("blocks", F.lit(2))))
    leaders = salted.filter("set = bundle").withColumn("block", explode_range("blocks"))
    non_leaders = salted.filter("set != bundle AND (blocks = 1 OR at_home)")
    non_leaders = non_leaders.withColumn("block", _hash_to_block(F.col("deal")))
    return _assign_to_tiles(leaders, "deal", "doc_id", posts=True, probes=False).union(
        _assign_to_tiles(non_leaders, "deal", "doc_id", posts=True, probes=True)
    )


def _build_cross_component_tiles(
    oversized_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Build tiles that compare the sets outside a bucket's main component with all its members.

    Both sides are split into groups of similar size, with one tile per pair of groups.
    """
    sets_per_group = BLOCK_SETS * BLOCKS_PER_PARTY
    members = (
        with_component(oversized_buckets, "doc_id", components)
        .withColumn("blocks", F.ceil(F.col("total") / sets_per_group))
        .withColumn("block", _hash_to_block(0))
    )
    unresolved = materialize(filter_unresolved_buckets(members, "bundle"))
    num_probe_groups = F.ceil(F.col("outside_weight") / sets_per_group)
    build_side = unresolved.withColumn("party", explode_range(num_probe_groups))
    probe_side = unresolved.filter("outsider").withColumn(
        "party", _hash_to_block(1, num_probe_groups)
    )
    probe_side = probe_side.withColumn("block", explode_range("blocks"))
    return _assign_to_tiles(
        build_side, "party", "component", posts=True, probes=False
    ).union(
        _assign_to_tiles(probe_side, "party", "component", posts=False, probes=True)
    )


def _filter_candidates(seats: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Keep tile assignments whose label meets the collision threshold with another in its tile."""
    tiles = seats.drop("doc_id", "digest")
    candidate_labels = _map_tiles(
        tiles,
        lambda members: find_candidate_labels(members, similarity),
        ["tile", "label"],
    )
    return seats.join(candidate_labels, ["tile", "label"], "left_semi")


def _confirm(seats: DataFrame, full: DataFrame, similarity: MinHashConfig) -> DataFrame:
    tiles = seats.join(full, "digest").select(*TileMember._fields)
    return _map_tiles(
        tiles, lambda members: find_verified_edges(members, similarity), ["a", "b"]
    )


def _map_tiles(
    tiles: DataFrame,
    tile_fn: Callable[[list[TileMember]], Iterator[tuple]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Stream each partition's tiles through ``tile_fn``, which must yield tuples of longs."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        results = (
            result
            for _, tile_rows in groupby(rows, itemgetter(0))
            for result in tile_fn([TileMember(*row) for row in tile_rows])
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], output_cols
            )

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "probes")
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _values(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list, with list values as views of one NumPy array."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat_values = column.values.to_numpy()
    return [
        flat_values[start:end] for start, end in pairwise(column.offsets.to_pylist())
    ]
