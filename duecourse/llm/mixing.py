"""Mix sources to target weights and shard the result with a hypergeometric splitting tree.

1. Each source gets a target word count. Its documents are put in a seeded order, and that stream is
   read, repeating as needed, until the target is reached.
2. The stream is split into blocks of whole documents. The block count is the source's exact quota.
3. A binary tree over the shards splits the quotas. Each node samples its left child's blocks
   without replacement, which is a multivariate hypergeometric draw that needs only the counts.
4. Each shard takes its own range of every source's permuted blocks and shuffles its rows locally.

The shards resemble slices of a global shuffle of the blocks, but no global sort is needed. Only
DataFrame and SQL functions are used, and all randomness is hash-based, so runs are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.llm.frames import (
    join_results,
    document_key,
    explode_range,
    with_prefix_sum,
    working_space,
)
from duecourse.operators.skew import lookup_join
from duecourse.storage.scratch import materialize

# Maximum number of counts (urns) per tree node. Additional sources share urns; since an urn's
# blocks are permuted together, the draw is still exactly hypergeometric for every source.
URNS = 1024

_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    The total word budget is ``volume`` times the corpus word count, and each source is capped at
    ``max_epochs`` epochs. ``shards`` is the minimum shard count; more are added as needed to keep
    shards below ``shard_words`` words.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    shards: int = 64
    shard_words: int = 50_000_000
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.volume,
                self.max_epochs,
                self.shards,
                self.shard_words,
                self.block_words,
            )
            <= 0
        ):
            raise ValueError("the sizes of a mix must be positive")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the sampling plan, with one row per document.

    Returns the document's ``key`` and ``size``, its source's ``source_size`` and ``target``, and
    ``draws``, which lists the ``epoch`` and ``shard`` for each time the document is sampled.

    ``weight`` is evaluated on a DataFrame with one row per ``source`` and its ``source_size``. Any
    shortfall in one source is redistributed to the others by weight. Documents are never split, so
    a source can miss its target by at most half a document.

    Null is treated as a separate source. Sources with a null or non-positive weight are not
    sampled, nor are documents without words (null or empty text). Rows with the same id (including
    null), text and source collapse into one plan row: all their words count and they are sampled
    together. Other columns are not read, and empty input produces an empty plan.
    """
    word_count = F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    )
    doc_sizes = docs.select(
        _key(id_col, text_col, source_col).alias("key"), word_count.alias("size")
    )
    with working_space(docs.sparkSession) as persist_result:
        unique_docs = materialize(
            doc_sizes.groupBy("key", F.col("size").cast("long").alias("size"))
            .agg(F.sum("size").alias("words"))
            .withColumn("origin", F.struct("key.source"))
            .withColumn("order", F.xxhash64("key", F.lit(config.seed)))
        )
        source_targets = materialize(
            _compute_source_targets(unique_docs, weight, config)
        )
        total_words = source_targets.agg(F.sum("target")).first()[0] or 0
        shards = max(config.shards, ceil(total_words / config.shard_words))

        doc_offsets = with_prefix_sum(
            unique_docs, "before", F.col("words"), "origin", ["order", "key"]
        )
        doc_offsets = materialize(
            lookup_join(doc_offsets, source_targets, ["origin"], "inner")
        )
        sampled = _expand_epochs(doc_offsets, config)
        blocks = materialize(sampled.select("urn", "source_no", "block").distinct())
        draws = (
            sampled.join(
                _assign_blocks_to_shards(blocks, shards, config.seed),
                ["source_no", "block"],
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("epoch", "shard"))).alias("draws")
            )
        )
        plan = doc_offsets.select("key", "size", "source_size", "target").join(
            draws, "key", "left"
        )
        return persist_result(plan.withColumn("draws", F.coalesce("draws", F.array())))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with each row emitted once per draw. See ``plan_mix`` for edge cases.

    Adds ``epoch``, ``shard`` and ``shuffle_key``, overwriting existing columns with those names.
    Each shard's rows are contiguous within one partition and sorted by shuffle key.
    """
    plan = plan_mix(docs, weight, config, id_col, text_col, source_col)
    draws = plan.select("key", F.inline("draws"))
    draws = draws.withColumn(
        "shuffle_key", F.xxhash64("epoch", "key", F.lit(config.seed))
    )
    mixed = join_results(docs, _key(id_col, text_col, source_col), draws, "inner")
    return mixed.repartition("shard").sortWithinPartitions("shard", "shuffle_key")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``urn``'s ``count`` across shards so that shard totals differ by at most one.

    Returns ``shard``, ``urn`` and the range of items assigned, as ``first`` offset and ``count``.
    """
    full_range = F.struct("urn", F.lit(0).cast("long").alias("first"), "count")
    nodes = quotas.agg(F.sort_array(F.collect_list(full_range)).alias("urns"))
    nodes = nodes.withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(1 << level, "shard")
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", F.inline("urns")).filter("count > 0")


def _key(id_col: str, text_col: str, source_col: str) -> Column:
    return document_key(id_col, text_col).withField("source", F.col(source_col))


def _compute_source_targets(
    unique_docs: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, subject to per-source caps (water-filling).

    Sources are sorted in the order they reach their caps. For each one, compute the words per unit
    of weight that remain if all preceding sources are capped. This level peaks where the assumption
    holds, so the maximum is used. The unpartitioned windows process only one row per source.
    """
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.asc_nulls_last(F.try_divide("cap", "weight")), "source"
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_preceding(total: Column, col_name: str) -> Column:
        return total - F.coalesce(F.sum(col_name).over(preceding_window), F.lit(0))

    words_per_weight = F.try_divide(
        subtract_preceding(
            F.sum("source_size").over(global_window) * config.volume, "cap"
        ),
        subtract_preceding(F.sum("weight").over(global_window), "weight"),
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return (
        unique_docs.groupBy(F.col("key.source").alias("source"))
        .agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.nanvl(weight.cast("double"), F.lit(0.0)))
        .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")))
        .withColumn("cap", F.col("source_size") * float(config.max_epochs))
        .withColumn("level", F.when(F.col("weight").isNotNull(), words_per_weight))
        .select(
            F.struct("source").alias("origin"),
            F.row_number().over(Window.orderBy("source")).alias("source_no"),
            "source_size",
            F.least("cap", uncapped_target).alias("target"),
        )
    )


def _expand_epochs(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Emit one row per epoch in which a document's midpoint falls before its source's target."""
    num_epochs = F.ceil(
        F.try_divide(F.expr("target - before - words / 2"), "source_size")
    )
    return (
        doc_offsets.filter((F.col("words") > 0) & (num_epochs > 0))
        .withColumn("epoch", explode_range(num_epochs))
        .selectExpr(
            "key",
            "int(epoch) AS epoch",
            "source_no",
            f"source_no % {URNS} AS urn",
            f"(epoch * source_size + before) DIV {config.block_words} AS block",
        )
    )


def _assign_blocks_to_shards(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Permute each urn's blocks and assign them to shards by the ranges from ``split_quotas``."""
    hashed_blocks = blocks.withColumn(
        "order", F.xxhash64("source_no", "block", F.lit(seed))
    )
    permuted = with_prefix_sum(
        hashed_blocks, "place", F.lit(1), "urn", ["order", "source_no", "block"]
    )
    shard_positions = (
        split_quotas(blocks.groupBy("urn").count(), shards, seed)
        .repartition(shards, "shard", "urn")
        .withColumn("step", explode_range("count"))
        .selectExpr("urn", "first + step AS place", "shard")
    )
    return permuted.join(shard_positions, ["urn", "place"]).select(
        "source_no", "block", "shard"
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its two children, sampling the left child's counts urn by urn."""
    entropy = f"{seed}, shard, width, u.urn"
    left_counts_sql = f"""
        aggregate(
            urns,
            named_struct('pool', total, 'wanted', total * (width DIV 2) DIV width,
                         'drawn', CAST(array() AS array<bigint>)),
            (s, u) -> transform(
                array({_build_hypergeometric_sql("u.count", "s.pool", "s.wanted", entropy)}),
                got -> named_struct('pool', s.pool - u.count, 'wanted', s.wanted - got,
                                    'drawn', concat(s.drawn, array(got))))[0],
            s -> s.drawn)"""
    children_sql = """
        stack(2,
            shard, int(width DIV 2), zip_with(urns, drawn,
                (u, got) -> named_struct('urn', u.urn, 'first', u.first, 'count', got)),
            int(shard + width DIV 2), int(width - width DIV 2), zip_with(urns, drawn,
                (u, got) -> named_struct(
                    'urn', u.urn, 'first', u.first + got, 'count', u.count - got))
        ) AS (shard, width, urns)"""
    return (
        nodes.withColumn(
            "total", F.expr("aggregate(urns, 0L, (total, u) -> total + u.count)")
        )
        .withColumn("drawn", F.expr(left_counts_sql))
        .selectExpr(children_sql)
        .filter("width > 0")
    )


def _build_hypergeometric_sql(
    successes: str, population: str, sample_size: str, entropy: str
) -> str:
    """Build SQL that samples how many ``successes`` are in ``sample_size`` draws from ``population``.

    Uses weighted reservoir sampling over the outcomes within eight standard deviations of the mean:
    each outcome replaces the current pick with its share of the probability mass seen so far. Only
    the ratio of adjacent probabilities is needed, so large counts cannot overflow.
    """
    mean = f"double({successes}) * {sample_size} / greatest({population}, 1)"
    margin = f"8 * sqrt({mean}) + 8"
    lower_bound = f"greatest(0L, {successes} + {sample_size} - {population}, floor({mean} - ({margin})))"
    upper_bound = f"least({successes}, {sample_size}, ceil({mean} + {margin}))"
    pmf_ratio = f"double(k) * ({population} - {successes} - {sample_size} + k) / ({successes} - k + 1) / ({sample_size} - k + 1)"
    odds = f"(w.odds * {pmf_ratio} + 1)"
    uniform = f"shiftrightunsigned(xxhash64({entropy}, k), 11) / {1 << 53}D"
    return f"""
        aggregate(
            sequence({lower_bound}, {upper_bound}),
            named_struct('odds', 0D, 'pick', 0L),
            (w, k) -> named_struct('odds', {odds}, 'pick', if({uniform} * {odds} < 1, k, w.pick)),
            w -> w.pick)"""
