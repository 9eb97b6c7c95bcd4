"""Exact and fuzzy line-level deduplication across a corpus, using only DataFrame functions.

Each line is normalised to its lower-case words (sequences of letters, marks and digits). Two lines
match if their word-level edit distance is small. Two filters prune the candidate pairs, and neither
causes false negatives. An edit changes only the few word n-grams around it, so a line with too many
n-grams that occur in no other line is excluded. The remaining lines are bucketed by their rarest
n-grams, using one more than the allowed edits could change (prefix filtering: Chaudhuri, Ganti and
Kaushik, ICDE 2006). N-grams that first occur in the same line share a bucket, so a near-duplicate
lands in only a few buckets regardless of its length. Both filters process the n-grams in multiple
passes to bound disk usage.

Exact duplicates are removed before any join. In a dense bucket, lines are first compared with its
most representative line and, if it has several blocks, its shortest line. Only lines outside the
bucket's main component are then compared with the rest, block by block. No match is missed, and
close variants of one line, or lines built around a common passage, need only a few comparisons each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.llm.components import (
    connected_components,
    filter_unresolved_buckets,
    with_component,
    merge_components,
)
from duecourse.llm.frames import (
    join_results,
    document_key,
    explode_range,
    session_settings,
    get_unused_column_name,
    with_struct_fields,
    working_space,
)
from duecourse.operators.skew import (
    find_skewed_groups,
    salted_join,
    get_shuffle_partitions,
)
from duecourse.storage.scratch import materialize, temporary_steps

# Buckets with more lines than this are dense, and are split into blocks of about BLOCK_LINES lines.
CROWDED_ABOVE = 6
BLOCK_LINES = 128

# Each pass processes this fraction of the corpus's n-grams, or LEAST_TURN_RUNS if that is larger.
TURN_SHARE = 0.5
LEAST_TURN_RUNS = 2_000_000

# Target number of n-grams in each of the arrays (packs) used for counting.
PACK_RUNS = 32_768

# Target number of n-grams shuffled to a task, or words read by it. Tasks aggregate these in memory.
TASK_RUNS = 2_000_000

# Maximum number of lines for which a filter bitmap is broadcast (32 MB at one bit per line).
BROADCAST_LINES = 1 << 28

# Fraction of lines sampled to detect skewed n-grams that are too frequent for a single task.
_SAMPLED_SHARE = 0.125

# Intermediate results hold hashes and sequential IDs and are always fully scanned, so Parquet
# dictionaries and statistics only add overhead. The flatter legacy list format is faster to write.
_PLAIN_STEPS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "spark.sql.parquet.writeLegacyFormat": "true",
}

_WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"
_LATIN_CHARACTERS = "".join(filter(str.isalnum, map(chr, range(256))))
_WORD_BYTES = 4
# Words are compared by the 20 bits of their hashes that fit into a UTF-16 surrogate pair.
_WORD_MASK = 0x03FF03FF
_SURROGATES = 0xD800DC00
_PIECE_WORDS = 48
_LONGEST_RUN = 3
_RUN_BITS = 48
# Spark arrays are limited to 2 GB, which is 2^28 entries.
_ARRAY_BITS = 28
# Most shared n-grams occur fewer than 2^3 times.
_FEW_USES_BITS = 3
# Number of bits in a Spark bitmap.
_BITMAP_BITS = 32_768
_PARITIES = [f"parity{i}" for i in range(16)]
_TALLIES = [f"tally{i}" for i in range(8)]


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold: lines match if word edits preserve ``percent`` of the longer one."""

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def run_words(self) -> int:
        """Return the n-gram size, small enough that the allowed edits cannot change all n-grams."""
        return min(_LONGEST_RUN, 99 // max(1, 100 - self.percent))

    def n_runs(self) -> Column:
        """Return the n-gram count of a line of ``length`` words, padded by one word at each end."""
        return F.col("length") + 3 - self.run_words()

    def most_spoilt(self, ngram_size: int) -> Column:
        """Return how many n-grams of a line of ``length`` words can be absent from a matching line.

        A longer match allows more edits, but they change fewer n-grams than its extra words add.
        """
        return F.expr(f"length * {ngram_size * (100 - self.percent)}L DIV 100")


@dataclass(frozen=True)
class _PassPlan:
    """The number of n-grams per pass (``runs``) and the bit width of line IDs (``line_bits``)."""

    runs: float
    line_bits: int

    def apply(
        self, aggregate_fn: Callable, lines: DataFrame, match: LineMatchConfig
    ) -> DataFrame:
        """Apply ``aggregate_fn`` in materialized passes, keeping equal n-grams in the same pass."""
        total_words = _count_words(lines)
        num_passes = max(1, ceil(total_words / self.runs))
        sampled_ngrams = _runs(lines.sample(_SAMPLED_SHARE, seed=1), match)
        is_skewed = find_skewed_groups(
            sampled_ngrams, ["run"], small_tasks=True
        ).holds_row()
        num_packs = max(
            get_shuffle_partitions(lines), ceil(total_words / num_passes / PACK_RUNS)
        )
        num_tasks = max(
            get_shuffle_partitions(lines), ceil(total_words / num_passes / TASK_RUNS)
        )
        # Above 128 groups Spark would fall back to sort-based aggregation, which is several times
        # slower. Without that fallback a task cannot spill, so keep both sides of the shuffle small.
        settings = {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2 * num_packs
            + 1,
            "spark.sql.files.maxPartitionBytes": _WORD_BYTES * TASK_RUNS,
            "spark.sql.shuffle.partitions": num_tasks,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_tasks,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _WORD_BYTES * TASK_RUNS,
        }
        pass_inputs = (
            _runs(lines, match, pass_index, num_passes)
            for pass_index in range(num_passes)
        )
        with session_settings(lines.sparkSession, settings):
            results = [
                materialize(aggregate_fn(ngrams, is_skewed, num_packs, self.line_bits))
                for ngrams in pass_inputs
            ]
        return reduce(DataFrame.union, results)


def dedup_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each connected component of matches.

    Rewrites the text and adds ``n_lines`` (the original count) and ``n_removed``, replacing any
    columns with those names. Occurrences are ordered by ID (nulls first), then by line number; a
    hash of the text breaks ties between documents with the same ID. Rows with the same ID and text
    are treated as one document and get the same result. Lines without words are always kept, and
    kept lines are unchanged regardless of length. Null text stays null and has zero lines, empty
    text has one line, and an empty input gives an empty output. Lines whose words have the same
    64-bit hash are treated as equal.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    with session_settings(spark, _PLAIN_STEPS), working_space(spark) as persist:
        first_bitmaps, candidates, pass_plan = _prefilter_lines(texts, match)
        components = _find_line_components(
            candidates, _build_bucket_members(candidates, match, pass_plan), match
        )
        duplicate_bitmaps = _build_line_bitmaps(
            _find_duplicate_lines(candidates, components)
        )
        keep_bitmaps = persist(
            _collect_document_bitmaps(first_bitmaps.union(duplicate_bitmaps))
        )

    bitmap_col, lines_col, kept_lines_col = (
        get_unused_column_name(docs, name) for name in ("_marks", "_parts", "_staying")
    )

    def should_keep(line: Column, line_number: Column) -> Column:
        is_marked = F.getbit(
            F.get(bitmap_col, F.shiftright(line_number, 6)), line_number % 64
        ).eqNullSafe(1)
        return is_marked | ~line.rlike(f"[{_WORD_CHARACTERS}]")

    total_count, kept_count = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in (lines_col, kept_lines_col)
    )
    filtered_docs = (
        join_results(docs, key, keep_bitmaps.withColumnRenamed("marks", bitmap_col))
        .withColumn(lines_col, F.split(text_col, "\n"))
        .withColumn(kept_lines_col, F.filter(lines_col, should_keep))
    )
    output_fields = F.struct(
        F.array_join(kept_lines_col, "\n").alias(text_col),
        total_count.cast("long").alias("n_lines"),
        (total_count - kept_count).cast("long").alias("n_removed"),
    )
    return with_struct_fields(filtered_docs, output_fields).drop(
        bitmap_col, lines_col, kept_lines_col
    )


def _prefilter_lines(
    texts: DataFrame, match: LineMatchConfig
) -> tuple[DataFrame, DataFrame, _PassPlan]:
    """Return the first-occurrence bitmaps, the fuzzy match candidates and the pass plan."""
    small_row_groups = {"parquet.block.size": _WORD_BYTES * TASK_RUNS}
    with session_settings(
        texts.sparkSession, small_row_groups
    ), temporary_steps() as persist:
        lines = _compact_line_ids(materialize(_get_distinct_lines(texts)))
        total_words, max_line_id = lines.agg(F.sum("length"), F.max("line")).first()
        pass_plan = _PassPlan(
            max(LEAST_TURN_RUNS, TURN_SHARE * (total_words or 0)),
            (max_line_id or 1).bit_length(),
        )
        candidates = persist(
            _filter_candidate_lines(lines, match, pass_plan).withColumn(
                "spelling", _encode_words_as_chars()
            )
        )
        return persist(_build_line_bitmaps(lines)), candidates, pass_plan


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return one row per distinct, non-empty normalised line.

    Each row has a ``line`` ID, the word ``hashes``, their ``length`` and the ``first`` occurrence.
    """
    word_hashes = F.transform(F.split("words", " "), lambda word: F.hash(word))
    return (
        texts.select("key", F.posexplode(F.split("text", "\n")).alias("number", "raw"))
        .select(
            "key",
            "number",
            F.explode(F.array(_normalize_line(F.col("raw")))).alias("words"),
        )
        .filter(F.col("words") != "")
        .withColumns({"line": F.xxhash64("words"), "hashes": word_hashes})
        .groupBy("line", "hashes")
        .agg(F.min(F.struct("key", "number")).alias("first"))
        .withColumn("length", F.size("hashes"))
        # Every n-gram row carries this ID, and sequential IDs compress far better than hashes.
        .withColumn("line", F.monotonically_increasing_id())
    )


def _encode_words_as_chars() -> Column:
    """Encode each word as one character, so that ``levenshtein`` counts word-level edits."""
    hex_chars = f"transform(hashes, word -> hex(word & {_WORD_MASK} | {_SURROGATES}L))"
    return F.expr(f"decode(unhex(array_join({hex_chars}, '')), 'UTF-16BE')")


def _compact_line_ids(lines: DataFrame) -> DataFrame:
    """Interleave the per-partition ID ranges, which are 2^33 apart, so IDs need fewer bits."""
    num_partitions = ((lines.agg(F.max("line")).first()[0] or 0) >> 33) + 1
    return lines.withColumn(
        "line", F.expr(f"line % {1 << 33} * {num_partitions} + (line >> 33)")
    )


def _find_line_components(
    candidates: DataFrame, members: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Compare lines that share a bucket and return the connected components of the matches."""
    encoded_lines = candidates.select("line", "spelling", "length")
    sparse_members = members.filter(F.col("size") <= CROWDED_ABOVE)
    dense_members = members.filter(F.col("size") > CROWDED_ABOVE)
    leaders = dense_members.filter("leads").withColumn("block", explode_range("blocks"))
    unique_pair_filter = (
        "b.line != b.leader AND b.line != a.line AND (a.line < b.line OR a.leads)"
    )
    pairs = materialize(
        _close_pairs(sparse_members.union(leaders), members, unique_pair_filter, match)
    )
    components = connected_components(_similar(pairs, encoded_lines, match))

    labeled_members = with_component(dense_members, "line", components).withColumn(
        "weight", F.lit(1)
    )
    unresolved = materialize(filter_unresolved_buckets(labeled_members, "bucket"))
    outliers = unresolved.filter("outsider").withColumn(
        "block", explode_range("blocks")
    )
    cross_component_filter = (
        "a.component != b.component AND (a.line < b.line OR NOT b.outsider)"
    )
    remaining_pairs = materialize(
        _close_pairs(outliers, unresolved, cross_component_filter, match)
    )
    return merge_components(components, _similar(remaining_pairs, encoded_lines, match))


def _find_duplicate_lines(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return all lines in each component except the one with the earliest ``first`` occurrence."""
    membership = components.selectExpr(
        "explode(array(node, component)) AS line", "component"
    )
    members = materialize(
        lines.select("line", "first").join(membership.distinct(), "line")
    )
    earliest = members.groupBy("component").agg(F.min_by("line", "first").alias("line"))
    return members.join(earliest, "line", "left_anti")


def _count_words(lines: DataFrame) -> int:
    """Return the total word count, which approximates the n-gram count."""
    return lines.agg(F.sum("length")).first()[0] or 0


def _runs(
    lines: DataFrame, match: LineMatchConfig, pass_index: int = 0, num_passes: int = 1
) -> DataFrame:
    """Return a row per ``line`` and n-gram hash (``run``) whose middle word maps to this pass."""
    starts = F.sequence(F.lit(-1), F.size("hashes") + 1 - match.run_words())
    word_hashes = [
        F.expr(
            f"coalesce(get(hashes, start + {offset}) & {_WORD_MASK}, {_WORD_MASK + 1})"
        )
        for offset in range(match.run_words())
    ]
    # Collisions in the truncated hash only add a few extra candidates to compare.
    ngram_hash = F.shiftrightunsigned(F.xxhash64(*word_hashes), 64 - _RUN_BITS)
    return (
        lines.withColumn("start", F.explode(starts))
        .filter(word_hashes[len(word_hashes) // 2] % num_passes == pass_index)
        .select("line", ngram_hash.alias("run"))
    )


def _filter_candidate_lines(
    lines: DataFrame, match: LineMatchConfig, pass_plan: _PassPlan
) -> DataFrame:
    """Keep lines that are long enough to allow an edit and have few enough unique n-grams."""
    eligible_lines = lines.filter(f"length * {100 - match.percent}L >= {match.percent}")
    repeat_counts = pass_plan.apply(_count_repeated_ngrams, eligible_lines, match)
    slack_if_all_unique = eligible_lines.select(
        "line", match.most_spoilt(match.run_words()) - match.n_runs()
    )
    slack = (
        repeat_counts.union(slack_if_all_unique)
        .groupBy("line")
        .agg(F.sum("count").alias("spare"))
    )
    return _filter_lines_by_id(
        eligible_lines, slack.filter("spare >= 0"), pass_plan.line_bits
    )


def _filter_lines_by_id(
    lines: DataFrame, selected_ids: DataFrame, line_bits: int
) -> DataFrame:
    """Keep the ``lines`` in ``selected_ids``, using ID bitmaps to avoid shuffling the lines."""
    page = F.expr(f"line DIV {_BITMAP_BITS}")
    bit_offset = f"line % {_BITMAP_BITS}"
    bitmaps = selected_ids.groupBy(page.alias("page")).agg(
        F.expr(f"bitmap_construct_agg({bit_offset}) AS bits")
    )
    join_hint = "broadcast" if 1 << line_bits <= BROADCAST_LINES else "shuffle_hash"
    byte = f"int(conv(hex(substring(bits, int({bit_offset} DIV 8) + 1, 1)), 16, 10))"
    return (
        lines.withColumn("page", page)
        .join(materialize(bitmaps).hint(join_hint), "page")
        .filter(f"getbit({byte}, int(line % 8)) = 1")
        .drop("page", "bits")
    )


def _packed(runs: DataFrame, common: Column, packs: int, line_bits: int) -> DataFrame:
    """Return each n-gram as an ``entry`` with its index (``place``) in its pack's sorted ``entries``.

    Most n-grams occur once, so grouping by n-gram would be expensive. Instead, the n-gram hash and
    line ID are packed into one integer, each hash range is collected into an array, and sorting it
    makes equal n-grams adjacent. Skewed n-grams, flagged by ``common``, would make their array too
    large, so they are spread across negative ``pack`` IDs.
    """
    pack_id = F.when(common, -1 - F.pmod(F.xxhash64("entry"), F.lit(packs))).otherwise(
        F.expr(f"run DIV {ceil((1 << _RUN_BITS) / packs)}")
    )
    return (
        runs.withColumn("entry", F.expr(f"shiftleft(run, {line_bits}) | line"))
        .groupBy(pack_id.alias("pack"))
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("pack", "entries", F.posexplode("entries").alias("place", "entry"))
    )


def _is_same_ngram(offset: str, line_bits: int) -> Column:
    """Check whether the entry ``offset`` positions away has the same n-gram; null if out of bounds."""
    return F.expr(f"(entry ^ get(entries, place + {offset})) >> {line_bits} = 0")


def _extract_line_id(entry_col: str, line_bits: int) -> Column:
    return F.expr(f"{entry_col} & {(1 << line_bits) - 1}L")


def _count_repeated_ngrams(
    runs: DataFrame, common: Column, packs: int, line_bits: int
) -> DataFrame:
    """Count each line's n-grams that occur more than once, which includes all ``common`` ones.

    A task sees few n-grams of any one line, so line IDs are also shuffled in arrays before counting.
    """
    is_repeated = (
        (F.col("pack") < 0)
        | _is_same_ngram("-1", line_bits)
        | _is_same_ngram("1", line_bits)
    )
    return (
        _packed(runs, common, packs, line_bits)
        .filter(is_repeated)
        .select(_extract_line_id("entry", line_bits).alias("line"))
        .groupBy(F.expr(f"line DIV {ceil((1 << line_bits) / packs)}").alias("range"))
        .agg(F.collect_list("line").alias("lines"))
        .select("range", F.explode("lines").alias("line"))
        .groupBy("range", "line")
        .count()
        .drop("range")
    )


def _build_bucket_members(
    lines: DataFrame, match: LineMatchConfig, pass_plan: _PassPlan
) -> DataFrame:
    """Return a row per member of each multi-line bucket, with ``leads`` flagging its leaders.

    The line with the lowest ``peculiarity`` is the leader. In a multi-block bucket the shortest line
    is also a leader, because it adds the least to the passage that all members share.
    """
    with temporary_steps() as persist:
        shared_counts = pass_plan.apply(_count_shared_ngrams, lines, match)
        postings = materialize(
            _select_rarest_ngrams(shared_counts, lines, match).join(
                _compute_sketches(lines), "line"
            )
        )
        leader = F.min(F.struct("peculiarity", "line")).line
        shortest = F.min(F.struct("length", "line")).line
        buckets = materialize(
            postings.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                leader.alias("leader"),
                shortest.alias("shortest"),
            )
            .filter("size > 1")
        ).hint("shuffle_hash")
        return persist(
            salted_join(postings.drop("peculiarity"), buckets, ["bucket"], "inner")
            .withColumn("blocks", F.ceil(F.col("size") / BLOCK_LINES))
            .withColumn("block", F.pmod(F.xxhash64("line"), "blocks"))
            .withColumn(
                "leads", F.expr("line = leader OR (line = shortest AND blocks > 1)")
            )
            .drop("shortest")
        )


def _count_shared_ngrams(
    runs: DataFrame, common: Column, packs: int, line_bits: int
) -> DataFrame:
    """Count each line's n-grams that also occur in other lines, by ``uses`` and ``bucket``.

    An n-gram's bucket is the lowest ID of a line containing it, and ``uses`` is its frequency rounded
    up to a power of two. A binary search from an n-gram's first entry finds its last. There are few
    skewed (``common``) n-grams, so their totals are broadcast instead.
    """
    is_span_start = _is_same_ngram("1", line_bits) & ~_is_same_ngram(
        "-1", line_bits
    ).eqNullSafe(True)
    spans = _packed(runs.filter(~common), F.lit(False), packs, line_bits).filter(
        is_span_start
    )
    is_long_span = _is_same_ngram(f"{1 << _FEW_USES_BITS}", line_bits)
    spans = spans.withColumns({"n": F.lit(2), "many": is_long_span.eqNullSafe(True)})
    for power in reversed(range(_ARRAY_BITS)):
        can_extend = _is_same_ngram(f"n + {(1 << power) - 1}", line_bits)
        if power >= _FEW_USES_BITS:
            can_extend = F.col("many") & can_extend
        spans = spans.withColumn(
            "n", F.col("n") + F.when(can_extend, 1 << power).otherwise(0)
        )
    rounded_frequency = F.expr("if(n = 2, 2L, shiftleft(1L, int(ceil(log2(n)))))")
    rare_ngrams = (
        spans.withColumns(
            {
                "shared": F.expr("entry != get(entries, place + n - 1)"),
                "uses": rounded_frequency,
            }
        )
        .withColumn(
            "member", F.expr("explode(slice(entries, place + 1, if(shared, n, 0)))")
        )
        .select(
            _extract_line_id("member", line_bits),
            "uses",
            _extract_line_id("entry", line_bits),
        )
    )
    skewed_totals = (
        runs.filter(common)
        .groupBy("run")
        .agg(
            *map(F.expr, ("count(*) AS n", "min(line) AS bucket", "max(line) AS last"))
        )
        .filter("bucket < last")
        .withColumn("uses", rounded_frequency)
    )
    skewed_ngrams = (
        runs.filter(common)
        .join(F.broadcast(skewed_totals), "run")
        .select("line", "uses", "bucket")
    )
    return skewed_ngrams.union(rare_ngrams).groupBy("line", "uses", "bucket").count()


def _compute_sketches(lines: DataFrame) -> DataFrame:
    """Compute each line's ``sketch``: each word flips one parity bit and increments one counter.

    An edit therefore changes the parities and the counters by at most two each. A word that occurs
    twice cancels out in the parities, so only the counters distinguish lines that repeat a few
    words many times.
    """
    parity_index = f"(shiftright(word, 6) & {len(_PARITIES) - 1})"
    parities = (
        F.expr(
            f"bit_xor(if({parity_index} = {i}, shiftleft(1L, int(word & 63)), 0L)) AS {name}"
        )
        for i, name in enumerate(_PARITIES)
    )
    counter_index = f"(shiftright(word, 32) & {len(_TALLIES) - 1})"
    counters = (
        F.expr(f"int(sum(int({counter_index} = {i}))) AS {name}")
        for i, name in enumerate(_TALLIES)
    )
    return (
        lines.withColumn("word", F.explode("hashes"))
        .withColumn("word", F.expr(f"xxhash64(word & {_WORD_MASK})"))
        .groupBy("line")
        .agg(F.struct(*parities, *counters).alias("sketch"))
    )


def _select_rarest_ngrams(
    shared: DataFrame, lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Apply prefix filtering and return a row per line and ``bucket`` of its rarest n-grams.

    Matching lines both land in the bucket of their rarest shared n-gram. All lines use the same
    n-gram order: unique ones first, then by ``uses`` and ``bucket``. N-grams before the first shared
    one must have been changed by edits, so only a few can precede it. ``peculiarity`` is the mean of
    1 / uses over a line's n-grams, and is lowest for the original in a group of variants.
    """
    num_ngrams = match.n_runs()
    rarest_first = Window.partitionBy("line").orderBy("uses", "bucket")
    running_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unique_count = num_ngrams - F.sum("count").over(full_window)
    rarity_columns = {
        "rarer": unique_count + F.sum("count").over(running_window) - F.col("count"),
        "peculiarity": (
            unique_count + F.sum(F.col("count") / F.col("uses")).over(full_window)
        )
        / num_ngrams,
    }
    return (
        shared.join(lines.select("line", "length"), "line")
        .withColumns(rarity_columns)
        .filter(F.col("rarer") <= match.most_spoilt(match.run_words()))
        .groupBy("line", "length", "bucket")
        .agg(F.min("peculiarity").alias("peculiarity"))
    )


def _close_pairs(
    left: DataFrame, right: DataFrame, wanted: str, match: LineMatchConfig
) -> DataFrame:
    """Return same-block pairs ``a``, ``b`` that pass ``wanted`` and the length and sketch filters.

    Each word of length difference requires an insertion, which changes a sketch by one, not two.
    """
    max_edits = f"(greatest(a.length, b.length) * {100 - match.percent}L DIV 100)"
    parity_distance = " + ".join(
        f"bit_count(a.sketch.{name} ^ b.sketch.{name})" for name in _PARITIES
    )
    counter_distance = " + ".join(
        f"abs(a.sketch.{name} - b.sketch.{name})" for name in _TALLIES
    )
    length_diff = "abs(a.length - b.length)"
    max_distance = f"2 * {max_edits} - {length_diff}"
    is_candidate = F.expr(
        f"{length_diff} <= {max_edits} AND {parity_distance} <= {max_distance} AND {counter_distance} <= {max_distance}"
    )
    pairs = (
        left.alias("a")
        .join(right.alias("b"), ["bucket", "block"])
        .filter(wanted)
        .filter(is_candidate)
    )
    return pairs.select(
        F.col("a.line").alias("a"), F.col("b.line").alias("b")
    ).distinct()


def _similar(pairs: DataFrame, spelt: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Keep the pairs within the edit distance threshold.

    Only ``a`` can be the leader of a dense bucket, so only that join is salted. The cost of a
    comparison is the product of the lengths, so long lines are first compared chunk by chunk. If
    every chunk is within its share of the edit budget, the full comparison is skipped.
    """
    max_edits = f"int(greatest(x_length, y_length) * {100 - match.percent}L DIV 100)"
    num_chunks = f"(x_length DIV {_PIECE_WORDS})"

    def build_chunk_sql(line: str) -> str:
        start, end = (
            f"int(({boundary}) * {line}_length DIV {num_chunks})"
            for boundary in ("n - 1", "n")
        )
        return f"substring({line}, {start} + 1, {end} - {start})"

    chunk_matches = f"levenshtein({build_chunk_sql('x')}, {build_chunk_sql('y')}, int({max_edits} DIV {num_chunks})) >= 0"
    all_chunks_match = (
        f"{num_chunks} > 1 AND forall(sequence(1, {num_chunks}), n -> {chunk_matches})"
    )
    return (
        salted_join(pairs, spelt.toDF("a", "x", "x_length"), ["a"], "inner")
        .join(spelt.toDF("b", "y", "y_length"), "b")
        .filter(f"({all_chunks_match}) OR levenshtein(x, y, {max_edits}) >= 0")
        .select("a", "b")
    )


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a bitmap (``bits``) of first occurrences per document ``key`` and 64-line ``page``.

    A task sees few lines of any one document, so aggregation happens only after the shuffle.
    """
    repartitioned = lines.select("first.*").repartition("key")
    page = F.shiftright("number", 6).alias("page")
    return repartitioned.groupBy("key", page).agg(
        F.expr("bit_or(shiftleft(1L, number & 63)) AS bits")
    )


def _collect_document_bitmaps(pages: DataFrame) -> DataFrame:
    """Collect the page bitmaps of each ``key`` into an ordered ``marks`` array.

    Bitmaps are XORed, so a line marked twice is cleared. Grouping starts with the key's hash, which
    sorts faster than the key.
    """
    bits_by_page = F.map_from_entries(F.collect_list(F.struct("page", "bits")))
    return (
        pages.withColumn("hash", F.xxhash64("key"))
        .repartition("hash")
        .groupBy("hash", "key", "page")
        .agg(F.bit_xor("bits").alias("bits"))
        .groupBy("hash", "key")
        .agg(bits_by_page.alias("bits"), F.max("page").alias("last"))
        .selectExpr(
            "key",
            "transform(sequence(0, last), page -> coalesce(bits[page], 0)) AS marks",
        )
    )


def _normalize_line(line: Column) -> Column:
    """Return the line's lower-case words, separated by single spaces.

    Regex matches are expensive, so each one consumes all words up to the next punctuation. Listing
    the Latin characters explicitly avoids a Unicode category lookup for them.
    """
    single_spaced = F.when(
        line.contains("  "), F.regexp_replace(line, "  +", " ")
    ).otherwise(line)
    phrase_pattern = (
        f"[{_WORD_CHARACTERS}][ {_LATIN_CHARACTERS}]*[ {_WORD_CHARACTERS}]*(?<! )"
    )
    return F.array_join(
        F.regexp_extract_all(F.lower(single_spaced), F.lit(phrase_pattern), 0), " "
    )
