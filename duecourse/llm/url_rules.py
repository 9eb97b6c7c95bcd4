"""Match URLs against allow and block rules using a sort-merge range join.

Reversing its labels turns ``blog.example.com`` into ``com.example.blog.``, so all subdomains of a
host share a prefix. The keys with a given prefix form an interval, and any two such intervals are
nested or disjoint. URLs and interval endpoints are sorted together, and a sweep line tracks the
stack of open intervals. The first sweep matches rule hosts, and the second matches their paths.

Neither side is broadcast, so both can be arbitrarily large. Only built-in DataFrame functions are
used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.llm.frames import with_range_index, working_space
from duecourse.operators.skew import MAX_SLICES, salted_join, get_shuffle_partitions
from duecourse.storage.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_BYTE = b"\xff"
_SAMPLES_PER_BOUNDARY = 10
_MAX_BOUNDARY_BYTES = 512


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    the URL path starts with the rule path; an empty or null host or path is a wildcard. The longest
    rule takes precedence, with ties going to the longer host and then to ``block``. Rules with other
    verdicts are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    All rows are preserved, including duplicates and URLs of any length. Existing columns with the
    four output names are replaced, and either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_REGEX, group) for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
    )
    with working_space(pages.sparkSession) as persist_result:
        host_paths = parsed.select("host", "path").distinct()
        matched_rules = persist_result(
            _resolve_rules(host_paths, materialize(_normalize_rules(rules)))
        )
    added_cols = ("host", "path", "rule", "verdict")
    passthrough_cols = (
        name for name in pages.columns if name.lower() not in added_cols
    )
    return (
        salted_join(parsed, matched_rules, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
        .select(
            *(F.col("page")[name].alias(name) for name in passthrough_cols), *added_cols
        )
    )


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``entry`` of every ``prefix`` matching the row's ``key``, shortest first.

    Keys and prefixes must be binary and unique. Keys are range-partitioned into slices at sampled
    boundaries. Each interval is replicated to every slice it overlaps, so slices can be swept
    independently.
    """
    boundaries = _sample_cuts(points)
    intervals = prefixes.withColumn("end", F.concat("prefix", F.lit(_UPPER_BOUND_BYTE)))
    intervals = with_range_index(intervals, "first_slice", "prefix", boundaries)
    endpoints = materialize(
        with_range_index(intervals, "last_slice", "end", boundaries)
        .withColumn("slice", F.explode(F.sequence("first_slice", "last_slice")))
        .selectExpr("slice", "entry", "stack(2, prefix, 1, end, -1) AS (key, step)")
    )
    sweep_window = Window.partitionBy("slice").orderBy("key", F.desc("step"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(sweep_window).cast("int")
    max_depth = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    def last_entry_at(level: int) -> Column:
        entry = F.when((F.col("step") == 1) & (F.col("depth") == level), F.col("entry"))
        return F.last(entry, ignorenulls=True).over(sweep_window)

    return (
        with_range_index(points, "slice", "key", boundaries)
        .withColumn("step", F.lit(0))
        .unionByName(endpoints, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("levels", F.array(*map(last_entry_at, range(1, max_depth + 1))))
        .filter("step = 0")
        .select(*points.columns, F.slice("levels", 1, F.col("depth")).alias("stack"))
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. Rules containing ``?`` never match and are dropped."""
    host, path = (F.coalesce(name, F.lit("")) for name in ("host", "path"))
    return (
        rules.filter(
            F.col("verdict").isin(*VERDICTS) & ~path.contains("?") & ~host.contains("?")
        )
        .groupBy(_lowercase_host(host).alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _resolve_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct host and path with a match.

    ``?`` never occurs in a host or path, so it is a safe key delimiter. Each key ends with the rest
    of the URL to avoid skew: pages on one host, or one path on many hosts, spread across slices.
    """
    host_prefixes = rules.select(
        _key(_reverse_host("host")).alias("prefix"), F.col("host").alias("entry")
    )
    keyed_by_host = materialize(
        host_paths.withColumn("key", _key(_reverse_host("host"), "path"))
    )
    keyed_by_path = materialize(
        with_matching_prefixes(keyed_by_host, host_prefixes.distinct())
        .withColumn("rule_host", F.explode("stack"))
        .select("host", "path", _key("rule_host", "path", "host").alias("key"))
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    path_prefixes = rules.select(
        _key("host", "path").alias("prefix"), precedence.alias("entry")
    )
    return (
        with_matching_prefixes(keyed_by_path, path_prefixes)
        .filter(F.size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(F.element_at("stack", -1)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _sample_cuts(points: DataFrame) -> list[bytes]:
    """Sample sorted boundaries that split the keys evenly. They affect only load balancing."""
    num_slices = min(4 * get_shuffle_partitions(points), MAX_SLICES)
    fraction = min(1.0, _SAMPLES_PER_BOUNDARY * num_slices / max(1, points.count()))
    sample = points.sample(fraction, seed=0).select(
        F.substring("key", 1, _MAX_BOUNDARY_BYTES)
    )
    return sorted({bytes(key) for (key,) in sample.collect()})[::_SAMPLES_PER_BOUNDARY]


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    labels = F.array_join(F.reverse(F.split(host_col, r"\.")), ".")
    return F.when(F.col(host_col) == "", "").otherwise(F.concat(labels, F.lit(".")))


def _key(*parts: Column | str) -> Column:
    return F.concat_ws("?", *parts).cast("binary")
