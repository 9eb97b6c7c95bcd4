"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
import regex
from pyspark.sql import functions as F

from duecourse.llm import fuzzy_lines
from duecourse.llm.fuzzy_lines import LineMatchConfig, dedup_lines
from duecourse.operators import skew
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_text,
    smallest_reachable,
    words,
)
from tests.support import make_df, get_physical_plan, sorted_rows, setting


def _tokenize(line):
    return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, token_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, token_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (token_a != token_b))
            )
    return row[-1]


def _expected(rows, config):
    lines = {line for _, text in rows for line in map(_tokenize, text.split("\n"))}

    def is_similar(a, b):
        return 100 * _edit_distance(a, b) <= (100 - config.percent) * max(
            len(a), len(b)
        )

    components = smallest_reachable(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair))
    )
    seen = set()
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if not _tokenize(line) or components[_tokenize(line)] not in seen:
                retained_lines.append(line)
            seen.add(components[_tokenize(line)])
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_dedup_lines_matches_brute_force(spark, monkeypatch):
    """Shuffled lines share the same words, so they fill a bucket without being near-duplicates."""
    monkeypatch.setattr(fuzzy_lines, "BLOCK_LINES", 8)
    rng = random.Random(0)
    base_text = make_text(60, 1)
    vocab = words(40, 2)
    shuffled_lines = [" ".join(rng.sample(vocab, len(vocab))) for _ in range(12)]
    lines = [replace_random_words(base_text, n % 4, n) for n in range(50)] + [
        make_text(12, n) for n in range(100, 160)
    ]
    lines += shuffled_lines + [
        replace_random_words(line, 1, 7) for line in shuffled_lines
    ]
    lines += ["", "---", "Read more", "READ   more!", "École", "école"] * 5
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    result_df = dedup_lines(documents(spark, rows))
    assert "Python" not in get_physical_plan(result_df)
    actual = sorted_rows(result_df, "doc_id", "text", "n_removed")
    assert actual == list(_expected(rows, LineMatchConfig()))
    assert sum(n_removed for *_, n_removed in actual) > 55


def test_handles_edge_case_rows(spark):
    long_text = make_text(6000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "a b\r\nA, b\nc"),
        (4, "a b\r\nA, b\nc"),
    ]
    rows += [
        (None, "c"),
        (5, long_text),
        (6, replace_random_words(long_text, 3, 1) + "\nlast"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"n_lines": F.lit("x"), "_parts": F.lit(7)}
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    assert sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_removed", "_parts"
    ) == [
        (1, None, 0, 0, 7),
        (2, "", 1, 0, 7),
        (3, "\n \n", 3, 0, 7),
        *[(4, "a b\r", 3, 2, 7)] * 2,
        (5, long_text, 1, 0, 7),
        (6, "last", 2, 1, 7),
        (None, "c", 1, 0, 7),
    ]


def test_every_line_at_the_threshold_goes_and_none_beyond_it(spark):
    """Lines at the edit distance threshold are removed; lines one edit beyond it are retained.

    The synthetic lines have evenly spaced edits, which change the most n-grams.
    """
    rows, expected = [], []
    edit_types = ("replace", "delete", "insert")
    for n, (length, edit_type, extra_edits) in enumerate(
        product([*range(3, 27), 60, 203], edit_types, (0, 1))
    ):
        line = [f"w{n}x{pos}" for pos in range(length)]
        edit_positions = [*range(2, length, 5)][: length // 5] + [0] * extra_edits
        edited = [
            word + "y" if pos in edit_positions else word
            for pos, word in enumerate(line)
        ]
        if edit_type != "replace":
            edited = [word for word in edited if word in line]
        pair = (edited, line) if edit_type == "insert" else (line, edited)
        rows.append((n, "\n".join(map(" ".join, pair))))
        expected.append((n, 1 - extra_edits))
    assert (
        sorted_rows(dedup_lines(documents(spark, rows)), "doc_id", "n_removed")
        == expected
    )


@pytest.mark.parametrize("percent", [40, 60, 80, 100])
def test_short_lines_with_repeated_words_match_brute_force(spark, percent):
    rng, lines = random.Random(percent), []
    for seed in range(25):
        vocab = words(rng.randint(2, 12), seed)
        line = rng.choices(vocab, k=rng.randint(1, 16))
        for _ in range(6):
            lines.append(" ".join(line))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randint(0, len(line))
                line[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocab, k=rng.randint(0, 2)
                )
    rows = list(enumerate(lines))
    config = LineMatchConfig(percent)
    actual = sorted_rows(
        dedup_lines(documents(spark, rows), config), "doc_id", "text", "n_removed"
    )
    assert actual == list(_expected(rows, config))


def test_long_near_duplicates_are_assigned_to_few_buckets(spark, monkeypatch):
    bucket_entry_counts = []
    original_close_pairs = fuzzy_lines._close_pairs

    def spy_close_pairs(left, right, *args):
        bucket_entry_counts.append(right.count())
        return original_close_pairs(left, right, *args)

    monkeypatch.setattr(fuzzy_lines, "_close_pairs", spy_close_pairs)
    rows = [
        (n, f"{make_text(200, n)}\n{replace_random_words(make_text(200, n), 4, n)}")
        for n in range(30)
    ]
    assert sorted_rows(dedup_lines(documents(spark, rows)), "n_removed") == [(1,)] * 30
    assert max(bucket_entry_counts) <= 2 * 60


def test_batched_ngrams_preserve_matches_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "LEAST_TURN_RUNS", 1)
    test_every_line_at_the_threshold_goes_and_none_beyond_it(spark)


def test_batched_ngrams_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "LEAST_TURN_RUNS", 1)
    rows = [
        (n, replace_random_words(make_text(5 + n % 12, n % 12), n % 5, n))
        for n in range(120)
    ]
    actual = sorted_rows(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == list(_expected(rows, LineMatchConfig()))


def test_lines_sharing_a_passage_need_few_comparisons(spark, monkeypatch):
    """The most representative synthetic lines are too long to match the others."""
    comparison_counts = []
    original_similar = fuzzy_lines._similar

    def spy_similar(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_similar", spy_similar)
    passage, unrelated_passage = (
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in "ps"
    )
    lines = [
        passage + "".join(f" w{n}x{k}" for k in range(2 + n % 9)) for n in range(300)
    ]
    lines += [f"{passage} {passage} end{n}" for n in range(2)] + [unrelated_passage]
    result_df = dedup_lines(documents(spark, list(enumerate(lines))))
    assert sorted_rows(result_df.filter("n_removed = 0"), "doc_id") == [
        (0,),
        (300,),
        (302,),
    ]
    assert sum(comparison_counts) < 4 * len(lines)


def test_count_repeated_ngrams_matches_naive_count(spark):
    rng = random.Random(3)
    ngram_hashes = [0, 2**48 - 1, *(rng.getrandbits(48) for _ in range(300))]
    rows = [
        (rng.randrange(2**20 - 40, 2**20), ngram)
        for ngram in rng.choices(ngram_hashes, k=400)
    ]
    rows += [(line, 7) for line in range(3)]
    ngram_counts = Counter(ngram for _, ngram in rows)
    ngrams_df = make_df(spark, {"line": "bigint", "run": "bigint"}, rows)
    result_df = fuzzy_lines._count_repeated_ngrams(
        ngrams_df, F.col("run") == 7, packs=50, line_bits=20
    )
    assert dict(sorted_rows(result_df)) == Counter(
        line for line, ngram in rows if ngram_counts[ngram] > 1
    )


def test_counts_shared_ngrams_without_join(spark):
    rng = random.Random(4)
    ngram_hashes = [0, 2**48 - 1, *(rng.getrandbits(48) for _ in range(70))]
    rows = [
        (2**20 - rng.randint(1, 90), ngram)
        for n, ngram in enumerate(ngram_hashes)
        for _ in range(n)
    ]
    rows += [(5, 0), (6, 0), (1, 7), (2, 7), (2, 7), (3, 8), (3, 8), (4, 9), (4, 9)]
    lines_by_ngram = defaultdict(list)
    for line, ngram in rows:
        lines_by_ngram[ngram].append(line)
    expected = Counter(
        (line, 1 << (len(lines) - 1).bit_length(), min(lines))
        for lines in lines_by_ngram.values()
        if len(set(lines)) > 1
        for line in lines
    )
    ngrams_df = make_df(spark, {"line": "bigint", "run": "bigint"}, rows)
    for is_frequent in (F.col("run").isin(7, 8), F.lit(False)):
        result_df = fuzzy_lines._count_shared_ngrams(
            ngrams_df, is_frequent, packs=5, line_bits=20
        )
        assert sorted_rows(result_df) == sorted(
            (*key, count) for key, count in expected.items()
        )
    assert "Join" not in get_physical_plan(result_df)


def test_long_lines_match_only_within_edit_threshold(spark):
    """Each edit in these synthetic lines changes a different pair of words."""
    rows, expected = [], []
    for n, (edit_type, extra_edits) in enumerate(
        product(("replace", "delete", "insert"), (0, 1))
    ):
        line = [f"w{n}x{pos}" for pos in range(605)]
        edit_positions = [*range(2, 605, 5)] + [0] * extra_edits
        edited = [
            word + "y" if pos in edit_positions else word
            for pos, word in enumerate(line)
        ]
        if edit_type != "replace":
            edited = [word for word in edited if word in line]
        pair = (edited, line) if edit_type == "insert" else (line, edited)
        rows.append((n, "\n".join(map(" ".join, pair))))
        expected.append((n, 1 - extra_edits))
    assert (
        sorted_rows(dedup_lines(documents(spark, rows)), "doc_id", "n_removed")
        == expected
    )


def test_aggregates_ngrams_in_small_partitions_and_restores_spark_conf(
    spark, monkeypatch
):
    partition_counts = []
    original_packed = fuzzy_lines._packed

    def spy_packed(ngrams_df, *args):
        partition_counts.append(skew.get_shuffle_partitions(ngrams_df))
        return original_packed(ngrams_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_packed", spy_packed)
    monkeypatch.setattr(fuzzy_lines, "TASK_RUNS", 50)
    rows = [
        (n, replace_random_words(make_text(15 + n % 4, n % 4), n % 5, n))
        for n in range(80)
    ]
    with setting(spark, skew.SLICE_ROWS_SETTING, 1):
        original_conf = spark.conf.getAll
        actual = sorted_rows(
            dedup_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
        )
        assert spark.conf.getAll == original_conf
    assert actual == list(_expected(rows, LineMatchConfig()))
    assert 50 * partition_counts[0] >= sum(
        map(len, {_tokenize(text) for _, text in rows})
    )


def test_skips_comparing_lines_with_different_word_frequencies(spark, monkeypatch):
    """The synthetic spam lines share n-grams, and each word occurs an even number of times."""
    comparison_counts = []
    original_similar = fuzzy_lines._similar

    def spy_similar(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_similar", spy_similar)
    word_ratios = [
        (a, b, 8 - a - b) for a, b in product(range(0, 9, 2), repeat=2) if a + b <= 8
    ]
    lines = [
        "buy " * 20 * a + "now " * 20 * b + "cheap " * 20 * c for a, b, c in word_ratios
    ]
    result_df = dedup_lines(
        documents(spark, list(enumerate([*lines, lines[0] + "end"])))
    )
    assert sorted_rows(result_df.filter("n_removed > 0"), "doc_id") == [(len(lines),)]
    assert sum(comparison_counts) <= 2


def test_normalize_line_matches_reference_tokenizer(spark):
    """The synthetic lines mix letters, marks, digits, symbols and spaces from several scripts."""
    rng = random.Random(5)
    alphabet = [*map(chr, range(256)), *" " * 80, *"ЖжİΩ中文٣\u0301\u2003’—𝒜😀" * 4]
    lines = ["".join(rng.choices(alphabet, k=n % 40)) for n in range(2000)] + [
        " " * 50_000 + "a"
    ]
    normalized_col = fuzzy_lines._normalize_line(F.col("text"))
    result_df = documents(spark, list(enumerate(lines))).select(
        "doc_id", normalized_col
    )
    assert sorted_rows(result_df) == [
        (n, " ".join(_tokenize(line))) for n, line in enumerate(lines)
    ]


@pytest.mark.parametrize("line_bits", [17, 40])
def test_filter_lines_by_id_broadcasts_only_small_bitmaps(spark, line_bits):
    line_ids = [
        0,
        7,
        8,
        32_767,
        32_768,
        *random.Random(6).sample(range(99_000, 2**17), 500),
    ]
    lines_df = spark.range(2**17).toDF("line")
    result_df = fuzzy_lines._filter_lines_by_id(
        lines_df, lines_df.filter(F.col("line").isin(line_ids)), line_bits
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == (
        line_bits == 40
    )
    assert sorted_rows(result_df) == [(line_id,) for line_id in sorted(line_ids)]


def test_retains_correct_lines_in_long_documents(spark):
    """The second synthetic document has long ranges of only exact or near-duplicate lines."""
    lines = [" ".join(f"w{n}x{pos}" for pos in range(5)) for n in range(200)]
    mostly_duplicates = [
        *lines[:64],
        "new",
        "--",
        *lines[66:],
        *(f"{line} too" for line in lines),
        "end",
    ]
    rows = [(1, "\n".join(lines)), (2, "\n".join(mostly_duplicates + lines))]
    actual = sorted_rows(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == [(*rows[0], 0), (2, "new\n--\nend", 598)]
