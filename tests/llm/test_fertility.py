"""Test quality metrics against SQL and the tokenizer, and filter decisions against labels."""

import base64
import random
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from duecourse.llm.fertility import TOKENIZER_FILTERS, assess_quality
from duecourse.llm.jobs import quality_verdicts
from duecourse.llm.jobs_sql import QUALITY_BASE_COUNTS_SQL
from duecourse.llm.vocabularies import VocabularyFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    make_text,
    run_sql,
)
from tests.support import assert_same_table, table_rows

# The same synthetic passage in two languages.
ENGLISH = (
    "The harbour was quiet that morning, and the few boats that had stayed out overnight came back "
    "with very little. Nobody on the pier seemed surprised. For three weeks the water had been "
    "warmer than anyone could remember, so the fish had moved north, following a current which the "
    "older captains knew only from stories. Some families talked about selling up, while others "
    "mended their nets and waited for autumn."
)
RUSSIAN = (
    "В то утро в гавани было тихо, и немногие лодки, оставшиеся в море на ночь, вернулись почти "
    "пустыми. Никто на причале не удивился. Уже три недели вода была теплее, чем кто-либо мог "
    "вспомнить, поэтому рыба ушла на север вслед за течением, о котором старые капитаны знали лишь "
    "по рассказам. Одни семьи говорили о продаже домов, а другие чинили сети и ждали осени."
)
_RNG = random.Random(0)
# Use enough keywords that trigrams rarely repeat, so the keyword spam passes the base filter.
_KEYWORDS = (
    "buy cheap best deal now sale top free new hot win cash shop save low price".split()
)

# Synthetic, deliberately corrupted texts, keyed by the metric that should reject each one.
JUNK_TEXTS = {
    "chars_per_token": " ".join(
        base64.b64encode(_RNG.randbytes(30)).decode() for _ in range(80)
    ),
    "fallback_share": " ".join(
        word + chr(0xE000 + n) for n, word in enumerate(ENGLISH.split())
    ),
    "entropy": " ".join(_RNG.choices(_KEYWORDS, k=200)),
}


@pytest.fixture(scope="module")
def assessed(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, ENGLISH),
        (2, RUSSIAN, "en"),
        (3, None),
    ]
    rows += [(4, text, "en") for text in JUNK_TEXTS.values()]
    return assess_quality(
        documents(spark, rows).withColumn("kept", F.lit("mine"))
    ).collect()


def test_keeps_prose_in_any_script_and_rejects_junk(assessed):
    rows_by_text = {row.text: row for row in assessed}
    assert [row.kept for row in assessed if row.text in (ENGLISH, RUSSIAN)] == [
        True
    ] * 4
    assert rows_by_text[RUSSIAN].script == "Cyrillic"
    assert (rows_by_text[None].reasons, rows_by_text[None].fertility[0].entropy) == (
        ["base"],
        None,
    )
    for metric, text in JUNK_TEXTS.items():
        assert not rows_by_text[text].base_failed and not rows_by_text[text].kept
        assert (
            f"{TOKENIZER_FILTERS[0].vocabulary}:{metric}" in rows_by_text[text].reasons
        )


def test_metrics_match_reference_tokenizer(assessed):
    model = SentencePieceProcessor(
        model_proto=VocabularyFile.read(TOKENIZER_FILTERS[0].vocabulary).content
    )
    for row in (row for row in assessed if row.text):
        ids = model.encode(row.text)
        entropy = -sum(n / len(ids) * log2(n / len(ids)) for n in Counter(ids).values())
        fallback_count = sum(map(model.is_byte, ids))
        expected = (
            len(ids),
            len(row.text) / len(ids),
            fallback_count / len(ids),
            entropy,
        )
        assert tuple(row.fertility[0])[1:] == pytest.approx(expected)


_REPETITIVE_TEXTS = [
    "a b c a b c a",
    "x y\nx y\n \n \nx y\r\n#*$ <é>",
    "a a a a",
    make_text(300_000, 1),
]
_BOUNDARY_TEXTS = [make_text(49, 2), make_text(50, 2)]
_BOUNDARY_TEXTS += [f"{make_text(15, 3)} " * 2 + make_text(n, 4) for n in (29, 30)]


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS + _REPETITIVE_TEXTS + _BOUNDARY_TEXTS, []],
    ids=["odd", "none"],
)
def test_base_counts_match_sql(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    expected = run_sql(data_dir, QUALITY_BASE_COUNTS_SQL)
    assert_same_table(
        quality_verdicts(spark, data_dir).select(expected.column_names), expected
    )


def test_thresholds_keep_good_documents_and_reject_bad_ones(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    passed_base = (
        quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    good, bad = (
        [row.kept for row in passed_base if labels.get(row.doc_id) == n] for n in (1, 0)
    )
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.75 * len(bad)
