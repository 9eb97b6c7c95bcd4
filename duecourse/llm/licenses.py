"""Detect license notices and SPDX tags in documents with a single Aho-Corasick pass.

Text is tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters.
Phrases therefore match across punctuation, line breaks and comment markers, but never inside a
word. The cost is independent of the number of phrases, and the scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Iterator, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duecourse.llm.batches import iter_batch_slices, to_utf8_bytes
from duecourse.llm.frames import with_struct_fields
from duecourse.llm.license_expressions import (
    MalformedExpressionError,
    evaluate_postfix,
    extract_license_ids,
    get_license_terms,
    to_postfix,
)
from duecourse.llm.license_terms import NOTICE_LABELS, SPDX_TAG

UNREADABLE_TAG_LABEL = "unreadable-tag"

_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_TAG_SUFFIX_REGEX = re.compile(rb"""[A-Za-z]+[ \t:="']*""")
_RESULT_SCHEMA = """
    n_words long, findings array<struct<phrase string, label string, word long>>,
    labels array<string>, obligations array<string>, burden double"""


class Finding(NamedTuple):
    """A matched phrase and its zero-based starting word index. ``label`` is None for SPDX tags."""

    phrase: str
    label: str | None
    word: int


def scan_licenses(
    docs: DataFrame,
    notice_labels: Mapping[str, str] = NOTICE_LABELS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``findings``, ``labels``, ``obligations`` and ``burden`` columns.

    ``findings`` lists every notice or SPDX tag match, including overlaps, and ``labels`` lists all
    licenses they reference. When computing obligations, a notice that starts inside another is
    ignored. All remaining notices and all tag expressions must be satisfied: ``obligations`` holds
    the least restrictive set of licenses that does so, and ``burden`` is their highest
    restrictiveness score, from 0 (no license found) to 1 (no reuse allowed). A tag without a valid
    expression is labeled ``unreadable-tag``.

    Texts are scanned in full, and null text is treated as empty. Each row is scanned independently,
    including duplicates. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """
    result_schema = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton({**notice_labels, SPDX_TAG: None})
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                yield pa.array(
                    [
                        _scan(text, automaton)
                        for text in to_utf8_bytes(texts[row_slice])
                    ],
                    arrow_type,
                )

    return with_struct_fields(docs, F.arrow_udf(scan_batches, result_schema)(text_col))


def summarize_licenses(scanned_df: DataFrame, group_col: str = "source") -> DataFrame:
    """Count documents and words by ``group_col`` and obligation. Null means no license found."""
    return (
        scanned_df.select(
            group_col, F.explode_outer("obligations").alias("license"), "n_words"
        )
        .groupBy(group_col, "license")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    )


def _build_automaton(phrase_labels: Mapping[str, str | None]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in phrase_labels.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(
            _join_words(words), (b" ".join(words).decode(), label, len(words))
        )
    automaton.make_automaton()
    return automaton


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding as Latin-1 for one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    findings = sorted(
        _find_phrases(_join_words(words), automaton),
        key=lambda f: (f.word, -len(f.phrase)),
    )
    notices = [finding for finding in findings if finding.label]
    labels = {notice.label for notice in notices}
    terms = []
    last_notice_end = 0
    for notice in notices:
        if notice.word >= last_notice_end:
            terms.append(get_license_terms(notice.label))
            last_notice_end = notice.word + len(notice.phrase.split(" "))

    for offset in _find_expression_offsets(
        text, normalized, [f.word for f in findings if not f.label]
    ):
        try:
            postfix = to_postfix(text, offset)
            terms.append(evaluate_postfix(postfix))
            labels |= extract_license_ids(postfix)
        except MalformedExpressionError:
            terms.append(get_license_terms(UNREADABLE_TAG_LABEL))
            labels.add(UNREADABLE_TAG_LABEL)
    obligations = sorted({name for term in terms for name in term.licenses})
    burden = max((term.burden for term in terms), default=0.0)
    return len(words), findings, sorted(labels), obligations, burden


def _find_phrases(
    joined_text: str, automaton: ahocorasick.Automaton
) -> Iterator[Finding]:
    """Yield each phrase match with its word index.

    Matches arrive in order of end offset, so the preceding spaces can be counted incrementally.
    """
    prev_end, words_seen = 0, 0
    for end, (phrase, label, phrase_word_count) in automaton.iter(joined_text):
        words_seen += joined_text.count(" ", prev_end, end)
        prev_end = end
        yield Finding(phrase, label, words_seen - phrase_word_count)


def _find_expression_offsets(
    text: bytes, normalized: bytes, tag_word_indices: list[int]
) -> list[int]:
    """Return the byte offset in the original text at which each SPDX tag's expression starts."""
    if not tag_word_indices:
        return []
    in_word = np.frombuffer(b" " + normalized, np.uint8) != ord(" ")
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    last_word_starts = word_starts[np.array(tag_word_indices) + SPDX_TAG.count(" ")]
    return [
        _TAG_SUFFIX_REGEX.match(text, start).end()
        for start in last_word_starts.tolist()
    ]
