"""Text quality filters based on tokenizer fertility under public vocabularies.

Prose in a given language has a predictable token count, few byte-fallback tokens and high token
entropy. Encoded blobs, mojibake, symbol tables and keyword stuffing do not. Every text is measured
in full, in a single pass without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log2
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duecourse.llm.batches import iter_batch_slices
from duecourse.llm.frames import with_struct_fields
from duecourse.llm.vocabularies import VocabularyFile

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Unicode scripts to detect. Letters from any other script are classified as "Other".
SCRIPTS = {
    "Other": r"\p{L}",
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "CJK": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
}

# n tokens have at most log2(n) bits of entropy. Short texts only need this fraction of that maximum.
_SHORT_TEXT_ENTROPY_RATIO = 0.72

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, script string,
    fertility array<struct<vocabulary string, n_tokens long, chars_per_token double,
                           fallback_share double, entropy double>>,
    reasons array<string>, kept boolean"""


@dataclass(frozen=True)
class FertilityThresholds:
    """Thresholds for characters per token, byte-fallback share and token entropy in bits."""

    least_chars: float
    most_chars: float
    most_fallback: float
    least_entropy: float

    def breaches(
        self,
        n_tokens: int,
        chars_per_token: float,
        fallback_share: float,
        entropy: float,
    ) -> list[str]:
        """Return the names of the metrics that violate their thresholds."""
        min_entropy = min(
            self.least_entropy, _SHORT_TEXT_ENTROPY_RATIO * log2(n_tokens)
        )
        violations = {
            "chars_per_token": not self.least_chars
            <= chars_per_token
            <= self.most_chars,
            "fallback_share": fallback_share > self.most_fallback,
            "entropy": entropy < min_entropy,
        }
        return [name for name, is_violated in violations.items() if is_violated]


@dataclass(frozen=True)
class TokenizerFilter:
    """A vocabulary file with thresholds by (language, script), by script, and a default (``otherwise``)."""

    vocabulary: str
    otherwise: FertilityThresholds
    scripts: Mapping[str, FertilityThresholds] = field(default_factory=dict)
    languages: Mapping[tuple[str, str], FertilityThresholds] = field(
        default_factory=dict
    )

    def band(self, language: str | None, script: str) -> FertilityThresholds:
        """Return the most specific thresholds for the language and script."""
        return self.languages.get((language, script)) or self.scripts.get(
            script, self.otherwise
        )


TOKENIZER_FILTERS = (
    TokenizerFilter(
        "piece_bpe_32k.model",
        otherwise=FertilityThresholds(0.25, 7.0, 1.0, 2.5),
        scripts={
            "Latin": FertilityThresholds(1.3, 7.0, 0.10, 5.2),
            "Cyrillic": FertilityThresholds(1.2, 5.0, 0.10, 5.2),
            "Greek": FertilityThresholds(0.7, 4.0, 0.30, 4.0),
            "Arabic": FertilityThresholds(0.7, 4.0, 0.30, 3.8),
            "Hebrew": FertilityThresholds(0.7, 4.0, 0.30, 3.8),
            "CJK": FertilityThresholds(0.5, 4.0, 0.65, 5.0),
        },
        languages={
            ("en", "Latin"): FertilityThresholds(2.0, 7.0, 0.05, 6.0),
            ("de", "Latin"): FertilityThresholds(2.0, 6.0, 0.05, 6.0),
            ("es", "Latin"): FertilityThresholds(1.8, 6.0, 0.05, 6.0),
            ("fr", "Latin"): FertilityThresholds(1.8, 6.0, 0.05, 6.0),
        },
    ),
    # This vocabulary emits one token per space of indentation, so entropy can be low.
    TokenizerFilter(
        "byte_bpe_50k.json",
        otherwise=FertilityThresholds(0.25, 8.0, 1.0, 2.5),
        scripts={"Latin": FertilityThresholds(1.0, 8.0, 0.65, 3.0)},
        languages={
            ("en", "Latin"): FertilityThresholds(2.0, 8.0, 0.25, 3.0),
            ("de", "Latin"): FertilityThresholds(1.8, 6.5, 0.25, 3.0),
            ("es", "Latin"): FertilityThresholds(1.8, 6.5, 0.25, 3.0),
            ("fr", "Latin"): FertilityThresholds(1.8, 6.5, 0.25, 3.0),
        },
    ),
)


def assess_quality(
    docs: DataFrame,
    filters: Sequence[TokenizerFilter] = TOKENIZER_FILTERS,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add each text's base counts, per-vocabulary ``fertility`` metrics, ``reasons`` and ``kept``.

    Counts come from ``compute_base_counts``. ``base_failed`` flags texts with fewer than 50 words
    or more than half of their words repeated. ``kept`` is true when ``reasons`` is empty, meaning
    the text passes the ``base`` rule and every threshold. ``script`` is the most common script
    among the text's letters, or Latin if it has none.

    Texts are never truncated. A null text is treated as empty: it has no tokens, has null metrics
    and fails the base rule. A null or unknown language, or ``lang_col=None``, falls back to the
    script's thresholds. Rows are evaluated independently, including duplicates. Existing columns
    with the output names are overwritten, and empty input produces empty output.
    """
    vocab_files = [
        VocabularyFile.read(tokenizer_filter.vocabulary, tokenizer_dir)
        for tokenizer_filter in filters
    ]
    result_schema = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabularies = [vocab_file.load() for vocab_file in vocab_files]
        evaluator = _QualityEvaluator(
            filters, [vocabulary.fallback_ids() for vocabulary in vocabularies]
        )
        for texts, languages in map(pa.StructArray.flatten, batches):
            encodings = (vocabulary.encode(texts) for vocabulary in vocabularies)
            for row_slice, *tokens in zip(iter_batch_slices(texts), *encodings):
                slice_inputs = (
                    texts[row_slice].fill_null("").to_pylist(),
                    languages[row_slice].to_pylist(),
                )
                yield pa.array(
                    map(evaluator, *slice_inputs, *map(_split_tokens_by_text, tokens)),
                    arrow_type,
                )

    language = (F.col(lang_col) if lang_col else F.lit(None)).cast("string")
    inputs = F.struct(F.col(text_col).alias("text"), language.alias("language"))
    return with_struct_fields(docs, F.arrow_udf(assess_batches, result_schema)(inputs))


def compute_base_counts(text: str) -> dict[str, int]:
    """Compute the tokenizer-independent counts. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once.
    """
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(
                map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams)
            )
            > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(text_bytes) + sum(map(len, words)),
        "n_symbols": len(text_bytes) - len(text_bytes.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int(n_repeat_words),
    }


class _QualityEvaluator:
    """Computes the result row for a text from its token IDs under each filter's vocabulary."""

    def __init__(
        self, filters: Sequence[TokenizerFilter], fallback_masks: Sequence[np.ndarray]
    ):
        self._screens = list(zip(filters, fallback_masks))
        self._names = list(SCRIPTS)
        # All letters are in the first four Unicode planes.
        all_chars = "".join(map(chr, range(0x40000)))
        self._scripts = np.full(len(all_chars), len(SCRIPTS), np.uint8)
        for script_id, pattern in enumerate(SCRIPTS.values()):
            for match in regex.finditer(f"{pattern}+", all_chars):
                self._scripts[match.start() : match.end()] = script_id

    def __call__(self, text: str, language: str | None, *tokens: np.ndarray) -> dict:
        counts = compute_base_counts(text)
        n_words = counts["n_words"]
        base_failed = (
            n_words < MIN_WORDS
            or 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        script = self._script(text)
        fertility = []
        reasons = ["base"] if base_failed else []
        for (tokenizer_filter, fallback_mask), token_ids in zip(self._screens, tokens):
            metrics = (None, None, None)
            if len(token_ids):
                token_probs = np.unique(token_ids, return_counts=True)[1] / len(
                    token_ids
                )
                entropy = (token_probs * np.log2(1 / token_probs)).sum()
                metrics = (
                    len(text) / len(token_ids),
                    fallback_mask[token_ids].mean(),
                    entropy,
                )
                violations = tokenizer_filter.band(language, script).breaches(
                    len(token_ids), *metrics
                )
                reasons += [
                    f"{tokenizer_filter.vocabulary}:{name}" for name in violations
                ]
            fertility.append((tokenizer_filter.vocabulary, len(token_ids), *metrics))
        filter_result = {"reasons": reasons, "kept": not reasons}
        return (
            counts
            | {"base_failed": base_failed, "script": script, "fertility": fertility}
            | filter_result
        )

    def _script(self, text: str) -> str:
        if text.isascii():
            return "Latin"
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        script_ids = self._scripts.take(code_points, mode="clip")
        letter_counts = np.bincount(script_ids, minlength=len(SCRIPTS))[: len(SCRIPTS)]
        return self._names[letter_counts.argmax()] if letter_counts.any() else "Latin"


def _split_tokens_by_text(tokens: pa.LargeListArray) -> list[np.ndarray]:
    return np.split(tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:-1])
