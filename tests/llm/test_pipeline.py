"""Test each corpus pipeline stage end to end, including edge-case rows and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duecourse.storage.folder import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    replace_random_words,
    make_text,
)
from tests.llm.test_fertility import ENGLISH, JUNK_TEXTS, RUSSIAN
from tests.support import get_file_mtimes, sorted_rows, table_rows

FOOTER = "Subscribe to our newsletter for weekly stories from the coast."
CONFLICTING_COLUMNS = ("kept", "n_lines", "shard", "rest", "key", "length")


def _with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    rewrapped = ENGLISH.replace(". ", ".\n")
    texts = [f"{ENGLISH}\n{FOOTER}", ENGLISH, rewrapped, f"{FOOTER.upper()}\n{RUSSIAN}"]
    synthetic_rows = list(
        enumerate([*texts, *JUNK_TEXTS.values(), *EDGE_CASE_TEXTS], start=-100)
    )
    sample_rows = table_rows(sample_dir, "documents")[:80]
    null_id_rows = [row | {"doc_id": None} for row in sample_rows[-10:]]
    docs = documents(
        spark, [*synthetic_rows, synthetic_rows[0], *sample_rows[:-10], *null_id_rows]
    )
    root = tmp_path_factory.mktemp("pipeline")
    _with_conflicting_columns(docs).write.parquet(str(root / "documents.parquet"))
    corpus_pipeline.run(spark, str(root), str(root / "out"))
    output = Folder(spark, str(root / "out"))
    return root, {name: (output / name).read() for name, _ in corpus_pipeline.STAGES}


def test_each_filter_removes_expected_rows(finished):
    synthetic_docs = {
        name: docs.filter("doc_id < 0") for name, docs in finished[1].items()
    }
    assert sorted_rows(synthetic_docs["quality_rules"], "doc_id") == [
        (-100,),
        (-100,),
        (-99,),
        (-98,),
        (-97,),
    ]
    assert sorted_rows(synthetic_docs["line_dedup"], "doc_id") == [
        (-100,),
        (-100,),
        (-98,),
        (-97,),
    ]
    assert sorted_rows(synthetic_docs["near_dedup"], "doc_id", "text", "n_chars") == [
        (-100, f"{ENGLISH}\n{FOOTER}", len(ENGLISH) + 1 + len(FOOTER)),
        (-97, RUSSIAN, len(RUSSIAN)),
    ]


def test_removes_all_long_lines_of_near_duplicate_before_mixing(spark, sample_dir):
    # Synthetic prose, and a copy with one or two words changed in each line.
    lines = [make_text(20 + 3 * n, n) for n in range(20)]
    edited_lines = [
        replace_random_words(line, 1 + n % 2, n) for n, line in enumerate(lines)
    ]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    for name in ("line_dedup", "near_dedup"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert sorted_rows(docs, "doc_id", "text") == [(1, "\n".join(lines))]


def test_stages_preserve_input_columns(spark, finished):
    input_docs = _with_conflicting_columns(documents(spark, []))
    for docs in list(finished[1].values())[:-1]:
        assert docs.dtypes == input_docs.dtypes
        assert set(sorted_rows(docs, *CONFLICTING_COLUMNS)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_mixing_upsamples_documents_and_all_are_packed(finished):
    _, stages = finished
    deduped = sorted_rows(stages["near_dedup"], "doc_id", "text")
    mixed = sorted_rows(stages["source_mixing"], "doc_id", "text")
    assert set(mixed) <= set(deduped) and max(Counter(mixed).values()) == 2
    assert sorted_rows(stages["packing"].filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_rerun_is_idempotent(spark, finished):
    root, stages = finished
    mtimes_before = get_file_mtimes(root)
    rerun_result = corpus_pipeline.run(spark, str(root), str(root / "out"))
    assert rerun_result.count() == stages["packing"].count()
    assert get_file_mtimes(root) == mtimes_before


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
