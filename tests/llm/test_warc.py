"""Tests for WARC archives: round trips, binary format, and parity with the reference SQL."""

import io
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from duecourse.llm import warc_format
from duecourse.llm.jobs import page_archive, read_pages
from duecourse.llm.jobs_sql import ARCHIVED_RECORDS_SQL
from duecourse.llm.warc import WarcConfig, read_warc, restore_pages, write_warc
from duecourse.storage.folder import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES, write_corpus, make_text, run_sql
from tests.support import assert_same_table, make_df, sorted_rows

_TEMPLATE = (
    f"<html><head><title>{make_text(60, 0)}</title></head><body>{{}}</body></html>"
)
_BODIES = [
    *(_TEMPLATE.format(make_text(30, n)) for n in range(300)),
    *EDGE_CASE_TEXTS,
    *["é" * 500, "x" * 999, "WARC/1.1\r\nContent-Length: 3\r\n\r\n"] * 3,
    make_text(600_000, 1),
]
ROWS = [(n, f"https://example.org/é/{n}", html) for n, html in enumerate(_BODIES)]
EDGE_CASE_ROWS = [
    (None, None, "é" * 500),
    (-1, "", "é" * 500),
    *[(900, "same", "y" * 2000)] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("warc") / "a crawl"))
    pages_df = make_df(spark, PAGES, ROWS + EDGE_CASE_ROWS).withColumn(
        "refers_to", F.lit("mine")
    )
    return folder, write_warc(
        pages_df, folder, WarcConfig(dictionary_bytes=4096, file_bytes=20_000)
    )


def test_round_trip_preserves_pages(spark, archive):
    expected_df = make_df(spark, PAGES, ROWS + EDGE_CASE_ROWS).fillna("", ["html"])
    assert_same_table(restore_pages(read_warc(archive[0])), expected_df)


def test_null_id_duplicate_is_revisit_and_identical_rows_are_responses(archive):
    edge_cases_df = read_warc(archive[0]).filter("page_id IS NULL OR page_id = 900")
    assert sorted_rows(edge_cases_df, "page_id", "record_type") == [
        *[(900, "response")] * 2,
        (None, "revisit"),
    ]


def test_record_is_separate_zstd_frame_requiring_file_dictionary(archive):
    folder, index_df = archive
    assert index_df.select("file").distinct().count() > 1
    entry = index_df.filter("page_id = 7").first()
    data = Path(folder.path, "archives", entry.file).read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    frame = data[entry.offset : entry.offset + entry.length]
    record = warc_format.read_dictionary(io.BytesIO(data)).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        _BODIES[7].encode() + b"\r\n\r\n"
    )
    assert len(frame) < 0.6 * len(zstandard.compress(record))
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.read_records(io.BytesIO(data[:-5])))


def test_url_is_escaped_to_prevent_header_injection():
    # Synthetic URL, deliberately malformed for this test.
    page = warc_format.Page(1, "http://a/ b\r\nWARC-Type: revisit", b"x")
    record = warc_format.decode_record(
        warc_format.encode_record(page, "2024-01-01T00:00:00Z")
    )
    assert record.record_type == "response"
    assert record.url == "http://a/%20b%0D%0AWARC-Type:%20revisit"


def test_write_rejects_existing_folder(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES, []), archive[0])


@pytest.mark.parametrize(
    "rows", [ROWS, [(0, None, None)], []], ids=["many", "one", "none"]
)
def test_records_match_reference_sql(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, pages=rows)
    assert read_pages(spark, data_dir).count() == len(rows)
    records_df = page_archive(spark, data_dir).drop("url")
    assert_same_table(records_df, run_sql(data_dir, ARCHIVED_RECORDS_SQL))
