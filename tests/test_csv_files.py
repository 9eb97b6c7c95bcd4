"""Tests for reading CSV files from disk and restoring archived files."""

import csv
import gzip
import random

from duecourse.schema import CSV_LINES
from duecourse.sources.line_archive import LineArchive
from duecourse.sources.tables import read_table
from tests.support import assert_same_table, make_df, get_physical_plan

FIELDS = {"lan": "bigint", "seen": "timestamp_ntz", "note": "string"}


def test_chunked_restore_preserves_archived_lines(spark, awkward_dir, folder):
    archived_df = read_table(spark, awkward_dir, "contact_csv")
    restored_df = LineArchive(archived_df, piece_lines=30).through_files(folder)
    assert len(folder.names()) > 20
    assert_same_table(restored_df, archived_df)


def test_consecutive_line_ids_are_restored_without_shuffle(spark, folder):
    lines = [(n + 50, f"{n // 9}.csv", n % 9 + 1, str(n)) for n in range(18)]
    archived_df = make_df(spark, CSV_LINES, lines)
    restored_df = LineArchive(archived_df, piece_lines=3).through_files(folder)
    assert "hashpartitioning" not in get_physical_plan(restored_df)
    assert_same_table(restored_df, archived_df)
