"""Tests for CLI commands, invoked sequentially as a scheduler would run them."""

from pathlib import Path

import pytest

from duecourse.cli import main
from duecourse.plans.window_store import WindowStore
from duecourse.sources.tables import read_table
from duecourse.streaming.intake import CsvIntake
from tests.support import sorted_rows


def test_save_writes_parquet_and_rejects_existing_output(
    spark, awkward_dir, folder, capsys
):
    args = ["window_calendar", "--data-dir", awkward_dir, "--save", folder.path]
    main(args)
    assert "sep_23" in capsys.readouterr().out
    assert list(Path(folder.path).glob("*.parquet"))
    with pytest.raises(SystemExit):
        main(args)


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["roll_rates", f"--data-dir={tmp_path}"])
    assert "dues.parquet" in capsys.readouterr().err


def test_roll_windows_advances_store_each_month(spark, awkward_dir, folder):
    common_args = [
        f"--dues={awkward_dir}/dues.parquet",
        f"--store={folder.path}",
        "--windows=2",
    ]
    for start in ("2024-01-05", "2024-02-05"):
        main(["roll_windows", *common_args, f"--start={start}"])
    stored_windows = set(
        sorted_rows(WindowStore(folder).read(), "window_key", "run_no")
    )
    assert stored_windows == {("feb_24", 1), ("mar_24", 2)}


def test_new_files_are_ingested_once_with_unique_line_ids(spark, folder):
    inbox = (folder / "inbox").make()
    intake = CsvIntake(folder)
    for filename in ("b.csv", "a.csv"):
        Path(inbox.path, filename).write_text("created_at,lan\n2024-01-05,1\nNA,2\n")
        main(["load_arrivals", f"--inbox={inbox.path}", f"--store={folder.path}"])
    assert len(set(sorted_rows(intake.contacts(), "line_id"))) == 4
    assert (
        sorted_rows(intake.read(), "loaded_lines", "undated_lines", "accounts")
        == [(2, 1, 2)] * 2
    )
