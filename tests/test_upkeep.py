"""Test incremental table updates for ordering, idempotency, crash recovery and minimal rewrites."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from duecourse.commands import dues_known_at
from duecourse.features.training import TRAINING_WINDOWS
from duecourse.plans import jobs_sql
from duecourse.plans.window_store import WindowStore
from duecourse.schema import CONTACT_FEED, CONTACTS, DUES, RESTATEMENTS
from duecourse.sources.tables import read_dues, read_table
from tests.interruptions import Stopped, stop_before
from tests.support import assert_same_table, at, get_file_mtimes, run_sql


def due(due_id, lan, day, **extra_fields):
    return {"due_id": due_id, "lan": lan, "due_date": at(day), **extra_fields}


def contact(contact_id, lan, day):
    return {"contact_id": contact_id, "lan": lan, "created_at": at(day)}


def test_roll_forward_reuses_shared_windows_and_recovers_from_interruption(
    spark, awkward_dir, folder
):
    dues = read_dues(spark, awkward_dir)
    store = WindowStore(folder)
    next_windows = replace(TRAINING_WINDOWS, start=date(2023, 10, 5))
    store.roll_to(dues, TRAINING_WINDOWS)
    initial_mtimes = get_file_mtimes(folder.path)

    with stop_before(".json"), pytest.raises(Stopped):
        store.roll_to(dues, next_windows)
    assert store.windows() == list(TRAINING_WINDOWS)

    store.roll_to(dues, next_windows)
    rolled_mtimes = get_file_mtimes(folder.path)
    store.roll_to(dues, next_windows)
    assert (
        initial_mtimes.items() <= rolled_mtimes.items()
        and get_file_mtimes(folder.path) == rolled_mtimes
    )
    assert [Path(path).name for path in store.retired()] == ["2023-09-05_2024-09-04"]
    assert_same_table(
        store.read(), run_sql(awkward_dir, jobs_sql.WINDOW_ROLL_FORWARD_SQL)
    )
