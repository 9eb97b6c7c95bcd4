"""Test atomic publishing, scratch storage, run folders, and append-only and keyed tables."""

import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.sources.tables import read_dues
from duecourse.storage import tables
from duecourse.storage.folder import Folder
from duecourse.storage.runs import RunMismatchError, open_run
from duecourse.storage.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_steps,
)
from duecourse.storage.tables import AppendTable, KeyedTable
from tests.interruptions import Stopped, stop_before
from tests.support import make_df, sorted_rows

KEY_VALUE_COLUMNS = {"key": "bigint", "value": "bigint"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_COLUMNS, rows)


def test_publish_is_atomic_and_does_not_overwrite(spark, folder):
    failing_df = spark.range(100).filter("if(id = 99, raise_error('stopped'), true)")
    with pytest.raises(Exception, match="stopped"):
        folder.publish(failing_df)
    assert not folder.exists()
    assert folder.publish(spark.range(3)).count() == 3
    assert folder.publish(spark.range(5)).count() == 3


def test_empty_partitioned_table_preserves_schema_with_glob_characters_in_path(
    folder, pairs
):
    stored_df = (folder / "odd [name]*").publish(pairs(), ["key"])
    assert (dict(stored_df.dtypes), stored_df.count()) == (KEY_VALUE_COLUMNS, 0)


def test_open_run_rejects_mismatched_parameters_or_inputs(
    spark, folder, sample_dir, awkward_dir
):
    dues = read_dues(spark, sample_dir)
    open_run(folder.path, "split", [dues], months=12)
    open_run(folder.path, "split", [dues], months=12)
    with pytest.raises(RunMismatchError, match="months"):
        open_run(folder.path, "split", [dues], months=6)
    with pytest.raises(RunMismatchError, match="inputs"):
        open_run(folder.path, "split", [read_dues(spark, awkward_dir)], months=12)


def test_temporary_steps_removes_only_checkpoints_created_in_scope(spark):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_path = get_file_path(materialize(spark.range(3)))
    with temporary_steps() as retain:
        retained_path = get_file_path(retain(spark.range(3)))
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        inner_path = get_file_path(thread_df)
        assert inner_path.exists()
    assert outer_path.exists() and retained_path.exists() and not inner_path.exists()
    assert outer_path.is_relative_to(
        get_checkpoint_folder(spark).path.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(session).path == "hdfs:///shared"


@pytest.mark.parametrize("compact_after", [1, None])
def test_append_is_idempotent_per_tag(folder, pairs, compact_after):
    table = AppendTable(folder, KEY_VALUE_COLUMNS, compact_after)
    assert sorted_rows(table.read()) == []
    for tag, row in [("a", (1, 1)), ("b", (1, 1)), ("a", (9, 9))]:
        assert sorted_rows(table.append(pairs(row), tag)) == [(1, 1)]
    assert sorted_rows(table.read()) == [(1, 1), (1, 1)]
    with pytest.raises(ValueError, match="tag"):
        table.append(pairs(), "../elsewhere")


@pytest.mark.parametrize("compact_after", [1, 25])
def test_keyed_table_upserts_and_time_travel(folder, pairs, compact_after):
    table = KeyedTable(folder, ["key"], compact_after=compact_after)
    for _ in range(2):
        table.create(pairs((1, 10), (2, 20), (3, 30)))
        table.merge(
            pairs((2, None), (3, -1), (4, 40)), "first", remove=F.col("value") < 0
        )
        table.replace(pairs((1, 0), (4, 0)), pairs((4, 41), (3, 31)), "second")
        table.add_up(
            pairs((4, 1), (5, 5), (3, -31)), "third", remove=F.col("value") == 0
        )

        assert sorted_rows(table.read(before="second")) == [(1, 10), (2, None), (4, 40)]
        assert sorted_rows(table.read(before="third")) == [(2, None), (3, 31), (4, 41)]
        assert sorted_rows(table.read()) == [(2, None), (4, 42), (5, 5)]


def test_table_remains_usable_after_pruning_superseded_commits(folder, pairs):
    table = KeyedTable(folder / "whole", ["key"], compact_after=2).create(pairs((1, 0)))
    for batch in range(4):
        table.add_up(pairs((1, 1)), f"batch-{batch}")
    superseded = [Path(path).name for path in table.superseded()]
    assert len(superseded) == 3
    shutil.copytree(
        table.folder.path, (folder / "pruned").path, ignore=lambda *_: superseded
    )

    pruned = KeyedTable(folder / "pruned", ["key"]).create(pairs((1, 0)))
    for batch in (3, 4):
        pruned.add_up(pairs((1, 1)), f"batch-{batch}")
    assert sorted_rows(pruned.read()) == [(1, 5)]


def test_small_deltas_are_compacted_without_rewriting_base_files(spark, folder, pairs):
    table = KeyedTable(folder, ["key"], compact_after=2, lookup="key")
    table.create(spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    initial_buckets = table.state().buckets
    table.merge(pairs((7, 1)), "changed")
    table.merge(pairs((7, 0)), "removed", remove=F.lit(True))
    assert [segments[:1] for segments in table.state().buckets] == initial_buckets
    assert sorted(map(len, table.state().buckets)) == [1, 1, 2]
    assert table.read().count() == 49_999


def test_append_detects_old_tags_without_listing_commits(folder, pairs, monkeypatch):
    monkeypatch.setattr(tables, "_COMMITS_PER_SHELF", 2)
    table = AppendTable(folder)
    listed = []
    list_names = Folder.names
    for batch in range(4):
        table.append(pairs((batch, 0)), f"batch-{batch}")
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed.extend(list_names(self)) or list_names(self),
    )
    with stop_before("batch-4"), pytest.raises(Stopped):
        table.append(pairs((4, 0)), "batch-4")
    for batch in (0, 4):
        table.append(pairs((batch, 0)), f"batch-{batch}")
    assert sorted_rows(table.read(), "key") == [(batch,) for batch in range(5)]
    assert not any("batch" in name for name in listed)


def test_open_run_accepts_in_memory_inputs(folder, pairs):
    assert open_run(folder.path, "split", [pairs((1, 1))]) == folder


def test_partitioned_write_starts_before_task_input_is_exhausted(
    spark, folder, tmp_path
):
    def generate_batches(_):
        for _ in range(3):
            yield pa.record_batch({"part": [0, 1, 2] * 10_000, "files": [0] * 30_000})
        deadline = time.monotonic() + 20
        while (
            num_files := len([*tmp_path.rglob("*.parquet")])
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"part": [0], "files": [num_files]})

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "part long, files long"
    )
    stored_df = folder.publish(df, ["part"])
    assert sorted_rows(stored_df.agg(F.count("*"), F.max("files"))) == [(90_001, 3)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
