"""Shared pytest fixtures, including the Spark session and test data folders."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from duecourse.operators import skew
from duecourse.session import get_session
from duecourse.storage.folder import Folder
from duecourse.storage.tables import BUCKETS_SETTING
from tests.awkward import write_edge_case_tables
from tests.support import setting, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            BUCKETS_SETTING: "3",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # A time zone with DST exposes any step that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_label_dir(tmp_path_factory):
    """Write one account whose dues all bounce and are repaid, so every label is constant."""
    days = [datetime(2024, 9, 5), datetime(2024, 11, 5)]
    outcome = {
        "fl_bounce": 1,
        "fl_bounce_tp5": 0,
        "fl_unresolved": 0,
        "proportion_of_payment": 1.0,
    }
    call = {"type": "CALL", "call_type": "OUTBOUND", "call_status": "ANSWERED"}
    dues = [
        {"due_id": n, "lan": 1, "due_date": day, **outcome}
        for n, day in enumerate(days)
    ]
    calls = [
        {"contact_id": n, "lan": 1, "created_at": day, **call}
        for n, day in enumerate(days)
    ]
    return write_tables(tmp_path_factory.mktemp("one_label"), dues=dues, contacts=calls)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-table code paths (sliced groups and salted joins) on small tables."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    with (
        setting(spark, skew.SLICE_ROWS_SETTING, 25),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record, per partition column, how many partitions a task can write without sorting."""
    writer_limits = {}
    original_partition_by = DataFrameWriter.partitionBy

    def record_limit(writer, *columns):
        limit = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writer_limits.update(dict.fromkeys(columns, limit))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_limit)
    return writer_limits
