"""Backfill a streaming job by replaying stored tables in batches, called deliveries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.storage.folder import Folder
from duecourse.streaming.base import StreamJob, read_parquet_stream


def backfill(
    job: StreamJob, tables: Sequence[DataFrame], num_deliveries: int
) -> DataFrame:
    """Replay tables as streams, resuming the job for each delivery, and return its result.

    Rows are assigned round-robin, which gives evenly sized deliveries without a shuffle.
    """
    feed_dirs = [job.folder / f"feed-{index}" for index in range(len(tables))]
    delivery_id = F.monotonically_increasing_id() % num_deliveries

    def stage_table(table: DataFrame, feed_dir: Folder) -> None:
        (feed_dir / "waiting").publish(
            table.withColumn("delivery", delivery_id), ["delivery"]
        )

    run_concurrently(
        job.folder.spark,
        *(partial(stage_table, *pair) for pair in zip(tables, feed_dirs)),
    )
    streams = [
        read_parquet_stream(feed_dir / "inbox", dict(table.dtypes))
        for table, feed_dir in zip(tables, feed_dirs)
    ]
    for _ in deliver(feed_dirs, num_deliveries):
        job.catch_up(*streams)
    return job.read()


def deliver(feed_dirs: Sequence[Folder], num_deliveries: int) -> Iterator[int]:
    """For each n, move every feed's ``waiting/delivery=<n>`` into its ``inbox``, then yield n."""
    for delivery_id in range(num_deliveries):
        for feed_dir in feed_dirs:
            staged_dir = feed_dir / "waiting" / f"delivery={delivery_id}"
            if staged_dir.exists():
                staged_dir.move_to(feed_dir / "inbox" / f"delivery-{delivery_id}")
        yield delivery_id
