"""Shared sources, checkpointing and base classes for append and update streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from duecourse.schema import Columns, to_ddl
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import temporary_steps

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that does not skip old files.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def read_parquet_stream(source: Folder, columns: Columns) -> DataFrame:
    """Read the Parquet files arriving under ``source`` as a stream."""
    return (
        file_stream_reader(source.spark)
        .schema(to_ddl(columns))
        .parquet(source.make().pattern)
    )


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles all copies of a row to one task. Each Arrow batch is
    deduplicated first, so a producer that keeps resending one message cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        ``every`` is the trigger interval. Without it, the query stops once it has caught up.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.prepare(*streams).writeStream).trigger(**trigger)
        with _use_rocksdb_state_store(self.folder.spark):
            return writer.option(
                "checkpointLocation", (self.folder / "checkpoint").path
            ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream written to the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer to output to this job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""


class AppendingJob(StreamJob):
    """A job with append-only output. Spark's file sink writes each row exactly once."""

    columns: Columns
    partition_by: Sequence[str] = ()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        path = (self.folder / "rows").path
        return (
            writer.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", path)
        )

    def read(self) -> DataFrame:
        output = (self.folder / "rows").make()
        return self.folder.spark.read.schema(to_ddl(self.columns)).parquet(
            output.pattern
        )


class UpdatingJob(StreamJob):
    """A job that updates its tables in each micro-batch.

    An interrupted batch is replayed with the same rows and tag. Commits already made under that
    tag are kept, so ``process`` must read its own tables with ``before=tag`` wherever seeing those
    commits would change the result.
    """

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps():
                self.process(batch_df, f"batch-{batch_id}")

        return writer.foreachBatch(process_batch)

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the job's tables."""


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep deduplication state off-heap in RocksDB, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
