"""Write and read web pages as dictionary-compressed WARC files.

Each task trains a compression dictionary on its first records and streams its files directly to
the target filesystem, which must be supported by PyArrow (a shared mount, HDFS, S3 or GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duecourse.llm import warc_format
from duecourse.llm.frames import join_results, with_group_aggregates, working_space
from duecourse.llm.warc_format import Page
from duecourse.operators.skew import salted_join
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_ROWS_PER_BATCH = 256
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class WarcConfig:
    """Configuration for writing WARC files.

    ``date`` is the records' capture timestamp. Payloads of at least ``revisit_bytes`` are
    deduplicated. Each compression dictionary is at most ``dictionary_bytes`` and is trained on about
    ``training_bytes`` of records. Files roll over once they reach ``file_bytes``.
    """

    date: str = "1970-01-01T00:00:00Z"
    revisit_bytes: int = 1000
    dictionary_bytes: int = 1 << 16
    training_bytes: int = 1 << 21
    file_bytes: int = 1 << 30
    level: int = 3


def write_warc(
    pages: DataFrame, folder: Folder, config: WarcConfig = WarcConfig()
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files and return an index of the records.

    Each row produces one record, regardless of size. Among rows sharing a large payload, those with
    the highest id become response records and the rest become revisit records; null ids sort lowest.
    A null ``html`` is written as an empty payload. A null URL reads back as null, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces a folder with no archives.

    The folder is created atomically. Raises ``FileExistsError`` if it already exists.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    page_payloads = pages.select(F.col("page_id").cast("long"), "url", payload)
    key = F.struct("page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest"))

    def write_staged(staging_dir: Folder) -> None:
        archive_uri = _get_qualified_uri((staging_dir / "archives").make())

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                _write_files(_iter_pages(batches), archive_uri, config), _INDEX_SCHEMA
            )

        large_pages = page_payloads.where(F.length("payload") >= config.revisit_bytes)
        revisits = _find_revisits(materialize(large_pages.select(key.alias("key"))))
        sorted_pages = join_results(page_payloads, key, revisits).sortWithinPartitions(
            "page_id", "url", "payload"
        )
        (staging_dir / "index").publish(
            sorted_pages.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        )

    with working_space(pages.sparkSession):
        return (folder.create_once(write_staged) / "index").read()


def read_warc(folder: Folder) -> DataFrame:
    """Read the archives written by ``write_warc``, returning one row per record.

    The columns are ``file`` and the fields of ``warc_format.Record``. Only files listed in the index
    are read, so orphaned files from failed task attempts are ignored. A corrupt file raises an error.
    """
    archive_uri = _get_qualified_uri(folder / "archives")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(archive_uri)
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with fs.open_input_stream(f"{path}/{name}", None, _BUFFER_BYTES) as stream:
                yield from (
                    (name, *record) for record in warc_format.read_records(stream)
                )

    files = materialize((folder / "index").read().select("file").distinct())
    return files.repartition(max(1, files.count())).mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per record, resolving revisits to their payloads."""
    responses = records.where("record_type = 'response'")
    join_keys = ["refers_to", "payload_digest"]
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", *join_keys
    )
    resolved = salted_join(
        materialize(revisits), originals.dropDuplicates(join_keys), join_keys, "left"
    )
    columns = ("page_id", "url", "string(payload) AS html")
    return responses.selectExpr(*columns).union(resolved.selectExpr(*columns))


def _find_revisits(page_keys: DataFrame) -> DataFrame:
    """Map each duplicate payload's ``key`` to the highest-id page with the same digest."""
    distinct_keys = page_keys.distinct().withColumn("digest", F.col("key.digest"))
    return (
        with_group_aggregates(distinct_keys, "digest", "key", last=(F.max, "key"))
        .where("NOT key.page_id <=> last.page_id")
        .selectExpr("key", "last.page_id AS refers_to", "last.url AS refers_to_url")
    )


def _write_files(
    pages: Iterator[Page], archive_uri: str, config: WarcConfig
) -> Iterator[tuple]:
    """Write one task's pages and yield their index entries.

    File names are unique per task attempt, so retries and speculative tasks never overwrite output.
    """
    records = (
        (page.page_id, warc_format.encode_record(page, config.date)) for page in pages
    )
    sample, sampled_bytes = [], 0
    while sampled_bytes < config.training_bytes and (entry := next(records, None)):
        sample.append(entry)
        sampled_bytes += len(entry[1])
    if not sample:
        return
    training_samples = [record[: config.training_bytes] for _, record in sample]
    dictionary = warc_format.train_dictionary(training_samples, config.dictionary_bytes)
    compressor = zstandard.ZstdCompressor(config.level, dictionary, write_checksum=True)

    fs, path = FileSystem.from_uri(archive_uri)
    stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    pending = chain(sample, records)
    for file_idx, first_entry in zip(count(), pending):
        name = f"{stem}-{file_idx:04d}.warc.zst"
        with fs.open_output_stream(f"{path}/{name}.open", None, _BUFFER_BYTES) as file:
            offset = file.write(warc_format.encode_dictionary_frame(dictionary))
            for page_id, record in chain([first_entry], pending):
                length = file.write(compressor.compress(record))
                yield page_id, name, offset, length
                offset += length
                if offset >= config.file_bytes:
                    break
        fs.move(f"{path}/{name}.open", f"{path}/{name}")


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            batch_slice = batch.slice(start, _ROWS_PER_BATCH)
            yield from map(
                Page, *(batch_slice[name].to_pylist() for name in Page._fields)
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _get_qualified_uri(folder: Folder) -> str:
    return (
        folder.file_system().makeQualified(folder.hadoop_path()).toUri().toASCIIString()
    )
