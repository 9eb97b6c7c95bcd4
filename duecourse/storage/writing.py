"""Write Parquet tables with a small number of partitions without sorting.

By default, a task sorts all its rows by partition before writing, which buffers or spills many
times the bytes it read. Concurrent writers keep a file open per partition and avoid that sort.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Each writer buffers one row group. A task that exceeds the writer limit sorts its remaining rows.
_MAX_CONCURRENT_WRITERS = 16
_ROW_GROUP_BYTES = 16 << 20

_active_writes_by_session: Counter[str] = Counter()
_lock = Lock()


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, optionally partitioned by the ``partition_by`` columns."""
    if not partition_by:
        df.write.parquet(path)
        return
    with _enable_concurrent_writers(df.sparkSession):
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy(*partition_by).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last active write finishes.

    A value already configured on the session is left unchanged.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        owns_conf = (
            _active_writes_by_session[session_id]
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
            _active_writes_by_session[session_id] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_writes_by_session[session_id] -= 1
                if not _active_writes_by_session[session_id]:
                    del _active_writes_by_session[session_id]
                    spark.conf.unset(_MAX_WRITERS_CONF)
