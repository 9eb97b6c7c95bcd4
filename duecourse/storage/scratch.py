"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from duecourse.storage.folder import Folder
from duecourse.storage.writing import write_parquet

_unscoped_steps: list[Folder] = []
_current_scope: ContextVar[list[Folder]] = ContextVar(
    "materialized steps", default=_unscoped_steps
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duecourse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in the checkpoint folder, namespaced by application id."""
    app_folder = (
        get_checkpoint_folder(spark) / f"duecourse-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch space and read it back, truncating its lineage.

    The Parquet copy survives executor loss and allows column pruning downstream. It is deleted
    when the enclosing ``temporary_steps`` block exits or, if there is none, at program exit.
    """
    folder = new_scratch_folder(df.sparkSession, "step")
    _current_scope.get().append(folder)
    write_parquet(df, folder.path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediate results that ``materialize`` wrote inside the block.

    Yields a function that materializes a DataFrame in the outer scope, so it outlives the block.
    """
    outer_context = copy_context()
    scoped_steps: list[Folder] = []
    token = _current_scope.set(scoped_steps)
    try:
        yield lambda df: outer_context.copy().run(materialize, df)
    finally:
        _current_scope.reset(token)
        _delete_steps(scoped_steps)


def _delete_steps(steps: list[Folder]) -> None:
    for step in steps:
        step.file_system().delete(step.hadoop_path(), True)


@atexit.register
def _delete_unscoped_steps() -> None:
    # If the JVM has already shut down, the files can no longer be deleted.
    with suppress(Py4JError, ConnectionError):
        _delete_steps(_unscoped_steps)
