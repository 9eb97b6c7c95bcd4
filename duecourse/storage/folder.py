"""A folder on any Hadoop file system, with atomic table writes.

Output is written to a hidden staging path and then renamed, so the file system must support atomic
renames, as HDFS and POSIX file systems do. Existing data is never overwritten.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecourse.storage.writing import write_parquet

_SCHEMA_FILE = "_schema.json"

# As in Spark, a leading underscore marks a name as hidden unless it is a partition directory.
_HIDDEN_FILE_PATTERN = re.compile(r"\.|_[^=]*$")


@dataclass(frozen=True)
class Folder:
    """A path bound to a SparkSession. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The glob-escaped path for Spark readers, which treat ``[`` and ``*`` as wildcards."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.file_system().exists(self.hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        entries = (
            self.file_system().listStatus(self.hadoop_path()) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not _HIDDEN_FILE_PATTERN.match(name))

    def last_name(self) -> str | None:
        """Return the last entry name not starting with ``_`` or ``.``.

        Only that entry is fetched from the JVM.
        """
        visible_glob = Folder(self.spark, f"{self.pattern}/[^_.]*")
        entries = self.file_system().globStatus(visible_glob.hadoop_path())
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self.file_system().getContentSummary(self.hadoop_path()).getLength()

    def make(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        self.file_system().mkdirs(self.hadoop_path())
        return self

    def move_to(self, target: Folder) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target._parent().make()
        if not self.file_system().rename(self.hadoop_path(), target.hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Unless this path exists, run ``write_fn`` on a staging path and rename it into place."""
        if not self.exists():
            staging = self._parent() / f"_staged-{uuid.uuid4().hex}"
            write_fn(staging)
            staging.move_to(self)
        return self

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet unless this path already exists, and return the stored table."""

        def write_table(staging: Folder) -> None:
            write_parquet(df, staging.path, partition_by)
            # An empty partitioned table has no data files to infer the schema from.
            (staging / _SCHEMA_FILE).write_json(df.schema.jsonValue())

        return self.create_once(write_table).read()

    def read(self) -> DataFrame:
        """Read the table written by ``publish``."""
        return self.spark.read.schema(self.schema()).parquet(self.pattern)

    def schema(self) -> StructType:
        """Return the schema of the table written by ``publish``."""
        return StructType.fromJson((self / _SCHEMA_FILE).read_json())

    def write_json(self, value: object) -> None:
        """Write a small JSON document to a new file at this path."""
        stream = self.file_system().create(self.hadoop_path(), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read the JSON document at this path."""
        stream = self.file_system().open(self.hadoop_path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def hadoop_path(self) -> JavaObject:
        """Return this path as a Hadoop ``Path`` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def file_system(self) -> JavaObject:
        """Return the Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _parent(self) -> Folder:
        qualified_path = self.file_system().makeQualified(self.hadoop_path())
        return Folder(self.spark, qualified_path.getParent().toString())
