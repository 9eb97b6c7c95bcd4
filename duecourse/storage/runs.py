"""Output folders and manifests for resumable job runs."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.storage.folder import Folder
from duecourse.storage.scratch import new_scratch_folder


class RunMismatchError(ValueError):
    """Raised when an output folder belongs to a run with a different job, inputs or settings."""


def open_run(
    output: str | None, job: str, inputs: Sequence[DataFrame], **settings: object
) -> Folder:
    """Return the output folder for a run: ``output`` if given, otherwise a new scratch folder.

    A restarted run reuses completed tables, which is only safe for identical work. A manifest
    therefore records the job, its settings and a fingerprint of its input files, and mismatching
    runs are rejected. Transformations the caller applied to the inputs are not detected.
    """
    spark = inputs[0].sparkSession
    if not output:
        return new_scratch_folder(spark, job)
    folder = Folder(spark, output)
    settings = {name: str(value) for name, value in settings.items()}
    write_or_verify_manifest(
        folder / "_run.json",
        job=job,
        inputs=[_fingerprint_input_files(df) for df in inputs],
        **settings,
    )
    return folder


def write_or_verify_manifest(file: Folder, **expected: object) -> None:
    """Write the values to a JSON manifest or, if it already exists, verify that they match."""
    stored = file.create_once(lambda staging: staging.write_json(expected)).read_json()
    mismatched = sorted(
        key for key in expected | stored if expected.get(key) != stored.get(key)
    )
    if mismatched:
        raise RunMismatchError(
            f"{file.path} records a run that differs in {', '.join(mismatched)}"
        )


def _fingerprint_input_files(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a DataFrame's input files.

    Only the root paths are fetched into Python. Spark lists the files under them.
    """
    paths = [Folder(df.sparkSession, path).pattern for path in _get_root_paths(df)]
    files_df = df.sparkSession.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _get_root_paths(df: DataFrame) -> set[str]:
    def to_list(scala_seq: JavaObject) -> list[JavaObject]:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    leaves = to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    fs_relations = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        path.toString()
        for rel in fs_relations
        for path in to_list(rel.location().rootPaths())
    }
