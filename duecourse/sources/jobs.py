"""Ingestion jobs for the archived CSV exports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.schema import CONTACT_FIELDS, DUE_FIELDS, Columns
from duecourse.sources.csv_export import CsvExport, loaded_rows
from duecourse.sources.line_archive import LineArchive
from duecourse.sources.tables import read_table
from duecourse.storage.runs import open_run
from duecourse.storage.scratch import temporary_steps


def due_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dues export into a typed table, quarantining malformed lines."""
    return _load(
        read_table(spark, data_dir, "due_csv"), DUE_FIELDS, "due_csv_load", output
    )


def contact_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the contacts export into a typed table, quarantining malformed lines."""
    archived = read_table(spark, data_dir, "contact_csv")
    return _load(archived, CONTACT_FIELDS, "contact_csv_load", output)


@temporary_steps()
def _load(
    archived: DataFrame, fields: Columns, job: str, output: str | None
) -> DataFrame:
    run_dir = open_run(output, job, [archived])
    lines = LineArchive(archived).through_files(run_dir / "files")
    return loaded_rows(CsvExport(lines, fields).publish(run_dir / "table"))
