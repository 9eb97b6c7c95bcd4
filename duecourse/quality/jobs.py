"""Data quality jobs for the tables in a data directory. Any files are written under ``output``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecourse.features.training import TRAINING_WINDOWS
from duecourse.operators.month_windows import WindowPlan
from duecourse.operators.skew import repartition_to_cores
from duecourse.quality.csv_audits import audit_cells, audit_date_forms
from duecourse.quality.order_audits import compare_load_order, measure_leakage
from duecourse.quality.repeats import deduplicate_rows, map_dropped_duplicates
from duecourse.quality.validation import (
    validate_contacts,
    validate_dues,
    write_validated,
    list_violations,
)
from duecourse.schema import CONTACT_FIELDS, DUE_FIELDS, Columns
from duecourse.sources.csv_export import CsvExport
from duecourse.sources.tables import read_contacts, read_dues, read_table
from duecourse.storage.folder import Folder
from duecourse.storage.runs import open_run


def due_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split dues into valid and invalid rows, and return every rule violation."""
    dues = read_dues(spark, data_dir)
    run = open_run(output, "due_validation", [dues])
    return list_violations(write_validated(validate_dues(dues), run / "dues"), "due_id")


def contact_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split contacts into valid and invalid rows, and return every rule violation."""
    contacts = read_contacts(spark, data_dir)
    dues = read_dues(spark, data_dir)
    run = open_run(output, "contact_validation", [contacts, dues])
    validated = write_validated(validate_contacts(contacts, dues), run / "contacts")
    return list_violations(validated, "contact_id")


def contact_repeat_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate identical contacts and record which ids were dropped for each retained row."""
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, "contact_repeat_removal", [contacts])
    deduplicated = _run_deduplication(contacts, "contact_id", CONTACT_FIELDS, run)
    return deduplicated.select("contact_id", "lan", "created_at", "type", "copies")


def due_repeat_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate identical dues, since duplicates inflate streaks and reduce mean gaps."""
    dues = read_dues(spark, data_dir)
    run = open_run(output, "due_repeat_removal", [dues])
    deduplicated = _run_deduplication(dues, "due_id", DUE_FIELDS, run)
    return deduplicated.select("due_id", "lan", "due_date", "copies")


def due_load_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gaps and streaks computed in load order with those computed in time order."""
    return compare_load_order(read_dues(spark, data_dir))


def window_leakage_audit(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Measure data leakage into each training window from events after its end."""
    return measure_leakage(
        read_dues(spark, data_dir), read_contacts(spark, data_dir), plan
    )


def csv_date_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date formats per exported file to detect day-first dates parsed as month-first."""
    return _audit_exports(spark, data_dir, audit_date_forms)


def csv_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values loaded as null per exported file and column, broken down by cause."""
    return _audit_exports(spark, data_dir, lambda export, _: audit_cells(export))


def _run_deduplication(
    df: DataFrame, id_col: str, fields: Columns, run: Folder
) -> DataFrame:
    deduplicated = (run / "kept").publish(deduplicate_rows(df, id_col, fields))
    (run / "dropped").publish(map_dropped_duplicates(df, deduplicated, id_col, fields))
    return deduplicated


def _audit_exports(
    spark: SparkSession, data_dir: str, audit: Callable[[CsvExport, str], DataFrame]
) -> DataFrame:
    dues = CsvExport(
        repartition_to_cores(read_table(spark, data_dir, "due_csv")), DUE_FIELDS
    )
    contacts = CsvExport(
        repartition_to_cores(read_table(spark, data_dir, "contact_csv")), CONTACT_FIELDS
    )

    def add_export_name(name: str, report: DataFrame) -> DataFrame:
        return report.select(F.lit(name).alias("export_name"), "*")

    return add_export_name("dues", audit(dues, "due_date")).unionByName(
        add_export_name("contacts", audit(contacts, "created_at"))
    )
