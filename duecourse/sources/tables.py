"""Readers for the typed input tables, each stored as ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse import schema
from duecourse.storage.folder import Folder

TABLES = {
    "dues": schema.DUES,
    "contacts": schema.CONTACTS,
    "due_restatements": schema.RESTATEMENTS,
    "contact_feed": schema.CONTACT_FEED,
    "due_csv": schema.CSV_LINES,
    "contact_csv": schema.CSV_LINES,
    "followup_trial": schema.TRIAL,
    "window_plans": schema.WINDOW_PLANS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES``, raising if a declared column is missing or has the wrong type."""
    df = spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").pattern)
    return schema.require_columns(df, TABLES[name], name)


def read_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dues table, which has one row per instalment due."""
    return read_table(spark, data_dir, "dues")


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts table, which has one row per call, message or field visit."""
    return read_table(spark, data_dir, "contacts")
