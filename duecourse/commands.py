"""Entry points for scheduled runs. Unlike the jobs, they take a path for each input.

Commands with a ``store`` persist state there across runs and process deliveries incrementally.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duecourse.features.training import TRAINING_WINDOWS
from duecourse.functions.parsing import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS
from duecourse.operators.month_windows import WindowPlan
from duecourse.plans.feature_build import (
    build_from_csv,
    build_from_tables,
    describe_outputs,
)
from duecourse.plans.feature_store import FeatureStore
from duecourse.plans.refresh import ProfileStore
from duecourse.plans.restatements import DueStore
from duecourse.plans.version_history import DueHistory
from duecourse.plans.window_store import WindowStore
from duecourse.schema import (
    CONTACTS,
    DUES,
    RESTATEMENTS,
    Columns,
    to_ddl,
    require_columns,
)
from duecourse.sources.text_lines import scan_text
from duecourse.storage.deliveries import DeliveryLog
from duecourse.storage.folder import Folder
from duecourse.streaming.base import file_stream_reader
from duecourse.streaming.intake import CsvIntake


def build_csv(
    spark: SparkSession,
    dues: str,
    contacts: str,
    output: str,
    plan: WindowPlan = TRAINING_WINDOWS,
    text_accounts: bool = False,
    gaps_in_export: bool = False,
    ids_in_export: bool = False,
    day_first: bool = False,
    date_patterns: str | None = None,
    keep_undeclared: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Build all features from two CSV exports, each a file or a directory of files.

    --text-accounts reads account numbers as strings. --gaps-in-export and --ids-in-export read the
    four contact gap columns and the row ids from the files. --day-first parses 05/03/2024 as
    5 March, and --date-patterns adds semicolon-separated Spark datetime patterns.
    --keep-undeclared keeps columns outside the schema as strings, and --multi-line allows quoted
    fields to span lines.
    """
    extra_patterns = date_patterns.split(";") if date_patterns else []
    options = {
        "account_type": "string" if text_accounts else "bigint",
        "gaps_in_export": gaps_in_export,
        "ids_in_export": ids_in_export,
        "date_forms": (
            *(DAY_FIRST_FORMATS if day_first else MONTH_FIRST_FORMATS),
            *extra_patterns,
        ),
        "keep_undeclared": keep_undeclared,
        "multi_line": multi_line,
    }
    return describe_outputs(
        build_from_csv(spark, dues, contacts, output, plan, **options), plan
    )


def build_tables(
    spark: SparkSession,
    dues: str,
    contacts: str,
    output: str,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Build all features from two Parquet tables."""
    tables = build_from_tables(
        spark.read.parquet(dues), spark.read.parquet(contacts), output, plan
    )
    return describe_outputs(tables, plan)


def roll_windows(
    spark: SparkSession, dues: str, store: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Roll the per-window profile store to the given windows, computing only the new ones."""
    window_store = WindowStore(Folder(spark, store))
    window_store.roll_to(spark.read.parquet(dues), plan)
    return window_store.read().groupBy("window_key", "run_no").count()


def restate_dues(
    spark: SparkSession, dues: str, restatements: str, store: str, tag: str
) -> DataFrame:
    """Apply one delivery of restatements to the stored dues and refresh the affected profiles.

    --dues seeds the store on the first run. --tag is the idempotency key: a delivery is applied
    only once, and reusing a tag with different restatements is rejected. Any interrupted delivery
    is completed first.
    """
    seed_df = require_columns(spark.read.parquet(dues), DUES, "dues")
    messages = require_columns(
        spark.read.parquet(restatements), RESTATEMENTS, "restatements"
    )
    store_dir = Folder(spark, store)
    due_store = DueStore(store_dir / "dues").create(seed_df)
    profile_store = ProfileStore(store_dir / "profiles").create(seed_df)

    def apply_delivery(name: str, messages: DataFrame) -> None:
        profile_store.refresh(due_store.apply(messages, name), name)

    DeliveryLog(store_dir / "deliveries", apply_delivery).apply(tag, messages=messages)
    return profile_store.table.read()


def refresh_features(
    spark: SparkSession,
    dues: str,
    contacts: str,
    store: str,
    tag: str,
    restatements: str | None = None,
    feed: str | None = None,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Apply one delivery of restatements, new contacts or both to all eight feature store tables.

    --dues and --contacts seed the store on the first run. --tag works as in restate_dues.
    """

    def read_or_empty(path: str | None, columns: Columns) -> DataFrame:
        return (
            spark.read.parquet(path)
            if path
            else spark.read.schema(to_ddl(columns)).parquet()
        )

    feature_store = FeatureStore(Folder(spark, store), plan)
    feature_store.create(spark.read.parquet(dues), spark.read.parquet(contacts))
    feature_store.deliver(
        tag, read_or_empty(restatements, RESTATEMENTS), read_or_empty(feed, CONTACTS)
    )
    return describe_outputs(feature_store.read(), plan)


def dues_known_at(spark: SparkSession, history: str, time: str) -> DataFrame:
    """Return the dues as of an ISO date or timestamp, from the due_version_history table."""
    return DueHistory(Folder(spark, history)).known_at(datetime.fromisoformat(time))


def load_arrivals(spark: SparkSession, inbox: str, store: str) -> DataFrame:
    """Ingest contact CSV files added to a directory since the last run and return the load log."""
    intake = CsvIntake(Folder(spark, store))
    intake.catch_up(scan_text(file_stream_reader(spark), inbox))
    return intake.read()
