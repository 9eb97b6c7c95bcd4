"""Exactly-once ingestion of contacts from a feed and from CSV files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import channel_or_other, is_customer_reached
from duecourse.functions.times import truncate_to_day, elapsed_units
from duecourse.functions.values import all_not_null, replace_nan_with_null
from duecourse.schema import CONTACT_FEED, CONTACT_FIELDS, CSV_LINES
from duecourse.sources.csv_export import CsvExport, loaded_rows, quarantined_lines
from duecourse.sources.text_lines import number_lines
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize
from duecourse.storage.tables import AppendTable, KeyedTable
from duecourse.streaming.base import AppendingJob, UpdatingJob, deduplicate_stream

# Size of the line ID range reserved for each batch of CSV files.
_LINE_IDS_PER_BATCH = 1 << 40

# Batches never read these append-only tables, so they can use a higher compaction threshold.
_COMPACT_LOGS_AFTER = 64


class ContactIngest(AppendingJob):
    """Deduplicate and store a contact feed, quarantining rows with no account or timestamp."""

    columns = {**CONTACT_FEED, "delay_seconds": "bigint", "status": "string"}
    partition_by = ("status",)

    def prepare(self, feed: DataFrame) -> DataFrame:
        delay = elapsed_units("created_at", "received_at", timedelta(seconds=1))
        status = F.when(all_not_null("lan", "created_at"), "accepted").otherwise(
            "quarantined"
        )
        return replace_nan_with_null(deduplicate_stream(feed, "contact_id")).select(
            *CONTACT_FEED, delay.alias("delay_seconds"), status.alias("status")
        )

    def read(self, status: str = "accepted") -> DataFrame:
        return super().read().filter(F.col("status") == status).drop("status")


class DailyContacts(UpdatingJob):
    """Count a feed's contacts per day and channel, and write late arrivals to a side table.

    Lateness compares each row's ``received_at`` with its ``created_at``, so it does not depend on
    the stream's progress.
    """

    def __init__(self, folder: Folder, late_threshold: timedelta = timedelta(hours=48)):
        super().__init__(folder)
        self._patience = late_threshold
        self.late_contacts = AppendTable(
            folder / "late", CONTACT_FEED, _COMPACT_LOGS_AFTER
        )
        key_schema = {"contact_day": "date", "channel": "string"}
        count_schema = dict.fromkeys(["on_time", "late", "answered"], "bigint")
        self._counts = KeyedTable(
            folder / "counts", list(key_schema), key_schema | count_schema
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(
            feed.select(*CONTACT_FEED).filter(all_not_null("created_at")), "contact_id"
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        contacts = materialize(batch)
        is_late = F.col("received_at") - F.col("created_at") > self._patience
        counts = contacts.groupBy(
            truncate_to_day("created_at").alias("contact_day"),
            channel_or_other().alias("channel"),
        ).agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.count_if(~is_late & is_customer_reached()).alias("answered"),
        )
        self.late_contacts.append(contacts.filter(is_late), tag)
        self._counts.add_up(counts, tag)

    def read(self) -> DataFrame:
        return self._counts.read()


class CsvIntake(UpdatingJob):
    """Ingest contact CSV files from a ``scan_text`` stream and record each file in a ledger.

    The ledger is committed last, so a listed file's rows and quarantined lines are already stored.
    ``identify`` optionally replaces the line IDs and file names with externally known ones.
    """

    LEDGER = {
        "file_name": "string",
        "loaded_lines": "bigint",
        "quarantined_lines": "bigint",
        "undated_lines": "bigint",
        "accounts": "bigint",
        "earliest": "timestamp_ntz",
        "latest": "timestamp_ntz",
    }

    def __init__(
        self, folder: Folder, identify: Callable[[DataFrame], DataFrame] | None = None
    ):
        super().__init__(folder)
        self._identify = identify
        parsed_schema = {
            **CSV_LINES,
            **CONTACT_FIELDS,
            "reason": "string",
            "status": "string",
        }
        self._lines = AppendTable(folder / "lines", parsed_schema, _COMPACT_LOGS_AFTER)
        self._ledger = AppendTable(folder / "ledger", self.LEDGER, _COMPACT_LOGS_AFTER)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def process(self, batch: DataFrame, tag: str) -> None:
        last_commit = self._ledger.state(before=tag)
        num_prior_commits = last_commit.number + 1 if last_commit else 0
        lines = number_lines(
            batch, first_id=num_prior_commits * _LINE_IDS_PER_BATCH + 1
        )
        if self._identify:
            lines = self._identify(lines)
        export = CsvExport(lines, CONTACT_FIELDS)
        stored_lines = self._lines.append(export.parsed(), tag)
        loaded_count = F.count_if(F.col("status") == "loaded")
        ledger_entries = (
            stored_lines.unionByName(export.files(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                loaded_count.alias("loaded_lines"),
                F.count("reason").alias("quarantined_lines"),
                (loaded_count - F.count("created_at")).alias("undated_lines"),
                F.count_distinct("lan").alias("accounts"),
                F.min("created_at").alias("earliest"),
                F.max("created_at").alias("latest"),
            )
        )
        self._ledger.append(ledger_entries, tag)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def contacts(self) -> DataFrame:
        """Return the typed contacts from all files loaded so far."""
        return loaded_rows(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all files loaded so far."""
        return quarantined_lines(self._lines.read())
