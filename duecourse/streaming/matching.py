"""Streaming jobs that match contacts with dues, regardless of arrival order.

A stream-stream join cannot retract a match and requires a watermark, so the two streams are
unioned instead and each micro-batch is merged into a table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.features.contacts import LABEL_COLUMNS, filter_dated_contacts
from duecourse.features.dues import filter_dated_dues, to_timed_dues
from duecourse.functions.times import truncate_to_day
from duecourse.functions.values import number, all_not_null
from duecourse.operators.grouping import aggregate_high_cardinality
from duecourse.operators.timeline import TimedTable, asof_join
from duecourse.plans.refresh import labels_in_reach, relabel
from duecourse.schema import CONTACTS, DUES
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize
from duecourse.storage.tables import COMPACT_AFTER, AppendTable, KeyedTable
from duecourse.streaming.base import UpdatingJob


class ContactLabels(UpdatingJob):
    """Label each contact with its next due, and update the label if an earlier due arrives."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = {name: CONTACTS[name] for name in ("contact_id", "lan", "created_at")}
        schema |= {name: DUES[name] for name in LABEL_COLUMNS}
        self._dues = AppendTable(
            folder / "dues", compact_after=COMPACT_AFTER, lookup="lan"
        )
        self._labels = KeyedTable(
            folder / "labels", ["contact_id"], schema, lookup="lan"
        )

    def prepare(self, contacts: DataFrame, dues: DataFrame) -> DataFrame:
        return contacts.select("contact_id", "lan", "created_at").unionByName(
            filter_dated_dues(dues).select("lan", *LABEL_COLUMNS),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        new_rows = materialize(batch)
        new_dues = new_rows.filter(all_not_null("due_id")).select("lan", *LABEL_COLUMNS)
        existing_labels = self._labels.read(before=tag, near=new_dues)
        _, affected_labels = run_concurrently(
            self.folder.spark,
            lambda: self._dues.append(new_dues, tag),
            lambda: materialize(labels_in_reach(existing_labels, new_dues)),
        )
        contacts = affected_labels.withColumn("is_new", F.lit(False)).unionByName(
            new_rows.filter(all_not_null("contact_id")).withColumn(
                "is_new", F.lit(True)
            )
        )
        relabelled = relabel(contacts, self._dues.read(near=contacts))
        self._labels.merge(relabelled.filter("is_new OR changed"), tag)

    def read(self) -> DataFrame:
        status = (
            F.when(~all_not_null("lan", "created_at"), "unusable")
            .when(all_not_null("due_id"), "labelled")
            .otherwise("pending")
        )
        return self._labels.read().withColumn("label_status", status).drop("created_at")


class UnworkedBounces(UpdatingJob):
    """Maintain an alert for each bounce with no contact within ``grace_period`` after its due time.

    The period is at least a day, so it contains a contact if and only if it contains the first or
    last contact of some day. Only those two timestamps are stored per account and day.
    """

    def __init__(self, folder: Folder, grace_period: timedelta = timedelta(hours=72)):
        if grace_period < timedelta(days=1):
            raise ValueError("the time allowed for a follow-up must be a day or longer")
        super().__init__(folder)
        self._grace = grace_period
        schema = {
            name: DUES[name] for name in ("due_id", "lan", "due_date", "bounce_pos")
        }
        self._contact_times = AppendTable(
            folder / "contact_times", compact_after=COMPACT_AFTER, lookup="lan"
        )
        self._alerts = KeyedTable(folder / "alerts", ["due_id"], schema, lookup="lan")

    def prepare(self, dues: DataFrame, contacts: DataFrame) -> DataFrame:
        bounces = (
            filter_dated_dues(dues)
            .filter(F.col("fl_bounce") == 1)
            .select(
                "due_id", "lan", "due_date", number("bounce_pos").alias("bounce_pos")
            )
        )
        contact_times = filter_dated_contacts(contacts).select("lan", "created_at")
        return bounces.unionByName(contact_times, allowMissingColumns=True)

    def process(self, batch: DataFrame, tag: str) -> None:
        new_rows = materialize(batch)
        time_bounds = F.array_distinct(
            F.array(F.min("created_at"), F.max("created_at"))
        )
        contacts = new_rows.filter(all_not_null("created_at")).withColumn(
            "day", truncate_to_day("created_at")
        )
        daily_bounds = aggregate_high_cardinality(
            contacts, ["lan", "day"], time_bounds.alias("edges")
        )
        self._contact_times.append(
            daily_bounds.select("lan", F.explode("edges").alias("worked_at")), tag
        )
        open_alerts, contact_times = run_concurrently(
            self.folder.spark,
            lambda: materialize(self._alerts.look_up(new_rows, before=tag)),
            lambda: materialize(self._contact_times.look_up(new_rows)),
        )
        new_bounces = new_rows.filter(all_not_null("due_id")).drop("created_at")
        bounces = open_alerts.withColumn("alerted", F.lit(True)).unionByName(
            new_bounces.withColumn("alerted", F.lit(False))
        )
        joined = asof_join(
            to_timed_dues(bounces),
            TimedTable(contact_times, "worked_at"),
            ["lan"],
            "forward",
        )
        is_followed_up = (
            F.col("worked_at") - F.col("due_date") <= self._grace
        ).eqNullSafe(True)
        alert_changes = joined.filter(is_followed_up == F.col("alerted"))
        self._alerts.merge(alert_changes, tag, remove=is_followed_up)

    def read(self) -> DataFrame:
        return self._alerts.read()
