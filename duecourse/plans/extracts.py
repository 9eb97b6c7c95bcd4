"""Chronological extracts with sequence numbers, for case review and export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import CONTACT_ORDER, is_channel
from duecourse.features.point_in_time import union_account_events
from duecourse.functions.times import is_between_dates
from duecourse.functions.values import to_flag, all_not_null
from duecourse.operators.ordered import OrderedGroups, row_number, running_sum


def extract_channel_log(
    contacts: DataFrame, channel: str, start_date: date, end_date: date
) -> DataFrame:
    """Return a channel's contacts in an inclusive date range, numbered across all accounts."""
    filtered = contacts.filter(
        is_channel(channel) & is_between_dates("created_at", start_date, end_date)
    )
    return OrderedGroups.of(filtered, ["type"], CONTACT_ORDER).annotate(
        filtered, seq_no=row_number()
    )


def merge_histories(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Merge each account's dues and contacts into one timeline with sequence numbers.

    Contacts sort first on equal timestamps, consistent with matching a contact to its next due.
    """
    detail = F.coalesce("due_level_tenor_type", "type").alias("detail")
    events = (
        union_account_events(dues, contacts)
        .df.filter(all_not_null("lan"))
        .select("lan", "kind", "source_id", "event_time", detail)
        .withColumn("is_due", to_flag(F.col("kind") == "due"))
    )
    numbered = OrderedGroups.of(
        events, ["lan"], ["event_time", "is_due", "source_id"]
    ).annotate(
        events,
        seq_no=row_number(),
        dues_before=running_sum("is_due").then(
            lambda due_count: due_count - F.col("is_due")
        ),
    )
    return numbered.select(
        "lan", "seq_no", "kind", "source_id", "event_time", "detail", "dues_before"
    )
