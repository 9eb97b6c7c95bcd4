"""Contact-level features: time since previous contacts and as-of joins to dues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.features.dues import to_timed_dues
from duecourse.functions.times import elapsed_days
from duecourse.functions.values import equals_or_false, all_not_null
from duecourse.operators.ordered import OrderedGroups, Scan, first_after, last_before
from duecourse.operators.sequences import gap_days, gap_days_among
from duecourse.operators.skew import many_to_many_join
from duecourse.operators.timeline import (
    EVENT,
    TimedTable,
    asof_join,
    nearest_event,
    scan_timeline,
)
from duecourse.schema import CALL, CHANNELS, FIELD_VISIT, OUTBOUND, REACHED, SMS

CONTACT_ORDER = ("created_at", "contact_id")

# Maps each gap column to the channel it is computed over; None means all contacts.
GAP_CHANNELS = {
    "time_since_last_contact": None,
    "time_since_last_call": CALL,
    "time_since_last_sms": SMS,
    "time_since_last_disposition_event": FIELD_VISIT,
}

LABEL_FLAGS = ("fl_bounce_tp3", "fl_bounce_tp5")
LABEL_COLUMNS = ("due_id", "due_date", *LABEL_FLAGS)


def is_channel(channel: str | None) -> Column:
    """Return true for contacts on ``channel``, or for all contacts if it is ``None``."""
    return F.lit(True) if channel is None else F.col("type") == channel


def channel_or_other() -> Column:
    """Return the contact's channel, mapping unknown or null types to ``OTHER``."""
    return F.when(F.col("type").isin(*CHANNELS), F.col("type")).otherwise("OTHER")


def is_outbound_call() -> Column:
    """Return true for outbound collection calls."""
    return is_channel(CALL) & (F.col("call_type") == OUTBOUND)


def is_customer_reached() -> Column:
    """Return true if the customer was reached and false otherwise, never null."""
    return equals_or_false("contact_category", REACHED)


def filter_dated_contacts(contacts: DataFrame) -> DataFrame:
    """Keep contacts with a non-null account and timestamp."""
    return contacts.filter(all_not_null("lan", "created_at"))


def to_timed_contacts(contacts: DataFrame) -> TimedTable:
    """Wrap contacts as a ``TimedTable`` for temporal joins."""
    return TimedTable(contacts, *CONTACT_ORDER)


def group_contacts_by_account(contacts: DataFrame) -> OrderedGroups:
    """Group contacts by account, ordered by timestamp (nulls last), then by id."""
    return OrderedGroups.of(contacts, ["lan"], CONTACT_ORDER)


def _build_gap_scans() -> dict[str, Scan]:
    return {
        name: gap_days_among("created_at", is_channel(channel))
        for name, channel in GAP_CHANNELS.items()
    }


def with_contact_gaps(contacts: DataFrame) -> DataFrame:
    """Add the days since the account's previous contact, overall and on the contact's channel."""
    return group_contacts_by_account(contacts).annotate(contacts, **_build_gap_scans())


def with_next_due(
    contacts: DataFrame, dues: DataFrame, columns: Sequence[str] = LABEL_FLAGS
) -> DataFrame:
    """Label each contact with the id, date and ``columns`` of the first due at or after it.

    Compares full timestamps: a call at 09:00 on the day of a midnight due matches the next due.
    """
    labels = to_timed_dues(dues.select("lan", "due_id", "due_date", *columns))
    return asof_join(to_timed_contacts(contacts), labels, ["lan"], "forward")


def with_nearest_due(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """Add the id and date of the account's nearest due, past or future. Ties go to the earlier."""
    due_dates = to_timed_dues(dues.select("lan", "due_id", "due_date"))
    return asof_join(to_timed_contacts(contacts), due_dates, ["lan"], "nearest")


def with_previous_due(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """Add the latest due at or before each contact, its outcome flags, and the days since it."""
    outcomes_df = dues.select(
        "lan",
        "due_id",
        "due_date",
        F.col("fl_bounce").alias("due_fl_bounce"),
        F.col("fl_unresolved").alias("due_fl_unresolved"),
    )
    joined_df = asof_join(
        to_timed_contacts(contacts), to_timed_dues(outcomes_df), ["lan"], "backward"
    )
    return joined_df.withColumn(
        "days_since_due", elapsed_days("due_date", "created_at")
    )


def enrich_contacts(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """Add contact gaps, the nearest due and the next-due label using one sort instead of three.

    ``due_date_x`` is the nearest due's date and ``due_date_y`` is the next due's. Gap columns
    already present in ``contacts`` are not recomputed.
    """
    scans = {
        name: scan
        for name, scan in _build_gap_scans().items()
        if name not in contacts.columns
    }
    scans |= {"_before": last_before(EVENT), "_next": first_after(EVENT)}
    labels = to_timed_dues(dues.select("lan", *LABEL_COLUMNS))
    scanned_df = scan_timeline(
        to_timed_contacts(contacts), labels, ["lan"], scans, events_first=False
    )

    contact_ts = F.col("created_at")
    next_due = F.col("_next")
    nearest_due = F.when(
        contact_ts.isNotNull(),
        nearest_event(contact_ts, F.col("_before"), next_due, "due_date"),
    )
    due_cols = {
        "due_date_x": nearest_due["due_date"],
        "due_id": next_due["due_id"],
        "due_date_y": next_due["due_date"],
        **{name: next_due[name] for name in LABEL_FLAGS},
    }
    return scanned_df.withColumns(due_cols).drop("_before", "_next")


def join_call_gaps(contacts: DataFrame) -> DataFrame:
    """Join each contact to the gap of every call with the same account and timestamp.

    This is a plain left join, so simultaneous calls fan out rows; skewed join keys are spread
    across tasks. Use ``with_contact_gaps`` to keep one row per contact.
    """
    calls_df = filter_dated_contacts(contacts).filter(is_channel(CALL))
    gaps_df = (
        group_contacts_by_account(calls_df)
        .annotate(calls_df, time_since_last_call=gap_days("created_at"))
        .select(
            "lan",
            "created_at",
            F.col("contact_id").alias("call_id"),
            "time_since_last_call",
        )
    )
    return many_to_many_join(contacts, gaps_df, ["lan", "created_at"], "left")
