"""Account profiles: 23 repayment features and 19 collection contact features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse import schema
from duecourse.features.contacts import with_contact_gaps
from duecourse.features.dues import enrich_dues
from duecourse.functions.values import (
    to_flag,
    alias_columns,
    number,
    all_not_null,
    mean_or_zero,
    safe_divide,
)

# Due columns that are averaged into avg_<name> features.
DUE_MEASURES = (
    "mob_due",
    "pre_due_pos",
    "due_loan_count",
    "monthend_pos",
    "bounce_pos",
    "unresolved_pos",
    "current_bounce_pos",
    "current_unresolved_pos",
    "emi_amount_expected_retro",
    "bounce_tp3_pos",
    "bounce_tp5_pos",
    "current_monthend_pos",
    "proportion_of_payment",
    "credit_utilization",
)

# Due flags whose rates become prop_<name> features.
DUE_FLAGS = (
    "fl_bounce",
    "fl_unresolved",
    "fl_current_due",
    "fl_bounce_tp3",
    "fl_bounce_tp5",
)

# Contact count features: feature name -> (column, value to count).
CHANNEL_COUNTS = {
    "call_count": ("type", schema.CALL),
    "sms_count": ("type", schema.SMS),
    "field_count": ("type", schema.FIELD_VISIT),
}
RESPONSE_COUNTS = {
    "answered": ("contact_category", schema.REACHED),
    "not_answered": ("contact_category", schema.NOT_REACHED),
    "pos_response": ("response_sentiment", schema.POSITIVE),
    "neg_response": ("response_sentiment", schema.NEGATIVE),
    "neu_response": ("response_sentiment", schema.NEUTRAL),
    "unknown_response": ("response_sentiment", schema.UNCLASSIFIED),
}

# Contact gap features: feature name -> gap column to average.
GAP_MEANS = {
    "avg_time_between_calls": "time_since_last_call",
    "avg_time_between_sms": "time_since_last_sms",
    "avg_time_between_field": "time_since_last_disposition_event",
    "avg_time_between_all": "time_since_last_contact",
}

# Channel share features: feature name -> channel count to divide by total contacts.
CHANNEL_SHARES = {
    "call_frequency": "call_count",
    "sms_frequency": "sms_count",
    "field_frequency": "field_count",
}

DUE_FEATURES = (
    "avg_duration_between_dues",
    "num_pl_streaks",
    "avg_pl_streak_length",
    "total_num_dues",
    *(f"avg_{name}" for name in DUE_MEASURES),
    *(f"prop_{name}" for name in DUE_FLAGS),
)
CONTACT_FEATURES = (
    *CHANNEL_COUNTS,
    "total_contacts",
    *RESPONSE_COUNTS,
    *GAP_MEANS,
    "avg_call_duration",
    *CHANNEL_SHARES,
    "is_message_only",
)
FEATURES = (*DUE_FEATURES, *CONTACT_FEATURES)


def flag_rate_aggregates(flags: Sequence[str]) -> dict[str, Column]:
    """Return ``prop_<flag>`` aggregates: the mean of non-null values, or 0.0 if there are none."""
    return {f"prop_{name}": mean_or_zero(name) for name in flags}


def due_aggregates() -> dict[str, Column]:
    """Return ``DUE_FEATURES`` aggregates over enriched dues. Streaks are counted at their last row."""
    is_streak_end = F.col("is_pl_streak_end") == 1
    return {
        "avg_duration_between_dues": F.avg("time_since_last_due"),
        "num_pl_streaks": F.count_if(is_streak_end),
        "avg_pl_streak_length": F.avg(
            F.when(is_streak_end, F.col("current_pl_streak"))
        ),
        "total_num_dues": F.count("due_date"),
        **{f"avg_{name}": F.avg(number(name)) for name in DUE_MEASURES},
        **flag_rate_aggregates(DUE_FLAGS),
    }


def profile_dues(
    enriched_dues: DataFrame,
    within: Sequence[str] = (),
    streak_count: Literal["ends", "rows"] = "ends",
) -> DataFrame:
    """Compute ``DUE_FEATURES``, grouped by account and any additional ``within`` columns.

    ``streak_count="rows"`` sets ``num_pl_streaks`` to the number of dues, for compatibility with
    models trained on that definition.
    """
    aggregates = due_aggregates()
    if streak_count == "rows":
        aggregates["num_pl_streaks"] = F.count("*")
    elif streak_count != "ends":
        raise ValueError(f"streak_count must be 'ends' or 'rows', not {streak_count!r}")
    return (
        enriched_dues.filter(all_not_null("lan"))
        .groupBy(*within, "lan")
        .agg(*alias_columns(aggregates))
    )


def contact_count_aggregates() -> dict[str, Column]:
    """Return the ten contact count aggregates. They are additive, so partial results can be summed."""
    categories = CHANNEL_COUNTS | RESPONSE_COUNTS
    counts = {
        name: F.count_if(F.col(column) == value)
        for name, (column, value) in categories.items()
    }
    return counts | {"total_contacts": F.count("type")}


def with_channel_mix(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add channel shares and ``is_message_only``, then select the keys and ``CONTACT_FEATURES``.

    Unknown channels are included in the total, so shares can sum to less than 1. An account with
    no calls or field visits is flagged as message-only even if it has no messages.
    """
    channel_mix = {
        name: safe_divide(count_col, "total_contacts")
        for name, count_col in CHANNEL_SHARES.items()
    }
    channel_mix["is_message_only"] = to_flag(
        F.col("call_count") + F.col("field_count") == 0
    )
    return totals.withColumns(channel_mix).select(*keys, *CONTACT_FEATURES)


def profile_contacts(
    contacts_with_gaps: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``CONTACT_FEATURES``, grouped by account and any additional ``within`` columns."""
    keys = [*within, "lan"]
    mean_cols = GAP_MEANS | {"avg_call_duration": "call_duration"}
    means = {name: F.avg(number(column)) for name, column in mean_cols.items()}
    totals = (
        contacts_with_gaps.filter(all_not_null("lan"))
        .groupBy(*keys)
        .agg(*alias_columns(contact_count_aggregates() | means))
    )
    return with_channel_mix(totals, keys)


def profile_accounts(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every account in either table, with nulls for the missing side."""
    due_profiles = profile_dues(enrich_dues(dues))
    return due_profiles.join(
        profile_contacts(with_contact_gaps(contacts)), "lan", "full"
    )


def get_distinct_accounts(df: DataFrame) -> DataFrame:
    """Return the distinct non-null account IDs."""
    return df.filter(all_not_null("lan")).select("lan").distinct()


def compute_account_coverage(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each account's row counts, source tables, and first and last activity times."""
    due_events = dues.select(
        "lan", F.col("due_date").alias("seen"), F.lit(True).alias("is_due")
    )
    contact_events = contacts.select("lan", "created_at", F.lit(False))
    due_rows = F.count_if("is_due")
    contact_rows = F.count_if(~F.col("is_due"))
    coverage = F.when(due_rows == 0, "contacts_only").when(
        contact_rows == 0, "dues_only"
    )
    return (
        due_events.union(contact_events)
        .filter(all_not_null("lan"))
        .groupBy("lan")
        .agg(
            due_rows.alias("due_rows"),
            contact_rows.alias("contact_rows"),
            coverage.otherwise("both").alias("coverage"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
