"""Jobs that compute features from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.features.contacts import (
    join_call_gaps,
    enrich_contacts,
    with_contact_gaps,
    with_nearest_due,
    with_next_due,
    with_previous_due,
)
from duecourse.features.dues import (
    DUE_SEQUENCE_COLUMNS,
    LOAD_ORDER,
    group_dues_by_account,
    enrich_dues,
    summarize_tenor_runs,
)
from duecourse.features.point_in_time import with_prior_history
from duecourse.features.profiles import (
    compute_account_coverage,
    get_distinct_accounts,
    profile_contacts,
    profile_dues,
)
from duecourse.features.training import TRAINING_WINDOWS
from duecourse.operators.month_windows import (
    WindowPlan,
    assign_windows,
    transform_per_window,
)
from duecourse.sources.tables import read_contacts, read_dues

_CONTACT = ("contact_id", "lan", "created_at")


def due_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each due with the days since the previous one and its pay-later streak position."""
    enriched_df = enrich_dues(read_dues(spark, data_dir))
    return enriched_df.select("due_id", "lan", "due_date", *DUE_SEQUENCE_COLUMNS)


def tenor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's history as alternating runs of pay-later and other dues."""
    return summarize_tenor_runs(read_dues(spark, data_dir))


def contact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with the days since the previous one, overall and on its channel."""
    return with_contact_gaps(read_contacts(spark, data_dir).select(*_CONTACT, "type"))


def call_gap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each contact to the gap of every call with the same account and timestamp."""
    joined_df = join_call_gaps(read_contacts(spark, data_dir).select(*_CONTACT, "type"))
    return joined_df.select(
        "contact_id", "call_id", "lan", "created_at", "type", "time_since_last_call"
    )


def contact_next_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with the account's next due and whether that due remained unpaid."""
    contacts = read_contacts(spark, data_dir).select(*_CONTACT)
    return with_next_due(contacts, read_dues(spark, data_dir))


def contact_nearest_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with the account's nearest due, before or after it."""
    contacts = read_contacts(spark, data_dir).select(*_CONTACT)
    return with_nearest_due(contacts, read_dues(spark, data_dir))


def contact_previous_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with the account's most recent due and the days since its due date."""
    contacts = read_contacts(spark, data_dir).select(*_CONTACT)
    return with_previous_due(contacts, read_dues(spark, data_dir))


def contact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact with its gaps, nearest due and next-due label, using a single sort."""
    contacts = read_contacts(spark, data_dir).select(*_CONTACT, "type")
    return enrich_contacts(contacts, read_dues(spark, data_dir))


def due_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 23 repayment features per account: gaps, streaks, balances and bounce rates."""
    return profile_dues(enrich_dues(read_dues(spark, data_dir)))


def legacy_due_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repayment features in load order, counting streaks as rows, to validate a migration.

    Streaks never span accounts here. If the legacy streak counter ran over the whole export,
    ``avg_pl_streak_length`` is comparable only when that export was grouped by account.
    """
    dues = read_dues(spark, data_dir)
    return profile_dues(
        enrich_dues(dues, group_dues_by_account(dues, LOAD_ORDER)), streak_count="rows"
    )


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 contact features per account: channel mix, reach, sentiment and gaps."""
    return profile_contacts(with_contact_gaps(read_contacts(spark, data_dir)))


def billed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts that have at least one due."""
    return get_distinct_accounts(read_dues(spark, data_dir))


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether accounts have dues, contacts or both, to find orphans and uncontacted ones."""
    return compute_account_coverage(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def window_due_profile(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Compute repayment features per window and account, using full-history gaps and streaks."""
    windowed_df = assign_windows(
        enrich_dues(read_dues(spark, data_dir)), "due_date", plan
    )
    return profile_dues(windowed_df, within=["window_key"])


def window_contact_profile(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Compute contact features per window and account, using full-history gaps."""
    windowed_df = assign_windows(
        with_contact_gaps(read_contacts(spark, data_dir)), "created_at", plan
    )
    return profile_contacts(windowed_df, within=["window_key"])


def window_local_due_features(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Compute due gaps and streaks independently per window, ignoring rows outside it."""
    dues = read_dues(spark, data_dir).select(
        "due_id", "lan", "due_date", "due_level_tenor_type"
    )
    per_window_df = transform_per_window(dues, "due_date", plan, enrich_dues)
    return per_window_df.select("window_key", "due_id", "lan", *DUE_SEQUENCE_COLUMNS)


def due_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each due from prior events only, to avoid data leakage."""
    history_df = with_prior_history(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )
    return history_df.select(
        "due_id",
        "lan",
        "due_date",
        "prior_dues",
        "prior_bounce_rate",
        "days_since_bounce",
        "contacts_30d",
        "answered_30d",
        "last_sentiment",
    )
