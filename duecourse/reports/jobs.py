"""Job entry points that build reports from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecourse.features.profiles import profile_accounts
from duecourse.features.training import TRAINING_WINDOWS
from duecourse.operators.month_windows import WindowPlan, expand_plans
from duecourse.reports import (
    delinquency,
    dialling,
    effort,
    portfolio,
    screening,
    sketches,
    trial,
    windows,
)
from duecourse.sources.tables import read_contacts, read_dues, read_table
from duecourse.storage.runs import open_run


def monthly_bounce_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly count and value of dues that bounce, stay unpaid and end unresolved."""
    return portfolio.bounce_funnel(read_dues(spark, data_dir))


def segment_bounce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of bounce rates and exposure by bureau grade, tenor type and credit band."""
    return portfolio.segment_cube(read_dues(spark, data_dir))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative bad rate of each monthly account cohort by cohort age."""
    return portfolio.cohort_curves(read_dues(spark, data_dir))


def account_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly panel per account, forward-filling balances over unbilled months."""
    return portfolio.monthly_panel(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly transition rates between the repayment states of consecutive dues."""
    return delinquency.monthly_roll_rates(read_dues(spark, data_dir))


def roll_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the distribution of accounts across repayment states over the next twelve dues."""
    return delinquency.forecast_states(read_dues(spark, data_dir))


def bounce_spell_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long spells of bounced dues last, accounting for right-censoring."""
    return delinquency.spell_survival(read_dues(spark, data_dir))


def streak_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rates by pay-later streak position to check if streaks predict risk."""
    return delinquency.streak_risk(read_dues(spark, data_dir))


def due_contact_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every due with its outcome and the collection effort that led up to it."""
    return effort.effort_per_due(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def contact_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next due's bounce rates by contact channel, sentiment and lead time."""
    return effort.outcomes_by_contact(
        read_contacts(spark, data_dir), read_dues(spark, data_dir)
    )


def bounce_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each bounce to the first attempted and first answered contact."""
    return effort.response_times(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def promise_keeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each promise to pay was followed by a confirmed, on-time payment."""
    return effort.evaluate_promises(read_contacts(spark, data_dir))


def collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top 100 unresolved balances and when each customer was last reached."""
    return effort.monthly_worklist(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def unanswered_call_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unanswered call streaks per account to find customers who stopped answering."""
    return dialling.unanswered_streaks(read_contacts(spark, data_dir))


def call_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's peak rolling-week outbound call count with the limit of seven."""
    return dialling.peak_call_volumes(read_contacts(spark, data_dir))


def call_hour_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outbound call answer rates by weekday and hour."""
    return dialling.answer_rates_by_hour(read_contacts(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, delay and success of transitions between messages, calls and visits."""
    return dialling.channel_transition_stats(read_contacts(spark, data_dir))


def followup_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each follow-up's repayment uplift in the randomised trial, overall and by grade."""
    bounces = read_table(spark, data_dir, "followup_trial")
    return trial.trial_effects(bounces, read_dues(spark, data_dir))


def window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each stored plan into its windows, with their labels and bounds."""
    return expand_plans(read_table(spark, data_dir, "window_plans"))


def plan_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dues, contacts and accounts in every window of every stored plan."""
    plans = read_table(spark, data_dir, "window_plans")
    return windows.count_plan_windows(
        plans, read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )


def window_drift(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Measure the drift of billing metrics in later training windows relative to the first."""
    return windows.population_stability(read_dues(spark, data_dir), plan)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the 42 account features to find redundant and predictive ones."""
    profiles = profile_accounts(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )
    return screening.feature_correlations(profiles)


def attribute_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score borrower and bill attributes by information value for dues unpaid after five days."""
    return screening.information_values(read_dues(spark, data_dir))


def approx_window_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Save daily sketches of the accounts contacted, and estimate each window's reach from them."""
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, "approx_window_reach", [contacts])
    return sketches.reach_in_windows(
        (run / "daily").publish(sketches.daily_reach(contacts)), plan
    )


def approx_due_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the due metrics per tenor type, for binning and outlier capping."""
    return sketches.measure_quantiles(read_dues(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of a month's contacts, a sign of pooling or over-dialling."""
    return sketches.heavy_hitter_accounts(read_contacts(spark, data_dir))


def approx_bounce_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of months, estimate the number of accounts that bounced in both."""
    return sketches.bounce_overlap(read_dues(spark, data_dir))
