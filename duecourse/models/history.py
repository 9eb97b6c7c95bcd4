"""Point-in-time account history features for the event-level models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse import schema
from duecourse.features.contacts import is_customer_reached
from duecourse.features.point_in_time import union_account_events
from duecourse.functions.times import truncate_to_month
from duecourse.functions.values import clip, to_flag, all_not_null
from duecourse.models.terms import (
    clipped_terms,
    log_odds_terms,
    log_terms,
    one_hot_terms,
)
from duecourse.operators.timeline import TimedTable, RunningTotal, with_history

DUE_HISTORY_TERMS = [
    *log_terms("past_dues", 100),
    *log_odds_terms("past_bounces", "past_dues"),
    *log_odds_terms("past_unpaid", "past_settled"),
    *log_odds_terms("past_unresolved", "past_settled"),
    *clipped_terms("try_divide(past_bounces, past_dues)"),
    *clipped_terms("try_divide(past_unresolved, past_bounces)"),
    *clipped_terms("try_divide(past_share_sum, past_shares)"),
    *clipped_terms("last_share"),
    *one_hot_terms("last_bounced", [1]),
    *one_hot_terms("last_unpaid", [1]),
    *one_hot_terms("last_unresolved", [1]),
]

LAST_BILL_TERMS = [
    *clipped_terms("last_utilization", 1.5),
    *one_hot_terms("last_grade", schema.BUREAU_GRADES),
]

CONTACT_HISTORY_TERMS = [
    *log_terms("past_contacts", 500),
    *log_odds_terms("past_reached", "past_contacts"),
    *clipped_terms("try_divide(past_positive, past_reached)"),
    *clipped_terms("try_divide(past_negative, past_reached)"),
]


def with_account_history(
    timed_table: TimedTable,
    dues: DataFrame,
    contacts: DataFrame | None,
    upcoming: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the input columns of the history terms, from events strictly before each row's time.

    A bounce is known immediately. As in live scoring, its outcome is only available once settled:
    at month end or five days after the due date, whichever is later. ``upcoming`` adds the first
    non-null values from ``union_account_events`` at or after the row's time.
    """
    paid_share = F.col("paid_share")
    sum_inputs = {
        "past_dues": to_flag(F.col("fl_bounce").isin(0, 1)),
        "past_bounces": to_flag(F.col("fl_bounce") == 1),
        "past_settled": to_flag(
            all_not_null("fl_bounce_tp5") | all_not_null("fl_unresolved")
        ),
        "past_unpaid": to_flag(F.col("fl_bounce_tp5") == 1),
        "past_unresolved": to_flag(F.col("fl_unresolved") == 1),
        "past_shares": to_flag(all_not_null(paid_share)),
        "past_share_sum": paid_share,
    }
    latest_values = {
        "last_bounced": F.col("fl_bounce"),
        "last_unpaid": F.col("fl_bounce_tp5"),
        "last_unresolved": F.col("fl_unresolved"),
        "last_share": paid_share,
        "last_utilization": F.col("credit_utilization"),
        "last_grade": F.col("experian_bucket"),
    }
    if contacts is not None:
        sum_inputs |= {
            "past_contacts": to_flag(F.col("kind") == "contact"),
            "past_reached": to_flag(is_customer_reached()),
            "past_positive": to_flag(F.col("response_sentiment") == schema.POSITIVE),
            "past_negative": to_flag(F.col("response_sentiment") == schema.NEGATIVE),
        }
    events = union_account_events(_build_point_in_time_due_events(dues), contacts)
    running_totals = {name: RunningTotal(value) for name, value in sum_inputs.items()}
    return with_history(
        timed_table, events, ["lan"], running_totals, latest_values, upcoming=upcoming
    )


def _build_point_in_time_due_events(dues: DataFrame) -> DataFrame:
    next_month = F.add_months(truncate_to_month("due_date"), 1).cast("timestamp_ntz")
    settled_at = F.greatest(next_month, F.col("due_date") + timedelta(days=5))
    billing_events = dues.select(
        "lan",
        "due_id",
        "due_date",
        "fl_bounce",
        "credit_utilization",
        "experian_bucket",
    )
    settlement_events = dues.select(
        "lan",
        "due_id",
        settled_at.alias("due_date"),
        "fl_bounce_tp5",
        "fl_unresolved",
        clip("proportion_of_payment", 0.0, 1.0).alias("paid_share"),
    )
    return billing_events.unionByName(settlement_events, allowMissingColumns=True)
