"""Point-in-time account features, computed from events strictly before a given timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.features.contacts import is_customer_reached
from duecourse.features.dues import filter_dated_dues, to_timed_dues
from duecourse.functions.times import elapsed_days
from duecourse.functions.values import to_flag, all_not_null
from duecourse.operators.timeline import TimedTable, RunningTotal, with_history


def union_account_events(
    dues: DataFrame | None, contacts: DataFrame | None
) -> TimedTable:
    """Union dues and contacts into an event table with ``kind``, ``source_id`` and ``event_time``.

    Columns specific to one table are null on the other's rows. The dialler's approximate copies of
    two due flags are dropped, so due flags always come from the billing system.
    """
    event_dfs = []
    if dues is not None:
        event_dfs.append(_to_events(dues, "due", "due_id", "due_date"))
    if contacts is not None:
        pruned_contacts = contacts.drop("fl_bounce", "fl_current_due")
        event_dfs.append(
            _to_events(pruned_contacts, "contact", "contact_id", "created_at")
        )
    union_df = (
        event_dfs[0].unionByName(event_dfs[1], allowMissingColumns=True)
        if event_dfs[1:]
        else event_dfs[0]
    )
    return TimedTable(union_df, "event_time", "source_id")


def _to_events(df: DataFrame, kind: str, id_col: str, time_col: str) -> DataFrame:
    renamed_df = df.withColumnsRenamed({id_col: "source_id", time_col: "event_time"})
    return renamed_df.withColumn("kind", F.lit(kind))


def with_prior_history(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add account history features to each dated due, using events strictly before its due time.

    Dues with the same timestamp are excluded from each other's history to prevent target leakage.
    """
    kind, lookback = F.col("kind"), timedelta(days=30)
    history_df = with_history(
        to_timed_dues(filter_dated_dues(dues)),
        union_account_events(dues, contacts),
        ["lan"],
        totals={
            "prior_dues": RunningTotal(to_flag(kind == "due")),
            "_bounces": RunningTotal(F.col("fl_bounce").cast("double")),
            "_known_outcomes": RunningTotal(to_flag(all_not_null("fl_bounce"))),
            "contacts_30d": RunningTotal(to_flag(kind == "contact"), lookback),
            "answered_30d": RunningTotal(to_flag(is_customer_reached()), lookback),
        },
        latest={
            "_bounced_at": F.when(F.col("fl_bounce") == 1, F.col("event_time")),
            "last_sentiment": F.col("response_sentiment"),
        },
    )
    derived_cols = {
        "prior_bounce_rate": F.try_divide("_bounces", "_known_outcomes"),
        "days_since_bounce": elapsed_days("_bounced_at", "due_date"),
    }
    return history_df.withColumns(derived_cols).drop(
        "_bounces", "_known_outcomes", "_bounced_at"
    )
