"""Reports on call volumes, answer rates and transitions between contact channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.contacts import (
    group_contacts_by_account,
    filter_dated_contacts,
    is_outbound_call,
    is_channel,
    is_customer_reached,
    to_timed_contacts,
)
from duecourse.functions.times import elapsed_hours
from duecourse.functions.values import number, all_not_null
from duecourse.operators.ordered import last_before
from duecourse.operators.sequences import summarize_streaks
from duecourse.operators.timeline import RunningTotal, with_history
from duecourse.schema import (
    CALL,
    CHANNELS,
    NOT_REACHED,
    CALL_ANSWERED,
    PROMISE_TO_PAY,
    REACHED,
)


def unanswered_streaks(contacts: DataFrame) -> DataFrame:
    """Summarize unanswered call streaks per account, ignoring calls with an unknown outcome."""
    calls = filter_dated_contacts(contacts).filter(
        is_channel(CALL) & F.col("contact_category").isin(REACHED, NOT_REACHED)
    )
    summary = summarize_streaks(
        calls,
        group_contacts_by_account(calls),
        ~is_customer_reached(),
        call_count=F.count("*"),
        last_answered_at=F.max(F.when(is_customer_reached(), F.col("created_at"))),
    )
    return summary.select(
        "lan",
        "call_count",
        "streaks",
        "longest_streak",
        "open_streak",
        "last_answered_at",
    )


def peak_call_volumes(
    contacts: DataFrame, limit: int = 7, lookback: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Find each account's peak rolling outbound call count and count the calls over ``limit``."""
    calls = to_timed_contacts(
        filter_dated_contacts(contacts).filter(is_outbound_call())
    )
    call_volumes = with_history(
        calls,
        calls,
        ["lan"],
        {"load": RunningTotal(F.lit(1), lookback)},
        inclusive=True,
    )
    rolling_count = F.col("load")
    return call_volumes.groupBy("lan").agg(
        F.count("*").alias("call_count"),
        F.max(rolling_count).alias("peak_calls"),
        F.min_by("created_at", F.struct(-rolling_count, "created_at")).alias("peak_at"),
        F.count_if(rolling_count > limit).alias("calls_over_limit"),
    )


def answer_rates_by_hour(contacts: DataFrame) -> DataFrame:
    """Aggregate outbound calls, answers and promises by weekday (1 is Monday) and hour of day."""
    is_answered = F.col("call_status") == CALL_ANSWERED
    return (
        contacts.filter(all_not_null("created_at") & is_outbound_call())
        .groupBy(
            (F.weekday("created_at") + 1).cast("long").alias("weekday_no"),
            F.hour("created_at").cast("long").alias("hour_no"),
        )
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(is_answered).alias("answered"),
            F.count_if(F.col("disp_outcome") == PROMISE_TO_PAY).alias("promises"),
            (F.count_if(is_answered) / F.count("*")).alias("answer_rate"),
            F.avg(F.when(is_answered, number("call_duration"))).alias(
                "avg_talk_seconds"
            ),
        )
    )


def channel_transition_stats(contacts: DataFrame) -> DataFrame:
    """Compute the count, share, answers and median gap of channel transitions by prior outcome.

    Transitions are pre-aggregated into a histogram of whole-hour gaps, which gives the exact
    median. Its size is bounded by the hours the data spans, regardless of the transition count.
    """
    valid_contacts = filter_dated_contacts(contacts).filter(
        F.col("type").isin(*CHANNELS)
    )
    transitions = group_contacts_by_account(valid_contacts).annotate(
        valid_contacts,
        from_type=last_before("type"),
        from_answered=last_before(is_customer_reached()),
        hours=last_before("created_at").then(
            lambda previous_time: elapsed_hours(previous_time, "created_at")
        ),
    )
    group_keys = ["from_type", "from_answered", "to_type"]
    gap_histogram = (
        transitions.filter(all_not_null("from_type"))
        .withColumnRenamed("type", "to_type")
        .groupBy(*group_keys, "hours")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(is_customer_reached()).alias("to_answered"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    transition_count = F.sum("moves")
    reaches_median = 2 * transition_count.over(
        group_window.orderBy("hours")
    ) >= transition_count.over(group_window)
    share = F.col("moves") / transition_count.over(
        Window.partitionBy("from_type", "from_answered")
    )
    return (
        gap_histogram.withColumn("past_half", reaches_median)
        .groupBy(*group_keys)
        .agg(
            transition_count.alias("moves"),
            F.sum("to_answered").alias("to_answered"),
            F.min(F.when(F.col("past_half"), F.col("hours"))).alias("median_gap_hours"),
        )
        .select(
            *group_keys,
            "moves",
            "to_answered",
            share.alias("move_share"),
            "median_gap_hours",
        )
    )
