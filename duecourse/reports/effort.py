"""Reports that relate collection effort to dues and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.contacts import (
    CONTACT_ORDER,
    LABEL_FLAGS,
    filter_dated_contacts,
    is_customer_reached,
    to_timed_contacts,
    with_next_due,
    with_previous_due,
)
from duecourse.features.dues import TIME_ORDER, filter_dated_dues
from duecourse.features.profiles import (
    CHANNEL_COUNTS,
    contact_count_aggregates,
    flag_rate_aggregates,
)
from duecourse.functions.times import (
    truncate_to_day,
    elapsed_days,
    elapsed_hours,
    truncate_to_month,
)
from duecourse.functions.values import (
    alias_columns,
    number,
    coalesce_zero,
    all_not_null,
)
from duecourse.operators.grouping import filter_by_keys, latest_per_key
from duecourse.operators.skew import salted_join
from duecourse.operators.timeline import TimedTable, asof_join
from duecourse.schema import PAID, PROMISE_TO_PAY
from duecourse.storage.scratch import materialize

# Inclusive upper bound of each bucket, in days from contact to due; longer lead times are "31+".
LEAD_TIME_BUCKETS = {"0-2": 2, "3-7": 7, "8-30": 30}


def effort_per_due(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return every due with its outcome and a summary of the contacts that led up to it."""
    counts = contact_count_aggregates()
    call_duration = number("call_duration")
    aggregates = {
        "contact_rows": F.count("*"),
        **{name: counts[name] for name in (*CHANNEL_COUNTS, "answered")},
        "talk_seconds": F.sum(F.when(call_duration > 0, call_duration)),
    }
    effort = (
        with_next_due(filter_dated_contacts(contacts), dues, columns=())
        .groupBy("due_id")
        .agg(
            *alias_columns(aggregates),
            F.min("created_at").alias("first_contact_at"),
            F.max_by("type", F.struct(*CONTACT_ORDER)).alias("last_type"),
        )
    )
    outcomes = dues.select("due_id", "lan", "due_date", *LABEL_FLAGS)
    return outcomes.join(effort, "due_id", "left").fillna(0, list(aggregates))


def outcomes_by_contact(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """Compute the next due's bounce rates by channel, sentiment and lead time.

    Each due counts once per group, regardless of how many contacts it has in that group.
    """
    lead_days = elapsed_days("created_at", "due_date")
    buckets = (
        F.when(lead_days <= max_days, label)
        for label, max_days in LEAD_TIME_BUCKETS.items()
    )
    group_keys = ["type", "response_sentiment", "lead_band"]
    return (
        with_next_due(filter_dated_contacts(contacts), dues)
        .filter(all_not_null("due_id"))
        .withColumn("lead_band", F.coalesce(*buckets, F.lit("31+")))
        .groupBy(*group_keys, "due_id", *LABEL_FLAGS)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("contact_rows"),
            F.count("*").alias("due_rows"),
            *alias_columns(flag_rate_aggregates(LABEL_FLAGS)),
        )
    )


def response_times(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find the first attempted and first answered contact after each bounce, up to the next due."""
    responses = (
        with_previous_due(filter_dated_contacts(contacts), dues)
        .groupBy("lan", "due_date")
        .agg(
            F.count("*").alias("attempts"),
            F.min("created_at").alias("first_attempt_at"),
            F.min(F.when(is_customer_reached(), F.col("created_at"))).alias(
                "first_answer_at"
            ),
        )
    )
    bounces = (
        filter_dated_dues(dues)
        .filter(F.col("fl_bounce") == 1)
        .select("due_id", "lan", "due_date")
    )
    return salted_join(bounces, responses, ["lan", "due_date"], "left").select(
        *bounces.columns,
        coalesce_zero("attempts").alias("attempts"),
        "first_attempt_at",
        "first_answer_at",
        elapsed_hours("due_date", "first_attempt_at").alias("hours_to_attempt"),
        elapsed_hours("due_date", "first_answer_at").alias("hours_to_answer"),
    )


def evaluate_promises(contacts: DataFrame) -> DataFrame:
    """Match each promise to pay to the next confirmed payment and check whether it was on time."""
    dated_contacts = filter_dated_contacts(contacts)
    outcome = F.col("disp_outcome")
    promises = dated_contacts.filter(outcome == PROMISE_TO_PAY).select(
        "contact_id",
        "lan",
        "created_at",
        truncate_to_day("disp_outcome_date").alias("promised_date"),
    )
    payments = dated_contacts.filter(outcome == PAID).select("lan", *CONTACT_ORDER)
    timed_payments = TimedTable(
        payments.toDF("lan", "paid_at", "payment_id"), "paid_at", "payment_id"
    )
    promised_date = F.col("promised_date")
    paid_date = truncate_to_day("paid_at")
    status = (
        F.when(
            promised_date.isNull() | (promised_date < truncate_to_day("created_at")),
            "invalid",
        )
        .when(paid_date <= promised_date, "kept")
        .when(paid_date > promised_date, "late")
        .otherwise("unpaid")
    )
    matched = asof_join(
        to_timed_contacts(promises), timed_payments, ["lan"], "forward", strict=True
    )
    return matched.drop("payment_id").withColumn("promise_status", status)


def monthly_worklist(
    dues: DataFrame, contacts: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each month's ``top_n`` accounts by the unresolved balance of their latest due.

    Each row includes when the customer was last reached, as of the end of that month.
    """
    monthly_dues = filter_dated_dues(dues).select(
        "lan",
        truncate_to_month("due_date").alias("due_month"),
        *TIME_ORDER,
        "fl_unresolved",
        number("unresolved_pos").alias("unresolved_pos"),
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole month.
    rank_window = Window.partitionBy("due_month").orderBy(
        F.desc("unresolved_pos"), "lan"
    )
    top_accounts = materialize(
        latest_per_key(monthly_dues, ["lan", "due_month"], TIME_ORDER)
        .filter((F.col("fl_unresolved") == 1) & (F.col("unresolved_pos") > 0))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "due_month",
            F.col("rank_no").cast("long"),
            "lan",
            "due_id",
            "unresolved_pos",
        )
    )
    last_reached_by_month = (
        filter_by_keys(contacts.filter(is_customer_reached()), top_accounts, ["lan"])
        .groupBy("lan", truncate_to_month("created_at").alias("month"))
        .agg(F.max("created_at").alias("reached_at"))
    )
    reached_as_of_month = F.when(
        F.col("month") <= F.col("due_month"), F.col("reached_at")
    )
    return (
        top_accounts.join(last_reached_by_month, "lan", "left")
        .groupBy(*top_accounts.columns)
        .agg(F.max(reached_as_of_month).alias("last_answered_at"))
    )
