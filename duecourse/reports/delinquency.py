"""Delinquency reports: roll rates, state forecasts, survival curves and streak risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.features.dues import (
    filter_dated_dues,
    group_dues_by_account,
    enrich_dues,
)
from duecourse.features.profiles import flag_rate_aggregates
from duecourse.functions.times import truncate_to_month
from duecourse.functions.values import (
    array_sum,
    alias_columns,
    coalesce_zero,
    all_not_null,
)
from duecourse.operators.ordered import OrderedGroups, first_after, running_sum
from duecourse.operators.sequences import streak_position
from duecourse.storage.scratch import materialize

# Delinquency states mapped to their flag columns, most severe first.
FAILED_STATES = {
    "unresolved": "fl_unresolved",
    "tp5": "fl_bounce_tp5",
    "tp3": "fl_bounce_tp3",
    "bounced": "fl_bounce",
}
STATES = (*FAILED_STATES, "paid")


def repayment_state() -> Column:
    """Return the most severe state flagged on a due, or ``paid`` if no flag is set."""
    flagged_states = (
        F.when(F.col(flag) == 1, state) for state, flag in FAILED_STATES.items()
    )
    return F.coalesce(*flagged_states, F.lit("paid"))


def state_transitions(dues: DataFrame) -> DataFrame:
    """Add each dated due's state as ``from_state`` and the next due's as ``to_state``.

    ``to_state`` is null on an account's last due.
    """
    states = filter_dated_dues(dues).withColumn("from_state", repayment_state())
    return group_dues_by_account(states).annotate(
        states, to_state=first_after("from_state")
    )


def monthly_roll_rates(dues: DataFrame) -> DataFrame:
    """Compute the count and share of transitions to each next state, per month and state."""
    from_state_window = Window.partitionBy("due_month", "from_state")
    return (
        state_transitions(dues)
        .filter(all_not_null("to_state"))
        .groupBy(
            truncate_to_month("due_date").alias("due_month"), "from_state", "to_state"
        )
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "move_share", F.col("moves") / F.sum("moves").over(from_state_window)
        )
    )


def forecast_states(dues: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast the accounts in each state over the next ``steps`` dues with a Markov chain.

    Accounts start in the state of their last due. Transition probabilities are estimated from the
    full history, and a state with no observed outgoing transitions is treated as absorbing.
    """
    next_state = F.coalesce("to_state", F.lit("last"))
    counts = (
        state_transitions(dues)
        .groupBy(F.array("from_state", next_state).alias("move"))
        .count()
    )
    count_matrix = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("move", "count"))).alias("seen")
    )
    states = F.lit(list(STATES))

    def transition_count(from_state: Column, to_state: Column) -> Column:
        return coalesce_zero(
            F.try_element_at("seen", F.array(from_state, to_state))
        ).cast("double")

    def transition_probability(from_state: Column, to_state: Column) -> Column:
        total_outgoing = array_sum(
            F.transform(states, lambda state: transition_count(from_state, state))
        )
        absorbing_probability = (from_state == to_state).cast("double")
        return F.coalesce(
            F.try_divide(transition_count(from_state, to_state), total_outgoing),
            absorbing_probability,
        )

    def append_next_step(acc: Column, _: Column) -> Column:
        current_counts = F.element_at(acc, -1)
        next_counts = F.transform(
            states,
            lambda dst: array_sum(
                F.zip_with(
                    states,
                    current_counts,
                    lambda src, n: n * transition_probability(src, dst),
                )
            ),
        )
        return F.concat(acc, F.array(next_counts))

    initial_counts = F.array(
        F.transform(states, lambda state: transition_count(state, F.lit("last")))
    )
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), steps), initial_counts, append_next_step
    )
    return (
        count_matrix.select(F.posexplode(forecast).alias("step_no", "accounts"))
        .select(
            F.col("step_no").cast("long"),
            F.explode(F.map_from_arrays(states, "accounts")),
        )
        .toDF("step_no", "state_name", "expected_accounts")
    )


def spell_survival(dues: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for spells of consecutive bounced dues.

    A bounce on an account's last due is right-censored, so it is excluded from the risk set.
    """
    labelled_dues = filter_dated_dues(dues).filter(all_not_null("fl_bounce"))
    spells = group_dues_by_account(labelled_dues).annotate(
        labelled_dues,
        spell_length=streak_position(F.col("fl_bounce") == 1),
        then=first_after("fl_bounce"),
    )
    hazards = materialize(
        spells.filter((F.col("spell_length") > 0) & all_not_null("then"))
        .groupBy("spell_length")
        .agg(
            F.count("*").alias("at_risk"), F.count_if(F.col("then") != 1).alias("cured")
        )
        .withColumn("cure_rate", F.col("cured") / F.col("at_risk"))
    )
    # The cure rate can reach 1 only at the maximum spell length, so the cumulative product
    # never has to carry a zero forward from an earlier row.
    has_survivors = F.col("cured") < F.col("at_risk")
    survival = running_sum(F.log1p(-F.col("cure_rate"))).then(
        lambda log_survival: F.when(has_survivors, F.exp(log_survival)).otherwise(0.0)
    )
    ordered_by_length = OrderedGroups.of(hazards, [], ["spell_length"])
    return ordered_by_length.annotate(hazards, still_bouncing=survival)


def streak_risk(dues: DataFrame) -> DataFrame:
    """Compute bounce rates by pay-later streak position and whether the due ends the streak."""
    return (
        enrich_dues(dues.filter(all_not_null("lan")))
        .groupBy("current_pl_streak", "is_pl_streak_end")
        .agg(
            F.count("*").alias("due_rows"),
            F.count_distinct("lan").alias("accounts"),
            *alias_columns(
                flag_rate_aggregates(["fl_bounce", "fl_bounce_tp3", "fl_bounce_tp5"])
            ),
        )
    )
