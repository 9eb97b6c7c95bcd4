"""Uplift model for the first contact channel that most increases repayment after a bounce.

Collections choose a channel based on an account's apparent risk, so a raw comparison of channels is
confounded. This uses the R-learner (Nie and Wager, 2021): predict both repayment and the choice of
channel from features known at the bounce, then regress the outcome residuals on the treatment
residuals. Predictions are cross-fitted: each account is scored by models fitted on the other fold.

On observational data the estimates are valid only if the features capture why a channel was chosen
(unconfoundedness). In a randomised trial the propensities are known, so this need not be assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.features.dues import TIME_ORDER, filter_dated_dues, to_timed_dues
from duecourse.features.profiles import get_distinct_accounts
from duecourse.functions.values import (
    clip,
    equals_or_false,
    to_flag,
    alias_columns,
    coalesce_zero,
)
from duecourse.models.fitting import (
    fit_choice,
    fit_classifier,
    with_class_probabilities,
)
from duecourse.models.history import (
    CONTACT_HISTORY_TERMS,
    DUE_HISTORY_TERMS,
    with_account_history,
)
from duecourse.models.terms import BILLING_COLUMNS, BILLING_TERMS
from duecourse.operators.grouping import latest_per_key
from duecourse.reports.trial import filter_complete_trial_rows
from duecourse.schema import CALL, FIELD_VISIT, INBOUND, NO_CONTACT, SMS
from duecourse.storage.scratch import materialize

# Treatment arms: maps each channel to its uplift output column.
ARMS = {SMS: "sms_uplift", CALL: "call_uplift", FIELD_VISIT: "field_uplift"}

_TERMS = [*BILLING_TERMS, *DUE_HISTORY_TERMS, *CONTACT_HISTORY_TERMS]
_OUTCOMES = ("fl_bounce", "fl_bounce_tp5")
_FOLDS = 2

# Prior scales for the ridge penalty: the expected size of a channel's mean effect, and of its change
# per standard deviation of an input. The variance of a binary outcome is at most 1/4.
_USUAL_EFFECT = 0.1
_USUAL_CHANGE = 0.01
_OUTCOME_VARIANCE = 0.25


class UpliftResult(NamedTuple):
    """Per-account recommendations, and each channel's mean uplift and unadjusted difference."""

    accounts: DataFrame
    channels: DataFrame


def estimate_uplift(
    dues: DataFrame,
    contacts: DataFrame,
    within: timedelta = timedelta(days=1),
    min_uplift: float = 0.01,
) -> UpliftResult:
    """Estimate each channel's effect on five-day repayment if an account's latest due bounces.

    A bounce's treatment is the channel of the first contact attempt made ``within`` that time.
    Later attempts are excluded, because they are made only if the customer has not paid. The best
    channel is ``NONE`` unless it raises the repayment probability by at least ``min_uplift``. Every
    account in either table gets a row; one without a dated due has a null ``due_id`` and is scored
    on its contact history.
    """
    labelled_bounces = _billed(dues).filter(
        (F.col("fl_bounce") == 1) & F.col("fl_bounce_tp5").isin(0, 1)
    )
    bounces = labelled_bounces.withColumn("observed", F.lit(True))
    combined_df = bounces.unionByName(
        _get_last_dues(dues, contacts), allowMissingColumns=True
    )
    history_df = with_account_history(
        to_timed_dues(combined_df), dues, contacts, {"attempt": _contact_attempt()}
    )
    is_in_window = F.col("attempt.event_time") - F.col("due_date") < within
    arm = F.when(
        F.col("observed"), coalesce_zero(F.when(is_in_window, F.col("attempt.arm")))
    )
    return _learn(
        _sort_by_account_and_time(history_df.withColumn("arm", arm).drop("attempt")),
        min_uplift,
        by_lot=False,
    )


def estimate_trial_uplift(
    trial: DataFrame, dues: DataFrame, contacts: DataFrame, min_uplift: float = 0.01
) -> UpliftResult:
    """Like ``estimate_uplift``, but fit on a later trial with uniformly randomised arms.

    Account features are computed as of each account's latest due, which precedes the trial.
    """
    last_dues = to_timed_dues(_get_last_dues(dues, contacts).drop(*_OUTCOMES))
    latest = materialize(
        _sort_by_account_and_time(with_account_history(last_dues, dues, contacts))
    )
    assignments = filter_complete_trial_rows(trial).select(
        "lan", "fl_bounce_tp5", _arm_index("arm").alias("arm")
    )
    combined_df = assignments.join(latest, "lan").unionByName(
        latest, allowMissingColumns=True
    )
    return _learn(combined_df, min_uplift, by_lot=True)


def _billed(dues: DataFrame) -> DataFrame:
    return filter_dated_dues(dues).select(
        "lan", *TIME_ORDER, *_OUTCOMES, *BILLING_COLUMNS
    )


def _get_last_dues(dues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each account's latest dated due, or a far-future sentinel row if it has none."""
    billed = materialize(latest_per_key(_billed(dues), ["lan"], TIME_ORDER))
    unbilled = (
        get_distinct_accounts(dues.select("lan").union(contacts.select("lan")))
        .join(billed, "lan", "left_anti")
        .withColumn("due_date", F.expr("TIMESTAMP_NTZ '9999-01-01'"))
    )
    return billed.unionByName(materialize(unbilled), allowMissingColumns=True)


def _sort_by_account_and_time(df: DataFrame) -> DataFrame:
    """Sort by account and time, since row order affects the last digits of an iterative fit."""
    return df.repartition("lan").sortWithinPartitions("lan", *TIME_ORDER)


def _arm_index(channel: str) -> Column:
    """Return the channel's 1-based index in ``ARMS``, or 0 if it is not listed."""
    return coalesce_zero(F.array_position(F.lit(list(ARMS)), F.col(channel)))


def _contact_attempt() -> Column:
    """Return the time and arm of an outbound contact attempt, or null for any other event."""
    is_attempt = F.col("type").isin(*ARMS) & ~equals_or_false("call_type", INBOUND)
    return F.when(is_attempt, F.struct("event_time", _arm_index("type").alias("arm")))


def _learn(df: DataFrame, min_uplift: float, by_lot: bool) -> UpliftResult:
    """Fit on the rows with a non-null ``arm``, and recommend a channel for the remaining rows."""
    df = materialize(df)
    inputs = F.expr(f"array({', '.join(term.sql for term in _TERMS)}) AS inputs")
    predict = _cross_fit(df.filter("arm IS NOT NULL"), by_lot)
    predictions = materialize(
        predict(df.select("lan", "due_id", "fl_bounce_tp5", "arm", inputs))
    )
    estimates = predictions.withColumns(
        _fit_effects(predictions.filter("arm IS NOT NULL"))
    )
    recommendations = _recommend_channel(estimates.filter("arm IS NULL"), min_uplift)
    return UpliftResult(
        recommendations, _summarize_by_channel(estimates.filter("arm IS NOT NULL"))
    )


def _cross_fit(bounces: DataFrame, by_lot: bool) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds out-of-fold ``risk`` and arm propensities (``chances``).

    ``by_lot`` means that arms were randomised, so the propensities are uniform and not fitted.
    """
    fold = F.pmod(F.xxhash64("lan"), F.lit(_FOLDS))

    def fit_per_fold(fit_fn: Callable, label: str) -> list:
        fit_tasks = (
            partial(fit_fn, bounces.filter(fold != n), _TERMS, label)
            for n in range(_FOLDS)
        )
        return run_concurrently(bounces.sparkSession, *fit_tasks)

    risk_models, propensity_models = run_concurrently(
        bounces.sparkSession,
        lambda: fit_per_fold(fit_classifier, "fl_bounce_tp5"),
        lambda: None if by_lot else fit_per_fold(fit_choice, "arm"),
    )

    def predict_fold(df: DataFrame, fold_index: int) -> DataFrame:
        fold_df = df.filter(fold == fold_index).withColumn(
            "features", array_to_vector(F.col("inputs"))
        )
        scored = with_class_probabilities(
            risk_models[fold_index], fold_df, "risk"
        ).withColumn("risk", F.col("risk")[1])
        if by_lot:
            uniform_propensities = [1 / (len(ARMS) + 1)] * (len(ARMS) + 1)
            return scored.withColumn("chances", F.lit(uniform_propensities)).drop(
                "features"
            )
        return with_class_probabilities(
            propensity_models[fold_index], scored, "chances"
        ).drop("features")

    return lambda df: reduce(
        DataFrame.union, (predict_fold(df, n) for n in range(_FOLDS))
    )


def _arm_propensity(arm: int) -> Column:
    return coalesce_zero(F.get("chances", arm))


def _fit_effects(training_df: DataFrame) -> dict[str, Column]:
    """Fit each channel's treatment effect as a linear function of the standardised ``inputs``."""
    row_count = training_df.count()
    if row_count < 2:
        return dict.fromkeys(ARMS.values(), F.lit(0.0))
    outcome_residual = F.col("risk") - F.col("fl_bounce_tp5")
    moments = Summarizer.metrics("mean", "std").summary(
        array_to_vector(F.col("inputs"))
    )
    (means, stddevs), residual_stddev = training_df.agg(
        moments, F.stddev_pop(outcome_residual)
    ).first()
    if not residual_stddev:
        return dict.fromkeys(ARMS.values(), F.lit(0.0))
    input_means = means.tolist()
    scales = [
        _USUAL_CHANGE / stddev if stddev > 1e-9 else 0.0 for stddev in stddevs.tolist()
    ]

    def build_effect_modifiers(inputs: np.ndarray) -> np.ndarray:
        return np.insert((inputs - input_means) * scales, 0, _USUAL_EFFECT, axis=1)

    def build_design_matrix(
        inputs: np.ndarray, treatment_residuals: np.ndarray
    ) -> np.ndarray:
        return (
            treatment_residuals[:, :, None] * build_effect_modifiers(inputs)[:, None, :]
        ).reshape(len(inputs), -1)

    treatment_residuals = (
        to_flag(F.col("arm") == arm) - _arm_propensity(arm)
        for arm in range(1, len(ARMS) + 1)
    )
    design = array_to_vector(
        _apply_batch_udf(build_design_matrix, "inputs", F.array(*treatment_residuals))
    )
    # Spark divides the squared error by the row count, and the penalty by the label's stddev.
    ridge = LinearRegression(
        fitIntercept=False,
        standardization=False,
        solver="normal",
        regParam=_OUTCOME_VARIANCE * residual_stddev / row_count,
    )
    model = ridge.fit(
        training_df.select(design.alias("features"), outcome_residual.alias("label"))
    )
    weights = model.coefficients.toArray().reshape(len(ARMS), -1)
    effects = _apply_batch_udf(
        lambda inputs: build_effect_modifiers(inputs) @ weights.T, "inputs"
    )
    return {name: effects[index] for index, name in enumerate(ARMS.values())}


def _apply_batch_udf(
    function: Callable[..., np.ndarray], *array_columns: Column | str
) -> Column:
    """Apply a NumPy function to array columns, each passed as a matrix with one row per record."""

    @F.arrow_udf("array<double>")
    def apply(*columns: pa.Array) -> pa.Array:
        result = function(
            *(
                column.flatten().to_numpy().reshape(len(column), -1)
                for column in columns
            )
        )
        offsets = np.arange(0, result.size + 1, result.shape[1])
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(*array_columns)


def _recommend_channel(latest: DataFrame, min_uplift: float) -> DataFrame:
    expected_uplift = sum(
        _arm_propensity(arm) * F.col(name) for arm, name in enumerate(ARMS.values(), 1)
    )
    best_uplift = F.greatest(*ARMS.values())
    best_channel = F.coalesce(
        *(F.when(F.col(name) == best_uplift, arm) for arm, name in ARMS.items())
    )
    return latest.select(
        "lan",
        "due_id",
        clip(1 - F.col("risk") - expected_uplift, 0.0, 1.0).alias("chance_uncontacted"),
        *ARMS.values(),
        F.when(best_uplift >= min_uplift, best_channel)
        .otherwise(NO_CONTACT)
        .alias("best_channel"),
        F.when(best_uplift >= min_uplift, best_uplift)
        .otherwise(0.0)
        .alias("best_uplift"),
    )


def _summarize_by_channel(effects: DataFrame) -> DataFrame:
    def repayment_rate(arm: int) -> Column:
        return F.avg(F.when(F.col("arm") == arm, 1 - F.col("fl_bounce_tp5")))

    def summarize_arm(arm: int, channel: str) -> Column:
        metrics = {
            "channel": F.lit(channel),
            "bounces": F.count_if(F.col("arm") == arm),
            "raw_difference": repayment_rate(arm) - repayment_rate(0),
            "mean_uplift": F.avg(ARMS[channel]),
        }
        return F.struct(*alias_columns(metrics))

    summaries = F.array(
        *(summarize_arm(arm, channel) for arm, channel in enumerate(ARMS, start=1))
    )
    return effects.agg(summaries.alias("channels")).select(F.inline("channels"))
