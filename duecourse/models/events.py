"""Event-level models that score individual dues and contacts.

Each model trains on rows before a cutoff date and scores rows on or after it. Features are
point-in-time: the row's own known columns plus the account's history strictly before the event.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse import schema
from duecourse.features.contacts import (
    filter_dated_contacts,
    is_outbound_call,
    is_customer_reached,
    to_timed_contacts,
    with_next_due,
)
from duecourse.features.dues import filter_dated_dues, to_timed_dues
from duecourse.functions.times import elapsed_hours
from duecourse.functions.values import clip, to_flag, all_not_null
from duecourse.models.fitting import (
    fit_classifier,
    fit_regression,
    load_or_fit_model,
    with_score,
)
from duecourse.models.history import (
    CONTACT_HISTORY_TERMS,
    DUE_HISTORY_TERMS,
    LAST_BILL_TERMS,
    with_account_history,
)
from duecourse.models.terms import (
    BILLING_COLUMNS,
    BILLING_TERMS,
    Term,
    log_odds_terms,
    log_terms,
    one_hot_terms,
)
from duecourse.operators.timeline import RunningTotal, with_history
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize

TRAINING_CUTOFF = date(2024, 10, 1)

_CURRENT_CONTACT_TERMS = [
    *one_hot_terms("fl_bounce", [1]),
    *one_hot_terms("fl_current_due", [1]),
    *one_hot_terms("type", schema.CHANNELS),
    *one_hot_terms("contact_category", [schema.REACHED, schema.NOT_REACHED]),
    *one_hot_terms(
        "response_sentiment", [schema.POSITIVE, schema.NEGATIVE, schema.NEUTRAL]
    ),
    *one_hot_terms("disp_outcome", [schema.PAID, schema.PROMISE_TO_PAY]),
]

_CALL_TERMS = [
    *one_hot_terms("hour(created_at)", range(24)),
    *one_hot_terms("weekday(created_at)", range(7)),
    *one_hot_terms("disp_source", ["AUTO", "MANUAL"]),
    *log_odds_terms("past_answers", "past_calls"),
    *log_odds_terms("past_reached", "past_others"),
    *log_terms("past_calls", 200),
    *log_terms("hours_since_contact", 24 * 90),
    *one_hot_terms("last_answered", [0, 1]),
]


def fit_billing_risk(dues: DataFrame, cutoff: date = TRAINING_CUTOFF) -> PipelineModel:
    """Fit a classifier for whether a due is unpaid after five days, using only billing columns."""
    return fit_classifier(
        dues.filter(_before("due_date", cutoff)), BILLING_TERMS, "fl_bounce_tp5"
    )


def score_contacts(
    contacts: DataFrame,
    dues: DataFrame,
    model_folder: Folder,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict, after each contact, the probability that the next due is unpaid after five days."""
    feature_cols = dict.fromkeys(term.feature for term in _CURRENT_CONTACT_TERMS)
    dated_contacts = filter_dated_contacts(contacts).select(
        "contact_id", "lan", "created_at", *feature_cols
    )
    labelled = materialize(
        with_next_due(dated_contacts, dues, ["fl_bounce_tp5"]).withColumnRenamed(
            "fl_bounce_tp5", "label_tp5"
        )
    )
    scored = _fit_and_score(
        with_account_history(to_timed_contacts(labelled), dues, contacts),
        [
            *_CURRENT_CONTACT_TERMS,
            *DUE_HISTORY_TERMS,
            *LAST_BILL_TERMS,
            *CONTACT_HISTORY_TERMS,
        ],
        "label_tp5",
        model_folder,
        learn_from=_before("due_date", cutoff),
        score=~_before("created_at", cutoff),
    )
    return scored.select("contact_id", "lan", "label_tp5", "score")


def score_bounces(
    dues: DataFrame,
    contacts: DataFrame,
    model_folder: Folder,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict, as of each bounce, the probability that it is still unresolved at month end."""
    bounces = _billed(dues.filter(F.col("fl_bounce") == 1), F.col("fl_unresolved"))
    scored = _fit_and_score(
        with_account_history(to_timed_dues(bounces), dues, contacts),
        [*BILLING_TERMS, *DUE_HISTORY_TERMS, *CONTACT_HISTORY_TERMS],
        "fl_unresolved",
        model_folder,
        learn_from=_before("due_date", cutoff),
        score=~_before("due_date", cutoff),
    )
    return scored.select("due_id", "lan", "fl_unresolved", "score")


def predict_paid_shares(
    dues: DataFrame, model_folder: Folder, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the share of each due that will be paid, clipped to [0, 1]."""
    labelled = _billed(
        dues, clip("proportion_of_payment", 0.0, 1.0).alias("paid_share")
    )
    examples = materialize(
        with_account_history(to_timed_dues(labelled), dues, contacts=None)
    )
    is_training = _before("due_date", cutoff)
    terms = [*BILLING_TERMS, *DUE_HISTORY_TERMS]
    model = load_or_fit_model(
        model_folder,
        lambda: fit_regression(examples.filter(is_training), terms, "paid_share"),
    )
    return model.transform(examples.filter(~is_training)).select(
        "due_id",
        "lan",
        "paid_share",
        clip("prediction", 0.0, 1.0).alias("predicted_share"),
    )


def score_calls(
    contacts: DataFrame, model_folder: Folder, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, before each outbound call, the probability that it is answered."""
    status = F.col("call_status")
    is_example = is_outbound_call() & status.isin(
        schema.CALL_ANSWERED, schema.CALL_NOT_ANSWERED
    )
    answered_flag = F.when(is_example, to_flag(status == schema.CALL_ANSWERED))
    calls = (
        filter_dated_contacts(contacts)
        .filter(is_example)
        .select(
            "contact_id",
            "lan",
            "created_at",
            "disp_source",
            answered_flag.alias("was_answered"),
        )
    )
    history = with_history(
        to_timed_contacts(calls),
        to_timed_contacts(contacts),
        ["lan"],
        totals={
            "past_calls": RunningTotal(to_flag(all_not_null(answered_flag))),
            "past_answers": RunningTotal(answered_flag),
            "past_others": RunningTotal(to_flag(~all_not_null(answered_flag))),
            "past_reached": RunningTotal(
                to_flag(~all_not_null(answered_flag) & is_customer_reached())
            ),
        },
        latest={"last_answered": answered_flag, "last_contact_at": F.col("created_at")},
    )
    scored = _fit_and_score(
        history.withColumn(
            "hours_since_contact", elapsed_hours("last_contact_at", "created_at")
        ),
        _CALL_TERMS,
        "was_answered",
        model_folder,
        learn_from=_before("created_at", cutoff),
        score=~_before("created_at", cutoff),
    )
    return scored.select("contact_id", "lan", "was_answered", "score")


def _before(time_col: str, cutoff: date) -> Column:
    return F.col(time_col) < F.lit(cutoff)


def _billed(dues: DataFrame, target: Column) -> DataFrame:
    """Select the keys, billing columns and ``target`` of dated dues, dropping other outcomes."""
    return filter_dated_dues(dues).select(
        "due_id", "lan", "due_date", *BILLING_COLUMNS, target
    )


def _fit_and_score(
    examples: DataFrame,
    terms: Sequence[Term],
    label: str,
    model_folder: Folder,
    *,
    learn_from: Column,
    score: Column,
) -> DataFrame:
    materialized = materialize(examples)
    training = materialized.filter(learn_from)
    model = load_or_fit_model(
        model_folder, lambda: fit_classifier(training, terms, label)
    )
    return with_score(model, materialized.filter(score))
