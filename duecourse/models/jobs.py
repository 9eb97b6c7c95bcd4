"""Jobs that fit models on the tables in ``data_dir`` and save them under ``output``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecourse.features.training import TRAINING_WINDOWS, build_training_set
from duecourse.models import events, repayment
from duecourse.models.effects import fit_bounce_effects
from duecourse.models.events import TRAINING_CUTOFF
from duecourse.models.fitting import load_or_fit_model, with_score
from duecourse.models.scorecard import fit_scorecard
from duecourse.models.segments import segment_accounts
from duecourse.models.uplift import estimate_trial_uplift, estimate_uplift
from duecourse.operators.month_windows import WindowPlan
from duecourse.operators.ranks import ranking_metrics
from duecourse.sources.tables import read_contacts, read_dues, read_table
from duecourse.storage.folder import Folder
from duecourse.storage.runs import open_run
from duecourse.storage.scratch import temporary_steps


def repayment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Train on all but the last window, and score that window's accounts for next month's due."""
    run, examples = _publish_training_set(
        spark, data_dir, output, "repayment_model", plan
    )
    training, holdout = _hold_out_last_window(examples, plan)
    model = load_or_fit_model(run / "model", lambda: repayment.fit_repayment(training))
    return (run / "scores").publish(
        with_score(model, holdout).select("lan", "label_tp5", "score")
    )


@temporary_steps()
def repayment_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Refit the repayment model month by month, and save each window's scores and metrics."""
    run, examples = _publish_training_set(
        spark, data_dir, output, "repayment_backtest", plan
    )
    scores = (run / "scores").publish(repayment.score_walk_forward(examples, plan))
    (run / "metrics").publish(
        ranking_metrics(scores, ["window_key"], "score", "label_tp5")
    )
    return scores


def repayment_reason_codes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plan: WindowPlan = TRAINING_WINDOWS,
) -> DataFrame:
    """Return the top three features that raise each account's risk score, with overall ranks."""
    run, examples = _publish_training_set(
        spark, data_dir, output, "repayment_reason_codes", plan
    )
    training, holdout = _hold_out_last_window(examples, plan)
    model = load_or_fit_model(run / "model", lambda: repayment.fit_repayment(training))
    contributions = (run / "contributions").publish(
        repayment.explain_scores(model, training, holdout)
    )
    feature_importance = (run / "importance").publish(
        repayment.rank_features(contributions)
    )
    reasons = repayment.get_top_reasons(contributions)
    ranked_reasons = reasons.join(
        F.broadcast(feature_importance), "feature_name", "left"
    )
    return ranked_reasons.select(*reasons.columns, "importance", "overall_rank")


def window_baseline_metrics(
    spark: SparkSession, data_dir: str, plan: WindowPlan = TRAINING_WINDOWS
) -> DataFrame:
    """Evaluate the past five-day bounce rate as a baseline predictor of next month's outcome."""
    return repayment.compute_baseline_metrics(read_dues(spark, data_dir), plan)


@temporary_steps()
def contact_bounce_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each contact on or after the cutoff for the risk that the next due stays unpaid."""
    contacts = read_contacts(spark, data_dir)
    dues = read_dues(spark, data_dir)
    run = open_run(output, "contact_bounce_model", [contacts, dues], cutoff=cutoff)
    return (run / "scores").publish(
        events.score_contacts(contacts, dues, run / "model", cutoff)
    )


@temporary_steps()
def unresolved_bounce_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each bounce on or after the cutoff for the risk that it is unresolved at month end."""
    dues = read_dues(spark, data_dir)
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, "unresolved_bounce_model", [dues, contacts], cutoff=cutoff)
    return (run / "scores").publish(
        events.score_bounces(dues, contacts, run / "model", cutoff)
    )


@temporary_steps()
def payment_share_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the paid share of each due on or after the cutoff."""
    dues = read_dues(spark, data_dir)
    run = open_run(output, "payment_share_model", [dues], cutoff=cutoff)
    return (run / "scores").publish(
        events.predict_paid_shares(dues, run / "model", cutoff)
    )


@temporary_steps()
def call_answer_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each outbound call on or after the cutoff for the probability that it is answered."""
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, "call_answer_model", [contacts], cutoff=cutoff)
    return (run / "scores").publish(events.score_calls(contacts, run / "model", cutoff))


@temporary_steps()
def contact_uplift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the channel, if any, most likely to get each account's bounced due repaid."""
    dues = read_dues(spark, data_dir)
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, "contact_uplift", [dues, contacts])
    uplift = estimate_uplift(dues, contacts)
    (run / "channels").publish(uplift.channels)
    return (run / "accounts").publish(uplift.accounts)


@temporary_steps()
def trial_uplift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend a follow-up, if any, for each account based on uplift in the randomised trial."""
    dues = read_dues(spark, data_dir)
    contacts = read_contacts(spark, data_dir)
    trial = read_table(spark, data_dir, "followup_trial")
    run = open_run(output, "trial_uplift", [trial, dues, contacts])
    uplift = estimate_trial_uplift(trial, dues, contacts)
    (run / "channels").publish(uplift.channels)
    return (run / "accounts").publish(uplift.accounts)


@temporary_steps()
def bounce_scorecard_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ten-term scorecard, and report its odds ratios."""
    dues = read_dues(spark, data_dir)
    run = open_run(output, "bounce_scorecard_fit", [dues])
    scorecard = (run / "scorecard").publish(fit_scorecard(dues))
    return scorecard.select("term_name", "odds_ratio", "training_rows")


@temporary_steps()
def account_month_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate account bounce rates adjusted for month effects, with shrinkage for sparse data."""
    dues = read_dues(spark, data_dir)
    run = open_run(output, "account_month_effects", [dues])
    effects = fit_bounce_effects(dues)
    (run / "months").publish(effects.months)
    return (run / "accounts").publish(effects.accounts)


@temporary_steps()
def account_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by repayment behaviour, and save the centroids."""
    dues = read_dues(spark, data_dir)

    def write_segments(staging: Folder) -> None:
        for name, table in segment_accounts(dues)._asdict().items():
            (staging / name).publish(table)

    # A refit may produce different segments, so the three tables are published atomically.
    segments_folder = (
        open_run(output, "account_segments", [dues]) / "segments"
    ).create_once(write_segments)
    return (segments_folder / "members").read()


def _publish_training_set(
    spark: SparkSession, data_dir: str, output: str | None, job: str, plan: WindowPlan
) -> tuple[Folder, DataFrame]:
    if plan.count < 2:
        raise ValueError(
            "a model needs two windows at least: one to learn from and one to score"
        )
    dues = read_dues(spark, data_dir)
    contacts = read_contacts(spark, data_dir)
    run = open_run(output, job, [dues, contacts], plan=plan)
    return run, (run / "examples").publish(
        build_training_set(dues, contacts, plan), ["window_key"]
    )


def _hold_out_last_window(
    examples: DataFrame, plan: WindowPlan
) -> tuple[DataFrame, DataFrame]:
    *training_windows, holdout_window = plan
    return repayment.filter_by_windows(
        examples, training_windows
    ), repayment.filter_by_windows(examples, [holdout_window])
