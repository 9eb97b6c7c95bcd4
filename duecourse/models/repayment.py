"""Predict from an account's window profile whether next month's due is unpaid after five days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.concurrency import run_concurrently
from duecourse.features.profiles import CHANNEL_SHARES, FEATURES
from duecourse.features.training import EXAMPLE_KEY, build_next_month_labels
from duecourse.functions.values import all_not_null, mean_or_zero
from duecourse.models.fitting import fit_classifier, get_coefficients, with_score
from duecourse.models.terms import Term, clipped_terms, log_terms
from duecourse.operators.grouping import fill_missing_groups
from duecourse.operators.month_windows import MonthWindow, WindowPlan, assign_windows
from duecourse.operators.ranks import ranking_metrics

LABEL = "label_tp5"

_RATIO_FEATURES = (
    "avg_proportion_of_payment",
    "avg_credit_utilization",
    "is_message_only",
    *CHANNEL_SHARES,
)

# These get a missing-value indicator. Other features are null rarely, or along with one of these.
_OFTEN_MISSING_FEATURES = (
    "avg_duration_between_dues",
    "avg_pl_streak_length",
    "avg_unresolved_pos",
    "avg_proportion_of_payment",
    "total_contacts",
    "avg_time_between_calls",
    "avg_time_between_sms",
    "avg_time_between_field",
)


def _build_feature_terms(feature: str) -> list[Term]:
    is_ratio = feature.startswith("prop_") or feature in _RATIO_FEATURES
    is_count = not feature.startswith("avg_")
    terms = (
        clipped_terms(feature)
        if is_ratio
        else log_terms(feature, 500) if is_count else log_terms(feature)
    )
    return terms if feature in _OFTEN_MISSING_FEATURES else terms[:1]


PROFILE_TERMS = [term for feature in FEATURES for term in _build_feature_terms(feature)]


def filter_by_windows(examples: DataFrame, windows: Sequence[MonthWindow]) -> DataFrame:
    """Return the examples that belong to the given windows."""
    return examples.filter(
        F.col("window_key").isin(*(window.key for window in windows))
    )


def fit_repayment(examples: DataFrame) -> PipelineModel:
    """Fit a classifier on the 42 profile features of ``build_training_set`` examples."""
    return fit_classifier(examples, PROFILE_TERMS, LABEL)


def score_walk_forward(examples: DataFrame, plan: WindowPlan) -> DataFrame:
    """Score each window after the first with a model fitted on all preceding windows.

    The previous window's label month ends when the scored window does, so no future data leaks
    into a score.
    """
    windows = list(plan)

    def score_window(index: int) -> DataFrame:
        training = filter_by_windows(examples, windows[:index]).filter(
            F.col(LABEL).isin(0, 1)
        )
        scored = with_score(
            fit_repayment(training), filter_by_windows(examples, [windows[index]])
        )
        training_rows = F.lit(training.count()).cast("long").alias("training_rows")
        return scored.select(*EXAMPLE_KEY, LABEL, training_rows, "score")

    tasks = (partial(score_window, index) for index in range(1, len(windows)))
    return reduce(
        DataFrame.unionByName, run_concurrently(examples.sparkSession, *tasks)
    )


def compute_baseline_metrics(dues: DataFrame, plan: WindowPlan) -> DataFrame:
    """Compute per-window ranking metrics of the five-day bounce rate against next month's label."""
    examples = (
        assign_windows(dues.filter(all_not_null("lan")), "due_date", plan)
        .groupBy(*EXAMPLE_KEY)
        .agg(mean_or_zero("fl_bounce_tp5").alias("score"))
        .join(build_next_month_labels(dues, plan), EXAMPLE_KEY)
    )
    metrics = ranking_metrics(examples, ["window_key"], "score", LABEL)
    filled_metrics = fill_missing_groups(
        metrics, ["window_key"], [[window.key] for window in plan]
    )
    return filled_metrics.fillna(0, ["positives", "negatives"]).drop(
        "mean_score", "mean_label"
    )


def explain_scores(
    model: PipelineModel, training: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return each example's score and per-feature ``contributions``, in descending order.

    A contribution is the log-odds that the feature adds relative to the average training example.
    For a linear model these are exact Shapley values: they sum to the total log-odds difference.
    """
    means = training.selectExpr(
        *(f"coalesce(avg({t.sql}), 0)" for t in PROFILE_TERMS)
    ).first()
    weights = get_coefficients(model, PROFILE_TERMS)
    exprs_by_feature: dict[str, list[str]] = {feature: [] for feature in FEATURES}
    for term, weight, mean in zip(PROFILE_TERMS, weights, means, strict=True):
        exprs_by_feature[term.feature].append(
            f"({term.sql} - {mean:.17e}) * {weight:.17e}"
        )
    structs_sql = ", ".join(
        f"struct({' + '.join(exprs)} AS contribution, '{feature}' AS feature_name, "
        f"double({feature}) AS feature_value)"
        for feature, exprs in exprs_by_feature.items()
    )
    return with_score(model, examples).selectExpr(
        "lan", "score", f"sort_array(array({structs_sql}), false) AS contributions"
    )


def rank_features(contributions: DataFrame) -> DataFrame:
    """Rank features by ``importance``, defined as the mean absolute contribution."""
    importance = F.avg(F.abs("contribution")).alias("importance")
    sorted_features = F.sort_array(
        F.collect_list(F.struct("importance", "feature_name")), asc=False
    )
    return (
        contributions.select(F.inline("contributions"))
        .groupBy("feature_name")
        .agg(importance)
        .agg(F.posexplode(sorted_features))
        .select("col.*", (F.col("pos") + 1).cast("long").alias("overall_rank"))
    )


def get_top_reasons(contributions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's top positive contributions, or one row with a null reason if none."""
    top_positive = F.filter(
        F.slice("contributions", 1, top_n), lambda x: x["contribution"] > 0
    )
    return contributions.select(
        "lan", "score", F.posexplode_outer(top_positive)
    ).select(
        "lan",
        "score",
        (F.col("pos") + 1).cast("long").alias("reason_no"),
        "col.feature_name",
        "col.feature_value",
        "col.contribution",
    )
