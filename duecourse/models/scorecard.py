"""A small, auditable logistic regression scorecard for dues unpaid after five days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.features.dues import is_pay_later
from duecourse.functions.values import clip, to_flag, alias_columns, coalesce_zero
from duecourse.schema import BUREAU_GRADES
from duecourse.storage.scratch import materialize

_MAX_ITERATIONS = 50


def build_scorecard_terms() -> dict[str, Column]:
    """Build the terms as expressions over dues. The best bureau grade is the reference level."""
    grade = F.col("experian_bucket")
    return {
        "intercept": F.lit(1),
        "utilization": coalesce_zero(clip("credit_utilization", 0.0, 1.0)),
        "years_on_book": coalesce_zero(F.col("mob_due") / 12),
        "thin_file": to_flag(F.col("fl_amz_thin") == 1),
        "pl_only": to_flag(is_pay_later()),
        **{
            f"grade_{letter.lower()}": to_flag(grade == letter)
            for letter in BUREAU_GRADES[1:]
        },
        "grade_other": 1 - to_flag(grade.isin(*BUREAU_GRADES)),
    }


def fit_scorecard(dues: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit the scorecard and return one row per term with its ``coefficient`` and ``odds_ratio``.

    Both are null unless the training data contains both classes. The fit minimises the mean
    logistic loss plus ``penalty`` times the squared coefficients, excluding the intercept. Dues
    with identical term values are pre-aggregated.
    """
    terms = build_scorecard_terms()
    grouped_dues = materialize(
        dues.filter(F.col("fl_bounce_tp5").isin(0, 1))
        .groupBy(
            *alias_columns({name: term.cast("double") for name, term in terms.items()})
        )
        .agg(F.count("*").alias("dues"), F.sum("fl_bounce_tp5").alias("unpaid"))
    )
    totals = grouped_dues.agg(
        coalesce_zero(F.sum("dues")).alias("training_rows"),
        coalesce_zero(F.sum("unpaid")),
    )
    row_count, unpaid_count = totals.first()
    coefficients = [None] * len(terms)
    if 0 < unpaid_count < row_count:
        ridge = np.array(
            [0.0 if name == "intercept" else 2 * penalty * row_count for name in terms]
        )
        coefficients = _solve_newton(grouped_dues, list(terms), ridge).tolist()

    coefficient_map = F.map_from_arrays(
        F.lit(list(terms)), F.lit(coefficients).cast("array<double>")
    )
    scorecard = totals.select(
        F.explode(coefficient_map).alias("term_name", "coefficient"), "training_rows"
    )
    return scorecard.withColumn("odds_ratio", F.exp("coefficient"))


def _solve_newton(
    grouped_dues: DataFrame, terms: list[str], ridge: np.ndarray
) -> np.ndarray:
    """Solve for the coefficients with Newton's method, summing the gradient and Hessian in Spark.

    About six passes reach an error of 1e-12. A quasi-Newton solver needs ten times as many passes
    over the data for the odds ratios to be stable at the published precision.
    """
    num_terms = len(terms)
    upper_idx = np.triu_indices(num_terms)
    sum_exprs = [f"sum((dues * risk - unpaid) * {term})" for term in terms]
    sum_exprs += [
        f"sum(dues * risk * (1 - risk) * {terms[i]} * {terms[j]})"
        for i, j in zip(*upper_idx)
    ]
    weights = np.zeros(num_terms)
    for _ in range(_MAX_ITERATIONS):
        logit = " + ".join(
            f"{term} * {weight:.17e}" for term, weight in zip(terms, weights)
        )
        scored = grouped_dues.selectExpr("*", f"1 / (1 + exp(-({logit}))) AS risk")
        derivatives = np.array(scored.selectExpr(*sum_exprs).first())
        hessian = np.zeros((num_terms, num_terms))
        hessian[upper_idx] = hessian.T[upper_idx] = derivatives[num_terms:]
        step = np.linalg.solve(
            hessian + np.diag(ridge), derivatives[:num_terms] + ridge * weights
        )
        weights -= step
        # Convergence is quadratic, so the remaining error is about the square of the last step.
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError(f"the scorecard did not converge in {_MAX_ITERATIONS} passes")
