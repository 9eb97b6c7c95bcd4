"""Model inputs defined as SQL expressions, so that they are persisted with the model.

Every term evaluates to a finite number for any input, including null, NaN and unseen categories.
Terms are stateless (not fitted to the data), so a row's terms never depend on other rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from duecourse.schema import BUREAU_GRADES, TENOR_TYPES

_MAX_AMOUNT = 1e9


class Term(NamedTuple):
    """A model input's SQL expression and its source feature."""

    feature: str
    sql: str


def clipped_terms(feature: str, upper_bound: float = 1.0) -> list[Term]:
    """Return the feature clipped to [0, ``upper_bound``], plus a missing-value indicator."""
    return [Term(feature, _clip_sql(feature, upper_bound)), _missing_indicator(feature)]


def log_terms(feature: str, upper_bound: float = _MAX_AMOUNT) -> list[Term]:
    """Return the log transform of a long-tailed amount or count, plus a missing-value indicator."""
    return [
        Term(feature, f"log1p({_clip_sql(feature, upper_bound)})"),
        _missing_indicator(feature),
    ]


def one_hot_terms(feature: str, categories: Iterable[str | int]) -> list[Term]:
    """One-hot encode the feature. All indicators are 0 for a value outside ``categories``."""
    return [
        Term(feature, f"double(({feature}) <=> {category!r})")
        for category in categories
    ]


def log_odds_terms(successes: str, trials: str) -> list[Term]:
    """Return the log-odds of a historical rate, with Laplace (add-one) smoothing."""
    return [Term(successes, f"ln(({successes} + 1) / ({trials} - {successes} + 1))")]


def _clip_sql(feature: str, upper_bound: float) -> str:
    return f"least(greatest(nanvl(double({feature}), NULL), 0), {upper_bound}D)"


def _missing_indicator(feature: str) -> Term:
    return Term(feature, f"double(nanvl(double({feature}), NULL) IS NULL)")


# Model inputs derived from the columns of a due that are known at billing time.
BILLING_TERMS = [
    *clipped_terms("credit_utilization", 1.5),
    *clipped_terms("mob_due", 120),
    *clipped_terms("due_loan_count", 10),
    *clipped_terms("line_bucket", 5),
    *log_terms("pre_due_pos"),
    *log_terms("emi_amount_expected_retro"),
    *one_hot_terms("fl_amz_thin", [1]),
    *one_hot_terms("experian_bucket", BUREAU_GRADES),
    *one_hot_terms("due_level_tenor_type", TENOR_TYPES),
    *one_hot_terms("cust_level_tenor_type", TENOR_TYPES),
]
BILLING_COLUMNS = tuple(dict.fromkeys(term.feature for term in BILLING_TERMS))
