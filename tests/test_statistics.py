"""Compare quantiles, ranking metrics and correlations with Python and NumPy reference results."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from duecourse.operators.correlation import pairwise_correlations
from duecourse.operators.ranks import exact_quantiles, ranking_metrics
from tests.support import make_df, sorted_rows, setting


def test_exact_quantiles(spark, as_if_huge):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(333)],
        "tied": [float(rng.choice([1, 1, 1, 2, 9])) for _ in range(100)],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(
        spark, {"key": "string", "value": "double"}, [*rows, ("unknown", None)]
    )
    assert sorted_rows(exact_quantiles(df, ["key"], "value", 10)) == [
        (key, k, sorted(values)[-(-k * len(values) // 10) - 1])
        for key, values in sorted(groups.items())
        for k in range(1, 10)
    ]


def test_ranking_metrics(spark, as_if_huge):
    rng = random.Random(0)
    positives = [rng.randrange(20, 100) / 100 for _ in range(90)]
    negatives = [rng.randrange(0, 80) / 100 for _ in range(210)]
    rows = [("both", s, 1) for s in positives] + [("both", s, 0) for s in negatives]
    rows += [("both", 0.5, None), ("both", 0.5, 2), ("one label", 0.5, 1)]
    df = make_df(spark, {"key": "string", "score": "double", "label": "bigint"}, rows)
    both_labels, one_label = sorted_rows(ranking_metrics(df, ["key"], "score", "label"))

    auc = np.mean([(p > n) + (p == n) / 2 for p, n in product(positives, negatives)])
    ks = max(
        abs(np.mean(np.less_equal(positives, s)) - np.mean(np.less_equal(negatives, s)))
        for s in positives + negatives
    )
    assert both_labels[1:] == pytest.approx(
        (90, 210, auc, ks, np.mean(positives + negatives), 0.3)
    )
    assert one_label[1:5] == (1, 0, None, None)


def test_correlations_handle_outliers_constants_and_missing_values(spark):
    rng = random.Random(0)
    rows = [
        {
            "plain": (x := rng.random()),
            "offset": 1e9 + x + rng.random(),
            "outlier": x + rng.random(),
            "constant": 0.1,
            "sparse": rng.choice([None, math.nan, rng.random()]),
            "absent": None,
        }
        for _ in range(400)
    ]
    rows.append({"outlier": 1e15})
    columns = dict.fromkeys(rows[0], "double")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17):
        actual = sorted_rows(
            pairwise_correlations(make_df(spark, columns, rows), list(columns))
        )

    assert [row[:2] for row in actual] == list(combinations(sorted(columns), 2))
    for a, b, count, correlation in actual:
        pairs = np.array([(row.get(a), row.get(b)) for row in rows], float)
        pairs = pairs[~np.isnan(pairs).any(axis=1)]
        assert count == len(pairs)
        if {a, b} & {"constant", "absent"}:
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-6)
