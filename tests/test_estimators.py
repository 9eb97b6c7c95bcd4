"""Tests of the scorecard, month effect, segmentation and uplift models against known solutions."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duecourse.models import jobs, uplift
from duecourse.models.fitting import fit_classifier, get_coefficients
from duecourse.models.segments import BEHAVIOUR_FEATURES
from duecourse.models.terms import clipped_terms
from duecourse.models.uplift import estimate_trial_uplift
from duecourse.operators import skew
from duecourse.operators.ordered import OrderedGroups
from duecourse.reports.trial import filter_complete_trial_rows
from duecourse.schema import TRIAL_ARMS
from duecourse.sources.tables import read_contacts, read_dues, read_table
from tests.support import make_df, sorted_rows, table_rows, write_tables


def load_dues(data_dir):
    return pd.DataFrame(table_rows(data_dir, "dues"))


def test_scorecard_minimises_regularised_log_loss(spark, awkward_dir):
    dues = load_dues(awkward_dir).query("fl_bounce_tp5 in (0, 1)")
    terms = pd.DataFrame(
        {
            "intercept": 1,
            "utilization": dues.credit_utilization.clip(0, 1).fillna(0),
            "years_on_book": dues.mob_due.fillna(0) / 12,
            "thin_file": dues.fl_amz_thin == 1,
            "pl_only": dues.due_level_tenor_type == "PL only",
            **{
                f"grade_{letter}": dues.experian_bucket == letter.upper()
                for letter in "bcde"
            },
            "grade_other": ~dues.experian_bucket.isin(list("ABCDE")),
        }
    ).astype(float)
    scorecard = jobs.bounce_scorecard_fit(spark, awkward_dir).toArrow().to_pandas()
    weights = np.log(scorecard.set_index("term_name").odds_ratio[terms.columns])

    errors = 1 / (1 + np.exp(-terms @ weights)) - dues.fl_bounce_tp5
    gradient = terms.T @ errors / len(dues) + 0.001 * weights * (
        terms.columns != "intercept"
    )
    assert np.abs(gradient).max() < 1e-11
    assert list(scorecard.training_rows) == [len(dues)] * 10


def test_single_class_scorecard_has_null_odds_ratios(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dues=[{"due_id": 1, "fl_bounce_tp5": 0}, {"due_id": 2}]
    )
    scorecard_df = jobs.bounce_scorecard_fit(spark, data_dir)
    assert sorted_rows(scorecard_df, "odds_ratio", "training_rows") == [(None, 1)] * 10


def test_account_month_effects_match_dense_ridge_solution(spark, awkward_dir, folder):
    dues = (
        load_dues(awkward_dir)
        .dropna(subset=["lan", "due_date"])
        .query("fl_bounce in (0, 1)")
    )
    accounts = pd.get_dummies(dues.lan)
    months = pd.get_dummies(dues.due_date.dt.to_period("M"))
    design = np.hstack([accounts, months]).astype(float)
    mean = dues.fl_bounce.mean()
    regularised_gram = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularised_gram, design.T @ (dues.fl_bounce - mean))
    account_effects, month_effects = np.split(effects, [accounts.shape[1]])
    by_account = dues.assign(calendar=months.to_numpy() @ month_effects).groupby("lan")
    expected = [
        accounts.columns,
        by_account.size(),
        by_account.fl_bounce.mean(),
        mean + account_effects,
        mean + by_account.calendar.mean(),
    ]

    actual = sorted_rows(jobs.account_month_effects(spark, awkward_dir, folder.path))
    np.testing.assert_allclose(actual, np.column_stack(expected), atol=1e-12)
    saved_effects = [
        effect
        for _, effect in sorted_rows((folder / "months").read(), "month", "effect")
    ]
    np.testing.assert_allclose(saved_effects, month_effects, atol=1e-12)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segment_clustering_converges(spark, request, folder, data):
    assert_segments_match_reference(spark, request.getfixturevalue(data), folder)


@pytest.mark.parametrize("accounts", [10, 25])
def test_uniform_accounts_cluster_no_worse_than_quantile_bins(
    spark, tmp_path, folder, accounts
):
    dues = [
        {"due_id": lan * accounts + n, "lan": lan, "fl_bounce": int(n < lan)}
        for lan in range(accounts)
        for n in range(accounts)
    ]
    assert_segments_match_reference(
        spark, write_tables(tmp_path / "data", dues=dues), folder
    )


def assert_segments_match_reference(spark, data_dir, folder):
    means = (
        load_dues(data_dir)[["lan", *BEHAVIOUR_FEATURES]]
        .astype(float)
        .groupby("lan")
        .mean()
    )
    points = ((means - means.mean()) / means.std(ddof=0)).fillna(0)
    lans, segment_ids, distances = zip(
        *sorted_rows(jobs.account_segments(spark, data_dir, folder.path))
    )
    assert list(lans) == list(points.index) and set(segment_ids) == {1, 2, 3, 4, 5}

    centroids = points.groupby(np.array(segment_ids)).mean().to_numpy()
    distance_matrix = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distance_matrix[
        np.arange(len(lans)), np.array(segment_ids) - 1
    ]
    np.testing.assert_allclose(distances, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distance_matrix.min(axis=1) + 0.01) >= 0.99
    quantile_bins = np.array_split(
        points.sort_values(BEHAVIOUR_FEATURES[0], kind="stable").to_numpy(), 5
    )
    baseline_inertia = sum(
        ((bin_points - bin_points.mean(axis=0)) ** 2).sum()
        for bin_points in quantile_bins
    )
    assert (assigned_distances**2).sum() <= baseline_inertia + 1e-9
    saved_centroids = sorted_rows(
        (folder / "segments" / "centres").read(), "segment_no", *BEHAVIOUR_FEATURES
    )
    np.testing.assert_allclose(np.array(saved_centroids)[:, 1:], centroids, atol=1e-9)


def test_fewer_distinct_accounts_than_segments(spark, tmp_path):
    dues = [{"due_id": lan, "lan": lan, "fl_bounce": lan % 2} for lan in range(4)]
    actual = sorted_rows(
        jobs.account_segments(spark, write_tables(tmp_path, dues=dues))
    )
    assert actual == [(0, 1, 0.0), (1, 2, 0.0), (2, 1, 0.0), (3, 2, 0.0)]


def test_uplift_adjusts_for_confounding_by_account_risk(spark, tmp_path, folder):
    # Synthetic portfolio: calls add 0.2 to the repayment probability; other channels have no effect.
    rng, dues, contacts = random.Random(0), [], []
    for row_id in range(12_000):
        lan = row_id // 6
        due_date = datetime(2024, 1 + row_id % 6, 5)
        is_risky = lan % 2 == 1
        channel_weights = [9 if is_risky else 0.5, 1, 1, 1]
        (channel,) = rng.choices(["CALL", "SMS", "DISPOSITION", None], channel_weights)
        repaid = rng.random() < (0.2 if is_risky else 0.7) + 0.2 * (channel == "CALL")
        outcome = {"fl_bounce": 1, "fl_bounce_tp5": int(not repaid)}
        due_fields = {"due_date": due_date, "experian_bucket": "E" if is_risky else "A"}
        dues.append({"due_id": row_id, "lan": lan, **due_fields, **outcome})
        contact_fields = {"created_at": due_date + timedelta(hours=3), "type": channel}
        contacts.append({"contact_id": row_id, "lan": lan, **contact_fields})
    data_dir = write_tables(tmp_path / "data", dues=dues, contacts=contacts)

    accounts = jobs.contact_uplift(spark, data_dir, folder.path).toArrow().to_pandas()
    channels = (folder / "channels").read().toArrow().to_pandas().set_index("channel")
    assert channels.raw_difference["CALL"] < 0
    assert channels.mean_uplift.to_dict() == pytest.approx(
        {"CALL": 0.2, "SMS": 0.0, "DISPOSITION": 0.0}, abs=0.04
    )
    assert len(accounts) == 2000 and (accounts.best_channel == "CALL").all()


@pytest.mark.parametrize("job", [jobs.contact_uplift, jobs.trial_uplift])
def test_uplift_recommends_best_channel_per_grade(spark, tmp_path, job):
    # Synthetic portfolio: grades A and C each respond to one channel, and any contact
    # lowers repayment for grade E.
    best_channels = {"A": "SMS", "C": "CALL", "E": "NONE"}
    rng = random.Random(0)
    dues = []
    contacts = []
    trial = []
    for row_id in range(12_000):
        lan, due_date = row_id // 4, datetime(2024, 1 + row_id % 4, 5)
        grade = "ACE"[lan % 3]
        arm = rng.choice(["CALL", "SMS", "DISPOSITION", "NONE"])
        effect = (
            0
            if arm == "NONE"
            else -0.2 if grade == "E" else 0.3 * (arm == best_channels[grade])
        )
        bounce = {"lan": lan, "due_date": due_date, "fl_bounce": 1}
        outcomes = [
            {"fl_bounce_tp5": int(rng.random() > 0.4 + effect)} for _ in range(2)
        ]
        dues.append(
            {"due_id": row_id, "experian_bucket": grade, **bounce, **outcomes[0]}
        )
        trial.append({"trial_id": row_id, "arm": arm, **bounce, **outcomes[1]})
        contacts.append(
            {"contact_id": row_id, "lan": lan, "created_at": due_date, "type": arm}
        )
    dues.append({"due_id": -1, "lan": -1})
    contacts.append({"contact_id": -1, "lan": -2})
    data_dir = write_tables(
        tmp_path, dues=dues, contacts=contacts, followup_trial=trial
    )

    actual = dict(sorted_rows(job(spark, data_dir), "lan", "best_channel"))
    assert list(actual) == list(range(-2, 3000))
    for offset, expected_channel in enumerate(best_channels.values()):
        assert (
            np.mean([actual[lan] == expected_channel for lan in range(offset, 3000, 3)])
            > 0.95
        )


def test_history_features_and_treatment_arm_use_single_sort(
    spark, tmp_path, monkeypatch
):
    annotate_calls = []
    original_annotate = OrderedGroups.annotate

    def spy_annotate(groups, df, **scans):
        annotate_calls.append(scans)
        return original_annotate(groups, df, **scans)

    monkeypatch.setattr(OrderedGroups, "annotate", spy_annotate)
    monkeypatch.setattr(uplift, "_learn", lambda df, *args, **kwargs: df)
    due_dates = [datetime(2024, month, 5) for month in range(1, 6)]
    dues = [
        {
            "due_id": n,
            "lan": 1,
            "due_date": due_date,
            "fl_bounce": int(n < 3),
            "fl_bounce_tp5": 0,
        }
        for n, due_date in enumerate(due_dates)
    ]
    contact_events = [
        {"created_at": due_dates[0] - timedelta(seconds=1), "type": "DISPOSITION"},
        {"created_at": due_dates[0], "type": "CALL"},
        {"created_at": due_dates[0], "type": "SMS"},
        {"created_at": due_dates[1], "type": "CALL", "call_type": "INBOUND"},
        {"created_at": due_dates[1] + timedelta(hours=23), "type": "SMS"},
        {"created_at": due_dates[2] + timedelta(days=1), "type": "CALL"},
    ]
    contacts = [
        {"contact_id": n, "lan": 1, **contact}
        for n, contact in enumerate(contact_events)
    ]
    data_dir = write_tables(tmp_path, dues=dues, contacts=contacts)

    features_df = uplift.estimate_uplift(
        read_dues(spark, data_dir), read_contacts(spark, data_dir)
    )
    assert len(annotate_calls) == 1
    actual = sorted_rows(features_df, "due_id", "arm", "past_contacts", "past_dues")
    assert actual == [(0, 2, 1, 0), (1, 1, 3, 1), (2, 0, 5, 2), (4, None, 6, 4)]


def test_batch_aggregated_effects_match_full_ridge_fit(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(3, 2, (400, 2))
    arms = rng.integers(4, size=400)
    unpaid = (rng.random(400) < 0.6 - 0.1 * arms).astype(int)
    columns = {"x": "double", "y": "double", "arm": "bigint", "fl_bounce_tp5": "bigint"}
    df = make_df(spark, columns, list(zip(*inputs.T, arms, unpaid))).repartition(5)
    training_df = df.selectExpr("*", "array(x, y) AS inputs", "0.5D AS risk")
    effects = uplift._fit_effects(training_df.withColumn("chances", F.lit([0.25] * 4)))

    modifiers = np.c_[
        np.full(400, 0.1), 0.01 * (inputs - inputs.mean(0)) / inputs.std(0, ddof=1)
    ]
    design = np.hstack(
        [modifiers * ((arms == arm) - 0.25)[:, None] for arm in (1, 2, 3)]
    )
    weights, *_ = np.linalg.lstsq(
        np.r_[design, 0.5 * np.eye(9)], np.r_[0.5 - unpaid, np.zeros(9)]
    )
    expected = np.c_[inputs[:, 0], modifiers @ weights.reshape(3, 3).T][
        inputs[:, 0].argsort()
    ]
    actual = sorted_rows(training_df.withColumns(effects), "x", *effects)
    assert np.array(actual) == pytest.approx(expected, abs=1e-12)


def test_recommendations_outperform_best_single_arm_on_holdout(spark, large_dir):
    trial_df = filter_complete_trial_rows(
        read_table(spark, large_dir, "followup_trial")
    )
    history_dfs = read_dues(spark, large_dir), read_contacts(spark, large_dir)
    recommendations_df = estimate_trial_uplift(
        trial_df.where("hash(lan) < 0"), *history_dfs
    ).accounts
    holdout = (
        trial_df.where("hash(lan) >= 0")
        .join(recommendations_df, "lan")
        .toArrow()
        .to_pandas()
    )
    repaid = 1 - holdout.fl_bounce_tp5
    policy_repayment_rate = repaid[holdout.arm == holdout.best_channel].mean()
    assert policy_repayment_rate > repaid.groupby(holdout.arm).mean().max() + 0.05
    assert set(holdout.best_channel) == set(TRIAL_ARMS)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "job",
    [
        jobs.account_month_effects,
        jobs.account_segments,
        jobs.contact_uplift,
        jobs.payment_share_model,
        jobs.repayment_reason_codes,
        jobs.trial_uplift,
    ],
)
def test_handles_edge_case_and_empty_tables(
    spark, awkward_dir, one_label_dir, empty_dir, job
):
    assert job(spark, one_label_dir).count() == 1
    assert not job(spark, awkward_dir).isEmpty()
    assert job(spark, empty_dir).isEmpty()


def test_large_training_set_is_repartitioned_without_changing_coefficients(
    spark, monkeypatch
):
    num_rows = 200 * spark.sparkContext.defaultParallelism
    training_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id % 10 / 10 AS share", "int(id % 10 + id % 7 > 8) AS unpaid"
    )
    terms = clipped_terms("share")
    baseline_model = fit_classifier(training_df, terms, "unpaid")
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    repartitioned_model = fit_classifier(training_df, terms, "unpaid")
    counts_df = (
        repartitioned_model.stages[-1]
        .summary.predictions.groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) <= 100
    assert get_coefficients(repartitioned_model, terms) == pytest.approx(
        get_coefficients(baseline_model, terms)
    )
