"""Tests for predictive models: out-of-time accuracy, data leakage and edge-case inputs."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from duecourse.catalog import JOBS
from duecourse.models import jobs
from duecourse.plans.jobs_sql import WINDOW_TRAINING_SET_SQL
from duecourse.streaming.jobs import stream_due_scoring
from tests.support import (
    assert_same_table,
    sorted_rows,
    run_sql,
    get_reference_sql,
    table_rows,
    write_tables,
)

CUTOFF = "TIMESTAMP '2024-10-01'"

# The rows each classifier must score. The last two columns are the label and the baseline score.
EXAMPLES_SQL = {
    "repayment_model": f"""
        SELECT lan, label_tp5, prop_fl_bounce_tp5 AS baseline
        FROM ({WINDOW_TRAINING_SET_SQL}) WHERE window_key = 'feb_24'""",
    "repayment_backtest": f"""
        SELECT window_key, lan, label_tp5, prop_fl_bounce_tp5 AS baseline
        FROM ({WINDOW_TRAINING_SET_SQL}) WHERE window_key <> 'sep_23'""",
    "contact_bounce_model": f"""
        SELECT contact_id, c.lan, fl_bounce_tp5 AS label_tp5, fl_bounce AS baseline
        FROM contacts AS c JOIN ({get_reference_sql(JOBS["contact_next_due"])}) USING (contact_id)
        WHERE c.lan IS NOT NULL AND c.created_at >= {CUTOFF}""",
    "unresolved_bounce_model": f"""
        SELECT due_id, lan, fl_unresolved, credit_utilization AS baseline
        FROM dues WHERE fl_bounce = 1 AND lan IS NOT NULL AND due_date >= {CUTOFF}""",
    "stream_due_scoring": f"""
        SELECT due_id, lan, fl_bounce_tp5, credit_utilization AS baseline
        FROM dues WHERE due_date >= {CUTOFF}""",
    "call_answer_model": f"""
        SELECT contact_id, lan, (call_status = 'ANSWERED')::BIGINT AS was_answered,
               (coalesce(sum(was_answered) OVER past, 0) + 1) / (count() OVER past + 2) AS baseline
        FROM contacts
        WHERE lan IS NOT NULL AND created_at IS NOT NULL AND type = 'CALL'
          AND call_type = 'OUTBOUND' AND call_status IN ('ANSWERED', 'NOT_ANSWERED')
        WINDOW past AS (PARTITION BY lan ORDER BY epoch_us(created_at)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY created_at >= {CUTOFF}""",
}

PAID_SHARES_SQL = """SELECT due_id, due_date, least(greatest(proportion_of_payment, 0), 1) AS paid_share
            FROM dues WHERE lan IS NOT NULL AND NOT isnan(proportion_of_payment)"""


def auc(labels, scores):
    ranks = scores.fillna(0).rank()
    num_positives = labels.sum()
    return (ranks[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def get_validated_scores(spark, name, data_dir):
    """Validate the job's rows and labels, then return labelled rows with model and baseline scores."""
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, EXAMPLES_SQL[name])
    common_columns = expected.column_names[:-1]
    assert_same_table(actual.select(common_columns), expected.select(common_columns))
    scored = (
        actual.to_pandas()
        .merge(expected.to_pandas())
        .rename(columns={common_columns[-1]: "label"})
    )
    assert scored.score.between(0, 1).all()
    return scored[scored.label.isin([0, 1])]


@pytest.mark.parametrize("name", EXAMPLES_SQL)
def test_classifiers_outperform_baseline_on_holdout_months(spark, large_dir, name):
    scored = get_validated_scores(spark, name, large_dir)
    windows = (
        [group for _, group in scored.groupby("window_key")]
        if "window_key" in scored
        else []
    )
    for groups in ([scored], windows or [scored]):
        auc_gains = [
            auc(group.label, group.score) - auc(group.label, group.baseline)
            for group in groups
        ]
        assert np.mean(auc_gains) > 0.02
    assert scored.score.mean() == pytest.approx(scored.label.mean(), abs=0.05)


@pytest.mark.exhaustive
@pytest.mark.parametrize("data", ["awkward_dir", "one_label_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXAMPLES_SQL)
def test_classifiers_score_all_edge_case_rows(spark, request, name, data):
    get_validated_scores(spark, name, request.getfixturevalue(data))


def test_payment_share_model_outperforms_mean_baseline(spark, sample_dir):
    shares = run_sql(sample_dir, PAID_SHARES_SQL).to_pandas()
    training_mean = shares.paid_share[shares.due_date < "2024-10-01"].mean()
    predictions = jobs.payment_share_model(spark, sample_dir).toArrow().to_pandas()
    labelled = predictions.merge(shares)
    assert predictions.predicted_share.between(0, 1).all()
    assert (
        len(labelled)
        == predictions.paid_share.count()
        == (shares.due_date >= "2024-10-01").sum()
    )
    mse = ((labelled.paid_share - labelled.predicted_share) ** 2).mean()
    assert mse < 0.95 * ((labelled.paid_share - training_mean) ** 2).mean()


def copy_with_resampled_outcomes(data_dir, output_dir, cutoff):
    """Copy the dues and contacts tables, randomising outcomes at or after ``cutoff``."""
    rng = random.Random(0)
    dues = table_rows(data_dir, "dues")
    contacts = table_rows(data_dir, "contacts")
    for due in dues:
        if due["due_date"] and due["due_date"] >= cutoff:
            for column in ("fl_bounce_tp3", "fl_bounce_tp5", "fl_unresolved"):
                due[column] = rng.randint(0, 1)
            due["proportion_of_payment"] = due["bounce_pos"] = rng.random()
    for contact in contacts:
        if contact["created_at"] and contact["created_at"] >= cutoff:
            if contact["call_status"] in ("ANSWERED", "NOT_ANSWERED"):
                contact["call_status"] = rng.choice(["ANSWERED", "NOT_ANSWERED"])
            if contact["created_at"] > cutoff:
                contact["contact_category"] = contact["response_sentiment"] = None
    return write_tables(output_dir, dues=dues, contacts=contacts)


@pytest.mark.parametrize(
    "name, table, time",
    [
        ("unresolved_bounce_model", "dues", "due_date"),
        ("payment_share_model", "dues", "due_date"),
        ("contact_bounce_model", "contacts", "created_at"),
        ("call_answer_model", "contacts", "created_at"),
    ],
)
def test_scores_do_not_leak_concurrent_or_future_outcomes(
    spark, awkward_dir, tmp_path, name, table, time
):
    cutoff = datetime(2025, 1, 5)
    rows = [
        row
        for row in table_rows(awkward_dir, table)
        if row[time] and row[time] <= cutoff
    ]
    ids_up_to_cutoff = {next(iter(row.values())) for row in rows}
    original_scores, resampled_scores = (
        {
            row[0]: row[-1]
            for row in sorted_rows(JOBS[name](spark, data_dir))
            if row[0] in ids_up_to_cutoff
        }
        for data_dir in (
            awkward_dir,
            copy_with_resampled_outcomes(awkward_dir, tmp_path, cutoff),
        )
    )
    assert len(set(original_scores.values())) > 10 and original_scores == pytest.approx(
        resampled_scores, abs=1e-6
    )


def test_repayment_model_does_not_leak_target_month(spark, awkward_dir, tmp_path):
    resampled_dir = copy_with_resampled_outcomes(
        awkward_dir, tmp_path, datetime(2025, 2, 5)
    )
    original_df, resampled_df = (
        jobs.repayment_model(spark, data_dir)
        for data_dir in (awkward_dir, resampled_dir)
    )
    assert sorted_rows(original_df, "lan", "label_tp5") != sorted_rows(
        resampled_df, "lan", "label_tp5"
    )
    assert_same_table(
        original_df.drop("label_tp5"), resampled_df.drop("label_tp5"), 1e-6
    )


def test_backtest_has_no_look_ahead_bias(spark, awkward_dir, tmp_path, folder):
    resampled_dir = copy_with_resampled_outcomes(
        awkward_dir, tmp_path, datetime(2024, 12, 5)
    )
    original_df = jobs.repayment_backtest(spark, awkward_dir, folder.path)
    resampled_df = jobs.repayment_backtest(spark, resampled_dir)
    closed_windows_filter = "window_key IN ('oct_23', 'nov_23', 'dec_23')"
    assert_same_table(
        *(
            df.where(closed_windows_filter).drop("label_tp5")
            for df in (original_df, resampled_df)
        ),
        1e-6,
    )

    examples = run_sql(awkward_dir, WINDOW_TRAINING_SET_SQL).to_pandas()
    labelled_counts = examples[
        examples.label_tp5.isin([0, 1])
    ].window_key.value_counts()
    training_counts = dict(sorted_rows(original_df, "window_key", "training_rows"))
    assert (
        training_counts["nov_23"]
        == labelled_counts["sep_23"] + labelled_counts["oct_23"]
    )
    assert (
        dict(sorted_rows((folder / "metrics").read(), "window_key", "auc")).keys()
        == training_counts.keys()
    )


@pytest.mark.exhaustive
def test_streaming_scores_are_independent_of_batching(spark, awkward_dir, folder):
    single_batch_df = stream_due_scoring(spark, awkward_dir, folder.path, deliveries=1)
    assert_same_table(
        stream_due_scoring(spark, awkward_dir, deliveries=4), single_batch_df
    )
    assert len(PipelineModel.load((folder / "model").path).stages) == 3


def test_feature_contributions_sum_to_log_odds(spark, sample_dir, folder):
    reasons = (
        jobs.repayment_reason_codes(spark, sample_dir, folder.path)
        .toArrow()
        .to_pandas()
    )
    explanations = sorted_rows((folder / "contributions").read())
    base_values = [
        math.log(score / (1 - score)) - sum(term["contribution"] for term in terms)
        for _, score, terms in explanations
    ]
    assert np.ptp(base_values) < 1e-9

    top_contributions = (
        reasons[reasons.reason_no == 1].set_index("lan").contribution.to_dict()
    )
    assert top_contributions == {
        lan: max(term["contribution"] for term in terms)
        for lan, _, terms in explanations
    }
    ranks, importances = zip(
        *sorted_rows((folder / "importance").read(), "overall_rank", "importance")
    )
    assert ranks == tuple(range(1, 43)) and list(importances) == sorted(
        importances, reverse=True
    )
    assert reasons.reason_no.max() == 3 and (reasons.contribution > 0).all()
