"""Check that sorts and aggregations handle larger inputs with more partitions, not larger ones."""

import pytest
from pyspark.sql import functions as F

from duecourse.features.contacts import with_next_due
from duecourse.features.dues import enrich_dues
from duecourse.operators import skew
from duecourse.schema import PAY_LATER
from tests.support import get_physical_plan, sorted_rows

ROWS, TASK_ROWS = 120_000, 4_000


@pytest.fixture
def dues(spark, monkeypatch):
    """Return ten pay-later dues per account, one day apart."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    return spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS due_id",
        "id DIV 10 AS lan",
        "timestampadd(DAY, id % 10, TIMESTAMP_NTZ '2024-01-01') AS due_date",
        f"'{PAY_LATER}' AS due_level_tenor_type",
    )


def get_max_values_per_task(df, column):
    """Return the maximum number of non-null `column` values in any partition."""
    counts_df = df.groupBy(F.spark_partition_id()).agg(F.count(column).alias("rows"))
    return max(sorted_rows(counts_df, "rows"))[0]


def test_enrich_dues_keeps_partitions_small_with_one_shuffle(dues):
    enriched_df = enrich_dues(dues)
    assert get_max_values_per_task(enriched_df, "current_pl_streak") < 2 * TASK_ROWS
    assert get_physical_plan(enriched_df).count("Exchange") == 1
    assert enriched_df.filter("NOT current_pl_streak <=> due_id % 10 + 1").count() == 0


def test_next_due_join_keeps_partitions_small(dues):
    contacts = dues.selectExpr("due_id AS contact_id", "lan", "due_date AS created_at")
    labelled_df = with_next_due(contacts, dues, columns=())
    assert get_max_values_per_task(labelled_df, "due_id") < TASK_ROWS
    assert labelled_df.filter("due_id = contact_id").count() == ROWS


def test_large_lookup_join_keeps_partitions_small(dues, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    lookup_df = dues.filter("due_id % 20 = 0").select("lan")
    matched_df = skew.lookup_join(dues, lookup_df, ["lan"], "left_semi")
    assert get_max_values_per_task(matched_df, "due_id") < TASK_ROWS
    assert matched_df.count() == ROWS // 2
