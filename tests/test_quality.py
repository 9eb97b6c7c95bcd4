"""Test the tables written by the validation and deduplication jobs."""

import pytest

from duecourse.operators import skew
from duecourse.quality import jobs
from duecourse.quality.repeats import deduplicate_rows
from duecourse.quality.validation import validate_contacts, validate_dues
from duecourse.schema import CONTACT_FIELDS, DUE_FIELDS, SchemaError
from duecourse.sources.tables import read_contacts, read_dues
from tests.support import sorted_rows, table_rows


@pytest.mark.parametrize(
    "job, table, row_id",
    [
        (jobs.due_validation, "dues", "due_id"),
        (jobs.contact_validation, "contacts", "contact_id"),
    ],
)
def test_every_row_is_clean_or_quarantined(
    spark, awkward_dir, folder, job, table, row_id
):
    invalid_ids = {
        id_ for (id_,) in sorted_rows(job(spark, awkward_dir, folder.path), row_id)
    }
    all_ids = {row[row_id] for row in table_rows(awkward_dir, table)}
    for status, expected in [
        ("clean", all_ids - invalid_ids),
        ("quarantined", invalid_ids),
    ]:
        stored_df = spark.read.parquet((folder / table / f"status={status}").path)
        assert [id_ for (id_,) in sorted_rows(stored_df, row_id)] == sorted(expected)


def test_validation_rejects_schema_mismatches(spark, awkward_dir):
    dues = read_dues(spark, awkward_dir)
    contacts = read_contacts(spark, awkward_dir)
    with pytest.raises(SchemaError, match="pre_due_pos is missing"):
        validate_dues(dues.drop("pre_due_pos"))
    with pytest.raises(SchemaError, match="lan is string"):
        validate_contacts(contacts.withColumn("lan", contacts.lan.cast("string")), dues)


@pytest.mark.parametrize(
    "job, table, row_id, fields",
    [
        (jobs.due_repeat_removal, "dues", "due_id", DUE_FIELDS),
        (jobs.contact_repeat_removal, "contacts", "contact_id", CONTACT_FIELDS),
    ],
)
def test_dropped_duplicates_reference_their_retained_row(
    spark, awkward_dir, folder, as_if_huge, job, table, row_id, fields
):
    copy_counts = dict(
        sorted_rows(job(spark, awkward_dir, folder.path), row_id, "copies")
    )
    dropped_to_kept = dict(sorted_rows((folder / "dropped").read()))
    rows_by_id = {row.pop(row_id): repr(row) for row in table_rows(awkward_dir, table)}

    assert (
        sorted([*copy_counts, *dropped_to_kept]) == sorted(rows_by_id)
        and max(copy_counts.values()) > 40
    )
    assert all(
        rows_by_id[dropped] == rows_by_id[kept]
        for dropped, kept in dropped_to_kept.items()
    )
    assert deduplicate_rows((folder / "kept").read(), row_id, fields).count() == len(
        copy_counts
    )


def test_deduplication_keeps_partitions_small_under_skew(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    df = spark.range(4000).selectExpr(
        "id", "least(id, 3000) AS lan", "if(id % 2 = 0, 0.0D, -0.0D) AS seconds"
    )
    deduped_df = deduplicate_rows(df, "id", ["lan", "seconds"])
    assert sorted_rows(deduped_df, "id", "copies") == [
        *((n, 1) for n in range(3000)),
        (3000, 1000),
    ]
    assert max(deduped_df.rdd.glom().map(len).collect()) < 200
