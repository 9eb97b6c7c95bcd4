"""Tests that every job with an exact result matches its DuckDB reference query in schema and rows."""

import pytest

from duecourse.catalog import JOBS
from tests.support import assert_same_table, run_sql, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# The default test run checks sliced execution for these jobs; the exhaustive run covers the rest.
CORE_JOBS = {
    "call_gap_join",
    "contact_nearest_due",
    "contact_next_due",
    "contact_previous_due",
    "contact_profile",
    "due_enrichment",
    "due_profile",
    "window_local_due_features",
}

parametrize_sql_jobs = pytest.mark.parametrize("name", JOBS_WITH_SQL)


def parametrize_with_core_jobs(core_jobs):
    marks = {
        name: () if name in core_jobs else pytest.mark.exhaustive
        for name in JOBS_WITH_SQL
    }
    cases = [pytest.param(name, marks=marks[name]) for name in JOBS_WITH_SQL]
    return pytest.mark.parametrize("name", cases)


def assert_job_matches_sql(spark, name, data_dir):
    job = JOBS[name]
    assert_same_table(job(spark, data_dir), run_sql(data_dir, get_reference_sql(job)))


@parametrize_with_core_jobs(CORE_JOBS)
def test_matches_sql_on_edge_cases_with_sliced_execution(
    spark, awkward_dir, as_if_huge, name
):
    assert_job_matches_sql(spark, name, awkward_dir)


@parametrize_sql_jobs
@pytest.mark.exhaustive
def test_matches_sql_on_sample_portfolio(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@parametrize_sql_jobs
@pytest.mark.exhaustive
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
