"""Tests that the README examples run and that every job is documented."""

import inspect
import re
from pathlib import Path

from duecourse.catalog import JOBS
from duecourse.sources.tables import read_contacts, read_dues

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark, awkward_dir, tmp_path):
    dues_df = read_dues(spark, awkward_dir)
    contacts_df = read_contacts(spark, awkward_dir)
    namespace = {
        "spark": spark,
        "dues": dues_df,
        "contacts": contacts_df,
        "root": tmp_path,
    }
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    namespace["query"].stop()
    assert (
        namespace["labelled"].count()
        == namespace["closest"].count()
        == contacts_df.count()
    )


def test_every_job_is_listed_with_its_summary():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text()
    for name, job in JOBS.items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in jobs_doc
