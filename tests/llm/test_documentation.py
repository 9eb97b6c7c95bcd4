"""Smoke tests for the package's README example and command-line interface."""

import re
import runpy
from pathlib import Path

import duecourse.llm
from duecourse.llm.jobs import read_documents
from duecourse.storage.scratch import get_checkpoint_folder


def test_readme_example_runs(spark, sample_dir):
    get_checkpoint_folder(spark)
    namespace = {"docs": read_documents(spark, sample_dir)}
    readme = Path(duecourse.llm.__file__).with_name("README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["sequences"].select("shard").distinct().count() == 16


def test_cli_runs_job_by_name(sample_dir, folder, monkeypatch):
    arguments = ["copied_passages", f"--data-dir={sample_dir}", f"--save={folder.path}"]
    monkeypatch.setattr("sys.argv", ["duecourse.llm", *arguments])
    runpy.run_module("duecourse.llm", run_name="__main__")
    assert folder.read().filter("source_id < doc_id").count() > 50
