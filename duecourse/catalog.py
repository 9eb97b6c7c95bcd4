"""Registry of jobs by name. A job takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duecourse.features import jobs as features
from duecourse.models import jobs as models
from duecourse.plans import jobs as plans
from duecourse.quality import jobs as quality
from duecourse.reports import jobs as reports
from duecourse.sources import jobs as sources
from duecourse.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (sources, features, plans, quality, reports, models, streaming)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
