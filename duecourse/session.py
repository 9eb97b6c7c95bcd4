"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("duecourse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Capturing the Python call site of every expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
