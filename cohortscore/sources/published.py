"""Reports in a fixed place, replaced as a whole.

Each run writes a new version next to the earlier ones. A version counts once Spark
has marked it complete, and the newest complete one is the current report. So a run
that stops midway leaves the report before it in force, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from .versions import VersionedTable


def _report(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, work_path(spark, f"published/{name}", fresh=False))


def publish(spark: SparkSession, name: str, report: DataFrame, sink: Callable[[DataFrame, str], None]) -> str:
    """Write a report with ``sink``, make it the current one of its name and return its folder."""
    path = _report(spark, name).next_path()
    sink(report, path)
    return path


def current_report(spark: SparkSession, name: str) -> str | None:
    """The folder of the current report of this name, or None before the first."""
    return _report(spark, name).latest_path()
