"""Landed input tables.

Every job reads its inputs from one base folder holding one Parquet dataset
per table. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scans of whatever a job goes on to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("exemplars", "org_entries", "firm_entries", "name_aliases", "org_locations", "field_values")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base``."""
    return spark.read.parquet(table_path(base, name))
