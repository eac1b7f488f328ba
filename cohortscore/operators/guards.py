"""Checks that end a query with an error, also when there is no row to raise it on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_rows(result: DataFrame, wanted: DataFrame, message: str) -> DataFrame:
    """``result``, or an error with ``message`` when ``wanted`` has no rows.

    The number of rows is one row whatever the data, so the error is raised on it;
    otherwise that row is filtered out again.
    """
    none = wanted.agg(F.count(F.lit(1)).alias("n")).where(
        F.when(F.col("n") == 0, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(False)))
    empty = none.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields])
    return result.unionByName(empty)
