"""Helpers that compare a Spark result with the rows of a DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("exemplars", "org_entries", "firm_entries", "name_aliases", "org_locations", "field_values")


def duckdb_rows(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (int, str, bool)):
        return v
    return str(v)


def canonical(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples of normalised values (floats rounded, NaN as null)."""
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(x, digits) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    """Collect through Arrow-free rows so nested and null values keep their Python types."""
    cols = df.columns
    data = [tuple(r[c] for c in cols) for r in df.collect()]
    out = pd.DataFrame.from_records(data, columns=cols)
    for c in cols:
        out[c] = out[c].astype(object)
    return out


def diff(spark_df, sql: str, base: str, digits: int = 6, show: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    got = spark_rows(spark_df)
    want = duckdb_rows(sql, base)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = canonical(got, digits), canonical(want, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; spark only: {only_a}; sql only: {only_b}"
