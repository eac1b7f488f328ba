"""Landed location lookups: the current location of each organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

LOCATION_COLUMNS = ("org_id", "city", "state", "lookup_status", "looked_up_at", "n_lookups")


def clean_lookups(lookups: DataFrame) -> DataFrame:
    """City and state trimmed of white space, empty text as null; status kept as stored."""
    def clean(c: str):
        t = strip_ws(F.col(c))
        return F.when(t == "", F.lit(None).cast("string")).otherwise(t).alias(c)
    return lookups.select("org_id", clean("city"), clean("state"), "lookup_status", "looked_up_at")


def current_locations(lookups: DataFrame) -> DataFrame:
    """Latest lookup per organisation; equal times go to the greatest (city, state, status).

    One aggregate with partial aggregation: repeated lookups of an organisation
    collapse map-side before the shuffle.
    """
    c = clean_lookups(lookups)
    order = F.struct("looked_up_at", "city", "state", "lookup_status")
    agg = c.groupBy("org_id").agg(
        F.max_by(F.struct("city", "state", "lookup_status", "looked_up_at"), order).alias("_r"),
        F.count(F.lit(1)).alias("n_lookups"))
    return agg.select("org_id", "_r.city", "_r.state", "_r.lookup_status", "_r.looked_up_at", "n_lookups")
