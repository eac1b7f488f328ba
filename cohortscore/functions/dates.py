"""Date parsing and formatting over the mixed formats found in the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PLAIN_NUMBER, strip_ws

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december")

_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
_LONG = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
_SHORT = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"


def _month_number(name: Column, full: bool) -> Column:
    lowered = F.lower(name)
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        key = m if full else m[:3]
        expr = F.when(lowered == key, F.lit(i)) if expr is None else expr.when(lowered == key, F.lit(i))
    return expr


def _make(y: Column, m: Column, d: Column) -> Column:
    """A calendar date from parts; null when the parts name no real day."""
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def _two_digit_year(y: Column, pivot: int) -> Column:
    yi = y.cast("int")
    return F.when(F.length(y) == 2, F.when(yi < pivot, yi + 2000).otherwise(yi + 1900)).otherwise(yi)


def parse_mixed_date(c: Column, min_year: int | None = 2000, pivot: int = 69) -> Column:
    """Read ``yyyy-mm-dd``, ``m/d/yyyy``, ``m/d/yy``, ``Month d, yyyy`` or ``d Mon yyyy``.

    Two-digit years below ``pivot`` are 20xx, the rest 19xx. A four-digit year
    below ``min_year`` gives null, as do times, zones and any other text.
    """
    s = strip_ws(c)
    iso_y = F.regexp_extract(s, _ISO, 1)
    sl_y = F.regexp_extract(s, _SLASH, 3)
    lg_y = F.regexp_extract(s, _LONG, 3)
    sh_y = F.regexp_extract(s, _SHORT, 3)
    iso = _make(iso_y.cast("int"), F.regexp_extract(s, _ISO, 2), F.regexp_extract(s, _ISO, 3))
    slash = _make(_two_digit_year(sl_y, pivot), F.regexp_extract(s, _SLASH, 1), F.regexp_extract(s, _SLASH, 2))
    long_ = _make(lg_y.cast("int"), _month_number(F.regexp_extract(s, _LONG, 1), True),
                  F.regexp_extract(s, _LONG, 2))
    short = _make(sh_y.cast("int"), _month_number(F.regexp_extract(s, _SHORT, 2), False),
                  F.regexp_extract(s, _SHORT, 1))
    four_digit = F.when(s.rlike(_ISO), iso_y).when(s.rlike(_SLASH), sl_y).when(s.rlike(_LONG), lg_y) \
        .when(s.rlike(_SHORT), sh_y)
    parsed = (F.when(s.rlike(_ISO), iso).when(s.rlike(_SLASH), slash).when(s.rlike(_LONG), long_)
              .when(s.rlike(_SHORT), short))
    if min_year is None:
        return parsed
    too_old = (F.length(four_digit) == 4) & (four_digit.cast("int") < min_year)
    return F.when(~F.coalesce(too_old, F.lit(False)), parsed)


def founding_date(year_text: Column, evaluated: Column, min_year: int = 1900) -> Column:
    """Founding date from a bare year (1 January) or a ``yyyy-mm-dd`` date.

    Null below ``min_year`` or after the evaluation year.
    """
    s = strip_ws(year_text)
    as_year = F.floor(s.try_cast("double")).cast("int")
    from_year = F.when(s.rlike(PLAIN_NUMBER) & as_year.between(1, 9999), _make(as_year, F.lit(1), F.lit(1)))
    from_date = parse_mixed_date(s, min_year=None)
    iso_only = F.when(s.rlike(_ISO), from_date)
    d = F.when(s.rlike(PLAIN_NUMBER), from_year).otherwise(iso_only)
    y = F.year(d)
    return F.when((y >= min_year) & (y <= F.year(evaluated)), d)


def utc_instant_to_local_text(text: Column, tz: str = "America/Los_Angeles") -> Column:
    """``2024-03-01T00:00:00Z`` to the local calendar date as ``MM/dd/yyyy``; else null.

    Seconds may have a fraction, and UTC may be written ``+00:00``.
    """
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:00)$"
    local = F.convert_timezone(None, F.lit(tz), F.try_to_timestamp(text))
    return F.when(text.rlike(iso), F.date_format(local, "MM/dd/yyyy"))


def read_us_date(text: Column) -> Column:
    """Read ``MM/dd/yyyy`` text as a date; other text gives null."""
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy"))


def ordinal_date_label(ts: Column, tz: str = "America/Los_Angeles") -> Column:
    """The local calendar date of an instant as ``April 11th 2025``, whatever the session's time zone."""
    local = F.convert_timezone(None, F.lit(tz), ts)
    day = F.dayofmonth(local)
    suffix = (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
              .when(day.isin(3, 23), "rd").otherwise("th"))
    return F.concat(F.date_format(local, "MMMM"), F.lit(" "), day.cast("string"), suffix,
                    F.lit(" "), F.date_format(local, "yyyy"))
