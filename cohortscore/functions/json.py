"""Decoders for CRM field values, which arrive as JSON text of varying shape.

Each value is parsed once with ``try_parse_json`` into a VARIANT, and the
decoders below read paths out of it with ``try_variant_get``. All of it runs
as native expressions; unparseable text becomes a SQL null variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of value"
_WS = r"[ \t\r\n]*"
# An object with a plain number as its only member ``data``. Negative zeros, exponents and very long numbers are left
# to the parser.
_DATA_NUMBER = (rf'^{_WS}\{{{_WS}"data"{_WS}:{_WS}(-?[1-9][0-9]{{0,17}}(?:\.[0-9]{{1,17}})?|0(?:\.[0-9]{{1,17}})?)'
                rf'{_WS}\}}{_WS}$')
# The first character of the first member's value, if that member is ``data``.
_DATA_START = rf'^{_WS}\{{{_WS}"data"{_WS}:{_WS}([\[{{"])'


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is not exactly one valid JSON value.

    The parser stops after the first value. So the text is read as the first of two
    items of a list, and the known second item must come right behind it.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(items, "$[1]", "string") == _END) & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))


def path(v: Column, p: str, type_: str | None = None) -> Column:
    """The value at JSON path ``p``, as VARIANT or cast to ``type_``; null when absent."""
    if type_ is None:
        return F.try_variant_get(v, p, "variant")
    return F.try_variant_get(v, p, type_)


def has_key(v: Column, p: str) -> Column:
    """True when the path exists, even if it holds JSON null."""
    return path(v, p).isNotNull()


def is_json_null(v: Column) -> Column:
    """True for a JSON null (not for an absent path)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def kind(v: Column) -> Column:
    """Top-level JSON type: OBJECT, ARRAY, STRING, VOID (null), a number type, BOOLEAN."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _kind_by_start(start: Column) -> Column:
    return F.when(start == "{", "OBJECT").when(start == "[", "ARRAY").when(start == '"', "STRING")


def kind_of_text(text: Column, v: Column) -> Column:
    """``kind`` of the value ``v`` that ``text`` was parsed to, told by its first character where that is enough."""
    start = F.substring(F.ltrim(text), 1, 1)
    return F.when(v.isNotNull(), F.coalesce(_kind_by_start(start), kind(v)))


def kind_of_data(text: Column, data: Column) -> Column:
    """``kind`` of the member ``data`` of the object in ``text``, without looking into it where it comes first."""
    start = F.regexp_extract(text, _DATA_START, 1)
    return F.when(data.isNotNull(), F.coalesce(_kind_by_start(start), kind(data)))


def plain_data_number(text: Column) -> Column:
    """The number in an object like ``{"data": 12.5}``; null for everything else, other numbers included."""
    return F.regexp_extract(text, _DATA_NUMBER, 1).try_cast("double")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "OBJECT", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v) == "ARRAY", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"),
                      F.lit(False))


def as_text(v: Column) -> Column:
    """A string value as text; other JSON values as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def array_items(v: Column) -> Column:
    """Items of a JSON array as ARRAY<VARIANT>; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def join_item_texts(items: Column, sep: str, skip_textless: bool = False) -> Column:
    """Join the ``text`` members of the object items of an array, skipping other items.

    An object item whose text is absent or null reads as ``N/A``, or is skipped with
    ``skip_textless``.
    """
    def text(x: Column) -> Column:
        found = F.try_variant_get(x, "$.text", "string")
        return found if skip_textless else F.coalesce(found, F.when(is_object(x), F.lit("N/A")))

    joined = F.array_join(F.transform(items, text), sep)
    return F.when(F.exists(items, lambda x: text(x).isNotNull()), joined)


def number_state(v: Column, data: Column, number: Column) -> Column:
    """How a numeric field reads, from its parsed value ``v``, its ``data`` and the number found there.

    ``ok``, ``absent`` (no field or unparseable), ``null`` (data is JSON null) or
    ``junk`` (anything else, a missing ``data`` key included).
    """
    return (F.when(v.isNull(), "absent")
            .when(is_json_null(data), "null")
            .when(number.isNotNull(), "ok")
            .otherwise("junk"))
