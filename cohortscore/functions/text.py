"""String and number helpers that stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# White space as Python's str.strip understands it (Spark's trim keeps tabs).
_SPACE = " \t\n\x0b\f\r\u00a0" + "".join(map(chr, range(0x2000, 0x200C))) + "\u3000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(_SPACE))


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return strip_ws(c).rlike(PLAIN_NUMBER)


def to_number(c: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number that a double can hold, else null."""
    return trimmed_to_number(strip_ws(c))


def trimmed_to_number(s: Column) -> Column:
    """As ``to_number`` for a text without white space around it."""
    return F.when(s.rlike(PLAIN_NUMBER), finite(s.try_cast("double")))


def finite(c: Column) -> Column:
    """Null out NaN and infinities."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals on the binary value (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(c * scale) / scale


def fixed_decimals(c: Column, places: int) -> Column:
    """Text with exactly ``places`` decimals and no grouping, such as ``53.89``.

    Rounds the binary value half-even, as Python's ``format`` does.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern))
