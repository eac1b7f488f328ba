"""Raw-score curves: each maps a value and its stage's p5 / median / p95 to [0, 1].

All curves test for null first, because clamping a null with ``greatest`` and
``least`` would give a full mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TINY = 1e-9


def _clamp01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def ramp(x: Column, lo: Column, hi: Column) -> Column:
    """Higher is better: 0 at or below p5, 1 at or above p95 (tested first), linear between."""
    return (F.when(x.isNull(), F.lit(0.0))
            .when(x >= hi, F.lit(1.0))
            .when(x <= lo, F.lit(0.0))
            .otherwise((x - lo) / (hi - lo)))


def lower_better(x: Column, lo: Column, m: Column, hi: Column) -> Column:
    """Lower is better: 1 at p5, quadratically down to 0.6 at the median, linearly to 0 at p95."""
    t = F.when(m == lo, F.lit(0.0)).otherwise(_clamp01((x - lo) / (m - lo)))
    return (F.when(x.isNull(), F.lit(0.0))
            .when(x <= m, 1.0 - 0.4 * t * t)
            .when(x <= hi, 0.6 * (hi - x) / (hi - m))
            .otherwise(F.lit(0.0)))


def tent(x: Column, lo: Column, m: Column, hi: Column) -> Column:
    """Near the median is best: 1 at the median, 0 at p5 and p95; zero spans become 1e-9."""
    left = F.when(m - lo == 0, F.lit(_TINY)).otherwise(m - lo)
    right = F.when(hi - m == 0, F.lit(_TINY)).otherwise(hi - m)
    return (F.when(x.isNull(), F.lit(0.0))
            .when(x <= m, _clamp01(1.0 - (m - x) / left))
            .otherwise(_clamp01(1.0 - (x - m) / right)))


def reflected_tent(x: Column, lo: Column, m: Column, hi: Column) -> Column:
    """The tent evaluated at the value reflected about the median, ``2m - x``."""
    return F.when(x.isNull(), F.lit(0.0)).otherwise(tent(2 * m - x, lo, m, hi))


def band(x: Column, lo: Column, hi: Column) -> Column:
    """1 inside [p5, p95], else 0."""
    return F.when(x.isNotNull() & (x >= lo) & (x <= hi), F.lit(1.0)).otherwise(F.lit(0.0))
