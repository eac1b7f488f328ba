"""Exact, linearly interpolated quantiles per group, with NumPy's arithmetic.

For a group of ``n`` sorted values ``v``, the ``q`` quantile sits at position
``q * (n - 1)``; with ``k = floor(pos)`` and ``t = pos - k`` it is
``v[k] + (v[k+1] - v[k]) * t`` for ``t < 0.5`` and
``v[k+1] - (v[k+1] - v[k]) * (1 - t)`` otherwise, and the median of an even
count is the mean of the two middle values. These are the formulas of NumPy
and pandas; Spark's built-in ``percentile`` computes ``(1-t)·a + t·b``, which
can differ in the last bit and so flip a value that is later rounded.

Scale: values are first counted per (group, value) with partial aggregation, so
repeated values collapse map-side. A group's distinct values are then dealt to
ranges of about equal size and counted, which tells the ranges that hold a wanted
rank. Only the values of those ranges are put in order, each range by itself, so no
task orders a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: Ranges that a group's distinct values are dealt to.
RANGES = 64


def _lerp(a: Column, b: Column, t: Column) -> Column:
    diff = b - a
    return F.when(t >= 0.5, b - diff * (1.0 - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """One row per group with a column per quantile (``names``) and ``n``, the non-null count.

    Groups without a non-null value are absent; null keys form groups too.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(F.struct(*keys).alias("_key"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    counted = materialize(counted, "value_counts")  # read three times below
    borders = counted.groupBy("_key").agg(
        F.percentile_approx("_v", [i / RANGES for i in range(1, RANGES)], 1_000).alias("_borders"))
    ranged = counted.join(borders, "_key").select(
        "_key", "_v", "_c", F.size(F.filter("_borders", lambda b: b < F.col("_v"))).alias("_range"))

    # The 0-based ranks of a range start at _before; a quantile lies between the ranks k and k + 1.
    sizes = ranged.groupBy("_key", "_range").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy("_key")
    sizes = sizes.select("_key", "_range", "_size", F.sum("_size").over(group).alias("_n"),
                         (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"))

    def rank(q: float) -> Column:
        return (F.col("_n") - 1).cast("double") * F.lit(float(q))

    def held(k: Column, first: Column, size: Column) -> Column:
        return (k >= first) & (k < first + size)

    def next_rank(q: float) -> Column:
        return F.least(F.floor(rank(q)) + 1, F.col("_n") - 1)

    wanted = F.lit(False)
    for q in qs:
        for k in (F.floor(rank(q)), next_rank(q)):
            wanted = wanted | held(k, F.col("_before"), F.col("_size"))
    in_range = Window.partitionBy("_key", "_range").orderBy("_v")
    ranked = ranged.join(sizes.where(wanted), ["_key", "_range"]).select(
        "_key", "_v", "_c", "_n", (F.col("_before") + F.sum("_c").over(in_range) - F.col("_c")).alias("_first"))

    aggs = [F.first("_n").alias("n")]
    for i, q in enumerate(qs):
        aggs += [F.max(F.when(held(k, F.col("_first"), F.col("_c")), F.col("_v"))).alias(f"_{side}{i}")
                 for side, k in (("a", F.floor(rank(q))), ("b", next_rank(q)))]
        aggs.append(F.first(rank(q) - F.floor(rank(q))).alias(f"_t{i}"))
    picked = ranked.groupBy("_key").agg(*aggs)
    outs = []
    for i, (q, name) in enumerate(zip(qs, names)):
        a, b, t = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_t{i}")
        if q == 0.5:
            val = F.when(F.col("n") % 2 == 0, (a + b) / 2.0).otherwise(a)
        else:
            val = F.when(t == 0, a).otherwise(_lerp(a, b, t))
        outs.append(val.alias(name))
    return picked.select("_key.*", "n", *outs)
