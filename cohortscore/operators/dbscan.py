"""Exact DBSCAN over 2-D points as DataFrame jobs, per stage.

The grid method: cells of side ``eps / sqrt(2)``, so any two points that share
a cell are neighbours.

1. A cell holding at least ``min_samples`` points is all core; no pair test.
2. Points of sparse cells count their neighbours over the 5 x 5 block of
   cells around them (an equi-join on cell keys plus a distance filter).
3. Two core cells are linked when some pair of their core points lies within
   ``eps``. Cell pairs whose bounding boxes are farther apart than ``eps`` are
   dropped and pairs whose boxes lie wholly within ``eps`` link without a pair
   test. The remaining cell pairs repeat the box test on sub-cells (bounded
   in number by the grid); only sub-cell pairs that may link, of cell pairs
   still undecided, test their core points.
4. Components of the cell graph come from minimum-label propagation with
   pointer jumping, the label table checkpointed each round.
5. Clusters are numbered by their smallest core ``row_ord``; a border point
   takes the smallest cluster number among the core points within ``eps``.

Results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import config as C
from ..session import cut_lineage

_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
# Sub-cells per cell side used to decide links between neighbouring cells.
SUBDIVISIONS = 8


def _min_samples_col(params: C.CalibrationParams):
    expr = None
    for stage, n in params.min_samples:
        expr = F.when(F.col("stage") == stage, F.lit(n)) if expr is None else expr.when(F.col("stage") == stage, F.lit(n))
    return expr.otherwise(F.lit(2))


def _neighbour_cells(df: DataFrame) -> DataFrame:
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    return (df.select("*", F.explode(offsets).alias("_o"))
            .withColumn("ncx", F.col("cx") + F.col("_o.dx"))
            .withColumn("ncy", F.col("cy") + F.col("_o.dy")).drop("_o"))


def dbscan(points: DataFrame, params: C.CalibrationParams = C.DEFAULT.calibration,
           x: str = "pc1", y: str = "pc2") -> DataFrame:
    """Label each (stage, row_ord) point with its cluster number, or -1 for noise."""
    eps = params.eps
    side = eps / math.sqrt(2.0)
    eps2 = eps * eps
    pts = points.select("stage", "row_ord", F.col(x).alias("x"), F.col(y).alias("y"),
                        F.floor(F.col(x) / side).alias("cx"), F.floor(F.col(y) / side).alias("cy"),
                        _min_samples_col(params).alias("min_samples"))
    pts = cut_lineage(pts)

    cell_n = pts.groupBy("stage", "cx", "cy").agg(F.count(F.lit(1)).alias("cell_n"))
    pts = pts.join(cell_n, ["stage", "cx", "cy"])
    dense = F.col("cell_n") >= F.col("min_samples")

    # 2. neighbour counts for points of sparse cells.
    sparse = pts.where(~dense)
    probe = _neighbour_cells(sparse.select("stage", "row_ord", "x", "y", "cx", "cy", "min_samples"))
    other = pts.select("stage", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                       F.col("row_ord").alias("q_ord"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    near = (probe.join(other, ["stage", "ncx", "ncy"])
            .where((F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2 <= eps2)
            .select("stage", "row_ord", "min_samples", "q_ord"))
    near = cut_lineage(near)
    sparse_core = (near.groupBy("stage", "row_ord", "min_samples").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= F.col("min_samples")).select("stage", "row_ord"))
    core = (pts.where(dense).select("stage", "row_ord")
            .unionByName(sparse_core))
    core_pts = cut_lineage(pts.join(core, ["stage", "row_ord"], "left_semi")
                           .select("stage", "row_ord", "x", "y", "cx", "cy"))

    # 3. links between core cells.
    boxes = core_pts.groupBy("stage", "cx", "cy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.min("row_ord").alias("label"))
    a = _neighbour_cells(boxes)
    b = boxes.select("stage", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                     *[F.col(c).alias(f"b_{c}") for c in ("x0", "x1", "y0", "y1")])
    cand = a.join(b, ["stage", "ncx", "ncy"]).where(
        (F.col("cx") < F.col("ncx")) | ((F.col("cx") == F.col("ncx")) & (F.col("cy") < F.col("ncy"))))
    gap_x = F.greatest(F.lit(0.0), F.col("b_x0") - F.col("x1"), F.col("x0") - F.col("b_x1"))
    gap_y = F.greatest(F.lit(0.0), F.col("b_y0") - F.col("y1"), F.col("y0") - F.col("b_y1"))
    far_x = F.greatest(F.col("b_x1") - F.col("x0"), F.col("x1") - F.col("b_x0"))
    far_y = F.greatest(F.col("b_y1") - F.col("y0"), F.col("y1") - F.col("b_y0"))
    cand = cand.select("stage", "cx", "cy", "ncx", "ncy",
                       (gap_x ** 2 + gap_y ** 2 <= eps2).alias("may"),
                       (far_x ** 2 + far_y ** 2 <= eps2).alias("sure")).where("may")
    sure = cand.where("sure").select("stage", "cx", "cy", "ncx", "ncy")
    unsure = cand.where(~F.col("sure")).select("stage", "cx", "cy", "ncx", "ncy")
    # Undecided cell pairs go through sub-cells of side ``side / SUBDIVISIONS``: a sub-cell
    # pair whose boxes lie wholly within eps links the cells at once; only the sub-cell
    # pairs that may be within eps, of cell pairs still undecided, test their points.
    # The sub-cell pairs per cell pair are bounded by the grid, not by the data, so two
    # crowded neighbouring cells do not turn into all pairs of their points.
    sub = side / SUBDIVISIONS
    sub_pts = core_pts.select("stage", "cx", "cy", "x", "y",
                              F.floor(F.col("x") / sub).alias("sx"), F.floor(F.col("y") / sub).alias("sy"))
    sub_boxes = sub_pts.groupBy("stage", "cx", "cy", "sx", "sy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    sa = unsure.join(sub_boxes, ["stage", "cx", "cy"])
    sb = sub_boxes.select("stage", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                          F.col("sx").alias("tx"), F.col("sy").alias("ty"),
                          *[F.col(c).alias(f"b_{c}") for c in ("x0", "x1", "y0", "y1")])
    sub_pairs = sa.join(sb, ["stage", "ncx", "ncy"]).select(
        "stage", "cx", "cy", "ncx", "ncy", "sx", "sy", "tx", "ty",
        (gap_x ** 2 + gap_y ** 2 <= eps2).alias("may"), (far_x ** 2 + far_y ** 2 <= eps2).alias("sure"))
    sub_pairs = cut_lineage(sub_pairs.where("may"))
    sure_sub = sub_pairs.where("sure").select("stage", "cx", "cy", "ncx", "ncy").distinct()
    open_sub = (sub_pairs.where(~F.col("sure"))
                .join(sure_sub, ["stage", "cx", "cy", "ncx", "ncy"], "left_anti")
                .select("stage", "cx", "cy", "ncx", "ncy", "sx", "sy", "tx", "ty"))
    pa = sub_pts.select("stage", "cx", "cy", "sx", "sy", "x", "y")
    pb = sub_pts.select("stage", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                        F.col("sx").alias("tx"), F.col("sy").alias("ty"),
                        F.col("x").alias("qx"), F.col("y").alias("qy"))
    tested = (open_sub.join(pa, ["stage", "cx", "cy", "sx", "sy"]).join(pb, ["stage", "ncx", "ncy", "tx", "ty"])
              .where((F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2 <= eps2)
              .select("stage", "cx", "cy", "ncx", "ncy").distinct())
    tested = sure_sub.unionByName(tested)
    edges = sure.unionByName(tested)
    edges = cut_lineage(edges.unionByName(edges.select(
        "stage", F.col("ncx").alias("cx"), F.col("ncy").alias("cy"),
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))))

    # 4. minimum-label propagation over the cell graph. A cell's first label is its
    # smallest core row_ord, which names that cell, so each round also jumps to the
    # current label of the cell its label names: distances halve, and the rounds
    # grow with the logarithm of the cell graph's diameter.
    labels = cut_lineage(boxes.select("stage", "cx", "cy", "label", F.col("label").alias("init")))
    for _ in range(params.max_label_rounds):
        incoming = (edges.join(labels.select("stage", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                                             F.col("label").alias("nl")), ["stage", "ncx", "ncy"])
                    .groupBy("stage", "cx", "cy").agg(F.min("nl").alias("nl")))
        spread = (labels.join(incoming, ["stage", "cx", "cy"], "left")
                  .select("stage", "cx", "cy", "init", F.col("label").alias("old"),
                          F.least("label", F.coalesce("nl", "label")).alias("label")))
        pointers = labels.select("stage", F.col("init").alias("label"), F.col("label").alias("jl"))
        new = (spread.join(pointers, ["stage", "label"], "left")
               .select("stage", "cx", "cy", "init", F.least("label", F.coalesce("jl", "label")).alias("label"),
                       "old"))
        new = cut_lineage(new.select("stage", "cx", "cy", "label", "init",
                                     (F.col("label") < F.col("old")).alias("changed")))
        changed = new.where("changed").limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    else:
        raise RuntimeError("cluster labels did not converge")
    labels = labels.drop("init")

    # 5. number clusters and label every point.
    numbers = (labels.select("stage", "label").distinct()
               .withColumn("cluster", (F.dense_rank().over(Window.partitionBy("stage").orderBy("label")) - 1)
                           .cast("int")))
    cell_cluster = labels.join(numbers, ["stage", "label"]).select("stage", "cx", "cy", "cluster")
    core_lab = core_pts.join(cell_cluster, ["stage", "cx", "cy"]).select("stage", "row_ord", "cluster")
    border = (near.join(core_lab.select("stage", F.col("row_ord").alias("q_ord"), "cluster"), ["stage", "q_ord"])
              .join(core_lab.select("stage", "row_ord"), ["stage", "row_ord"], "left_anti")
              .groupBy("stage", "row_ord").agg(F.min("cluster").alias("cluster")))
    labelled = core_lab.unionByName(border)
    return (pts.select("stage", "row_ord").join(labelled, ["stage", "row_ord"], "left")
            .select("row_ord", "stage", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster")))


def inlier_select(clusters: DataFrame) -> DataFrame:
    """Rows of cluster 0 per stage, or the whole stage when it has no cluster."""
    has = clusters.groupBy("stage").agg(F.bool_or(F.col("cluster") >= 0).alias("has_cluster"))
    return (clusters.join(F.broadcast(has), "stage")
            .where((F.col("cluster") == 0) | ~F.col("has_cluster"))
            .select("row_ord", "stage"))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Rows per (stage, cluster), noise included, and whether inlier selection keeps them."""
    sizes = clusters.groupBy("stage", "cluster").agg(F.count(F.lit(1)).alias("n"))
    has = F.max(F.col("cluster")).over(Window.partitionBy("stage")) >= 0
    return sizes.select("stage", "cluster", "n", ((F.col("cluster") == 0) | ~has).alias("kept"))
