"""Learning per-stage benchmarks from the training exemplars.

The calibration runs on one wide table (one row per staged exemplar, one
column per metric). Per-stage statistics are grouped aggregates with partial
aggregation; the resulting one-row-per-stage tables are broadcast back, and
their size is bounded by the configured stage list, not by the data.

PCA needs only the per-stage covariance matrix (16 x 16), which is one grouped
aggregate of pairwise ``covar_pop``; the eigensolve runs on that small matrix
with ``applyInPandas`` grouped by stage, so no row-level data leaves Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import config as C
from ..functions.text import round_half_even
from . import exemplars as X
from ..session import materialize
from .quantiles import exact_quantiles

M = C.METRIC_NAMES


def _stage_stats(wide: DataFrame, aggs: list[Column]) -> DataFrame:
    return wide.groupBy("stage").agg(*aggs)


def medians(wide: DataFrame) -> DataFrame:
    """Exact median of each metric per stage, one row per stage (null when no value).

    Computed from the long form, so every metric shares one shuffle; the result
    has one row per stage and is broadcast back.
    """
    long = X.to_long(wide, ["row_ord", "stage"])
    med = exact_quantiles(long, ["stage", "metric"], "value", [0.5], ["med"])
    return med.groupBy("stage").agg(*[F.max(F.when(F.col("metric") == m, F.col("med"))).alias(f"med_{m}")
                                      for m in M])


def imputed_wide(wide: DataFrame) -> DataFrame:
    """Missing values replaced by their stage median; metrics with no value stay null."""
    med = medians(wide)
    return wide.join(F.broadcast(med), "stage").select(
        "row_ord", "stage", *[F.coalesce(F.col(m), F.col(f"med_{m}")).alias(m) for m in M])


def median_impute(exemplars: DataFrame) -> DataFrame:
    """Long form of the imputed values; a (stage, metric) without any value is left out."""
    filled = imputed_wide(X.staged_wide(exemplars))
    return (X.to_long(filled, ["row_ord", "stage"], "value_filled")
            .where(F.col("value_filled").isNotNull())
            .select("row_ord", "stage", "metric", "value_filled"))


def standardized_wide(filled: DataFrame) -> DataFrame:
    """Z-scores per stage with the population standard deviation; a constant metric gives 0."""
    stats = _stage_stats(filled, [x for m in M for x in (
        F.avg(m).alias(f"mu_{m}"), F.stddev_pop(m).alias(f"sd_{m}"))])
    z = [F.when(F.col(m).isNull(), F.lit(None).cast("double"))
         .when(F.col(f"sd_{m}") == 0, F.lit(0.0))
         .otherwise((F.col(m) - F.col(f"mu_{m}")) / F.col(f"sd_{m}")).alias(m) for m in M]
    return filled.join(F.broadcast(stats), "stage").select("row_ord", "stage", *z)


def standardize(exemplars: DataFrame) -> DataFrame:
    z = standardized_wide(imputed_wide(X.staged_wide(exemplars)))
    return (X.to_long(z, ["row_ord", "stage"], "z").where(F.col("z").isNotNull())
            .select("row_ord", "stage", "metric", "z"))


COMPONENT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("metric_ord", T.IntegerType()),
    T.StructField("l1", T.DoubleType()),
    T.StructField("l2", T.DoubleType()),
])


def _component_solver(metric_ords: dict[str, int]):
    """Build the per-stage eigensolver; a closure so workers need only NumPy and pandas."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        # Eigenvectors with the two largest eigenvalues, unit length, each signed so
        # that its loading of largest absolute value is positive.
        stage = pdf["stage"].iloc[0]
        present = sorted(set(pdf["i"]) | set(pdf["j"]), key=lambda n: metric_ords[n])
        idx = {n: k for k, n in enumerate(present)}
        cov = np.zeros((len(present), len(present)))
        for i, j, v in zip(pdf["i"], pdf["j"], pdf["cov"]):
            cov[idx[i], idx[j]] = v
            cov[idx[j], idx[i]] = v
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        comps = []
        for k in range(2):
            if k < len(order):
                v = vecs[:, order[k]].copy()
                big = int(np.argmax(np.abs(v)))
                if v[big] < 0:
                    v = -v
            else:
                v = np.zeros(len(present))
            comps.append(v)
        return pd.DataFrame({
            "stage": stage, "metric": present,
            "metric_ord": [metric_ords[n] for n in present],
            "l1": comps[0], "l2": comps[1],
        })

    return solve


def components(z: DataFrame) -> DataFrame:
    """Loadings of each stage's metrics on its first two principal components."""
    pairs = [(a, b) for ia, a in enumerate(M) for b in M[ia:]]
    cov = _stage_stats(z, [F.covar_pop(a, b).alias(f"c__{a}__{b}") for a, b in pairs])
    stack = ", ".join(f"'{a}', '{b}', `c__{a}__{b}`" for a, b in pairs)
    long = (cov.selectExpr("stage", f"stack({len(pairs)}, {stack}) as (i, j, cov)")
            .where(F.col("cov").isNotNull()))
    solver = _component_solver({m.name: m.ord for m in C.METRICS})
    return long.groupBy("stage").applyInPandas(solver, COMPONENT_SCHEMA)


def _loading_row(comp: DataFrame) -> DataFrame:
    """One row per stage with ``l1_<metric>`` and ``l2_<metric>`` columns (0 when absent)."""
    return comp.groupBy("stage").agg(*[x for m in M for x in (
        F.coalesce(F.max(F.when(F.col("metric") == m, F.col("l1"))), F.lit(0.0)).alias(f"l1_{m}"),
        F.coalesce(F.max(F.when(F.col("metric") == m, F.col("l2"))), F.lit(0.0)).alias(f"l2_{m}"))])


def project(z: DataFrame, comp: DataFrame) -> DataFrame:
    """pc1 and pc2 of every staged exemplar: dot products with the stage's components."""
    row = _loading_row(comp)
    joined = z.join(F.broadcast(row), "stage")

    def dot(k: str) -> Column:
        terms = [F.coalesce(F.col(m), F.lit(0.0)) * F.col(f"{k}_{m}") for m in M]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    return joined.select("row_ord", "stage", dot("l1").alias("pc1"), dot("l2").alias("pc2"))


def cleaned_exemplars(exemplars: DataFrame) -> DataFrame:
    """The staged exemplars with their metrics as numbers, written once for all steps of a calibration."""
    return materialize(X.staged_wide(exemplars), "staged_exemplars")


def fit_projection(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, components): projected exemplars and the loadings they came from.

    ``wide`` comes from ``cleaned_exemplars``.

    The standardised table feeds both the covariance aggregate and the
    projection, and the loadings feed both the projection and the weights, so
    each is written once to the shared work folder and read back.
    """
    z = materialize(standardized_wide(imputed_wide(wide)), "standardized")
    comp = materialize(components(z), "components")
    return project(z, comp), comp


def pca_project(exemplars: DataFrame) -> DataFrame:
    points, _ = fit_projection(cleaned_exemplars(exemplars))
    return points.select("row_ord", "stage", "pc1", "pc2")


def weights_from_components(comp: DataFrame,
                            params: C.CalibrationParams = C.DEFAULT.calibration) -> DataFrame:
    """Summed absolute loadings relative to the stage mean, rounded half-even to 2 places."""
    s = F.abs("l1") + F.abs("l2")
    rel = s / F.avg(s).over(Window.partitionBy("stage"))
    w = F.when(F.col("metric") == params.fixed_weight_metric, F.lit(1.0)).otherwise(round_half_even(rel, 2))
    return comp.select("stage", "metric", "metric_ord", w.alias("weight"))


def pca_weights(exemplars: DataFrame) -> DataFrame:
    _, comp = fit_projection(cleaned_exemplars(exemplars))
    return weights_from_components(comp).select("stage", "metric", "weight")


def top_from_weights(weights: DataFrame, k: int = C.DEFAULT.rules.top_metric_count) -> DataFrame:
    """The ``k`` largest weights per stage; ties by metric order."""
    rank = F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("weight"), "metric_ord"))
    return weights.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def top_weights(exemplars: DataFrame) -> DataFrame:
    _, comp = fit_projection(cleaned_exemplars(exemplars))
    return top_from_weights(weights_from_components(comp)).select("stage", "rank", "metric", "weight")


def _benchmarks(long: DataFrame, approx: bool = False, rounded: bool = True) -> DataFrame:
    qs = [0.05, 0.5, 0.95]
    names = ["p5", "median", "p95"]
    if approx:
        vals = long.where(F.col("value").isNotNull())
        agg = vals.groupBy("stage", "metric", "metric_ord").agg(
            F.percentile_approx("value", qs, 10000).alias("_p"))
        cols = [F.col("_p")[i] for i in range(3)]
    else:
        agg = exact_quantiles(long, ["stage", "metric", "metric_ord"], "value", qs, names)
        cols = [F.col(n) for n in names]
    if rounded:
        cols = [round_half_even(c, 2) for c in cols]
    return agg.select("stage", "metric", "metric_ord", *[c.alias(n) for c, n in zip(cols, names)])


MODEL_COLUMNS = ("stage", "metric", "metric_ord", "p5", "median", "p95", "weight", "is_top")


def _simple_model(bench: DataFrame, k: int) -> DataFrame:
    first_k = F.row_number().over(Window.partitionBy("stage").orderBy("metric_ord")) <= k
    return bench.select("*", F.lit(1.0).alias("weight"), first_k.alias("is_top")).select(*MODEL_COLUMNS)


def stage_model(exemplars: DataFrame, rules: C.ScoringRules = C.DEFAULT.rules) -> DataFrame:
    """Benchmarks over all staged exemplars, every weight 1, the first nine metrics on top."""
    return _simple_model(_benchmarks(X.exemplar_long(exemplars)), rules.top_metric_count)


def approx_stage_model(exemplars: DataFrame, rules: C.ScoringRules = C.DEFAULT.rules) -> DataFrame:
    """As ``stage_model`` with approximate (rank error 1e-4 n) unrounded percentiles."""
    return _simple_model(_benchmarks(X.exemplar_long(exemplars), approx=True, rounded=False),
                         rules.top_metric_count)


def fitted_model(exemplars: DataFrame, inliers: DataFrame, comp: DataFrame,
                 rules: C.ScoringRules = C.DEFAULT.rules) -> DataFrame:
    """Benchmarks over the inliers' original values, PCA weights and top-nine flags."""
    return model_of_inliers(X.staged_wide(exemplars), inliers, comp, rules)


def model_of_inliers(wide: DataFrame, inliers: DataFrame, comp: DataFrame,
                     rules: C.ScoringRules = C.DEFAULT.rules) -> DataFrame:
    """As ``fitted_model``, from exemplars that are cleaned already."""
    long = X.to_long(wide, ["row_ord", "stage"]).join(inliers.select("row_ord", "stage"), ["row_ord", "stage"], "left_semi")
    bench = _benchmarks(long)
    w = weights_from_components(comp)
    top = top_from_weights(w, rules.top_metric_count).select("stage", "metric", F.lit(True).alias("_top"))
    return (bench.join(w.select("stage", "metric", "weight"), ["stage", "metric"])
            .join(top, ["stage", "metric"], "left")
            .select("stage", "metric", "metric_ord", "p5", "median", "p95", "weight",
                    F.coalesce("_top", F.lit(False)).alias("is_top")))
