"""Exact quantiles, PCA and DBSCAN against independent NumPy and brute-force versions."""

import numpy as np
import pandas as pd
import pytest

from cohortscore import config as C
from cohortscore.operators import calibration as K
from cohortscore.operators import dbscan as DB
from cohortscore.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        n = [1, 2, 7, 40, 301][g]
        vals = np.round(rng.normal(size=n) * 10, 1)
        rows += [(g, float(v)) for v in vals]
    rows += [(0, None), (5, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, ["a", "b", "c", "d", "e"]).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    for g, r in out.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert r["n"] == len(vals)
        want = np.percentile(vals, [q * 100 for q in qs])
        want[2] = np.median(vals)
        assert [r[k] for k in "abcde"] == pytest.approx(list(want), abs=1e-12)


def _brute_dbscan(pts: np.ndarray, eps: float, min_samples: int) -> list[int]:
    n = len(pts)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):  # points are in row_ord order
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    labels = comp.copy()
    for i in range(n):
        if not core[i]:
            hits = [comp[k] for k in np.nonzero(near[i] & core)[0]]
            labels[i] = min(hits) if hits else -1
    return labels.tolist()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dbscan_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    frames = []
    for stage, ms in (("SEED", 2), ("SERIES_B", 3)):
        centers = rng.uniform(-8, 8, size=(4, 2))
        pts = np.vstack([centers[rng.integers(0, 4, 60)] + rng.normal(scale=0.9, size=(60, 2)),
                         rng.uniform(-12, 12, size=(25, 2))])
        order = rng.permutation(len(pts))
        frames.append(pd.DataFrame({"row_ord": np.arange(len(pts)) + (0 if stage == "SEED" else 1000),
                                    "stage": stage, "pc1": pts[order, 0], "pc2": pts[order, 1], "ms": ms}))
    pdf = pd.concat(frames)
    got = DB.dbscan(spark.createDataFrame(pdf[["row_ord", "stage", "pc1", "pc2"]])).toPandas()
    got = dict(zip(got["row_ord"], got["cluster"]))
    for stage, g in pdf.groupby("stage"):
        g = g.sort_values("row_ord")
        want = _brute_dbscan(g[["pc1", "pc2"]].to_numpy(), 1.5, int(g["ms"].iloc[0]))
        assert [got[r] for r in g["row_ord"]] == want


def test_components_match_numpy_eigh(spark):
    rng = np.random.default_rng(11)
    n = 120
    base = rng.normal(size=(n, 3))
    mix = rng.normal(size=(3, len(C.METRIC_NAMES)))
    x = base @ mix + rng.normal(scale=0.3, size=(n, len(C.METRIC_NAMES)))
    z = (x - x.mean(0)) / x.std(0)
    pdf = pd.DataFrame(z, columns=list(C.METRIC_NAMES))
    pdf.insert(0, "row_ord", np.arange(n))
    pdf.insert(1, "stage", "SEED")
    comp = K.components(spark.createDataFrame(pdf)).toPandas().sort_values("metric_ord")
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    for k, col in enumerate(("l1", "l2")):
        v = vecs[:, np.argsort(-vals)[k]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert comp[col].to_numpy() == pytest.approx(v, abs=1e-8)


def test_dbscan_on_a_long_chain_matches_brute_force(spark):
    # A snake of points 1.2 apart gives a cell graph with a long diameter, plus a few stragglers.
    t = np.arange(80) * 1.2
    pts = np.vstack([np.column_stack([t, 3 * np.sin(t / 6)]), [[5.0, 20.0], [5.0, 21.4], [200.0, 0.0]]])
    pdf = pd.DataFrame({"row_ord": np.arange(len(pts))[::-1], "stage": "SERIES_A", "pc1": pts[:, 0], "pc2": pts[:, 1]})
    got = DB.dbscan(spark.createDataFrame(pdf)).toPandas()
    got = dict(zip(got["row_ord"], got["cluster"]))
    g = pdf.sort_values("row_ord")
    want = _brute_dbscan(g[["pc1", "pc2"]].to_numpy(), 1.5, 2)
    assert [got[r] for r in g["row_ord"]] == want
