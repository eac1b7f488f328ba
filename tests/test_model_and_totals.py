"""The fitted model, the scores' totals, explanations and the change set, each against its rule."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscore import config as C
from cohortscore.operators import calibration as K
from cohortscore.operators import dbscan as DB
from cohortscore.operators import exemplars as X
from cohortscore.operators import reports as R
from cohortscore.plans import jobs
from cohortscore.plans import queries as Q
from cohortscore.sources.files import json_sink


def test_weights_are_relative_to_the_stage_and_ties_go_by_order(spark):
    loadings = [("SEED", "employees", 9, 0.1, 0.1), ("SEED", "sales_1y", 2, -0.3, 0.1), ("SEED", "web_1y", 4, 0.6, 0.0),
                ("SEED", "days_since_founded", 16, 0.2, -0.2), ("SERIES_A", "employees", 9, 0.5, 0.0)]
    comp = spark.createDataFrame(loadings, "stage string, metric string, metric_ord int, l1 double, l2 double")
    weights = K.weights_from_components(comp)
    assert {(r.stage, r.metric): r.weight for r in weights.collect()} == {
        ("SEED", "employees"): 0.5, ("SEED", "sales_1y"): 1.0, ("SEED", "web_1y"): 1.5,
        ("SEED", "days_since_founded"): 1.0, ("SERIES_A", "employees"): 1.0}
    top = K.top_from_weights(weights, 2).where("stage = 'SEED'").orderBy("rank").collect()
    assert [(r["rank"], r.metric) for r in top] == [(1, "web_1y"), (2, "sales_1y")]


def test_first_cluster_is_kept_or_a_stage_without_clusters(spark):
    rows = [(1, "SEED", 0), (2, "SEED", 0), (3, "SEED", 1), (4, "SEED", -1), (5, "SERIES_A", -1), (6, "SERIES_A", -1)]
    clusters = spark.createDataFrame(rows, "row_ord long, stage string, cluster int")
    assert sorted(r.row_ord for r in DB.inlier_select(clusters).collect()) == [1, 2, 5, 6]
    assert sorted(map(tuple, DB.cluster_sizes(clusters).collect())) == [
        ("SEED", -1, 1, False), ("SEED", 0, 2, True), ("SEED", 1, 1, False), ("SERIES_A", -1, 2, True)]


@pytest.fixture(scope="module")
def exemplars(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.001/exemplars.parquet"))


def test_fitted_benchmarks_come_from_the_inliers_alone(spark, exemplars):
    long = X.exemplar_long(exemplars).toPandas().dropna(subset=["value"])
    inliers = X.exemplar_long(exemplars).select("row_ord", "stage").distinct().where("row_ord % 3 = 0")
    comp = spark.createDataFrame(
        [(s, m.name, i, float(17 - i), 0.0) for s in long["stage"].unique() for i, m in enumerate(C.METRICS, 1)],
        "stage string, metric string, metric_ord int, l1 double, l2 double")
    got = K.fitted_model(exemplars, inliers, comp).toPandas().set_index(["stage", "metric"])
    want = long[long["row_ord"] % 3 == 0].groupby(["stage", "metric"])["value"]
    assert len(got) >= want.ngroups > 16
    for key, values in want:
        p5, median, p95 = np.round([np.percentile(values, 5), np.median(values), np.percentile(values, 95)], 2)
        assert tuple(got.loc[key, ["p5", "median", "p95"]]) == pytest.approx((p5, median, p95))
    # The loadings fall with the order of the metrics; the fixed weight of 1 ranks behind the first eight.
    assert set(got.xs("SEED")[got.xs("SEED")["is_top"]].index) <= {*C.METRIC_NAMES[:9], "days_since_founded"}
    assert got.xs("SEED")["is_top"].sum() == 9


def _rank_is_near(values, found, q, share):
    """Whether ``found`` is one of the values and its rank is close enough to that of the quantile."""
    low, high = np.searchsorted(np.sort(values), found), np.searchsorted(np.sort(values), found, "right")
    return low < high and low - share * len(values) - 1 <= q * len(values) <= high + share * len(values) + 1


def test_approximate_percentiles_stay_near_their_rank(spark, exemplars):
    long = X.exemplar_long(exemplars).toPandas().dropna(subset=["value"]).groupby(["stage", "metric"])["value"]
    for r in K.approx_stage_model(exemplars).where("p5 IS NOT NULL").collect():
        values = long.get_group((r.stage, r.metric)).to_numpy()
        assert all(_rank_is_near(values, x, q, 1e-4) for x, q in ((r.p5, .05), (r["median"], .5), (r.p95, .95)))


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return Q.Run(spark, str(data_dir / "sf0.001"))


def test_totals_add_up_and_gated_candidates_score_nothing(run):
    full = run.full.toPandas()
    parts = [f"pts__{m}" for m in C.METRIC_NAMES] + [
        "location_bonus", "business_model_bonus", "location_penalty", "offshore_penalty", "oversize_penalty",
        "small_company_penalty"]
    gated = full["gate_reason"].notna()
    assert 0 < gated.sum() < len(full)
    assert (full.loc[gated, ["total_points", "possible_points", "normalized_score"]] == [0.0, 100.0, 0.0]).all(axis=None)
    # A candidate with an unreadable metric has no total.
    want = full.loc[~gated, parts].sum(axis=1, skipna=False)
    assert np.allclose(full.loc[~gated, "total_points"].astype(float), want, equal_nan=True) and want.notna().any()
    rest = full[~gated & (full["possible_points"] > 0)]
    assert np.allclose(rest["normalized_score"].astype(float),
                       100 * rest["total_points"].astype(float) / rest["possible_points"], equal_nan=True)


def test_reports_hold_every_candidate_with_points_and_raw_scores(run):
    full = {r.row_id: r for r in run.full.collect()}
    subscores = {r.row_id: r for r in R.subscore_report(run.full).collect()}
    raw = {r.row_id: r for r in R.raw_score_report(run.candidates, run.raw_scores).collect()}
    assert full.keys() == subscores.keys() == raw.keys()
    for i, r in full.items():
        for m in C.METRICS:
            assert subscores[i][f"{m.label} Score"] == r[f"pts__{m.name}"]
            assert r[f"raw__{m.name}"] is None or subscores[i][f"{m.label} Raw Score"] == r[f"raw__{m.name}"] * 10
            if r[f"pts__{m.name}"] is not None:
                assert raw[i][f"{m.label} Raw Score"] == subscores[i][f"{m.label} Raw Score"]
    assert len(next(iter(raw.values()))) == 4 + 23


def test_fixed_bands_and_their_drivers(spark):
    points = {m: 0.0 for m in R.FIXED_DRIVERS} | {"sales_1y": 9.0, "web_1y": 7.5, "headcount_1y": 7.5, "valuation": -3.0}
    rows = spark.createDataFrame([(1, 40.1, None), (2, 40.0, None), (3, 38.0, None), (4, 35.0, None), (5, 90.0, "invalid_round")],
                                 "row_id long, normalized_score double, gate_reason string").withColumns(
        {f"pts__{m}": F.lit(p) for m, p in points.items()} | {"location_penalty": F.lit(-50.0), "oversize_penalty": F.lit(0.0)})
    got = {r.row_id: (r.band, r.explanation) for r in R.explain_fixed(rows).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["GOOD", "BAD (<35)", "MIDDLE (35-40)", "BAD (<35)", "GATED"]
    assert got[1][1] == ("Score is 40.1 => GOOD. Top 3 drivers: sales_1y => +9.00 pts; headcount_1y => +7.50 pts; "
                         "web_1y => +7.50 pts")
    assert got[3][1].endswith("sales_1y => +9.00 pts; headcount_1y => +7.50 pts; location_penalty => -50.00 pts")
    assert got[4][1].split(": ")[1].startswith("location_penalty => -50.00 pts; valuation => -3.00 pts; ")
    assert got[5][1] == "Not scored: invalid_round"


def test_headline_document_reads_back(spark, tmp_path):
    scores = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, None), (4, 4.9)], "row_id long, score double")
    json_sink(R.headline_metrics(scores, F.lit(5.0), "2025-06-01"), str(tmp_path / "headline"))
    assert [r.asDict() for r in spark.read.json(str(tmp_path / "headline")).collect()] == [
        {"threshold": 5.0, "max_score": 7.0, "n_at_or_above": 2, "last_updated": "2025-06-01"}]


def test_change_set_replaces_scores_and_keeps_connections_that_nobody_recomputed(spark, monkeypatch):
    official = spark.createDataFrame(
        [(1, 10, 79.9, "why", "Firm A; Firm B;Firm A"), (2, 11, None, "none", None), (3, None, 5.0, "x", "Firm C")],
        "row_id long, org_id long, score double, explanation string, connections string")
    score, reasoning, connections = C.SCORE_FIELD_ID, C.REASONING_FIELD_ID, C.CONNECTIONS_FIELD_ID
    store = spark.createDataFrame(
        [(1, score, 10, "12.00", None), (2, connections, 10, "Firm Z", None), (3, connections, 11, "Firm Y", None),
         (4, score, 11, "3.00", None)], "value_id long, field_id long, entity_id long, value string, updated_at timestamp")
    monkeypatch.setattr(jobs, "_final_run", lambda *_: SimpleNamespace(table=lambda _: store))
    monkeypatch.setattr(Q, "official_report_table", lambda _: official)
    got = sorted((r.op, r.entity_id, r.field_id, r.value) for r in jobs.writeback_change_set(spark, "").collect())
    assert got == [("delete", 10, score, "12.00"), ("delete", 10, connections, "Firm Z"),
                   ("insert", 10, score, "79.90"), ("insert", 10, reasoning, "why"), ("insert", 10, connections, "Firm A"),
                   ("insert", 10, connections, "Firm B"), ("insert", 11, reasoning, "none")]
