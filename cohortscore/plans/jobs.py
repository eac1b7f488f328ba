"""End-to-end jobs: calibrate, score, publish reports and compute the write-back.

Each job reads the landed tables from ``base``, computes with the operators
and (where it publishes) writes its outputs under the shared work folder. The
scored candidate table feeds many reports, so it is written once to the work
folder and read back, which cuts its lineage and survives executor loss.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..operators import writeback as W
from ..operators import locations as L
from ..session import materialize, work_path
from ..sources.files import csv_sink, json_sink, small_csv_sink
from ..sources.published import publish
from . import queries as Q


def _fitted_run(spark: SparkSession, base: str, columns: tuple[str, ...]) -> Q.Run:
    """A run whose model is the fitted one (calibrated on the exemplars), written once."""
    run = Q.Run(spark, base, columns)
    run.model = materialize(Q.fitted_model(spark, base), "model")
    return run


def scored_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate scored against the fitted model, with all subscores and totals."""
    return _fitted_run(spark, base, Q.SCORE_INPUTS + Q.EXTRA_INPUTS).full


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    full = scored_candidates(spark, base)
    keep = ["row_id", "org_id", "name", "stage", "gate_reason"]
    keep += [c for c in full.columns if c.startswith(("raw__", "pts__"))]
    keep += ["location_bonus", "business_model_bonus", "location_penalty", "offshore_penalty",
             "oversize_penalty", "small_company_penalty", "total_points", "possible_points", "normalized_score"]
    return full.select(*keep)


def _final_run(spark: SparkSession, base: str) -> Q.Run:
    """A fitted run whose threshold, bands and explanations use the final normalised score."""
    run = _fitted_run(spark, base, Q.OFFICIAL_INPUTS + Q.EXTRA_INPUTS)
    full = run.full
    run.scored = full.withColumn("score", F.col("normalized_score"))
    return run


def publish_score_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the distribution, subscore, raw-score, official and count reports and two documents.

    Returns one row per written output with its path and row count.
    """
    run = _final_run(spark, base)
    enriched = materialize(R.location_enrich(run.top, L.current_locations(run.table("org_locations"))), "enriched")
    run_date = dt.date.today().isoformat()
    high = R.high_scorer_counts(run.simple, run.threshold)
    outputs = {
        "score_distribution": (run.distribution, small_csv_sink),
        "subscore_report": (R.subscore_report(run.full), csv_sink),
        "raw_score_report": (R.raw_score_report(run.candidates, run.raw_scores), csv_sink),
        "official_report": (Q.official_report_table(run), csv_sink),
        "city_counts": (R.value_counts(enriched, "city"), small_csv_sink),
        "state_counts": (R.value_counts(enriched, "state"), small_csv_sink),
        "investor_counts": (R.investor_counts(run.candidates, run.top), small_csv_sink),
        "headline_metrics": (R.headline_metrics(run.simple, run.threshold, run_date), json_sink),
        "high_scorers_by_round": (R.round_counts_document(high, run.threshold, run_date), json_sink),
    }
    rows = []
    for name, (report, sink) in outputs.items():
        counted = Observation(name)
        path = publish(spark, name, report.observe(counted, F.count(F.lit(1)).alias("n")), sink)
        rows.append((name, path, counted.get["n"]))
    return spark.createDataFrame(rows, "report string, path string, n_rows long")


def writeback_change_set(spark: SparkSession, base: str) -> DataFrame:
    """Deletes and inserts for score, reasoning and connections, and the new store snapshot.

    Returns the change set; the snapshot and the rejected rows are written to
    the work folder.
    """
    run = _final_run(spark, base)
    official = materialize(Q.official_report_table(run), "official_report_table")
    rows, rejects = W.writeback_rows(official)
    rejects.write.mode("overwrite").parquet(work_path(spark, "writeback_rejects"))
    store = run.table("field_values")
    single = rows.where(F.col("field_id") != F.lit(W.C.CONNECTIONS_FIELD_ID))
    # A candidate without connections says nothing about those already stored: they stay.
    multi_keys = (official.where(F.col("org_id").isNotNull() & F.col("connections").isNotNull())
                  .select(F.col("org_id").alias("entity_id"),
                          F.lit(W.C.CONNECTIONS_FIELD_ID).cast("long").alias("field_id")).distinct())
    multi = multi_keys.join(rows.where(F.col("field_id") == F.lit(W.C.CONNECTIONS_FIELD_ID)),
                            ["entity_id", "field_id"], "left")
    targets = materialize(single.unionByName(multi.select("entity_id", "field_id", "value")).distinct(),
                          "writeback_targets")
    changes = W.replace_values(store, targets)
    W.write_snapshot(W.apply_changes(store, targets), work_path(spark, "field_values_snapshot"))
    return changes
