"""Hand-worked cases of thresholds, decoders, movements, reconciliation, portfolios and published reports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscore.functions import json as J
from cohortscore.functions.text import to_number
from cohortscore.operators import entries as E
from cohortscore.operators import reports as R
from cohortscore.operators import scoring as S
from cohortscore.operators import writeback as W
from cohortscore.operators.quantiles import exact_quantiles
from cohortscore.plans import queries as Q
from cohortscore.sources.files import json_sink
from cohortscore.sources.published import current_report, publish


def test_quantiles_over_many_ranges_match_numpy(spark):
    rng = np.random.default_rng(6)
    groups = {"a": rng.normal(size=3000), "b": rng.integers(0, 5, 900).astype(float), None: np.array([2.5]),
              "c": np.r_[np.zeros(500), 1e9, rng.normal(size=400)]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("empty", None), ("a", None)]
    qs = [0.05, 0.5, 0.75, 0.95]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", qs, ["p5", "m", "p75", "p95"])
    assert {r.k: tuple(r)[1:] for r in got.collect()} == {
        k: (len(v), *(np.median(v) if q == 0.5 else np.percentile(v, q * 100) for q in qs)) for k, v in groups.items()}


def test_empty_threshold_cohort_is_an_error(spark):
    scores = spark.createDataFrame([(1, "SERIES_C", 5.0), (2, None, 6.0)], "row_id long, last_round string, score double")
    with pytest.raises(Exception, match="threshold cohort is empty"):
        R.threshold_cohort(scores).collect()
    with pytest.raises(Exception, match="threshold cohort is empty"):
        R.threshold_cohort(scores).count()
    some = scores.unionByName(scores.select("row_id", F.lit(" Seed ").alias("last_round"), "score"))
    assert R.threshold_cohort(some).count() == 2


def test_values_that_are_null_or_unreadable(spark):
    items = spark.createDataFrame([('[{"text":null},{"text":"a"},{},5]',), ('[{"text":null}]',)], "t string").select(
        *(J.join_item_texts(J.array_items(J.parse(F.col("t"))), "; ", skip).alias(str(skip)) for skip in (False, True)))
    assert [tuple(r) for r in items.collect()] == [("N/A; a; N/A", "a"), ("N/A", None)]
    numbers = spark.createDataFrame([("1e999",), ("-1e999",), (" 1.5e3 ",), ("1,200",)], "t string")
    assert [r[0] for r in numbers.select(to_number(F.col("t"))).collect()] == [None, None, 1500.0, None]
    texts = spark.createDataFrame([('{"data":5}],[',), ('{"data":5}',)], "t string").select(J.parse(F.col("t")).isNull())
    assert [r[0] for r in texts.collect()] == [True, False]
    force = spark.createDataFrame([('{"data":null}',), ("{}",), ('{"data":"x"}',), ("{",), (None,)], "w string")
    decoded = E.parse_columns(force, ["w"]).select(E.decode_text(E.parsed("w")))
    assert [r[0] for r in decoded.collect()] == [None, "N/A", "x", "N/A", "N/A"]


def test_bonuses_and_penalties_at_their_limits(spark):
    rows = [("SEED", 45e6, None, None), ("SEED", 44.9e6, 174.9, 25e6), ("seed", None, None, 25.1e6), ("N/A", None, None, 9e9),
            (None, None, 175.0, None)]
    sizes = spark.createDataFrame(rows, "last_round string, total_raised double, valuation double, last_funding double")
    assert [r[0] for r in sizes.select(S.oversize_penalty_col()).collect()] == [-100.0, 0.0, -100.0, 0.0, -100.0]
    models = spark.createDataFrame([("Big VERTICAL SaaS",), ("SaaS",), (None,)], "m string")
    assert [r[0] for r in models.select(S.business_model_bonus_col(F.col("m"))).collect()] == [10.0, 0.0, 0.0]


def _entry(entry_id, minute, employees, name="A"):
    """An invented entry fetched at the given minute."""
    fields = [("field-7310021", '{"data": %s}' % employees)]
    return entry_id, minute // 10, minute % 10, dt.datetime(2025, 6, 1, 10, minute), (1, name, None, fields)


def test_score_movements_follow_the_time_of_the_fetch(spark, data_dir, tmp_path):
    rows = [_entry(1, 30, 50), _entry(1, 10, 40), _entry(1, 20, 40), _entry(1, 20, 40), _entry(2, 5, 10), _entry(2, 5, 10),
            _entry(3, 1, '"n/a"'), _entry(3, 2, "null", "B")]
    schema = ("entry_id long, page_no int, page_pos int, fetched_at timestamp, entity struct<id: bigint, name: string, "
              "domain: string, fields: array<struct<id: string, value: string>>>")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "org_entries.parquet"))
    spark.read.parquet(str(data_dir / "sf0.001/exemplars.parquet")).write.parquet(str(tmp_path / "exemplars.parquet"))
    got = Q.score_movements(spark, str(tmp_path)).orderBy("row_id", "fetched_at").collect()
    assert [(r.row_id, r.previous_fetched_at.minute, r.fetched_at.minute, r.changed) for r in got] == [
        (1, 10, 20, []), (1, 20, 30, ["employees"]), (3, 1, 2, ["name"])]


def test_reconciliation_compares_collections_with_repeats(spark):
    score, text = 6100101, 6100103
    rows = spark.createDataFrame(
        [(1, score, "79.90"), (2, text, "a"), (2, text, "b"), (2, text, "b"), (3, text, "a"), (4, text, "a"), (5, text, "a"),
         (6, text, "79.90")], "entity_id long, field_id long, value string")
    store = spark.createDataFrame(
        [(1, score, " 79.9"), (2, text, "b"), (2, text, "a"), (3, text, "a"), (3, text, "a"), (4, text, "a"), (4, text, None),
         (6, text, "79.9"), (9, text, "a")], "entity_id long, field_id long, value string")
    got = {r.entity_id: (r.n_new, r.n_stored, r.status) for r in W.reconcile(rows, store).collect()}
    assert got == {1: (1, 1, "current"), 2: (2, 2, "current"), 3: (1, 2, "outdated"), 4: (1, 2, "outdated"),
                   5: (1, 0, "missing"), 6: (1, 1, "outdated")}


def test_round_counts_without_a_score_and_with_odd_labels(spark):
    scores = spark.createDataFrame([(1, "TOTAL", 5.0), (2, "", 0.0), (3, "N/A", 1.0), (4, None, 9.0), (5, "Seed", None)],
                                   "row_id long, last_round string, score double")
    document = R.round_counts_document(R.high_scorer_counts(scores, F.lit(0.0)), F.lit(0.0), "today").first()
    assert document[0] == {"TOTAL": 1, "Unknown/Not Specified": 2} and document[1] == 3


def test_published_report_is_replaced_only_when_complete(spark, tmp_path):
    def report(value):
        return spark.createDataFrame([(value,)], "v long")

    def stopped(df, path):
        (tmp_path / "part").write_text("half a report")
        raise RuntimeError("stopped midway")

    assert current_report(spark, "test_report") is None
    for value in (1, 2):
        publish(spark, "test_report", report(value), json_sink)
    with pytest.raises(RuntimeError):
        publish(spark, "test_report", report(3), stopped)
    assert [r.v for r in spark.read.json(current_report(spark, "test_report")).collect()] == [2]


def test_exemplars_are_scored_like_candidates_and_nulls_count_nothing(spark, data_dir):
    rows = Q.exemplar_backtest(spark, str(data_dir / "sf0.001")).collect()
    staged = Q.training_cohorts(spark, str(data_dir / "sf0.001")).collect()
    assert sorted((r.row_ord, r.stage) for r in rows) == sorted((r.row_ord, r.stage) for r in staged)
    assert all(r.score is not None and abs(r.score - 100 * r.points / r.possible) < 1e-9 for r in rows)
    assert 0 < sum(r.is_inlier for r in rows) <= len(rows)
