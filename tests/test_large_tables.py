"""What keeps the steps on large tables cheap: no text read twice, no crowded key or document put in order."""

import re

import pytest
from pyspark.sql import functions as F

from cohortscore import config as C
from cohortscore.functions import json as J
from cohortscore.operators import entries as E
from cohortscore.operators import scoring as S
from cohortscore.operators import writeback as W
from cohortscore.plans import queries as Q

STORE = "value_id long, field_id long, entity_id long, value string, updated_at timestamp"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _crowded_store(spark):
    """One organisation with many values beside two with one each."""
    rows = [(i, 1 + i % 3, 7, str(i), None) for i in range(300)] + [(300, 1, 8, "a", None), (301, 1, 9, "b", None)]
    return spark.createDataFrame(rows, STORE)


def test_orphans_are_found_without_sorting_the_store(spark):
    listed = spark.createDataFrame([(8,), (8,), (None,)], "entity_id long")
    orphans = W.orphan_field_values(_crowded_store(spark), listed)
    assert "ShuffledHashJoin" in _plan(orphans) and "SortMergeJoin" not in _plan(orphans)
    assert sorted(r.value_id for r in orphans.collect()) == [*range(300), 301]


def test_changes_are_applied_without_sorting_the_store(spark):
    # Targets name a key once per new value, so keys repeat.
    targets = spark.createDataFrame([(7, 1, "x"), (7, 1, "y"), (8, 1, None)], "entity_id long, field_id long, value string")
    after = W.apply_changes(_crowded_store(spark), targets)
    assert "ShuffledHashJoin" in _plan(after) and "SortMergeJoin" not in _plan(after)
    kept = [i for i in range(300) if i % 3] + [301]
    assert sorted(r.value_id for r in after.collect() if r.value_id is not None) == kept
    assert sorted(r.value for r in after.collect() if r.value_id is None) == ["x", "y"]
    deleted = W.replace_values(_crowded_store(spark), targets).where("op = 'delete'").collect()
    assert sorted(r.value_id for r in deleted) == [*range(0, 300, 3), 300]


def test_workforce_text_is_split_once(spark):
    penalty = S.workforce_penalty_col(F.col("workforce"))
    assert str(penalty).count("split(") == 1
    texts = {"United States: 9 (90%); India: 1 (10%)": 0.0, "India: 9 (90%); United States: 1 (10%)": -50.0,
             "India: 9 (90%); India: 1 (5%); Canada: 9 (95%)": 0.0, "India: 9 (many)": -50.0, " \t": -50.0,
             "N/A": 0.0, None: 0.0}
    rows = spark.createDataFrame([(t,) for t in texts], "workforce string").select("workforce", penalty.alias("p"))
    assert {r.workforce: r.p for r in rows.collect()} == texts


@pytest.mark.parametrize("text, value, state", [
    ('{"data": " 1.5e2\\n"}', 150.0, "ok"), ('[{"data": 7}, {"data": 8}]', 7.0, "ok"), ('{"data": null}', None, "null"),
    ('{"data": "1,200"}', None, "junk"), ('{"data": [5]}', None, "junk"), ('{"data": true}', None, "junk"),
    ('{"data": "1e999"}', None, "junk"), ('{}', None, "junk"), ('{"data": 5', None, "absent"), (None, None, "absent")])
def test_numbers_are_trimmed_once_and_read_without_their_json_type(spark, text, value, state):
    columns = [E.field_column(C.FIELD_ID_BY_COLUMN[n]) for n in C.NUMERIC_FIELDS]
    piv = spark.range(1).select(*[F.lit(text).cast("string").alias(c) for c in columns])
    piv = spark.createDataFrame(piv.collect(), piv.schema)
    numbers = E.decode_numbers(piv)
    plan = numbers._jdf.queryExecution().optimizedPlan().toString()
    assert "schema_of_variant" not in plan and len(re.findall(r"\btrim\(|btrim\(|TRIM\(", plan)) <= len(columns)
    row = numbers.first()
    assert all((row[n], row[f"{n}__state"]) == (value, state) for n in C.NUMERIC_FIELDS)


def test_a_calibration_cleans_the_training_rows_once(spark, tmp_path):
    labels = [raw for raw, _ in C.DEFAULT.rules.training_stage_labels]
    columns = ["row_ord", "last_funding_type", "date_evaluated", "last_funding_date", "founded_year", *C.TRAINING_NUMERIC_COLUMNS]
    rows = [(i, labels[i % len(labels)], "2024-05-01", f"2023-0{1 + i % 9}-02", str(2000 + i % 20),
             *[str((i * k) % 17) for k in range(1, 1 + len(C.TRAINING_NUMERIC_COLUMNS))]) for i in range(60)]
    schema = ", ".join(f"{c} {'long' if c == 'row_ord' else 'string'}" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "exemplars.parquet"))
    model = Q.fit_model(spark, str(tmp_path))[0]
    assert {r.stage for r in model.collect()} == {stage for _, stage in C.DEFAULT.rules.training_stage_labels}
    assert not [f for f in model.inputFiles() if "exemplars.parquet" in f]


def _entries(spark):
    """Two candidates with all fields, one of them fetched twice."""
    investors = C.FIELD_ID_BY_COLUMN["investors"]

    def entry(key, hour, name):
        fields = [(investors, f'[{{"text": "{name}"}}]'), *[(f, '{"data": 1}') for f, _ in C.CANDIDATE_FIELDS if f != investors]]
        return key, 1, 1, f"2025-01-01 0{hour}:00:00", (key, "a", "a.test", fields)

    return spark.createDataFrame(
        [entry(1, 3, "new"), entry(1, 2, "old"), entry(2, 1, "only")],
        "entry_id long, page_no int, page_pos int, fetched_at string, "
        "entity struct<id: long, name: string, domain: string, fields: array<struct<id: string, value: string>>>")


def _fields_read(df) -> set[str]:
    return set(re.findall(r"field-\d+", df._jdf.queryExecution().optimizedPlan().toString()))


def test_only_the_fields_that_are_read_are_picked_and_shuffled(spark):
    found = E.candidates_full(_entries(spark)).select("row_id", "investors")
    assert _fields_read(found) == {C.FIELD_ID_BY_COLUMN["investors"]}
    assert {tuple(r) for r in found.collect()} == {(1, "new"), (2, "only")}


def test_scores_of_two_metrics_decode_no_other_fields(spark, tmp_path, monkeypatch):
    _entries(spark).write.parquet(str(tmp_path / "org_entries.parquet"))
    monkeypatch.setattr(Q.Run, "model", spark.createDataFrame(
        [], "stage string, metric string, p5 double, median double, p95 double, weight double, is_top boolean"))
    found = Q.score_near_median(spark, str(tmp_path))
    assert _fields_read(found) == {
        C.FIELD_ID_BY_COLUMN[c] for c in ("employees", "last_funding", "total_raised", "last_round")}
    assert {(r.row_id, r.metric) for r in found.collect()} == {(i, m) for i in (1, 2) for m in ("employees", "last_funding")}


def test_fields_are_found_without_lambdas(spark):
    # Values made up for this test.
    entries = spark.createDataFrame(
        [(1, ([("a", "1"), None, ("b", "2"), ("a", "3"), (None, "4")],)), (2, ([],)), (3, (None,))],
        "entry_id long, entity struct<fields: array<struct<id: string, value: string>>>")
    found = entries.select("entry_id", *[E.last_value(F.col("entity.fields"), i).alias(i) for i in "abc"])
    assert "lambda" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, "3", "2", None), (2, None, None, None), (3, None, None, None)]


def test_plain_numbers_are_read_without_the_parser(spark):
    # Values made up for this test.
    plain = {'{"data": 12.5}': 12.5, ' {"data":-3}\n': -3.0, '{"data": 0}': 0.0}
    others = ['{"data": "12"}', '{"data": 1e3}', '{"data": 007}', '{"data": 1} x', '[{"data": 1}]', '{"data": 1, "b": 2}', None]
    texts = spark.createDataFrame([(t,) for t in [*plain, *others]], "t string")
    assert dict(texts.select("t", J.plain_data_number(F.col("t"))).collect()) == plain | dict.fromkeys(others)


def test_stored_scores_leave_out_the_model(spark):
    columns = ["row_id", "score", "p5__employees", "p5__sales_1y", "weight__employees", "is_top__valuation", "pts__sales_1y"]
    scored = spark.createDataFrame([(1,) * 7], columns)
    assert S.without_model(scored).columns == ["row_id", "score", "p5__employees", "pts__sales_1y"]
