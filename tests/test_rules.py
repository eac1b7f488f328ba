"""Hand-worked vectors for the curves, rules, dates and formatting helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortscore.functions import curves as K
from cohortscore.functions import dates as D
from cohortscore.functions.text import fixed_decimals, round_half_even, to_number
from cohortscore.operators import scoring as S


def _eval(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_lower_better_examples(spark):
    out = _eval(spark, K.lower_better(F.col("x"), F.lit(10.0), F.lit(20.0), F.lit(50.0)),
                [(14.0,), (26.0,), (10.0,), (60.0,), (None,)], "x double")
    assert out == pytest.approx([0.936, 0.48, 1.0, 0.0, 0.0])


def test_reflected_tent_examples(spark):
    out = _eval(spark, K.reflected_tent(F.col("x"), F.lit(10.0), F.lit(20.0), F.lit(50.0)),
                [(14.0,), (26.0,), (35.0,), (None,)], "x double")
    assert out == pytest.approx([0.8, 0.4, 0.0, 0.0])


def test_tent_with_equal_benchmarks_scores_one(spark):
    out = _eval(spark, K.tent(F.col("x"), F.lit(5.0), F.lit(5.0), F.lit(5.0)), [(5.0,), (6.0,)], "x double")
    assert out == pytest.approx([1.0, 0.0])


def test_ramp_tests_top_first_and_stays_in_range(spark):
    out = _eval(spark, K.ramp(F.col("x"), F.lit(3.0), F.lit(3.0)), [(3.0,), (2.0,), (None,)], "x double")
    assert out == [1.0, 0.0, 0.0]
    out = _eval(spark, K.ramp(F.col("x"), F.lit(0.0), F.lit(10.0)), [(-5.0,), (2.5,), (99.0,)], "x double")
    assert out == pytest.approx([0.0, 0.25, 1.0])


def test_workforce_penalty_examples(spark):
    rows = [("USA: 7 (35%); India: 8 (40%)",), ("India: 9 (90%); India: 1 (10%)",), ("   ",), ("",),
            (None,), ("N/A",), ("Spain: 3 (many)",), ("United States: 50 (80%); Poland: 5 (20%)",),
            ("Canada: 2 (30%); Poland: 9 (70%)",)]
    out = _eval(spark, S.workforce_penalty_col(F.col("w")), rows, "w string")
    assert out == [-50.0, 0.0, -50.0, -50.0, 0.0, 0.0, -50.0, 0.0, -50.0]


def test_location_rules(spark):
    rows = [("United States",), ("UK",), ("Germany",), ("N/A",), (None,), ("Australia",)]
    bonus = _eval(spark, S.location_bonus_col(F.col("c")), rows, "c string")
    penalty = _eval(spark, S.location_penalty_col(F.col("c")), rows, "c string")
    assert bonus == [10.0, 4.0, 0.0, 0.0, 0.0, 4.0]
    assert penalty == [0.0, -50.0, -25.0, -50.0, 0.0, -50.0]


def test_round_gate_and_stage(spark):
    rows = [("SEED",), ("Series A",), ("SERIES_A",), ("VENTURE_UNKNOWN",), ("N/A",), (None,), ("series b",)]
    reasons = _eval(spark, S.gate_reason_col(F.col("r")), rows, "r string")
    stages = _eval(spark, S.stage_assign_col(F.col("r")), rows, "r string")
    assert reasons == [None, "invalid_round", None, "venture_unknown", "invalid_round", None, "invalid_round"]
    assert stages == ["SEED", "SERIES_A", "SERIES_A", "SERIES_A", "SERIES_A", "SERIES_A", "SERIES_B"]


def test_mixed_dates(spark):
    rows = [("1998-10-03",), ("3/10/99",), ("2024-02-30",), ("May 7, 2022",), ("7 Feb 2024",),
            ("2023-01-07T00:00:00Z",), ("TBD",), ("01/02/2023",), ("5/6/68",)]
    out = _eval(spark, D.parse_mixed_date(F.col("s")), rows, "s string")
    assert out == [None, dt.date(1999, 3, 10), None, dt.date(2022, 5, 7), dt.date(2024, 2, 7), None, None,
                   dt.date(2023, 1, 2), dt.date(2068, 5, 6)]


def test_founding_dates(spark):
    rows = [("2015",), ("2015.0",), ("1899",), ("2031",), ("20l5",), ("2012-11-27",)]
    out = _eval(spark, D.founding_date(F.col("s"), F.lit(dt.date(2024, 6, 1))), rows, "s string")
    assert out == [dt.date(2015, 1, 1), dt.date(2015, 1, 1), None, None, None, dt.date(2012, 11, 27)]


def test_instant_to_pacific_date_and_ordinal_label(spark):
    out = _eval(spark, D.utc_instant_to_local_text(F.col("s")), [("2024-03-01T00:00:00Z",), ("soon",)], "s string")
    assert out == ["02/29/2024", None]
    rows = [(dt.datetime(2025, 4, 11, 20),), (dt.datetime(2025, 6, 2, 12),), (dt.datetime(2025, 8, 13, 12),),
            (dt.datetime(2025, 7, 1, 3),)]
    labels = _eval(spark, D.ordinal_date_label(F.col("t")), rows, "t timestamp")
    assert labels == ["April 11th 2025", "June 2nd 2025", "August 13th 2025", "June 30th 2025"]


def test_number_text_and_rounding(spark):
    rows = [(0.125,), (1.005,), (-3.25,), (2.675,)]
    assert _eval(spark, fixed_decimals(F.col("x"), 2), rows, "x double") == ["0.12", "1.00", "-3.25", "2.67"]
    assert _eval(spark, round_half_even(F.col("x"), 2), [(0.125,), (0.135,)], "x double") == [0.12, 0.14]
    vals = _eval(spark, to_number(F.col("s")), [(" 12 ",), ("1,200",), ("inf",), ("NaN",), ("-3e2",), ("",)],
                 "s string")
    assert vals == [12.0, None, None, None, -300.0, None]


def test_training_file_audit_counts_each_value_once(spark):
    from cohortscore import config as C
    from cohortscore.operators.exemplars import training_file_audit

    cols = ["row_ord", "date_evaluated", "last_funding_date", "founded_year", *C.TRAINING_NUMERIC_COLUMNS]
    base = {c: "1" for c in C.TRAINING_NUMERIC_COLUMNS}
    rows = [
        {"row_ord": 1, "date_evaluated": "2024-05-01", "last_funding_date": "3/10/23", "founded_year": "2015",
         **base, "headcount": None},
        {"row_ord": 2, "date_evaluated": "2024-05-01", "last_funding_date": "TBD", "founded_year": " ",
         **base, "headcount": " 1,200 "},
        {"row_ord": 3, "date_evaluated": "junk", "last_funding_date": "2023-01-02", "founded_year": "2010",
         **base, "headcount": "\t"},
    ]
    schema = ", ".join(f"{c} {'long' if c == 'row_ord' else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    got = {r.column_name: (r.n_null, r.n_blank, r.n_junk, r.n_ok) for r in training_file_audit(df).collect()}
    assert got["headcount"] == (1, 1, 1, 0)
    assert got["funding_total"] == (0, 0, 0, 3)
    assert got["last_funding_date"] == (0, 0, 2, 1)
    assert got["founded_year"] == (0, 1, 1, 1)
    assert len(got) == 16
