"""Hand-worked cases of name containment, dates, JSON values and the write-back of connections."""

import random

import pytest
from pyspark.sql import functions as F

from cohortscore.functions import dates, json
from cohortscore.operators import matching as M
from cohortscore.plans import queries as Q


def _names(spark, mentions, firms):
    ment = spark.createDataFrame([(i, m) for i, m in enumerate(mentions)], "row_id long, lname string")
    firm = spark.createDataFrame([(i, f) for i, f in enumerate(firms)], "firm_row_id long, flname string")
    return ment, firm


def test_containment_matches_brute_force_in_both_directions(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abc ") for _ in range(n))
    mentions = [word(rng.randint(1, 12)) for _ in range(60)] + [word(4000) + "zebra fund" + word(2000)]
    firms = [word(rng.randint(1, 9)) for _ in range(60)] + ["zebra fund", word(5000)]
    ment, firm = _names(spark, mentions, firms)
    want = {(i, j) for i, m in enumerate(mentions) for j, f in enumerate(firms)
            if (len(f) > 3 and f in m) or (len(m) > 3 and m in f)}
    matched = M.match_contains(ment, firm)
    assert {tuple(r) for r in matched.collect()} == want
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_alias_matches_short_expansions(spark):
    ment, firm = _names(spark, ["abc", "big ox fund", "none"], ["the ox house", "abc", "xy"])
    aliases = spark.createDataFrame([("ABC", " ox ")], "abbreviation string, expansion string")
    assert {tuple(r) for r in M.match_alias(ment, firm, aliases).collect()} == {(0, 0), (1, 1)}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_dates_do_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            dates.ordinal_date_label(F.timestamp_seconds(F.lit(1744340400))).alias("label"),  # 2025-04-11 03:00 UTC
            *(dates.utc_instant_to_local_text(F.lit(t)).alias(f"t{i}") for i, t in enumerate((
                "2024-03-01T00:00:00Z", "2024-03-01T00:00:00.000Z", "2024-03-01T08:00:00+00:00", "2024-03-01")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("April 10th 2025", "02/29/2024", "02/29/2024", "03/01/2024", None)


def test_text_behind_a_json_value_is_an_error(spark):
    texts = ['{"data": 5}', '{"data": 5} x', '{"data": 5}}', "", "1, 2", " [7] "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.to_json(json.parse(F.col("t"))).alias("v")).collect()
    assert [r.v for r in rows] == ['{"data":5}', None, None, None, None, "[7]"]


def test_rejects_are_the_candidates_without_an_organisation(spark, data_dir):
    base = str(data_dir / "sf0.001")
    rejects = {r.row_id for r in Q.writeback_rejects(spark, base).collect() if r.reason}
    assert rejects == {r.row_id for r in Q.candidates(spark, base).where("org_id IS NULL").collect()}


def test_round_counts_document_adds_up(spark, data_dir):
    row, = Q.round_counts_document(spark, str(data_dir / "sf0.001")).collect()
    assert row.total == sum(row.counts.values()) and "TOTAL" not in row.counts and row.threshold >= 0
