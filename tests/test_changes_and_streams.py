"""Write-back change sets, the reproducible shuffle and the streaming upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscore.operators import locations as L
from cohortscore.operators import writeback as W
from cohortscore.plans import queries as Q
from cohortscore.sources.buckets import BucketedTable
from cohortscore.streaming import jobs as SJ


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is None, str(x)) for x in t])


def test_single_value_replacement_is_idempotent(spark, data_dir):
    store = spark.read.parquet(str(data_dir / "odd" / "field_values.parquet"))
    once = W.apply_changes(store, W.single_value_targets(store))
    twice = W.apply_changes(once, W.single_value_targets(once))
    assert _rows(once) == _rows(twice)


def test_multi_value_replacement_clears_empty_sets(spark):
    store = spark.createDataFrame(
        [(1, 6100103, 10, " a ", None), (2, 6100103, 10, "A", None), (3, 6100103, 11, "  ", None),
         (4, 6100101, 11, "5", None)],
        "value_id long, field_id long, entity_id long, value string, updated_at timestamp")
    changes = W.replace_multi_value(store)
    got = sorted((r.op, r.entity_id, r.value_id, r.value) for r in changes.collect())
    assert got == [("delete", 10, 1, " a "), ("delete", 10, 2, "A"), ("delete", 11, 3, "  "),
                   ("insert", 10, None, "A")]


def test_shuffle_is_a_reproducible_permutation(spark, data_dir):
    store = spark.read.parquet(str(data_dir / "sf0.001" / "field_values.parquet"))
    a = W.shuffle_rows(store, seed=5, rows_per_bucket=1000)
    b = W.shuffle_rows(store, seed=5, rows_per_bucket=1000)
    n = store.count()
    slots = [r.slot for r in a.select("slot").collect()]
    assert sorted(slots) == list(range(n))
    assert _rows(a) == _rows(b)
    assert _rows(a.drop("slot")) == _rows(store.select("value_id", "field_id", "entity_id", "value"))


def test_location_stream_matches_batch_and_survives_restart(spark, data_dir, tmp_path):
    lookups = spark.read.parquet(str(data_dir / "odd" / "org_locations.parquet"))
    # Land the lookups newest first, so older lookups arrive late.
    folder = tmp_path / "landed"
    folder.mkdir()
    ranked = lookups.withColumn("_b", F.ntile(3).over(Window.orderBy(F.desc("looked_up_at")))).toPandas()
    for i in (1, 2, 3):
        part = ranked[ranked["_b"] == i].drop(columns="_b")
        part.to_parquet(folder / f"part{i}.parquet", index=False, coerce_timestamps="us")
    work = str(tmp_path / "work")
    first = SJ.stream_location_updates(spark, str(folder), work, "part*.parquet", files_per_batch=1)
    want = L.current_locations(lookups)
    assert _rows(first) == _rows(want.select(*L.LOCATION_COLUMNS))
    again = SJ.stream_location_updates(spark, str(folder), work, "part*.parquet")
    assert _rows(again) == _rows(first)


def test_a_batch_rewrites_only_its_buckets_and_can_be_replayed(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "k", buckets=8)

    def add(previous, new):
        both = new if previous is None else previous.unionByName(new)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(*keys):
        return spark.createDataFrame([(k, 1) for k in keys], "k long, n long")

    table.upsert(batch(*range(100), None), 0, add)
    before = table.places()
    assert len(before) == 8
    for _ in range(2):  # the second time as after a stop
        written = table.upsert(batch(5), 1, add)
        assert sum(v == 1 for v in table.places().values()) == 1
        assert written.count() < 101
    assert {r.k: r.n for r in table.read().collect()} == {None: 1, **{k: 1 + (k == 5) for k in range(100)}}
    with pytest.raises(ZeroDivisionError):
        table.upsert(batch(7), 2, lambda previous, new: 1 / 0)
    assert table.read().count() == 101
    table.upsert(batch(), 2, add)
    assert table.read().count() == 101


def test_entry_streams_take_late_and_repeated_fetches_after_a_restart(spark, data_dir, tmp_path):
    entries = spark.read.parquet(str(data_dir / "sf0.001/org_entries.parquet"))
    model = Q.Run(spark, str(data_dir / "sf0.001")).model
    folder = tmp_path / "landed"

    def land(minute, *ids):
        """Invented fetches of known entries at the given minute."""
        rows = entries.where(F.col("entry_id").isin(*ids)).dropDuplicates(["entry_id"]).withColumn(
            "fetched_at", F.lit(dt.datetime(2025, 6, 1, 10, minute)))
        rows.unionByName(rows).coalesce(1).write.mode("append").parquet(str(folder))

    a, b, c = (r.entry_id for r in entries.select("entry_id").distinct().orderBy("entry_id").limit(3).collect())

    def latest():
        out = SJ.stream_latest_entries(spark, str(folder), str(tmp_path / "latest"), files_per_batch=1)
        return {r.entry_id: (r.fetched_at.minute, r.n_fetches) for r in out.collect()}

    def scored():
        out = SJ.stream_candidate_scores(spark, str(folder), str(tmp_path / "scores"), model)
        return {r.row_id: r.scored_in_batch for r in out.collect()}

    land(20, a, b)
    assert (latest(), scored()) == ({a: (20, 1), b: (20, 1)}, {a: 0, b: 0})
    land(10, a, c)  # late for a
    assert (latest(), scored()) == ({a: (20, 2), b: (20, 1), c: (10, 1)}, {a: 0, b: 0, c: 1})
    land(20, a)  # known already
    land(30, b)
    assert (latest(), scored()) == ({a: (20, 2), b: (30, 2), c: (10, 1)}, {a: 0, b: 2, c: 1})
    assert (latest(), scored()) == ({a: (20, 2), b: (30, 2), c: (10, 1)}, {a: 0, b: 2, c: 1})


def test_streamed_entries_match_the_whole_table(spark, data_dir):
    base = str(data_dir / "odd")
    entries = spark.read.parquet(f"{base}/org_entries.parquet")
    want = entries.groupBy("entry_id").agg(F.max("fetched_at"), F.count_distinct("fetched_at"))
    for _ in range(2):  # the second run resumes and finds nothing new
        assert _rows(Q.stream_latest_entries(spark, base).select("entry_id", "fetched_at", "n_fetches")) == _rows(want)
