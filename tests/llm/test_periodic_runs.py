"""Runs that reach over several tiles, and columns and rows that are out of the ordinary."""

import random

from pyspark.sql import functions as F

from cohortscore.llm import periodic_runs


def brute(words):
    """(start, period, length) of every run, by comparing all words with those one period on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(6, 4 * q) and not any(
                        q % p == 0 and s <= start and start + length <= s + n for s, p, n in found):
                    found.append((start, q, length))
                start = i + 1
    return sorted(found)


def test_runs_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 8)
    rng = random.Random(3)  # loops and noise made up for the test
    texts = []
    for _ in range(60):
        words = []
        while len(words) < 300:
            words += rng.choices("abcdefgh", k=rng.randint(1, 25)) * rng.choice((1, 1, 3, 4, 5, 12))
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(t, "x", "y") for t in texts], "text string, start string, runs string")
    got = periodic_runs.collapse_runs(rows).collect()
    assert sorted(r.text for r in got) == sorted(texts)
    for r in got:
        assert [tuple(run) for run in r.runs] == brute(r.text.split()), r.text


def test_odd_rows(spark):
    rows = [(1, None), (1, "go on " * 5), (None, "go on " * 5), (2, ""), (2, ""), (3, " a\tb ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"content": F.lit("kept"), "words": F.lit(1)})
    got = periodic_runs.collapse_runs(documents)
    assert got.columns == ["doc_id", "text", "content", "words", "runs", "collapsed"]
    assert sorted(((r.doc_id or 0), r.collapsed, len(r.runs), r.content) for r in got.collect()) == [
        (0, "go on", 1, "kept"), (1, "", 0, "kept"), (1, "go on", 1, "kept"), (2, "", 0, "kept"), (2, "", 0, "kept"),
        (3, "a b", 0, "kept")]
    assert periodic_runs.collapse_runs(documents.where("doc_id = 9")).collect() == []
