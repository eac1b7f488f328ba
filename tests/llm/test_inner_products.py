"""The largest inner products against all products."""

import math
import random

from pyspark.sql import functions as F

from cohortscore.llm import inner_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute(rows, k=10, scale=1024):
    vectors = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)})
    return found


def found(spark, rows, **options):
    result = inner_products.largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **options)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in result.collect()}


def test_equal_to_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_NUMBERS", 300)  # several blocks of queries and candidates
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x * rng.choice((1, 1, 4)) + rng.gauss(0, .1) for x in rng.choice(centres)], "s") for i in range(400)]
    rows += [(400 + i, list(rows[0][1]), "copy") for i in range(30)]
    rows += [(500, None, "s"), (505, [1.0, None, 0.0, 0.0, 0.0, 0.0], "s"), (510, [math.nan] * 6, "s"), (515, [math.inf] * 6, "s"),
             (520, [0.0] * 6, "s"), (525, [2.0, -1.0], "short"), (530, [], "empty"), (None, [1.0] * 6, "s")]
    assert found(spark, rows) == brute(rows)


def test_large_numbers_few_rows_and_none(spark):
    rows = [(5 * i, [float(2**18 + i), -float(i)], "s") for i in range(6)]
    assert found(spark, rows) == brute(rows)
    assert found(spark, rows[:1]) == {}
    assert found(spark, []) == {}
    repeated = [(0, [1.0, 2.0], "s"), (0, [1.0, 2.0], "s"), (1, [3.0, 1.0], "s")]
    assert found(spark, repeated) == {(0, 1): (1, 5 * 1024 * 1024)}
