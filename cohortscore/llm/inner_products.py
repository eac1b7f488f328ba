"""Exact search for the largest inner products, by elimination through a table of pivots.

With one more component each, all vectors get the same length, and the largest
inner product becomes the smallest distance. The distances of every vector to some
pivots are computed once. By the triangle inequality, a candidate is at least as far
from a query as their distances to any one pivot differ, and the pivot with the
greatest difference bounds the candidate best. Candidates are measured in the order
of their bounds, until no bound can beat the k-th best product found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
#: Pivots are picked among so many vectors.
PIVOT_SAMPLE = 2_048
#: Numbers in one block of vectors, which bounds a task's memory whatever the number of dimensions.
BLOCK_NUMBERS = 2_000_000
#: Share of the squared lengths that covers rounding in the bounds.
SLACK = 1e-4


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component.

    Left out are rows without an id, null vectors and those that hold a null or a
    number that is not finite. A repeated id keeps one of its vectors.
    """
    wide = F.col("embedding").cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad)
            .select("vec_id", F.transform(wide, lambda x: F.floor(x * scale)).alias("x"))
            .groupBy("vec_id").agg(F.min("x").alias("x")))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each as far as possible from those before it."""
    picked = [0] if len(sample) else []
    nearest = np.full(len(sample), np.inf)
    while picked and len(picked) < count:
        nearest = np.minimum(nearest, np.square(sample - sample[picked[-1]]).sum(axis=1))
        if nearest.max() == 0:
            break
        picked.append(int(nearest.argmax()))
    return sample[picked]


def _stack(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def best_products(queries: np.ndarray, query_ids: np.ndarray, query_pivots: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, pivots: np.ndarray, longest: float, k: int) -> Iterator[tuple[int, int, int]]:
    """query id, vector id and product of each query's k best vectors in this block, by exact stopping.

    ``query_pivots`` and ``pivots`` hold the distances to each pivot, and
    ``longest`` is the squared length that all vectors were brought to.
    """
    squares = np.square(queries.astype(np.float64)).sum(axis=1)
    # Sums of products are exact in floats up to 2**53, and else in 64-bit whole numbers.
    kind = np.float64 if longest < 2.0**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    for q, query_id, to_pivots, square in zip(queries, query_ids, query_pivots, squares):
        apart = np.zeros(len(ids), pivots.dtype)
        for p, distance in enumerate(to_pivots):
            np.maximum(apart, np.abs(pivots[p] - distance), out=apart)
        bound = (square + longest - np.square(apart, dtype=np.float64)) / 2 + SLACK * (square + longest)
        bound[ids == query_id] = -np.inf
        best_ids, best, done, take = ids[:0], vectors[:0, 0], 0, max(64, 4 * k)
        open_ = np.arange(len(ids))
        while len(open_):
            # The next candidates in the order of their bounds; those that cannot matter any more are dropped.
            if take < len(open_):
                open_ = open_[np.argpartition(-bound[open_], take)]
            now, open_ = open_[:take], open_[take:]
            now = now[bound[now] > -np.inf]
            best_ids = np.concatenate([best_ids, ids[now]])
            best = np.concatenate([best, vectors[now] @ q])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                open_ = open_[bound[open_] >= best[-1]]
            take *= 2
        yield from ((int(query_id), int(i), int(s)) for i, s in zip(best_ids, best))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the largest inner product, for every row that ``is_query`` selects.

    Products are taken over ``floor(scale * x)`` of each component x and are exact;
    they must fit in 64 bits. Returns query_id, rank (from 1), vec_id and score, ties
    going to the smaller id. A query is not compared with itself and gets all other
    vectors if there are fewer than k. Shorter vectors count as if zeros followed.
    Without queries or candidates there are no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale)
    is_query = F.coalesce(is_query, F.lit(False))
    square = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_queries, dimensions, longest = rows.agg(
        F.count("*"), F.count_if(is_query), F.max(F.size("x")), F.max(square)).head()
    if not n_queries or n < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dimensions = max(dimensions, 1)
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("x"))
    rows = rows.select("vec_id", F.when(F.size("x") < dimensions, F.concat("x", missing)).otherwise(F.col("x")).alias("x"))

    sample = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("x").toArrow()["x"]
    pivots = spread_pivots(_stack(sample, dimensions).astype(np.float64), PIVOTS)
    pivot_squares = np.square(pivots).sum(axis=1)

    def distances(x: np.ndarray, last: np.ndarray) -> np.ndarray:
        """To every pivot, where ``last`` is the component that each vector gets to reach the common length."""
        squares = np.square(x).sum(axis=1) + np.square(last)
        product = x @ pivots.T + last[:, None] * np.sqrt(np.maximum(longest - pivot_squares, 0))
        return np.sqrt(np.maximum(squares[:, None] + longest - 2 * product, 0)).astype(np.float32)

    def table(as_queries: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch["x"].flatten().to_numpy().reshape(-1, dimensions).astype(np.float64)
                last = np.zeros(len(x)) if as_queries else np.sqrt(
                    np.maximum(longest - np.square(x).sum(axis=1), 0))
                near = distances(x, last)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(pivots), near.ravel())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], lists], ["vec_id", "x", "pivots"])
        return add

    schema = "vec_id long, x array<long>, pivots array<float>"
    per_block = max(1, BLOCK_NUMBERS // dimensions)
    blocks = max(-(-n // per_block), min(spark.sparkContext.defaultParallelism, -(-n // 1024)))
    query_blocks = -(-n_queries // per_block)

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = (rows.where(is_query).mapInArrow(table(True), schema)
               .select("*", place(query_blocks).alias("query_block"), everywhere(blocks).alias("block")))
    candidates = (rows.mapInArrow(table(False), schema)
                  .select("*", everywhere(query_blocks).alias("query_block"), place(blocks).alias("block")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = list(best_products(
                _stack(left["x"], dimensions), left["vec_id"].to_numpy(), _stack(left["pivots"], len(pivots)),
                _stack(right["x"], dimensions), right["vec_id"].to_numpy(),
                np.ascontiguousarray(_stack(right["pivots"], len(pivots)).T), longest, k))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = (queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
