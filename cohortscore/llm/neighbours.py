"""Exact nearest neighbours by a block matrix join of quantised vectors.

Queries and candidates are cut into blocks and every pair of blocks is one
tile. A tile multiplies int8 vectors; the known quantisation errors bound each
true distance from below and above. Candidates whose lower bound is beyond the
k-th smallest upper bound are out, the others are measured in double precision,
and the best of all tiles are merged by heaps.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 2_048
CANDIDATES_PER_BLOCK = 16_384


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (double) and its length, without vectors that have no direction.

    Left out are rows without an id, null and empty vectors, those of zeros only
    and those that hold a null or a number that is not finite.
    """
    wide = F.col("embedding").cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~bad & F.exists(wide, lambda x: x != 0))
            .select("vec_id", wide.alias("embedding"), F.size("embedding").alias("dimensions")))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, the scale of each, and how far each lies from its original."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.sqrt(np.square(vectors - small * scale[:, None]).sum(axis=1))
    return small, scale, error


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
         rows: int = 64) -> pd.DataFrame:
    """The k nearest candidates of this block for each query, nearest first, ties by id.

    ``rows`` queries are multiplied at a time, which bounds the memory.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(queries), quantise(vectors)
    # int8 products summed over up to 1,000 dimensions are whole numbers that 32-bit floats hold exactly.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    a, b = a.astype(kind), b.astype(kind).T
    b_square = np.square(b.astype(np.float64)).sum(axis=0) * b_scale**2
    out = []
    for start in range(0, len(a), rows):
        part = slice(start, start + rows)
        a_square = np.square(a[part].astype(np.float64)).sum(axis=1) * a_scale[part]**2
        about = np.sqrt(np.maximum(
            a_square[:, None] + b_square - 2 * (a[part] @ b).astype(np.float64) * a_scale[part, None] * b_scale, 0))
        slack = (a_error[part, None] + b_error) * (1 + 1e-9) + 1e-6 * (np.sqrt(a_square)[:, None] + np.sqrt(b_square))
        own = query_ids[part, None] == ids
        upper = np.where(own, np.inf, about + slack)
        limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if k <= len(ids) else np.full(len(upper), np.inf)
        survives = (about - slack <= limit[:, None]) & ~own
        for i, mask in enumerate(survives, start):
            near = np.flatnonzero(mask)
            distance = np.sqrt(np.square(vectors[near] - queries[i]).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": distance[best]}))
    return pd.concat(out, ignore_index=True)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors by Euclidean distance of every row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision on the original vectors; ties go to the smaller id. Vectors are
    compared with those of the same number of dimensions. A repeated id keeps
    one of its vectors.
    """
    rows = usable_vectors(vectors).groupBy("vec_id").agg(
        F.min(F.struct("dimensions", "embedding")).alias("v")).select("vec_id", "v.dimensions", "v.embedding")
    is_query = F.coalesce(is_query, F.lit(False))
    n, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).head()
    query_blocks = max(1, -(-n_queries // QUERIES_PER_BLOCK))
    blocks = max(1, -(-n // CANDIDATES_PER_BLOCK))
    place = F.xxhash64("vec_id")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = rows.where(is_query).select(
        "dimensions", F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"),
        everywhere(blocks).alias("block"), "vec_id", "embedding")
    candidates = rows.select(F.col("dimensions").alias("length"), everywhere(query_blocks).alias("against"),
                             F.pmod(place, F.lit(blocks)).cast("int").alias("own_block"),
                             F.col("vec_id").alias("candidate_id"), F.col("embedding").alias("candidate"))

    def join(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return tile(left["vec_id"].to_numpy(), np.stack(left["embedding"]),
                    right["candidate_id"].to_numpy(), np.stack(right["candidate"]), k)

    tiles = (queries.groupBy("dimensions", "query_block", "block")
             .cogroup(candidates.groupBy("length", "against", "own_block"))
             .applyInPandas(join, "query_id long, vec_id long, score double"))

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(found["score"], found["vec_id"]))
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [v for _, v in best], "score": [s for s, _ in best]})

    return tiles.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
