"""Exact top-k search by inner product over integer vectors.

Vectors are cut into segments of one, two, four, ... parts. The mean and deviation of each
segment bound the inner product from above (the distance from below), so most candidates are
discarded on a few numbers, coarse statistics first; only survivors are scored in full.

A first pass over one block of candidates gives each query a score that its best ones reach at
least. All other blocks start from that limit, so they return few rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block of candidates and of queries. A task compares one block of each, so a candidate
#: is copied once per ``QUERY_ROWS`` queries.
BLOCK_ROWS, QUERY_ROWS = 4096, 16384
#: The limit of a query that has none.
NO_LIMIT = 1 - 2**63
#: Numbers of segments, coarse to fine.
LEVELS = (1, 2, 4, 8, 16)


def _segment_stats(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Per row, scaled means and deviations of each segment. The inner product of two such rows
    is at least the inner product of the vectors they describe."""
    columns = []
    for segment in np.array_split(vectors, parts, axis=1):
        mean = segment.mean(axis=1)
        columns += [mean * np.sqrt(segment.shape[1]), np.sqrt(np.square(segment - mean[:, None]).sum(axis=1))]
    return np.stack(columns, axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of each query's ``k`` best candidates that reach its limit, ties to
    the smaller id."""
    peak = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    exact = np.float64 if peak < 2**53 else np.int64
    left, right = queries.astype(exact), vectors.astype(exact)
    levels = [n for n in LEVELS if n <= vectors.shape[1]]
    stats = [(_segment_stats(queries, n), _segment_stats(vectors, n)) for n in levels]
    found = []
    for i, query_id in enumerate(query_ids):
        alive, limit = np.flatnonzero(ids != query_id), int(limits[i])
        if len(alive) > k:
            bound = stats[0][1][alive] @ stats[0][0][i]
            likely = alive[np.argpartition(-bound, k - 1)[:k]]
            floor = max(int((right[likely] @ left[i]).min()), limit)
            for of_queries, of_vectors in stats:
                bound = of_vectors[alive] @ of_queries[i]
                alive = alive[bound * (1 + 1e-9) + 1e-6 * (1 + abs(floor)) >= floor]
        scores = right[alive] @ left[i]
        best = np.lexsort((ids[alive], -scores))[:k]
        found += [(int(query_id), int(ids[alive[j]]), int(scores[j])) for j in best if scores[j] >= limit]
    return found


def top_k(candidates: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` best candidates: query_id, rank (from 1), ``id_col`` and score.

    ``vector_col`` holds ``array<bigint>`` whose inner products fit 64 bits. Rows without an id, NULL
    and empty vectors and vectors with a NULL component take no part, and a query is never compared
    with its own id nor with vectors of another length. Repeated candidates count separately; of
    queries with one id the smallest vector counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(
            F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))

    candidates, queries = usable(candidates), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    n_blocks, n_queries = max(1, ceil(candidates.count() / BLOCK_ROWS)), max(1, ceil(queries.count() / QUERY_ROWS))
    candidates = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(n_queries)))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (query_ids, asked), (ids, vectors) = (
                (t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1))
                for t in (left, right))
            rows = search_block(query_ids, asked, left["limit"].to_numpy(), ids, vectors, k)
        return pa.table({n: pa.array([r[i] for r in rows], pa.int64())
                         for i, n in enumerate(("query_id", "id", "score"))})

    def search(queries: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
        """The best candidates of each query in each of the first ``blocks`` blocks."""
        def everywhere(df: DataFrame, column: str, n: int) -> DataFrame:
            return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))).withColumn(
                "length", F.size("vector")).groupBy("length", "block", "query_block")

        return everywhere(queries, "block", blocks).cogroup(everywhere(candidates, "query_block", n_queries)).applyInArrow(
            compare, "query_id long, id long, score long")

    first = search(queries.withColumn("limit", F.lit(NO_LIMIT)), candidates.filter("block = 0"), 1)
    limits = first.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("limit"), F.count("*").alias("n")).filter(
        F.col("n") == k).select("id", "limit")
    found = search(queries.join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(NO_LIMIT))), candidates, n_blocks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
