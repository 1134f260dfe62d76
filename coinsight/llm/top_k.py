"""Exact nearest vectors by inner product with no-random-access aggregation.

Every component of the vectors is a list sorted by value.  A query reads its lists
from the end that raises its score, all to the same depth.  Read components give a
partial score; the last value read and the smallest value of a list bound what an
unread component can add.  Reading stops as soon as no vector outside the best k
can reach them, and the final scores of those k are resolved.

Vectors are dealt into blocks of bounded size.  A task searches one block for one
block of queries, with the bounds of all its queries as matrix products; the best k
of each block are merged by a window over k rows per block and query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query rows and vector rows of the best ``k`` vectors for each query.

    ``own`` marks pairs that may not match.  Ties go to the smaller id.
    """
    n = len(vectors)
    down = np.sort(vectors, axis=0)[::-1]
    rank = np.empty(vectors.shape, dtype=np.int64)
    np.put_along_axis(rank, np.argsort(-vectors, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    signs = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    active, found = np.arange(len(queries)), []
    depth = max(1, n // 8)
    while len(active):
        top, bottom = rank < depth, rank >= n - depth
        high = np.hstack([np.where(top, vectors, down[depth - 1]), np.where(bottom, vectors, down[n - depth])])
        low = high if depth == n else np.hstack([np.where(top, vectors, down[-1]), np.where(bottom, vectors, down[0])])
        most = signs[active] @ high.T
        most[own[active]] = -np.inf
        if depth == n:
            for row, scores in zip(active, most):
                found.append((row, _best(scores, ids, k)))
            break
        least = signs[active] @ low.T
        least[own[active]] = -np.inf
        bound = np.partition(least, n - k, axis=1)[:, n - k]
        done = (np.count_nonzero(most >= bound[:, None], axis=1) == k) & np.isfinite(bound)
        for row, scores, limit in zip(active[done], most[done], bound[done]):
            found.append((row, np.flatnonzero(scores >= limit)))
        active, depth = active[~done], min(n, depth * 2)
    rows = np.concatenate([np.full(len(v), r) for r, v in found]) if found else np.zeros(0, dtype=np.int64)
    return rows, np.concatenate([v for _, v in found]) if found else np.zeros(0, dtype=np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    allowed = np.flatnonzero(np.isfinite(scores))
    if len(allowed) > k:
        allowed = allowed[scores[allowed] >= np.partition(scores[allowed], len(allowed) - k)[len(allowed) - k]]
    return allowed[np.lexsort((ids[allowed], -scores[allowed]))][:k]


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of each component; only complete finite vectors remain."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block: int = 1024, query_block: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all ``vectors`` but those of its own id.

    Both inputs have ``vec_id`` and ``vector``, whole numbers as doubles; scores are exact
    below 2^53.  Vectors are compared with those of their own length.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id; fewer than
    ``k`` rows where fewer vectors exist.  Repeated ids are separate vectors.
    """
    n, m = vectors.count(), queries.count()
    blocks, query_blocks = n // block + 1, m // query_block + 1
    size = F.size("vector")
    bucket = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = vectors.select("vec_id", "vector", size.alias("size"), F.lit(False).alias("asks"), bucket(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = queries.select("vec_id", "vector", size.alias("size"), F.lit(True).alias("asks"), every(blocks).alias("block"), bucket(query_blocks).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("asks").to_numpy()
        names, points = ids[~asks], matrix[~asks]
        if not len(names) or asks.sum() == 0:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        rows, hits = search_block(matrix[asks], points, ids[asks][:, None] == names[None, :], names, min(k, len(names)))
        scores = np.einsum("ij,ij->i", matrix[asks][rows], points[hits])
        return pa.table({"query_id": ids[asks][rows], "vec_id": names[hits], "score": scores.astype(np.int64)})

    pairs = dealt.union(asked).groupBy("block", "query_block", "size").applyInArrow(search, RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
