"""Exact top-k inner products, searched block by block under score bounds.

Vectors are dealt into tiles; a tile orders its vectors by similarity and cuts them into
blocks that keep their own vectors and the smallest and largest weight of each term. A
query adds up the best each block could reach, visits blocks from the highest bound
down, and stops once no bound reaches its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from mercurio.session import ship_package
from mercurio.storage import written

TILE = 8192  # vectors that are searched together
BLOCK = 256  # vectors under one bound
QUERIES = 512  # queries that are searched together


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(weights: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    offsets, flat = np.asarray(weights.offsets), weights.values.to_numpy()
    out = np.zeros((len(weights), width), np.int64)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        out[row, :b - a] = flat[a:b]
    return out


def _pack(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Rows ``(id, weights)`` as packets ``(ids, matrix)`` of at most ``size`` vectors."""
    def run(batches):
        ids, parts, count = [], [], 0

        def packet(n):
            i, m = np.concatenate(ids), np.concatenate(parts)
            ids[:], parts[:] = [i[n:]], [m[n:]]
            return pa.RecordBatch.from_pydict({"ids": [i[:n].tobytes()], "matrix": [m[:n].tobytes()]})

        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            parts.append(_matrix(batch.column(1), width))
            count += len(batch)
            while count >= size:
                yield packet(size)
                count -= size
        if count:
            yield packet(count)

    return written(rows.mapInArrow(run, "ids binary, matrix binary"), "vector-packets")


class Tile:
    """A packet of vectors in blocks."""

    def __init__(self, ids: bytes, matrix: bytes, width: int):
        self.ids = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(matrix, np.int64).reshape(-1, width)
        # Neighbours share blocks, which keeps the bounds close: order by the nearest of a few vectors.
        pivots = vectors[:: max(1, len(vectors) // 32)].astype(np.float64)
        order = np.lexsort((self.ids, (vectors.astype(np.float64) @ pivots.T).argmax(axis=1)))
        self.ids = self.ids[order]
        # Sums are exact in doubles up to 2**53; larger weights use integers.
        self.exact = np.float64 if width * float(np.abs(vectors).max(initial=0)) ** 2 < 2**53 else np.int64
        self.vectors = vectors[order].astype(self.exact)
        cuts = np.arange(0, len(vectors), BLOCK)
        self.high = np.maximum.reduceat(self.vectors, cuts, axis=0)
        self.low = np.minimum.reduceat(self.vectors, cuts, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """(query, vector, score) of the k best vectors in this tile for each query."""
        dtype = self.exact if np.abs(queries).max(initial=0) ** 2.0 * queries.shape[1] < 2**53 else np.int64
        queries = queries.astype(dtype)
        high, low, vectors = (x.astype(dtype, copy=False) for x in (self.high, self.low, self.vectors))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        best_score = np.full((len(queries), k), np.iinfo(np.int64).min)
        best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        open_ = np.arange(len(queries))
        for step in range(order.shape[1]):
            block = order[open_, step]
            # Equal bounds stay open: a tie may have a smaller id.
            going = bounds[open_, block] >= best_score[open_, -1]
            open_, block = open_[going], block[going]
            if not len(open_):
                break
            for b in np.unique(block):
                rows = open_[block == b]
                part = slice(b * BLOCK, (b + 1) * BLOCK)
                scores = (queries[rows] @ vectors[part].T).astype(np.int64)
                ids = np.broadcast_to(self.ids[part], scores.shape)
                own = ids == query_ids[rows, None]
                scores, ids = np.where(own, np.iinfo(np.int64).min, scores), np.where(own, np.iinfo(np.int64).max, ids)
                scores, ids = np.concatenate([best_score[rows], scores], 1), np.concatenate([best_id[rows], ids], 1)
                top = np.lexsort((ids, ~scores), axis=1)[:, :k]
                best_score[rows], best_id[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
        found = best_id != np.iinfo(np.int64).max
        return np.repeat(query_ids, found.sum(axis=1)), best_id[found], best_score[found]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors of every query row: ``query_id, rank, vec_id, score``.

    Scores are integer inner products of ``floor(scale * x)``; ties go to the smaller id
    and fewer rows come back if fewer exist. Rows with a NULL id, a NULL vector, or NULL
    or non-finite components take no part. Shorter vectors count as filled with zeros.
    Rows that share an id never answer each other; each distinct query id and vector is
    searched once, and rows that repeat an id and its weights count as one.
    """
    ship_package(vectors.sparkSession)
    weighed = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), integer_weights(F.col(vector_col), scale).alias("weights"),
        F.coalesce(is_query, F.lit(False)).alias("q")).where("weights is not null")
    weighed = written(weighed.groupBy("id", "weights").agg(F.max("q").alias("q")), "vector-weights")
    width, total = weighed.agg(F.max(F.size("weights")), F.count("*")).first()
    width = max(width or 0, 1)
    tiles = _pack(weighed.select("id", "weights").repartition(max(1, total // TILE)), TILE, width)
    queries = _pack(weighed.where("q").select("id", "weights"), QUERIES, width)
    # Every packet of queries meets every tile. The hint has tasks read the packets from their files,
    # a tile's one after another; broadcast, they would have to fit into the driver's memory.
    met = tiles.crossJoin(queries.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")).hint("shuffle_replicate_nl"))

    def run(batches):
        last, tile = None, None
        for batch in batches:
            for row in range(len(batch)):
                ids, matrix, query_ids, query_matrix = (batch.column(c)[row].as_py() for c in range(4))
                if (ids, matrix) != last:
                    last, tile = (ids, matrix), Tile(ids, matrix, width)
                found = tile.search(np.frombuffer(query_ids, np.int64), np.frombuffer(query_matrix, np.int64).reshape(-1, width), k)
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), found)))

    found = met.mapInArrow(run, "query_id long, vec_id long, score long").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
