"""Exact top-k search by inner product with pivot-table elimination.

Vectors are compared as whole numbers, ``floor(scale * x)``.  The distances of
every candidate to many pivot vectors are computed once, as a table.  For a
query the largest difference between its and a candidate's distance to a pivot
bounds their own distance from below, and with the lengths this bounds their
inner product from above.  Candidates are scored in the order of these bounds
until no further one can reach the k-th best score, so the result is exact.

The queries are sent to the candidates in blocks of bounded size; each task
returns its best ``k`` for each query, and these are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.store import stored
from playstar.llm.vectors import matrix, usable_vectors
from playstar.session import scratch_dir

PIVOTS, QUERY_BLOCK = 32, 8192
_RESULT = "query_id long, vec_id long, score long"


def _whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    """As doubles: sums stay exact while they are below 2**53."""
    return np.floor(scale * vectors)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


class PivotSearch:
    """The best ``k`` candidates so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.pivots, self.k = ids, queries, pivots, k
        self.table = _distances(queries, pivots)
        self.square = (queries ** 2).sum(axis=1)
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        table, half = _distances(vectors, self.pivots).T.copy(), (vectors ** 2).sum(axis=1) / 2
        apart, gap = np.empty(len(ids)), np.empty(len(ids))
        for i, query in enumerate(self.queries):
            apart[:] = 0
            for own, others in zip(self.table[i], table):
                np.subtract(others, own, out=gap)
                np.maximum(apart, np.abs(gap, out=gap), out=apart)
            # half a point of slack covers the rounding of the distances
            bound = half + self.square[i] / 2 - apart * apart / 2 + 0.5 + 1e-9 * self.square[i]
            self._search(i, query, ids, vectors, bound)

    def _search(self, i: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                bound: np.ndarray) -> None:
        scores, found = self.best[i]
        least = scores[-1] if len(scores) == self.k else -np.inf
        open_to = np.flatnonzero((bound >= least) & (ids != self.ids[i]))
        open_to, step = open_to[np.argsort(-bound[open_to])], 8 * self.k
        while len(open_to) and bound[open_to[0]] >= least:
            now, open_to, step = open_to[:step], open_to[step:], 8 * step
            scores = np.concatenate([scores, vectors[now] @ query])
            found = np.concatenate([found, ids[now]])
            if len(scores) > self.k:
                keep = np.flatnonzero(scores >= np.partition(scores, -self.k)[-self.k])
                scores, found = scores[keep], found[keep]
            order = np.lexsort((found, -scores))[:self.k]
            scores, found = scores[order], found[order]
            least = scores[-1] if len(scores) == self.k else -np.inf
        self.best[i] = scores, found

    def result(self) -> pa.RecordBatch:
        counts = [len(ids) for _, ids in self.best]
        none = [np.zeros(0)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, counts)),
             pa.array(np.concatenate([x for _, x in self.best] or none).astype(np.int64)),
             pa.array(np.concatenate([x for x, _ in self.best] or none).astype(np.int64))],
            ["query_id", "vec_id", "score"])


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 20, scale: float = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the highest inner product, for each row chosen by ``is_query``.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id, rank`` (from
    1)``, vec_id, score``; equal scores are ranked by the smaller id.  A query
    gets fewer rows if there are not ``k`` others.  What takes part is told in
    :func:`playstar.llm.vectors.usable_vectors`.  Vectors are compared with others of
    the same length.
    """
    spark = embeddings.sparkSession
    rows = stored(usable_vectors(embeddings, id_col, vector_col), "vectors")
    out = scratch_dir(spark, "nearest")
    spark.createDataFrame([], _RESULT).write.parquet(out)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("vec_id").alias("total"), F.count_if(is_query).alias("queries"))
    for length, total, queries in lengths.where("queries > 0").collect():
        _search_all(rows.where(F.size("vector") == length), total, queries, is_query, k, scale, out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(_RESULT).parquet(out)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search_all(rows: DataFrame, total: int, queries: int, is_query: Column, k: int, scale: float, out: str) -> None:
    """Add each task's best ``k`` for every query among equally long vectors to the table at ``out``."""
    slot = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(1 << 20))
    near = rows.where(slot <= int(min(1.0, 4 * PIVOTS / max(total, 1)) * (1 << 20)))
    pivots = _whole(matrix(near.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow()["vector"]), scale)
    blocks = math.ceil(queries / QUERY_BLOCK)
    for block in range(blocks):
        chosen = rows.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        sent = rows.sparkSession.sparkContext.broadcast(
            (chosen["vec_id"].to_numpy(), _whole(matrix(chosen["vector"]), scale)))

        def search(batches):
            ids, vectors = sent.value
            best = PivotSearch(ids, vectors, pivots, k)
            for batch in batches:
                if batch.num_rows and len(ids):
                    best.add(batch.column(0).to_numpy(), _whole(matrix(batch.column(1)), scale))
            yield best.result()

        rows.mapInArrow(search, _RESULT).write.mode("append").parquet(out)
        sent.destroy()
