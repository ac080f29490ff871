"""Mine hard negatives: rows of another label that score nearly as high as a positive.

A score is the inner product with an anchor, of vectors of whole numbers
``floor(scale * x)``.  The anchors are joined by a spanning tree of their smallest
distances.  If a candidate's score at one anchor is known, that at the next anchor
differs by at most the length of the edge times the length of the candidate.  Such bounds are
passed on from anchor to anchor, and a candidate is scored anew only where they
overlap a window of scores that is still open.  The result is exact.

The anchors go to the candidates in blocks of bounded size, twice: first to find the
positives, whose scores set the windows, then to find the negatives in these.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.store import stored
from playstar.llm.vectors import matrix
from playstar.session import scratch_dir

#: Anchors sent at once, and candidates whose bounds a task holds at once.
ANCHOR_BLOCK, CANDIDATES = 2048, 2048
_FOUND = "anchor long, number int, vec_id long, score long"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which each vector follows its parent, the parents, and the edge lengths."""
    count = len(vectors)
    order, parent = np.zeros(count, int), np.zeros(count, int)
    square, nearest, waiting = (vectors ** 2).sum(axis=1), np.full(count, np.inf), np.ones(count, bool)
    now = 0
    for step in range(count):
        order[step], waiting[now] = now, False
        apart = square + square[now] - 2 * vectors @ vectors[now]
        closer = waiting & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], now
        now = int(np.argmin(np.where(waiting, nearest, np.inf)))
    return order, parent, np.linalg.norm(vectors - vectors[parent], axis=1)


class WindowSearch:
    """The ``k`` highest scores within each anchor's windows, among candidates met so far.

    ``windows`` holds, for each anchor, rows of lowest and highest score.
    Candidates have the anchor's label if ``same_label``, and another one if not.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list[np.ndarray],
                 same_label: bool, k: int):
        self.ids, self.labels, self.vectors, self.same_label, self.k = ids, labels, vectors, same_label, k
        self.order, self.parent, self.edge = spanning_tree(vectors)
        self.windows = [w.astype(float).copy() for w in windows]
        self.best = [[(np.zeros(0), np.zeros(0, np.int64))] * len(w) for w in windows]
        self.rescored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
        low, high = np.empty((2, len(self.ids), len(ids)))
        for step, anchor in enumerate(self.order):
            if step:
                # half a point of slack covers the rounding of lengths and distances
                reach = self.edge[anchor] * length + 0.5
                np.subtract(low[self.parent[anchor]], reach, out=low[anchor])
                np.add(high[self.parent[anchor]], reach, out=high[anchor])
                windows = self.windows[anchor]
                if not len(windows):
                    continue
                allowed = ((labels == self.labels[anchor]) == self.same_label) & (ids != self.ids[anchor])
                near = np.flatnonzero(allowed & (high[anchor] >= windows[:, 0].min()) & (low[anchor] <= windows[:, 1].max()))
            else:
                near = np.arange(len(ids))
            # most rows at once is cheaper than picking them
            rows = near if 2 * len(near) < len(ids) else slice(None)
            low[anchor, rows] = high[anchor, rows] = vectors[rows] @ self.vectors[anchor]
            self.rescored += len(near)
            near = near[((labels[near] == self.labels[anchor]) == self.same_label) & (ids[near] != self.ids[anchor])]
            self._keep(anchor, ids[near], low[anchor, near])

    def _keep(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for number, (least, most) in enumerate(self.windows[anchor]):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            if not len(inside):
                continue
            old_scores, old_ids = self.best[anchor][number]
            new_scores, new_ids = np.append(old_scores, scores[inside]), np.append(old_ids, ids[inside])
            if len(new_scores) > self.k:
                enough = new_scores >= np.partition(new_scores, -self.k)[-self.k]
                new_scores, new_ids = new_scores[enough], new_ids[enough]
            first = np.lexsort((new_ids, -new_scores))[:self.k]
            self.best[anchor][number] = new_scores[first], new_ids[first]
            if len(first) == self.k:  # only what reaches the last of these matters from now on
                self.windows[anchor][number, 0] = new_scores[first[-1]]

    def result(self) -> pa.RecordBatch:
        rows = [(anchor, number, vec_id, int(score)) for anchor, best in zip(self.ids.tolist(), self.best)
                for number, (scores, ids) in enumerate(best) for vec_id, score in zip(ids.tolist(), scores)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                          ["anchor", "number", "vec_id", "score"])


def _search(rows: DataFrame, anchors: pa.Table, windows: list[np.ndarray], same_label: bool, k: int,
            scale: float) -> DataFrame:
    """The best ``k`` of all rows for each anchor and window."""
    sent = rows.sparkSession.sparkContext.broadcast((
        anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), np.floor(scale * matrix(anchors["vector"])), windows))

    def find(batches):
        search = WindowSearch(*sent.value, same_label, k)
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES):
                part = batch.slice(start, CANDIDATES)
                search.add(part.column(0).to_numpy(), part.column(1).to_numpy(), np.floor(scale * matrix(part.column(2))))
        yield search.result()

    found = stored(rows.select("vec_id", "label", "vector").mapInArrow(find, _FOUND), "window-best")
    sent.destroy()
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    ``is_anchor`` is a condition on ``vec_id``.  An anchor's positives are the
    ``positives`` highest scored rows of its label.  For each of them, up to
    ``negatives`` rows of other labels follow whose scores are at least ``percent`` of the
    positive's and no higher.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; ties go to the smaller id.

    Rows with a null id or label, or without a vector of finite components, take no part.
    Rows that repeat an id count once, with the smallest of their vectors.  Vectors are
    compared with others of the same length.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                             F.col(label_col).cast("long").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("v")).select("vec_id", "v.*"),
                  "labelled-vectors")
    out = scratch_dir(spark, "negatives")
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], result).write.parquet(out)
    for length, count in rows.where(is_anchor).groupBy(F.size("vector")).count().collect():
        alike = rows.where(F.size("vector") == length)
        blocks = math.ceil(count / ANCHOR_BLOCK)
        for block in range(blocks):
            anchors = alike.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if not len(anchors):
                continue
            everything = np.array([[-np.inf, np.inf]])
            best = stored(_search(alike, anchors, [everything] * len(anchors), True, positives, scale), "positives")
            windows = {r.anchor: r.scores for r in best.groupBy("anchor").agg(  # a few numbers an anchor
                F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p.score).alias("scores")).collect()}
            found = _search(alike, anchors, [_windows(windows.get(a, []), percent) for a in anchors["vec_id"].to_pylist()],
                            False, negatives, scale)
            known = best.select("anchor", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score"))
            found.join(known, ["anchor", "number"]).select(
                F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.schema(result).parquet(out)


def _windows(positive_scores: list[int], percent: int) -> np.ndarray:
    """The lowest and highest score of the negatives that go with each positive."""
    return np.array([(-(-percent * s // 100), s) for s in positive_scores], float).reshape(-1, 2)
