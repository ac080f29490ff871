import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.llm import nearest, vector_groups
from playstar.llm.nearest import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, score int, copies int"


def made_up_vectors(count, seed, size=8):
    """Random vectors with tight and loose clusters, equal vectors, and unusable ones."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, size))
    rows[:count // 4] = rows[0] + 0.15 * rng.normal(size=(count // 4, size))
    rows[count // 4:count // 3] = rows[count // 4] + 0.01 * rng.normal(size=(count // 3 - count // 4, size))
    rows[count // 3:count // 2] = rows[1]
    vectors = [list(map(float, np.float32(r))) for r in rows]
    vectors += [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [float("inf")] * size, [1.0]]
    return [(i * 3 + 1, v, 1, 2, 3) for i, v in enumerate(vectors)]


def usable(rows):
    return {i: np.array(v) for i, v, *_ in rows
            if v and len(v) == 8 and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("block", [8192, 20])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    rows = made_up_vectors(400, 1)
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=7)
    whole = {i: np.floor(64 * v).astype(int) for i, v in usable(rows).items()}
    expected = set()
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, got.collect())) == expected


def test_search_with_few_rows(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [1.5])], "vec_id long, embedding array<double>")
    got = top_inner_products(frame, F.lit(True), k=20).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 64 * 96), (2, 1, 1, 64 * 96)]
    assert top_inner_products(frame.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("shard", [8192, 60])
def test_groups_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_groups, "SHARD_SIZE", shard)
    rows = made_up_vectors(500, 2)
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in vector_groups.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    vectors = {i: v / np.linalg.norm(v) for i, v in usable(rows).items() if v.any()}
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids])
    linked = points @ points.T >= 0.9
    low = ids.copy()
    while True:
        new = np.where(linked, low[None, :], ids.max()).min(axis=1)
        if (new == low).all():
            break
        low = new
    expected = {i: (0, i) for i, *_ in rows}
    expected |= {i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), low.tolist())}
    assert got == expected


def test_groups_of_an_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (0, [9.0, 0.1])],
                                  "vec_id long, embedding array<double>")
    assert vector_groups.vector_groups(frame.limit(0)).collect() == []
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in vector_groups.vector_groups(frame).collect()),
                 key=str)
    assert got == [(0, 1, 0), (1, 1, 0), (1, 1, 0), (None, 0, None)]


def test_vectors_are_compared_with_others_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.1, 0.0]), (5, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(frame, F.lit(True), scale=1)
    assert {(r.query_id, r.vec_id, r.score) for r in found.collect()} == {(1, 2, 2), (2, 1, 2), (3, 4, 3), (4, 3, 3)}
    groups = vector_groups.vector_groups(frame)
    assert {tuple(r) for r in groups.collect()} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5)}
