import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def made_up_vectors(count, size=6):
    """Groups around common centres, equal vectors and unusable rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(7, size))
    vectors = centres[rng.integers(0, 7, count)] + 0.1 * rng.normal(size=(count, size))
    vectors[count // 2:count // 2 + 40] = vectors[0]
    rows = [(i * 2, list(map(float, np.float32(v))), int(rng.integers(0, 4)), 1, "s") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * size, [None] * size, [float("inf")] * size]
    rows += [(5000 + i, v, 1, 1, None) for i, v in enumerate(odd)]
    rows += [(6000 + i, [1.0 + i, 2.0], i % 2, 1, None) for i in range(20)]
    return [*rows, (7000, [1.0] * size, None, 1, None), (None, [1.0] * size, 1, 1, None)]


def expected(rows, is_anchor, k, percent):
    usable = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    found = set()
    for a, x, own in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-int(x @ v), i, label) for i, v, label in usable if i != a and len(v) == len(x))
        for positive in [s for s in scored if s[2] == own][:k]:
            high = -positive[0]
            near = [s for s in scored if s[2] != own and percent * high <= -100 * s[0] <= 100 * high][:k]
            found |= {(a, positive[1], rank, s[1], high, -s[0]) for rank, s in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block,candidates", [(2048, 2048), (9, 64)])
def test_negatives_equal_brute_force(spark, monkeypatch, block, candidates):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(negatives, "CANDIDATES", candidates)
    rows = made_up_vectors(400)
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0, 4, 4, 70)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = expected(rows, lambda i: i % 20 == 0, 4, 70)
    assert want and set(map(tuple, got.collect())) == want


def test_few_and_repeated_rows(spark):
    rows = [(1, [1.0], 0, 1, ""), (2, [2.0], 0, 1, ""), (2, [2.0], 0, 1, ""), (3, [1.75], 1, 1, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    got = {tuple(r) for r in negatives.hard_negatives(frame, F.lit(True)).collect()}
    assert got == {(1, 2, 1, 3, 256 * 512, 256 * 448)}


def test_bounds_spare_candidates():
    """With anchors near each other, few candidates are scored at more than one."""
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(2000, 16)))
    anchors = np.floor(256 * (rng.normal(size=16) + 0.01 * rng.normal(size=(50, 16))))
    search = negatives.WindowSearch(np.arange(50) + 9000, np.zeros(50), anchors, [np.array([[-np.inf, np.inf]])] * 50, True, 5)
    for part in np.split(np.arange(2000), 4):
        search.add(part, np.zeros(500), vectors[part])
    assert search.rescored < 0.3 * 50 * 2000
