import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.llm import ngram_model
from playstar.llm.ngram_trie import NgramTrie, restored

SCHEMA = "doc_id long, text string, score string, row int, block string"


def expected(texts, learns):
    """The same estimates from plain counters."""
    words = [[*((t or "").encode().lower().split()), "end"] for t in texts]
    learned = [w for w, use in zip(words, learns) if use]
    single = Counter(x for w in learned for x in w)
    single["start"] = len(learned)
    pairs, triples = Counter(), Counter()
    for w in learned:
        w = ["start", *w, "start"]
        pairs.update(zip(w, w[1:-1]))
        triples.update(zip(w, w[1:], w[2:-1]))
    total = sum(map(len, learned))
    different = len([w for w in single if single[w] and w != "start"])
    rows = []
    for w in words:
        base = score = 0
        for i, x in enumerate(w):
            a, b = (["start", *w])[i], (["none", "start", *w])[i]
            share = (single[x] + 0.5) / (total + 0.5 * (different + 1))
            chance = (pairs[a, x] + ngram_model.PAIR_PRIOR * share) / (single[a] + ngram_model.PAIR_PRIOR)
            if i:
                chance = (triples[b, a, x] + ngram_model.TRIPLE_PRIOR * chance) / (pairs[b, a] + ngram_model.TRIPLE_PRIOR)
            base, score = base + math.log10(share), score + math.log10(chance)
        rows.append((len(w), sum(single[x] > 0 for x in w), total, base, score))
    return rows


def made_up_texts():
    rng = np.random.default_rng(4)
    vocabulary = ["The", "the", "a", "É", "é", "x" * 90, "日本", "no break", "\x00", "b", "c", "d"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 40))) for _ in range(60)]
    return [*texts, *texts[:9], None, "", " \t\n\x0b ", " lead and trail ", "one", " ".join(rng.choice(vocabulary, 3000))]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_WORDS": 7, "SHARD_TRIPLES": 50, "SHARD_WORDS": 30, "_PIECE": 64,
                                         "_SLICE_BYTES": 300}])
def test_scores_equal_plain_counts(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_model, name, value)
    texts = made_up_texts()
    ids = [None if i == 3 else i // 2 for i in range(len(texts))]
    learns = [i is None or i % 3 > 0 for i in ids]
    frame = spark.createDataFrame([(i, t, "s", 1, None) for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    got = ngram_model.score_texts(frame, F.coalesce(F.col("doc_id") % 3 > 0, F.lit(True)))
    assert got.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    want = sorted(((-1 if i is None else i, *row) for i, row in zip(ids, expected(texts, learns))))
    rows = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, got.collect()))
    assert [r[:4] for r in rows] == [w[:4] for w in want]
    assert np.allclose([r[4] for r in rows], [w[4] for w in want], rtol=1e-9)
    assert np.allclose([r[5] for r in rows], [w[5] for w in want], rtol=2e-3)


def test_empty_table_and_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some words", "", 1, "")], SCHEMA)
    assert ngram_model.score_texts(frame.limit(0), F.lit(True)).collect() == []
    (row,) = ngram_model.score_texts(frame, F.lit(None).cast("boolean")).collect()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0)


@pytest.mark.parametrize("size,count", [(1, 1), (5, 40), (60, 3000), (7, 0)])
def test_trie_finds_what_was_counted(size, count):
    rng = np.random.default_rng(size)
    x, y, z = np.minimum(rng.pareto(0.7, (3, count)), size - 1).astype(int)
    trie = NgramTrie(x, y, z, np.ones(count), size, count, 2.0)
    pairs, triples = Counter(zip(x, y)), Counter(zip(x, y, z))
    asked = np.concatenate([np.stack([x, y, z]), rng.integers(0, size, (3, 500))], axis=1)
    shares, chances = map(restored, trie.look_up(*asked))
    assert np.allclose(shares, [pairs[a, b] / max(count, 1) for a, b, _ in asked.T], rtol=1e-3)
    assert np.allclose(chances, [triples[a, b, c] / (pairs[a, b] + 2) for a, b, c in asked.T], rtol=1e-3)
