import itertools
import random

import numpy as np
import pytest

from playstar.llm import quality
from playstar.llm.quality import fit_quality_model, line_features, marginals, score_quality


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    counts, step = np.array([3, 1, 5]), np.exp(rng.normal(size=(2, 2)))
    evidence = rng.normal(size=9)
    expected, pairs = [], np.zeros((2, 2))
    for part in np.split(evidence, np.cumsum(counts)[:-1]):
        total, good, seen = 0, np.zeros(len(part)), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(part)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(part @ np.array(labels)) * np.prod([step[s] for s in steps])
            total += weight
            good += weight * np.array(labels)
            for s in steps:
                seen[s] += weight
        expected.extend(good / total)
        pairs += seen / total
    got, got_pairs = marginals(evidence, step, counts)
    assert got == pytest.approx(expected) and got_pairs == pytest.approx(pairs)


def test_neighbours_stay_within_their_text():
    features, lengths, counts = line_features([b"ab\ncd", b"", b"x"])
    own = features.shape[1] // 3
    assert list(lengths) == [2, 2, 0, 1] and list(counts) == [2, 1, 1]
    assert (features[1, own:2 * own] == features[0, :own]).all()
    assert not features[2, own:].any() and not features[0, own:2 * own].any()


def made_up_documents(count, seed):
    """Invented prose, and bad pages of menus or shouting with a few lines of prose."""
    rng = random.Random(seed)
    words = "the small house by a river was quiet when they came home in autumn".split()
    for i in range(count):
        lines = [" ".join(rng.choices(words, k=rng.randint(5, 30))).capitalize() + "."
                 for _ in range(rng.randint(1, 8))]
        good = rng.random() < 0.7
        if not good:
            lines += [rng.choice([" | ".join(rng.choices(words, k=40)), "BUY NOW!!! " * 20])] * rng.randint(2, 5)
        yield i, "\n".join(lines), int(good)


def test_held_out_accuracy_and_odd_rows(spark):
    train, test = list(made_up_documents(600, 1)), list(made_up_documents(300, 2))
    schema = "doc_id long, text string, score string"
    labels = spark.createDataFrame([*((i, q) for i, _, q in train), (None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = fit_quality_model(spark.createDataFrame([(i, t, "") for i, t, _ in train], schema), labels)
    rows = [(i, t, "") for i, t, _ in test] + [(-1, None, ""), (-2, "", ""), (-2, "", ""), (-3, "a\n" * 50000, "")]
    got = score_quality(spark.createDataFrame(rows, schema), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in test]) > 0.95
    assert scores[-1] == scores[-2]


def test_no_labels_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(frame, labels)
    assert score_quality(frame, model).first().score == 0.5
    assert score_quality(frame.limit(0), model).collect() == []


@pytest.mark.parametrize("size", [1, 5, 1 << 20])
def test_line_features_in_slices_of_any_size(monkeypatch, size):
    monkeypatch.setattr(quality, "SLICE", size)
    texts = [b"one two  one\t9\n\nA" * 3, b"", b"x" * 40 + b" y x", "é è\r".encode()]
    features, lengths, counts = line_features(texts)
    lines = [line for text in texts for line in text.split(b"\n")]
    assert counts.tolist() == [t.count(b"\n") + 1 for t in texts] and lengths.tolist() == [len(x) for x in lines]
    words = [x.split() for x in lines]
    assert np.allclose(features[:, 9], [len(set(w)) / max(len(w), 1) for w in words])
    lower = [sum(97 <= c < 123 for c in x) / max(len(x), 1) for x in lines]
    assert np.allclose(features[:, 0], lower)
