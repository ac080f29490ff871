import random
import re

import pytest

from playstar.llm.mixing import mix_sources, repetitions, source_targets


def plain_targets(sizes, weights, most):
    """Share all sizes by weight, then share the excess of full sources until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_to = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_to:
        share = sum(weight[s] for s in open_to)
        for s in open_to:
            target[s] += left * weight[s] / share
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        open_to = {s for s in open_to if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "Z", "a", "é", "\U0001F600", "￮", *(f"s{i}" for i in range(9))]
    sizes = {s: rng.choice([0, 1, 10, 500, 4000]) for s in names}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, (1, 2, 3), 3))


def documents(spark, count=3000):
    rng = random.Random(4)
    rows = [(i, None if i % 97 == 0 else " \t".join(["w x"] * rng.randint(0, 60)),
             rng.choice(["big"] * 6 + ["b", "c", None]), "made up") for i in range(count)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_taken_words_come_near_targets(spark):
    rows, frame = documents(spark)
    got = {r.doc_id: r for r in repetitions(frame).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {i: r["size"] for i, r in got.items()} == size
    taken, target = {}, {}
    for i, _, source, _ in rows:
        assert 0 <= got[i].copies <= 3
        taken[source] = taken.get(source, 0) + got[i].copies * size[i]
        target[source] = got[i].target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert taken == pytest.approx(target, rel=0.1)


def test_mix_repeats_rows_and_keeps_columns(spark):
    _, frame = documents(spark, 300)
    expected = {r.doc_id: r.copies for r in repetitions(frame).collect() if r.copies}
    mixed = mix_sources(frame)
    assert mixed.columns == frame.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == expected
    assert mixed.exceptAll(mixed.distinct()).count() == sum(expected.values()) - len(expected)


def test_empty_table_and_sources_without_words(spark):
    schema = "doc_id long, text string, source string"
    assert repetitions(spark.createDataFrame([], schema)).collect() == []
    frame = spark.createDataFrame([(1, None, None), (1, None, None), (2, " ", "a")], schema)
    assert sorted((r.doc_id, r["size"], r.target, r.copies) for r in repetitions(frame).collect()) == [
        (1, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 1)]
