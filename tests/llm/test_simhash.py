import random

import numpy as np
import pytest
import xxhash

from playstar.llm.components import connected_components
from playstar.llm.simhash import VantageTree, fingerprint, link_within, simhash_groups


def plain_fingerprint(text, k=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(marks, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            low = min(group[j] for j in marks if bin(marks[i] ^ marks[j]).count("1") <= max_bits)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    return group


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "one", "One TWO", "a b c", "É ß x y\x0bz A\x1cB c", "the cat " * 50])
def test_fingerprint_equals_plain_form(text):
    assert fingerprint(text and text.encode(), 3) == plain_fingerprint(text)


def test_long_text_is_read_in_blocks():
    text = " ".join(str(i * i) for i in range(300_000))
    words = text.split()
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = np.array([xxhash.xxh64(g, seed=42).intdigest() for g in grams], np.uint64)
    expected = sum(int(2 * (hashes >> np.uint64(b) & np.uint64(1)).sum() > len(hashes)) << b
                   for b in range(64))
    assert fingerprint(text.encode(), 3) == expected


def test_tree_brings_all_close_pairs_together():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = base[:1500] ^ (np.uint64(1) << rng.integers(0, 32, 1500, dtype=np.uint64))
    marks = np.concatenate([base, near])
    low = np.uint64(0xFFFFFFFF)
    tree = VantageTree(marks[::7] & low, 1, 40)
    assert tree.shards > 10
    rows, shards = tree.route(marks & low)
    meets = {}
    for row, shard in zip(rows, shards):
        meets.setdefault(row, set()).add(shard)
    assert all(meets[i] & meets[3000 + i] for i in range(1500))


def test_dense_group_gives_few_links():
    marks = np.array([1 << i | 1 << j for i in range(40) for j in range(i)], np.uint64)
    ends, roots = link_within(marks, 3)
    assert len(ends) == len(marks) - 1 and set(ends) | set(roots) == set(marks)


def test_components_of_chain_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (5, 3), (3, 5), (9, 3), (7, 7), (None, 4), *((1000 + i, 1000) for i in range(50))]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3, 9: 3,
                   **{1000 + i: 1000 for i in range(50)}}


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(150)]
    for i in range(150):  # copies with a changed, dropped or added word
        copy = texts[i].split()
        if copy:
            copy[rng.randrange(len(copy))] = rng.choice(words + [""])
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", "  "]
    rows = [(i + 10, t, "made up", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    got = {r.doc_id: r for r in simhash_groups(frame).collect()}
    marks = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == marks
    assert {i: r.component_id for i, r in got.items()} == plain_groups(marks, 3)


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(frame).collect() == []
    frame = spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b"), (None, "q")],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(frame).collect()) == [
        (0, None), (1, 1), (2, 1), (2, 1)]
