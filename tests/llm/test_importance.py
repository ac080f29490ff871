import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from playstar.llm import importance

SCHEMA = "doc_id long, text string, rank string, words int, id int"


def expected(documents, target, longest, buckets, percent, min_words, seed):
    """The same draw, word by word."""
    def features(text):
        clean = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", clean)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [features(t) for _, t in documents]
    source, wanted = Counter(b for _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    size, aim = sum(source.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((source[b] + 1) * (aim + buckets))))

    rows = []
    for (doc_id, _), (words, own) in zip(documents, found):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own)) // len(own) if own else 0
        rows.append([doc_id, words, len(own), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for r in rows:
        r.append(None)
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        r[5] = rank
    return rows


def made_up_documents():
    rng = np.random.default_rng(8)
    words = ["Apple", "apple", "Äpfel", "äpfel", "snake_case", "a1", "x" * 200, "日本語", "it's", "été", "\x00", "b", "--"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 30))) for _ in range(150)]
    return [*enumerate(texts), (None, texts[0]), (500, None), (501, ""), (502, " .,; "), (503, texts[1] * 40)]


@pytest.mark.parametrize("longest,piece,dictionary", [(1, 1 << 20, 1 << 16), (3, 50, 4)])
def test_draw_equals_plain_one(spark, monkeypatch, longest, piece, dictionary):
    monkeypatch.setattr(importance, "_PIECE", piece)
    monkeypatch.setattr(importance, "DICTIONARY_WORDS", dictionary)
    documents, target = made_up_documents(), ["apple pie b", "äpfel a1 a1", None]
    frame = spark.createDataFrame([(i, t, "r", 1, 2) for i, t in documents], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.draw_like_target(frame, wanted, percent=30, min_words=5, longest_run=longest, buckets=97)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    want = expected(documents, target, longest, 97, 30, 5, 2024)
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a few words", "", 1, 2)] * 2, SCHEMA)
    assert importance.draw_like_target(none, some).collect() == []
    got = importance.draw_like_target(some, none, percent=50, min_words=1).collect()
    assert sorted(r.n_features for r in got) == [3, 3] and sorted(r["rank"] or 0 for r in got) == [0, 1]


def test_crc_of_joined_strings():
    rng = np.random.default_rng(1)
    parts = [(rng.bytes(a), rng.bytes(b)) for a, b in rng.integers(0, 300, (50, 2))]
    first, second = (np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1))
    joined = importance.joined_crc(first, second, np.array([len(p[1]) for p in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]
