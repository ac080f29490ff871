import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from playstar.llm.packing import fill_sequences, hilbert_key, pack_documents
from playstar.llm.tokens import TokenEncoder


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_reference_tokenizer(ranks_path, reference):
    encoder, rng = TokenEncoder(ranks_path), random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "Be", "é", "1", "22", "'s", "'", "?!", " ", "　",
             "日本", "<|endoftext|>", "\x1c", "½", "\r\n", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert list(encoder.encode(text)) == reference(text), repr(text)


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_sequences_are_full_or_powers_of_two():
    rng = random.Random(2)
    documents = [(i, np.arange(rng.choice([1, 3, 20, 90]))) for i in range(100)]
    used = {}
    for _, _, length, _, sequence, offset, ids in fill_sequences(iter(documents), 64):
        assert offset == used.get(sequence, 0) and len(ids) == length
        used[sequence] = offset + length
    lengths = [used[s] for s in range(len(used))]
    short = [n for n in lengths if n != 64]
    assert short == lengths[len(lengths) - len(short):] == sorted(set(short), reverse=True)
    assert all(n & n - 1 == 0 for n in short)


def test_round_trip(spark, ranks_path, reference):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "ü!", "9"], k=rng.randint(0, 900)))
             for _ in range(60)] + [None, "", "same text"] + ["same text"] * 40
    rows = [(i, t, "made up", 5) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string, range int")
    pieces = pack_documents(frame, ranks_path).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4")
        known = documents.setdefault(p.doc_id, [])
        assert p.start == len(known) and p.length == len(ids) > 0
        known.extend(ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert documents == {i: [*reference(t or ""), 0] for i, t, *_ in rows}
    assert all(p.doc_tokens == len(documents[p.doc_id]) for p in pieces)
    for spans in sequences.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] <= 1024 and ends[-1] & ends[-1] - 1 == 0


def test_empty_table_repeated_and_null_ids(spark, ranks_path):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), ranks_path).collect() == []
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], schema)
    got = sorted((p.doc_id or 0, p.start, p.doc_tokens) for p in pack_documents(frame, ranks_path).collect())
    assert [g for g in got if g[1] == 0] == [(0, 0, 2), (1, 0, 2), (1, 0, 2)]
