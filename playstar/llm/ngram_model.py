"""Log-probabilities of whole texts under a word trigram model of the corpus itself.

Every text is cut into words that end with an end mark.  The words are hashed to
64 bits, so two different ones count as one with a chance of about one in 10**19.
The texts become blocks of about a million words, and all that is asked of the
corpus is asked once a block, in two exchanges:

* Each block sends its different words, with how often it has them in texts to
  learn from.  The shards add up the counts and number the words.
* Each block sends its different trigrams in the same way.  A shard makes an
  Elias-Fano trie of them (:mod:`playstar.llm.ngram_trie`) and searches it for what
  each block asked.

So the model may be as large as the corpus: no task holds more than one shard of
it, and a trigram that all texts share is asked for once a block.  The blocks
lie in a bucketed table, so the answers come to them and they don't move.

A word's probability after two others blends three estimates: its share after
both words, after the last one, and in the corpus.  The shorter contexts get the
weight of ``PAIR_PRIOR`` and ``TRIPLE_PRIOR`` words that were seen after the longer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.ngram_trie import NgramTrie, restored
from playstar.llm.store import stored
from playstar.session import scratch_dir

PAIR_PRIOR, TRIPLE_PRIOR = 1000.0, 3.0
#: Words in a block, trigrams asked of a shard and different words in a shard, at most or about.
BLOCK_WORDS, SHARD_TRIPLES, SHARD_WORDS = 1 << 20, 1 << 21, 1 << 21
_SLICE_BYTES, _PIECE = 1 << 23, 1 << 20
#: Hashes of the marks that start and end a text.
_START, _END = np.uint64(0), np.uint64(1)
_BLANKS = (32, *range(9, 14))

_BLOCK = "block long, words binary, tokens binary, rows array<long>, ids array<long>, learns array<boolean>, learned long"
_MESSAGE = "shard int, block long, asked binary, counts binary"
_ANSWER = "of_words boolean, shard int, block long, first binary, second binary, different long"
_SCORE = ("row long, doc_id long, n_tokens long, n_known long, base_score double, score double")


def _pack(array: np.ndarray) -> bytes:
    """Compressed with equal places of all items side by side; begins with type and length."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T.tobytes()
    return f"{array.dtype.str}{len(array):>12}".encode() + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    kind, length = np.dtype(data[:3].decode()), int(data[3:15])
    planes = pa.decompress(data[15:], length * kind.itemsize, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(kind.itemsize, length).T.copy().view(kind).ravel()


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, their values without regard to the case of A-Z, and powers to place them."""
    in_word = np.ones(256, bool)
    in_word[list(_BLANKS)] = False
    values = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
    values[65:91] = values[97:123]
    base = 0x9E3779B97F4A7C15
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(2 * _PIECE, b, np.uint64)))
                       for b in (base, pow(base, -1, 1 << 64)))
    return in_word, values, powers, inverse


def word_hashes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a stretch of UTF-8, and where they begin; words don't cross ``starts``."""
    in_word, values, powers, inverse = _alphabet()
    if len(text) >= len(powers):  # one word of megabytes, or nearly so
        powers, inverse = (np.cumprod(np.append(p[0], np.full(len(text), p[1]))) for p in (powers, inverse))
    word = in_word[text]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    opens[starts] = word[starts]
    ends = starts[starts > 0] - 1
    closes[ends] = word[ends]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.append(np.uint64(0), np.cumsum(values[text] * powers[:len(text)]))
    hashes = (sums[end] - sums[begin]) * inverse[begin]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.maximum(hashes ^ hashes >> np.uint64(29), np.uint64(2)), begin


def _bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins in the bytes of all, and the last one ends; and these bytes."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return bounds, np.frombuffer(texts.buffers()[2] or b"", np.uint8)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of some megabytes of text at a time, or a single longer one."""
    while batch.num_rows:
        bounds = _bounds(batch.column(1))[0]
        count = max(int(np.searchsorted(bounds, bounds[0] + _SLICE_BYTES, "right")) - 1, 1)
        yield batch.slice(0, count)
        batch = batch.slice(count)


def _stream(texts: pa.Array) -> np.ndarray:
    """The words of all texts in turn: two start marks, then each text's words, its end and a start mark."""
    bounds, data = _bounds(texts)
    at, found, owners = int(bounds[0]), [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    while at < bounds[-1]:
        stop = min(at + _PIECE, int(bounds[-1]))
        following = int(bounds[np.searchsorted(bounds, stop)])
        while stop < following and data[stop] not in _BLANKS:
            stop += 1
        inside = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, stop)] - at
        hashes, begin = word_hashes(data[at:stop], inside)
        found.append(hashes)
        owners.append(np.searchsorted(bounds, begin + at, "right") - 1)
        at = stop
    ends = np.searchsorted(np.concatenate(owners), np.arange(len(texts)), "right")
    marks = np.tile([_END, _START], len(texts))
    return np.concatenate([[_START, _START], np.insert(np.concatenate(found), np.repeat(ends, 2), marks)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into blocks; each also holds the two words before it and the one after it."""
    row = block = TaskContext.get().partitionId() << 33
    for some in (part for batch in batches for part in _slices(batch)):
        stream = _stream(some.column(1))
        owner = np.cumsum(stream == _START) - 2
        learns = some.column(2).to_numpy(zero_copy_only=False)
        for first in range(2, len(stream), BLOCK_WORDS):
            words, tokens, often = np.unique(stream[first - 2:first + BLOCK_WORDS + 1],
                                             return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")  # small numbers for frequent words pack well
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            owners = owner[first:first + BLOCK_WORDS]
            scored = owners[stream[first:first + BLOCK_WORDS] != _START]
            texts = slice(int(scored[0]), int(scored[-1]) + 1) if len(scored) else slice(0, 0)
            yield pa.RecordBatch.from_pydict({
                "block": [block], "words": [_pack(words[order])], "tokens": [_pack(place[tokens])],
                "rows": [list(range(row + texts.start, row + texts.stop))],
                "ids": [some.column(0)[texts].to_pylist()], "learns": [learns[texts].tolist()],
                "learned": [int(learns[scored].sum())]}, _arrow(_BLOCK))
            block += 1
        row += some.num_rows


@cache
def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


class _Block:
    """A block's words in order, with its different words and how often they are learned from."""

    def __init__(self, row: dict):
        self.words, self.tokens = _unpack(row["words"]), _unpack(row["tokens"]).astype(np.int64)
        self.start = int(np.flatnonzero(self.words == _START)[0]) if _START in self.words else -1
        marks = self.tokens == self.start
        text = np.cumsum(marks)
        #: The scored words, and the text of each.
        self.scored = np.flatnonzero(~marks[2:-1]) + 2
        self.text = text[self.scored] - text[2]
        self.learns = np.zeros(len(self.tokens))
        if len(self.scored):
            self.learns[self.scored] = np.array(row["learns"], float)[self.text]
        self.often = np.bincount(self.tokens, self.learns, len(self.words)).astype(np.int64)
        if self.start >= 0:  # a text's start is seen as often as its first word
            self.often[self.start] = self.learns[2:][marks[1:-1]].sum()

    def triples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different trigrams by word id, how often they are learned from, and the one at each place.

        Those with a start mark in the middle join two texts and get place -1.
        """
        x, y, z = self.tokens[:-2], self.tokens[1:-1], self.tokens[2:]
        inside, place = np.flatnonzero(y != self.start), np.full(len(x), -1)
        found, place[inside] = np.unique((x << 42 | y << 21 | z)[inside], return_inverse=True)
        counts = np.bincount(place[inside], self.learns[1:-1][inside], len(found)).astype(np.int32)
        low = (1 << 21) - 1
        return ids[np.stack([found >> 42, found >> 21 & low, found & low])], counts, place


def _dealt(hashes: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """The places that each shard gets, by shard."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shard = ((mixed >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, begins = np.unique(shard[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, begins[1:]))) if len(found) else []


def _deal_triples(triples: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    return _dealt(triples[0] * 0x5851F42D + triples[1], shards)


def _ask_words(shards: int):
    def ask(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _Block(row)
            for shard, of in _dealt(block.words, shards):
                yield _message(shard, row["block"], block.words[of], block.often[of])
    return ask


def _ask_triples(word_shards: int, shards: int):
    def ask(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = _Block(row)
        triples, counts, _ = block.triples(_told(answers, True, _dealt(block.words, word_shards))[0])
        return pa.Table.from_batches(
            [_message(shard, row["block"], triples[:, of].ravel(), counts[of]) for shard, of in _deal_triples(triples, shards)],
            _arrow(_MESSAGE))
    return ask


def _message(shard: int, block: int, asked: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"shard": [shard], "block": [block], "asked": [_pack(asked)], "counts": [_pack(counts)]}, _arrow(_MESSAGE))


def _told(answers: pa.Table, of_words: bool, dealt: list[tuple[int, np.ndarray]], more: int = 0) -> list[np.ndarray]:
    """The two numbers that the shards tell about each item, in the order of the items, and ``more`` zeros."""
    told = {r["shard"]: r for r in answers.to_pylist() if r["of_words"] == of_words}
    out = [np.zeros(sum(len(of) for _, of in dealt) + more, np.int64) for _ in range(2)]
    for shard, of in dealt:
        out[0][of], out[1][of] = _unpack(told[shard]["first"]), _unpack(told[shard]["second"])
    return out


def _answer_table(messages: pa.Table, of_words: bool, first: np.ndarray, second: np.ndarray, sizes: list[int],
                  different: int) -> pa.Table:
    """Each block's part of the answers, given in the order in which the blocks asked."""
    ends, rows = np.cumsum(sizes)[:-1], len(sizes)
    return pa.Table.from_pydict({
        "of_words": [of_words] * rows, "shard": messages["shard"], "block": messages["block"],
        "first": map(_pack, np.split(first, ends)), "second": map(_pack, np.split(second, ends)),
        "different": [different] + [0] * (rows - 1)}, _arrow(_ANSWER))


def _count_words(shards: int):
    """Number the words of a shard, frequent ones first, and add up their counts."""
    def count(messages: pa.Table) -> pa.Table:
        asked = [_unpack(w.as_py()) for w in messages["asked"]]
        counts = np.concatenate([_unpack(c.as_py()) for c in messages["counts"]])
        words, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(place, counts, len(words)).astype(np.int64)
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-total, kind="stable")] = np.arange(len(words))
        ids = rank * shards + messages["shard"][0].as_py()
        known = int(((total > 0) & (words != _START)).sum())
        return _answer_table(messages, True, ids[place], total[place], list(map(len, asked)), known)
    return count


def _search_triples(learned: int):
    """Make the trie of a shard and look up what each block asked for."""
    def search(messages: pa.Table) -> pa.Table:
        asked = [_unpack(t.as_py()).reshape(3, -1) for t in messages["asked"]]
        counts = np.concatenate([_unpack(c.as_py()) for c in messages["counts"]])
        words, place = np.unique(np.concatenate(asked, axis=1), return_inverse=True)
        x, y, z = place.reshape(3, -1)
        seen = counts > 0
        trie = NgramTrie(x[seen], y[seen], z[seen], counts[seen], len(words), learned, TRIPLE_PRIOR)
        return _answer_table(messages, False, *trie.look_up(x, y, z), [t.shape[1] for t in asked], 0)
    return search


def _scores(word_shards: int, shards: int, learned: int, different: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = _Block(row)
        ids, seen = _told(answers, True, _dealt(block.words, word_shards))
        triples, _, place = block.triples(ids)
        # one more item than there are trigrams: place -1 finds zeros there
        pairs, chances = map(restored, _told(answers, False, _deal_triples(triples, shards), 1))
        pairs = pairs * max(learned, 1)
        # a word ends the pair of the trigram one place before it, and the trigram two places before it
        at, word = block.scored, block.tokens[block.scored]
        single = (seen + 0.5) / (learned + 0.5 * (different + 1))
        double = (pairs[place[at - 1]] + PAIR_PRIOR * single[word]) / (seen[block.tokens[at - 1]] + PAIR_PRIOR)
        left = TRIPLE_PRIOR / (pairs[place[at - 2]] + TRIPLE_PRIOR)
        chance = chances[place[at - 2]] + left * double
        size = len(row["rows"])
        sums = [np.bincount(block.text, weights, size) for weights in (
            np.ones(len(at)), seen[word] > 0, np.log10(single[word]), np.log10(chance))]
        return pa.Table.from_arrays(
            [pa.array(row["rows"], pa.int64()), pa.array(row["ids"], pa.int64()), *(s.astype(np.int64) for s in sums[:2]),
             *sums[2:]], schema=_arrow(_SCORE))
    return score


def _in_buckets(blocks: DataFrame) -> str:
    """Name of a table that holds the blocks so that what is grouped by block comes to them."""
    spark = blocks.sparkSession
    name, path = f"text_blocks_{uuid.uuid4().hex}", scratch_dir(spark, "text-blocks")
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", path).saveAsTable(name))
    return name


def score_texts(documents: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learns`` holds.

    Returns one row for each of ``documents``: ``doc_id, n_tokens, n_known,
    train_tokens, base_score, score``.  Words are what white space separates, A-Z in lower
    case; the end of the text counts as one more.  ``base_score`` uses the
    words' shares in the corpus alone, with half a count added, and ``score`` the
    trigram model; both are base-10 logarithms.  A null text is empty, a null
    ``learns`` is false, and repeated rows and ids are scored one by one.  If there
    is nothing to learn from, every score is 0.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                            F.coalesce(learns, F.lit(False)).alias("learns"))
    table = _in_buckets(rows.mapInArrow(_blocks, _BLOCK))
    blocks = documents.sparkSession.table(table)
    count, learned = blocks.agg(F.count("block"), F.coalesce(F.sum("learned"), F.lit(0))).first()
    shards = 1 + count * BLOCK_WORDS // SHARD_TRIPLES
    word_shards = 1 + count * BLOCK_WORDS // 4 // SHARD_WORDS
    words = stored(blocks.mapInArrow(_ask_words(word_shards), _MESSAGE).groupBy("shard").applyInArrow(
        _count_words(word_shards), _ANSWER), "word-counts")
    different = words.agg(F.coalesce(F.sum("different"), F.lit(0))).first()[0]
    by_block = blocks.groupBy("block")
    asked = by_block.cogroup(words.groupBy("block")).applyInArrow(_ask_triples(word_shards, shards), _MESSAGE)
    found = asked.groupBy("shard").applyInArrow(_search_triples(learned), _ANSWER)
    scored = by_block.cogroup(words.union(found).groupBy("block")).applyInArrow(
        _scores(word_shards, shards, learned, different), _SCORE)
    names = ("n_tokens", "n_known", "base_score", "score")
    result = stored(scored.groupBy("row", "doc_id").agg(*(F.sum(n).alias(n) for n in names)), "text-scores")
    documents.sparkSession.sql(f"DROP TABLE {table}")
    return result.select("doc_id", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"),
                         "base_score", "score")
