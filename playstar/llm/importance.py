"""Draw documents whose wording is like that of a target collection.

A document's features are its words, or runs of several, hashed by their CRC to
buckets.  A bucket's gain tells how much more frequent it is in the target texts than in
the documents.  The mean gain of its features, plus Gumbel noise seeded by its id,
is a document's score, and drawing the highest scores amounts to sampling without
replacement in proportion to the importance weights.

The words are found by an Aho-Corasick automaton.  Its keys are frequent words between
two blanks, and each carries the word's CRC and length.  These are all that is
needed to put together the CRC of a run from those of its words.  The automaton is
made from a bounded sample; words that it lacks are hashed where they stand, so it
bears on speed alone.  A text is scanned once: its buckets are stored, then counted,
then scored.
"""

from __future__ import annotations

import zlib
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.store import stored
from playstar.operators.identity import assign_ordered_ids

#: Words in the automaton and the texts that they are chosen from, at most or about.
DICTIONARY_WORDS, DICTIONARY_TEXTS = 1 << 16, 1 << 13
_LONGEST_WORD, _PIECE = 40, 1 << 20
_CAPITALS, _SMALL = (bytes(range(a, a + 26)).decode() for a in (65, 97))
#: Digits, a-z and all that is not ASCII belong to words.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@cache
def _zero_bytes() -> list[np.ndarray]:
    """Tables that carry a CRC over 1, 2, 4, ... further bytes, one for each byte of the CRC."""
    one = np.array([[zlib.crc32(b"\0", v << 8 * i ^ 0xFFFFFFFF) ^ zlib.crc32(b"\0", 0xFFFFFFFF) for v in range(256)]
                    for i in range(4)], np.uint32)
    tables = [one]
    while len(tables) < 32:
        tables.append(_carried(tables[-1], tables[-1]))
    return tables


def _carried(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of two strings in a row, from the CRC of each and the byte length of the second."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> bit & 1, _carried(first, _zero_bytes()[bit]), first)
    return first ^ second


def word_automaton(words: list[str]) -> ahocorasick.Automaton:
    """Keys are read byte by byte, so that places and lengths are those of the UTF-8 text."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("  ", 0)  # an automaton needs a key; this one marks no word
    for word in words:
        data = word.encode()
        automaton.add_word(f" {data.decode('latin-1')} ", zlib.crc32(data) << 16 | len(data))
    automaton.make_automaton()
    return automaton


def word_crcs(text: str, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
    """CRC and byte length of every word of a text, in order."""
    data = text.encode(errors="replace").translate(_CLEAN)
    crcs, lengths, at = [np.zeros(0, np.uint32)], [np.zeros(0, int)], 0
    while at < len(data):
        cut = data.find(b" ", at + _PIECE)
        piece, at = b" %b " % data[at:cut if cut >= 0 else None], cut + 1 if cut >= 0 else len(data)
        inside = np.frombuffer(piece, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begin, end = edges[::2], edges[1::2]
        found = np.fromiter(chain.from_iterable(automaton.iter(piece.decode("latin-1"))), np.int64).reshape(-1, 2)
        found = found[found[:, 1] > 0]
        crc, known = np.zeros(len(end), np.uint32), np.zeros(len(end), bool)
        word = np.searchsorted(end, found[:, 0])
        crc[word], known[word] = found[:, 1] >> 16, True
        for i in np.flatnonzero(~known):
            crc[i] = zlib.crc32(piece[begin[i]:end[i]])
        crcs.append(crc)
        lengths.append(end - begin)
    return np.concatenate(crcs), np.concatenate(lengths)


def run_crcs(crc: np.ndarray, length: np.ndarray, longest: int) -> np.ndarray:
    """CRCs of all runs of 1 to ``longest`` neighbouring words, joined by one blank."""
    runs, blank = [crc], np.uint32(zlib.crc32(b" "))
    for size in range(2, longest + 1):
        before = runs[-1][:-1]
        spaced = joined_crc(before, blank, np.ones(len(before), int))
        runs.append(joined_crc(spaced, crc[size - 1:], length[size - 1:]))
    return np.concatenate(runs)


def _dictionary(texts: DataFrame) -> list[str]:
    """The most frequent words in the beginnings of some texts."""
    share = min(1.0, DICTIONARY_TEXTS / max(texts.count(), 1))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = some.select(F.explode(F.regexp_extract_all(
        F.translate(F.substring("text", 1, 4000), _CAPITALS, _SMALL), F.lit(_WORD), 0)).alias("word"))
    often = words.where(F.octet_length("word") <= _LONGEST_WORD).groupBy("word").count()
    return [r.word for r in often.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def _features(texts: DataFrame, automaton, longest: int, buckets: int) -> DataFrame:
    """``id, words, buckets``: the number of words, and the bucket of every feature, packed."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches):
        for batch in batches:
            words, packed = [], []
            for text in batch.column(1):
                crc, length = word_crcs(text.as_py() or "", automaton.value)
                words.append(len(crc))
                packed.append((run_crcs(crc, length, longest) % buckets).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(packed, pa.binary())],
                                             ["id", "words", "buckets"])

    return stored(texts.select("id", "text").mapInArrow(scan, "id long, words long, buckets binary"), "features")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; the array's length is fixed, however many texts there are."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source."""
    size = len(source)
    up, down = (target + 1.0) * (source.sum() + size), (source + 1.0) * (target.sum() + size)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     longest_run: int = 1, buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words.

    Returns one row for each of ``documents``: ``doc_id, n_words, n_features,
    weight, score, rank``.  ``rank`` counts the drawn ones from 1, highest score
    first and ties by id, and is null for the others.  A null text has no
    words; a text without words has weight 0.  Repeated rows are drawn one by
    one, a null id gives the same noise as an empty one, and an empty target
    leaves every word with the gain that its frequency in the documents alone gives.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = target.select(F.lit(None).cast("long").alias("id"), F.col(text_col).alias("text"))
    automaton = spark.sparkContext.broadcast(word_automaton(sorted({*_dictionary(texts), *_dictionary(wanted)})))
    features = _features(texts, automaton, longest_run, buckets)
    gains = bucket_gains(_bucket_counts(features, buckets),
                         _bucket_counts(_features(wanted, automaton, longest_run, buckets), buckets))
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def weigh(batches):
        for batch in batches:
            found = [np.frombuffer(p.as_buffer(), kind) for p in batch.column(2)]
            weights = [int(gains[f].sum()) // max(len(f), 1) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / (1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(even)))
    long_enough = F.col("n_words") >= min_words
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn(
        "__order", F.when(long_enough, -F.col("score")).otherwise((1 << 63) - 1))
    ordered = assign_ordered_ids(scored, ["__order", "doc_id"], "rank", start=1)
    drawn = features.where(F.col("words") >= min_words).count() * percent // 100
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score",
                          F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
