"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document becomes a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and the
groups are the connected components of these links.

The links are found exactly.  Two fingerprints within ``max_bits`` bits differ
in at most half as many bits in their upper or in their lower 32 bits.  So each
half has a vantage-point tree of its own, searched with that smaller radius:
every inner node sends a fingerprint to one side by its Hamming distance from
the vantage point, and also to the other side if the triangle bound allows a
partner there.  The leaves are shards that Spark groups and compares in
parallel.  The trees are built from a bounded sample; only the sizes of the
shards depend on it, never the links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.components import connected_components
from playstar.llm.store import stored

HASH_SEED = 42
HALVES = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
#: Fingerprints in a shard, about; and the most that are collected to lay out the trees.
SHARD_SIZE = 2048
SAMPLE_SIZE = 65536
SAMPLE_SHARE = 1 / 16

_BLANK = re.compile(rb"[\x20\x09-\x0d]")


def _word_blocks(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in blocks; each begins with the last ``overlap`` words before it."""
    start, words = 0, []
    while start < len(text):
        cut = _BLANK.search(text, start + size)
        end = cut.start() if cut else len(text)
        # bytes.split() cuts at exactly the six ASCII white-space characters
        words = words[-overlap:] * bool(overlap) + text[start:end].lower().split()
        yield words
        start = end


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased word shingles, repeats included; zero without words."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in _word_blocks(text or b"", shingle_words - 1):
        last = words
        grams = zip(*(words[i:] for i in range(shingle_words)))
        hashes = [xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) for every row; null texts count as empty."""
    def compute(batches):
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _distance(marks: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(marks ^ point)


class VantageTree:
    """A tree over 64-bit values whose leaves are numbered shards.

    ``nodes`` holds (vantage point, radius, inner child, outer child); a
    negative child ``-1 - s`` is shard ``s``.
    """

    def __init__(self, sample: np.ndarray, reach: int, leaf_size: int, seed: int = 7):
        self.reach, self.nodes, self.shards = reach, [], 0
        self._random = np.random.default_rng(seed)
        self.root = self._build(sample, leaf_size)

    def _build(self, sample: np.ndarray, leaf_size: int) -> int:
        split = self._best_split(sample) if len(sample) > leaf_size else None
        if split is None:
            self.shards += 1
            return -self.shards
        point, radius = split
        far = _distance(sample, point)
        at = len(self.nodes)
        self.nodes.append(None)
        inner = self._build(sample[far <= radius], leaf_size)
        outer = self._build(sample[far > radius - self.reach], leaf_size)
        self.nodes[at] = (point, radius, inner, outer)
        return at

    def _best_split(self, sample: np.ndarray) -> tuple[np.uint64, int] | None:
        """The split whose larger side is smallest, if it is worth its double entries."""
        best = (0.8 * len(sample), None)
        for point in self._random.choice(sample, 8):
            far = _distance(sample, point)
            for radius in {int(np.median(far)), int(np.median(far)) - 1}:
                larger = max((far <= radius).sum(), (far > radius - self.reach).sum())
                best = min(best, (larger, (point, radius)), key=lambda x: x[0])
        return best[1]

    def route(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every shard in which a value may meet a partner: indices of values, and shards."""
        found, todo = [], [(self.root, np.arange(len(marks)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
            elif len(rows):
                point, radius, inner, outer = self.nodes[node]
                far = _distance(marks[rows], point)
                todo += [(inner, rows[far <= radius]), (outer, rows[far > radius - self.reach])]
        return tuple(np.concatenate(x) for x in zip(*found))


def link_within(marks: np.ndarray, max_bits: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, smaller value) that connect all distinct values within ``max_bits`` bits.

    Values in reach of each other are joined to the first one found of their
    group, so a dense group gives one link for each member, not all its pairs.
    """
    marks = np.unique(marks)
    near = np.concatenate([
        (np.bitwise_count(marks[i:i + block, None] ^ marks[None, :]) <= max_bits).sum(axis=1) > 1
        for i in range(0, len(marks), block)] or [np.zeros(0, bool)])
    left, ends, roots = marks[near], [], []
    while len(left):
        root, wave, left = left[0], [left[0]], left[1:]
        while wave and len(left):
            close = _distance(left, wave.pop()) <= max_bits
            if close.any():
                wave += list(left[close])
                ends.append(left[close])
                roots.append(np.full(close.sum(), root))
                left = left[~close]
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(ends or none), np.concatenate(roots or none)


def fingerprint_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct values of the column ``fingerprint``.

    Their connected components are those of all pairs within ``max_bits`` bits.
    """
    reach = max_bits // len(HALVES)
    total = marks.count()
    share = min(SAMPLE_SHARE, SAMPLE_SIZE / max(total, 1))
    slot = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20))
    sample = marks.where(slot < int(share * (1 << 20))).toPandas()["fingerprint"]
    sample = sample.to_numpy(np.int64).view(np.uint64)
    leaf = max(16, int(SHARD_SIZE * share))
    trees = [VantageTree(sample & np.uint64(half), reach, leaf) for half in HALVES]

    def route(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, (half, tree) in enumerate(zip(HALVES, trees)):
                rows, shards = tree.route(values & np.uint64(half))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards * len(trees) + number, pa.int64()),
                     pa.array(values[rows].view(np.int64))], ["shard", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        ends, roots = link_within(values, max_bits)
        return pa.table({"a": ends.view(np.int64), "b": roots.view(np.int64)})

    routed = marks.select("fingerprint").mapInArrow(route, "shard long, fingerprint long")
    return routed.groupBy("shard").applyInArrow(compare, "a long, b long")


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns ``doc_id, fingerprint`` (signed long)``, component_id`` for each
    row: the smallest id in its group, its own if it has no partner.  Null and
    blank texts have fingerprint zero and are linked like any others.  Rows
    that repeat an id are each judged by their own text.  Rows with a null id
    keep it; a group of only such rows has a null component.
    """
    rows = stored(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    marks = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "marks")
    groups = connected_components(fingerprint_links(marks, max_bits))
    grouped = marks.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(lowest, "component").select("fingerprint", "component_id"),
                    "labels")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
