"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are hashed to a vector, projected to a few dimensions
and placed on a Hilbert curve, so that similar documents have close keys.  A
range partitioning by that key spreads the documents over the tasks; each task
sorts its stretch of the curve and fills sequences with the documents as they
come, cutting them where a sequence ends.  The last tokens of a stretch fill
shorter sequences whose lengths are powers of two, so nothing is padded.

The borders of the ranges come from a bounded sample of the documents.  A hash
of the document is the end of its key, so even a very large group of copies is
spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.tokens import TokenEncoder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Documents that are tokenized to place the borders, for each range.
SAMPLE_PER_RANGE = 32

_BUCKETS, _AXES, _AXIS_BITS = 256, 4, 8
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
           "offset long, ids binary")


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo the rotations of the coarser cells
        low = (1 << level) - 1
        for i in range(axes):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, axes):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> level & 1
    return key


def _cells(ids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The grid cell of a document: hashed token counts, projected and squashed."""
    counts = np.sqrt(np.bincount(ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(24),
                                 minlength=_BUCKETS))
    place = counts @ axes / max(np.sqrt((counts ** 2).sum()), 1e-9)
    return np.minimum((1 << _AXIS_BITS) / (1 + np.exp(-1.7 * place)), (1 << _AXIS_BITS) - 1)


def tokenized(documents: DataFrame, ranks_path: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, curve_key, ids``: each text's ids with the end mark, and its place on the curve."""
    def encode(batches):
        encoder = TokenEncoder(ranks_path)
        axes = np.random.default_rng(11).normal(size=(_BUCKETS, _AXES))
        end = np.array([END_OF_DOCUMENT], encoder.dtype)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids = [np.concatenate([encoder.encode(t.as_py()), end]) for t in part.column(1)]
                cells = np.array([_cells(x, axes) for x in ids]).astype(np.int64)
                spread = part.column(2).to_numpy(zero_copy_only=False) & 0x3FFFFFFF
                key = hilbert_key(cells, _AXIS_BITS) << 30 | spread
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(key), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "curve_key", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).alias("text"),
                            F.xxhash64(id_col, text_col).alias("spread"))
    return rows.mapInArrow(encode, "doc_id long, curve_key long, ids binary")


def _range_borders(documents: DataFrame, ranks_path: str, id_col: str, text_col: str,
                   ranges: int) -> np.ndarray:
    """Keys that cut the curve into ranges of about as many tokens, from a bounded sample."""
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(documents.count(), 1))
    slot = F.pmod(F.xxhash64(F.lit(5), id_col, text_col), F.lit(1 << 20))
    sample = tokenized(documents.where(slot < int(share * (1 << 20)) + 1), ranks_path, id_col, text_col
                       ).select("curve_key", F.length("ids").alias("size")).toPandas()
    sample = sample.sort_values("curve_key")
    reached = sample["size"].cumsum().to_numpy()
    if not len(reached):
        return np.zeros(0, np.int64)
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return sample["curve_key"].to_numpy()[cuts]


def fill_sequences(documents: Iterator[tuple[int, np.ndarray]], size: int
                   ) -> Iterator[tuple[int, int, int, int, int, int, np.ndarray]]:
    """Pieces (id, start, length, document length, sequence, offset, ids), sequences from 0.

    All sequences have ``size`` tokens but the last few, which are powers of two.
    """
    sequence, waiting, filled = 0, [], 0
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            length = min(size - filled, len(ids) - start)
            waiting.append((doc_id, start, len(ids), ids[start:start + length]))
            start, filled = start + length, filled + length
            if filled == size:
                yield from _placed(waiting, sequence)
                sequence, waiting, filled = sequence + 1, [], 0
    while filled:
        room = 1 << filled.bit_length() - 1
        filled -= room
        now = []
        while room:
            doc_id, start, total, ids = waiting.pop(0)
            if len(ids) > room:
                waiting.insert(0, (doc_id, start + room, total, ids[room:]))
                ids = ids[:room]
            room -= len(ids)
            now.append((doc_id, start, total, ids))
        yield from _placed(now, sequence)
        sequence += 1


def _placed(pieces: list, sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, total, ids in pieces:
        yield doc_id, start, len(ids), total, sequence, offset, ids
        offset += len(ids)


def pack_documents(documents: DataFrame, ranks_path: str, id_col: str = "doc_id",
                   text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents into the pieces of packed sequences.

    A row is a piece: the document, ``start`` and ``length`` in its ids, its
    number of ids ``doc_tokens`` with the end mark, the sequence and the
    ``offset`` there, and ``ids`` as little-endian unsigned 32-bit integers.
    A null text is an empty document: only its end mark is packed.  Rows that
    repeat an id are packed one by one, and a null id stays null.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = _range_borders(documents, ranks_path, id_col, text_col, ranges)

    def place(batches):
        for batch in batches:
            key = batch.column(1).to_numpy()
            yield batch.append_column("range", pa.array(np.searchsorted(borders, key, "right"), pa.int32()))

    def pack(batches):
        dtype = TokenEncoder(ranks_path).dtype
        rows = ((i.as_py(), np.frombuffer(ids.as_py(), dtype))
                for batch in batches for i, ids in zip(batch.column(0), batch.column(1)))
        first, pieces = TaskContext.get().partitionId() << 33, []
        for doc_id, start, length, total, sequence, offset, ids in fill_sequences(rows, sequence_tokens):
            pieces.append((doc_id, start, length, total, first + sequence, offset,
                           ids.astype("<u4").tobytes()))
            if len(pieces) == 4096:
                yield _batch(pieces)
                pieces = []
        yield _batch(pieces)

    placed = tokenized(documents, ranks_path, id_col, text_col).mapInArrow(
        place, "doc_id long, curve_key long, ids binary, range int")
    return (placed.repartitionById(ranges, "range").sortWithinPartitions("curve_key", "doc_id")
            .select("doc_id", "ids").mapInArrow(pack, _PIECES))


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _PIECES.split(", ")]
    columns = list(zip(*pieces)) or [()] * len(names)
    kinds = [pa.int64()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
