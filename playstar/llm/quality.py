"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features, those of the lines
around it, and the label of its neighbours.  Forward and backward passes give
each line's probability of being good; their mean, weighted by the lines'
lengths, is the document's quality, which is then calibrated.

Only documents carry labels, so in training each line takes the label of its
document.  The model is fitted on a bounded sample and then applied to every
whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.store import stored

#: Labelled documents used for training, at most, about, and the characters taken from each.
TRAINING_DOCUMENTS, TRAINING_CHARS = 3000, 8000

#: Bytes looked at in one step, so that very long texts and lines take little memory.
SLICE = 1 << 20

_KINDS = ("lower", "upper", "digit", "space", "stop", "symbol", "accented", "newline")


@cache
def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, _KINDS.index("symbol"), np.uint8)
    for name, characters in (("space", b" \t\r\x0b\x0c"), ("stop", b".,;:?'\"()-"), ("newline", b"\n"),
                             ("digit", b"0123456789"), ("accented", bytes(range(128, 256))),
                             ("lower", bytes(range(97, 123))), ("upper", bytes(range(65, 91)))):
        kinds[list(characters)] = _KINDS.index(name)
    return kinds


def _tally(lines: bytes, count: int) -> np.ndarray:
    """How many bytes of each kind every line has, without its end, counted slice by slice."""
    width, newline, line = len(_KINDS), _KINDS.index("newline"), 0
    tally = np.zeros((count + 1, width), np.int64)
    for start in range(0, len(lines), SLICE):
        kinds = _kind_of_byte()[np.frombuffer(lines, np.uint8, min(SLICE, len(lines) - start), start)]
        ends = kinds == newline
        place = np.cumsum(ends) - ends
        found = np.bincount(place * width + kinds, minlength=(place[-1] + 1) * width).reshape(-1, width)
        tally[line:line + len(found)] += found
        line += int(ends.sum())
    return tally[:count, :-1]


def _word_counts(line: bytes) -> tuple[int, int]:
    """The words of a line and the different ones among them; long lines are split piece by piece."""
    total, seen, start = 0, set(), 0
    while start < len(line):
        blank = line.find(b" ", start + SLICE)
        end = blank if blank >= 0 else len(line)
        words = line[start:end].split()
        total, start = total + len(words), end
        seen.update(words)
    return total, len(seen)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, the lines' lengths, and each text's number of lines."""
    counts = np.array([t.count(b"\n") + 1 for t in texts])
    tally = _tally(b"\n".join(texts) + b"\n", counts.sum())
    lengths = tally.sum(axis=1)
    words = np.array([_word_counts(line) for text in texts for line in text.split(b"\n")])
    total, distinct = words[:, 0], words[:, 1]
    own = np.column_stack([
        tally / np.maximum(lengths, 1)[:, None], np.log1p(lengths), np.log1p(lengths / (total + 1)),
        distinct / np.maximum(total, 1), lengths == 0])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.hstack([own, before, after]), lengths, counts


def marginals(evidence: np.ndarray, step: np.ndarray, counts: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``evidence`` is the log-odds of label 1 for each item, ``step[i, j]`` the
    factor of label j after i, and ``counts`` the chains' lengths, none 0.
    Returns each item's probability of label 1, and the expected label pairs.
    """
    odds = np.clip(evidence, -30, 30)
    factor = np.column_stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))])
    order = np.argsort(-counts, kind="stable")
    start = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
    ahead, back = factor.copy(), np.ones_like(factor)
    ahead[start] /= ahead[start].sum(axis=1, keepdims=True)
    for t in range(1, len(active)):
        at = start[:active[t]] + t
        now = ahead[at - 1] @ step * factor[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        after = factor[at] * back[at]
        both = ahead[at - 1][:, :, None] * step * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = after @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(axis=1), pairs


@dataclass(frozen=True)
class QualityModel:
    """Scaling and weights of the line features, the chain's steps, and the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, texts: list[bytes]) -> np.ndarray:
        """Log-odds of each text's length-weighted share of good lines."""
        features, lengths, counts = line_features(texts)
        evidence = (features - self.mean) / self.spread @ self.weights[1:] + self.weights[0]
        good, _ = marginals(evidence, self.step, counts)
        first = np.cumsum(counts) - counts
        weight = lengths + 1.0
        share = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw(texts) + self.shift)))


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 150) -> QualityModel:
    """Maximise the conditional likelihood of the line labels; every fifth text calibrates."""
    width = line_features([b""])[0].shape[1]
    if len(set(labels)) < 2 or len(texts) < 10:
        shift = 0.0 if not len(labels) else 3.0 * (2 * np.mean(labels) - 1)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.ones((2, 2)), 0.0, shift)
    held = np.arange(len(texts)) % 5 == 4
    features, _, counts = line_features([t for t, h in zip(texts, held) if not h])
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    wanted = np.repeat(labels[~held], counts).astype(float)
    same = (counts - 1) @ np.column_stack([1 - labels[~held], labels[~held]])
    weights, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    momentum, size = [np.zeros_like(weights), np.zeros((2, 2))], [np.zeros_like(weights), np.zeros((2, 2))]
    for k in range(1, rounds + 1):  # Adam on the mean log-likelihood of a line
        good, pairs = marginals(x @ weights, np.exp(links), counts)
        slopes = [x.T @ (wanted - good) / len(x) - 1e-3 * weights,
                  (np.diag(same) - pairs) / len(x) - 1e-2 * links]
        for i, (value, slope) in enumerate(zip((weights, links), slopes)):
            momentum[i] = 0.9 * momentum[i] + 0.1 * slope
            size[i] = 0.99 * size[i] + 0.01 * slope ** 2
            value += 0.1 * momentum[i] / (1 - 0.9 ** k) / (np.sqrt(size[i] / (1 - 0.99 ** k)) + 1e-8)
    model = QualityModel(mean, spread, weights, np.exp(links))
    raw = model.raw([t for t, h in zip(texts, held) if h])
    return QualityModel(mean, spread, weights, np.exp(links), *_calibration(raw, labels[held]))


def _calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic regression on the raw log-odds, by Newton's method."""
    x, fit = np.column_stack([raw, np.ones(len(raw))]), np.array([0.5, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * fit
        fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(fit[0]), 0.0), float(fit[1])


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on at most ``training_documents`` labelled documents, about.

    ``labels`` holds ids and 0/1 labels; null ids and labels are left out.  The
    sample is chosen by a hash of the id, and a stretch of each text is read.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label in (0, 1)")
    share = min(1.0, training_documents / max(known.count(), 1))
    slot = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(1 << 20))
    chosen = stored(known.where(slot < int(share * (1 << 20)) + 1), "label-sample")
    length = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    sample = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(chosen, "id").where("text is not null")
              .select("label", F.substring("text", (F.pmod(F.xxhash64("id"), length) + 1).cast("int"),
                                           F.lit(TRAINING_CHARS)).alias("text"))
              .toPandas().sort_values(["text", "label"], kind="stable").sample(frac=1, random_state=5))
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each row's whole text is a good document, from 0 to 1.

    A null text is scored like an empty one, which is a single empty line.
    Without labels of both kinds the score is the same for all rows.
    """
    def score(batches):
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            scores = [model.score(part) for part in _parts(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).cast("binary").alias("text")
                            ).mapInArrow(score, "doc_id long, score double")


def _parts(texts: list[bytes], size: int = 1 << 20):
    """Runs of texts of about ``size`` bytes."""
    part, filled = [], 0
    for text in texts:
        part.append(text)
        filled += len(text)
        if filled >= size:
            yield part
            part, filled = [], 0
    if part:
        yield part
