"""Language identification from averaged subword embeddings.

A text's character n-grams are hashed to a table of embeddings; their average
goes through a linear softmax.  Both are trained together by stochastic
gradient descent on a bounded sample of labelled texts.  A part of the sample is
kept from training to calibrate two things: a temperature, so that the scores
agree with how many texts are right, and the least share of known n-grams that a
text of a learned language has.  A text that falls below either is rejected:
its languages are too even, or its n-grams are of an unknown language or script.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled texts used for each language, at most, and the stretches taken from each.
TEXTS_PER_LANGUAGE = 400
STRETCHES, STRETCH_CHARS = 3, 300

_TABLE_BITS, _DIMENSIONS = 14, 16
_BLOCK = 1 << 20
_ANSWER = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}.items())


@cache
def _letters() -> np.ndarray:
    """Which of the characters below U+10000 are letters."""
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def subword_ids(text: str) -> np.ndarray:
    """Table slots of a text's n-grams of 2 to 4 characters within words and their edges."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[np.minimum(chars, 0xFFFF)] | (chars > 0xFFFF)
    chars = np.concatenate([[32], np.where(letter, chars, 32), [32, 32]]).astype(np.uint32)
    n, followed = len(letter), np.append(letter[1:], False)[:len(letter)]
    pair = chars[:-1] * np.uint32(0x9E3779B1) ^ chars[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(5) ^ chars[2:] * np.uint32(0xC2B2AE3D)
    quad = triple[:-1] * np.uint32(7) ^ chars[3:] * np.uint32(0x27D4EB2F)
    grams = [pair[:n][letter], triple[:n][letter], quad[letter & followed]]
    return np.concatenate(grams) * np.uint32(0x9E3779B1) >> np.uint32(32 - _TABLE_BITS)


def subword_counts(text: str) -> np.ndarray:
    counts = np.zeros(1 << _TABLE_BITS)
    for start in range(0, len(text), _BLOCK):
        counts += np.bincount(subword_ids(text[start:start + _BLOCK]), minlength=1 << _TABLE_BITS)
    return counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` are the embeddings times the softmax layer: a row for each table slot.

    ``known`` marks the slots seen in training, and ``least_known`` is the share
    of a text's n-grams below which it is rejected.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    known: np.ndarray
    temperature: float = 1.0
    least_known: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of the languages for rows of n-gram counts."""
        mean = counts @ self.weights / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        return _softmax(mean / self.temperature)

    def is_familiar(self, counts: np.ndarray) -> bool:
        return counts @ self.known >= self.least_known * counts.sum()


def train(texts: list[str], languages: list[str], epochs: int = 5, batch: int = 64,
          rate: float = 20.0, seed: int = 3) -> LanguageModel:
    """Fit by stochastic gradient descent; every fifth text calibrates instead."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((1 << _TABLE_BITS, 0)), np.zeros(1 << _TABLE_BITS))
    rng, size = np.random.default_rng(seed), 1 << _TABLE_BITS
    ids = [subword_ids(t) for t in texts]
    wanted = np.searchsorted(names, languages)
    held = np.arange(len(ids)) % 5 == 4
    embeddings = np.zeros((size, _DIMENSIONS), np.float32)
    layer = rng.normal(size=(_DIMENSIONS, len(names))).astype(np.float32)

    def averages(rows: np.ndarray) -> np.ndarray:
        flat = np.concatenate([ids[r] + np.uint32(k * size) for k, r in enumerate(rows)])
        counts = np.bincount(flat, minlength=size * len(rows)).reshape(-1, size).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    order = np.flatnonzero(~held)
    for epoch in range(epochs):
        rng.shuffle(order)
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = averages(rows)
            hidden = x @ embeddings
            error = _softmax(hidden @ layer)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            slope = error @ layer.T
            layer -= step / 100 * hidden.T @ error / len(rows)
            embeddings -= step * x.T @ slope
    weights, known = (embeddings @ layer).astype(float), np.zeros(size)
    known[np.unique(np.concatenate([ids[r] for r in order]))] = 1
    scores, shares = [], [1.0]
    for r in np.flatnonzero(held):
        scores.append(weights[ids[r]].mean(axis=0))
        shares.append(known[ids[r]].mean())
    # half-way between what texts of the learned languages and chance hits reach
    least = (np.quantile(shares, 0.01) + known.mean()) / 2
    return LanguageModel(names, weights, known, _temperature(scores, wanted[held]), float(least))


def _temperature(scores: list[np.ndarray], wanted: np.ndarray) -> float:
    """The temperature that makes the kept texts' languages likeliest.

    One text is supposed to be wrong beyond those that are, so the scores stay
    below 1 even if all kept texts are right.
    """
    if not scores:
        return 1.0
    scores = np.array(scores)
    options, doubt = np.geomspace(0.05, 20, 121), 1 / (len(wanted) + 2)
    loss = []
    for t in options:
        log = np.log(_softmax(scores / t) + 1e-12)
        right = log[np.arange(len(wanted)), wanted]
        loss.append(-((1 - doubt) * right + doubt * log.mean(axis=1)).mean())
    return float(options[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on stretches of at most ``texts_per_language`` texts, about, of each language.

    Rows without a text or a language are left out.  The texts are chosen by
    their hash, so the sample doesn't depend on how the table is stored.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / count)).otherwise(share)
    # copies of a text count once, however many there are
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    stretches = F.array(*(F.substring("text", (F.length("text") * k / STRETCHES).cast("int") + 1,
                                      F.lit(STRETCH_CHARS)) for k in range(STRETCHES)))
    sample = chosen.select("lang", F.explode(F.array_distinct(stretches)).alias("text")).where(
        F.col("text").rlike(r"\p{L}")).distinct().toPandas().sort_values(["text", "lang"], kind="stable")
    sample = sample.sample(frac=1, random_state=5)
    return train(list(sample["text"]), list(sample["lang"]))


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text",
                       reject_below: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row, from the whole text.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted, as is every text if the model learned no language.  For others
    ``lang_pred`` is the likeliest language, and ``accepted`` tells whether its
    score reaches ``reject_below`` and its n-grams are familiar.  Columns of
    these names are replaced.
    """
    def answer(text: str | None) -> dict:
        if text is None or not model.languages:
            return {"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}
        counts = subword_counts(text)
        scores = model.scores(counts)
        best = int(scores.argmax())
        return {"lang_pred": model.languages[best], "score": float(scores[best]),
                "accepted": bool(scores[best] >= reject_below and model.is_familiar(counts))}

    # only the text goes to Python, and only the answers come back
    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([answer(text.as_py()) for text in texts], _ANSWER)

    rows = documents.drop("lang_pred", "score", "accepted")
    readable = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    # a filter on the answers must not make Spark ask twice
    return rows.select("*", predict.asNondeterministic()(readable).alias("__answer")).select(
        *(F.col(f"`{c}`") for c in rows.columns), "__answer.*")
