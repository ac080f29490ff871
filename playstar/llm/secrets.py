"""Find secrets in texts, with a random forest that removes false positives.

Every value that follows an assignment, and elsewhere every long run of letters,
digits and key characters that holds a digit, is a candidate.  A random forest, trained on labelled findings, judges it by its
length, the changes between kinds of characters, how much of it dictionary words
cover, the document's path, and the words around it.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.session import scratch_dir

#: Equals signs that pad a value, not those of an assignment.
_PADDING = r"""(?:==(?![\w+/=-])|=(?![ \t]*["'`]?[\w+/=-]))?"""
CANDIDATE = re.compile(
    rf"""[=:]>?[ \t]*["'`]?(?!//)(?P<assigned>[\w+/@#$%^*!~-]+{_PADDING})"""
    rf"""|(?<![\w+/-])(?P<run>(?=[A-Za-z+/_-]*[0-9])[\w+/-]{{12,}}{_PADDING})""", re.ASCII)
CONTEXT = 60
_JUDGED = 1 << 14
_WORD = re.compile(r"[^\W\d_]+|[=:]")
_PATH_SLOTS, _WORD_SLOTS = 8, 16


def _slots(words: list[str], count: int) -> list[float]:
    """Which of ``count`` hash slots the words fall in."""
    found = [0.0] * count
    for word in words:
        found[zlib.crc32(word.lower().encode()) % count] = 1.0
    return found


def features(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in candidate])
    changes = int(np.count_nonzero(np.diff(kinds))) / len(candidate)
    words = re.findall(r"[A-Za-z]{4,}", candidate)
    covered = sum(len(w) for w in words if w.lower() in dictionary) / len(candidate)
    close = _WORD.findall(before)[-3:]
    return [float(np.log(len(candidate))), changes, *(np.bincount(kinds, minlength=4) / len(candidate)).tolist(),
            len(set(candidate)) / min(len(candidate), 64), covered, float(before.rstrip(" \"'").endswith(("=", ":"))),
            *_slots(_WORD.findall(path), _PATH_SLOTS), *_slots(close, _WORD_SLOTS),
            *_slots(_WORD.findall(after)[:2], _WORD_SLOTS)]


@dataclass(frozen=True)
class SecretModel:
    """A trained forest as arrays of nodes by tree, with the dictionary that its features use.

    A row goes from ``node`` to ``left`` if its ``feature`` is at most the ``threshold``,
    else to ``right``.  Leaves point to themselves and hold a ``probability``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray
    dictionary: frozenset[str]

    def judge(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row of features is that of a secret."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), int)
        while True:
            low = np.take_along_axis(rows, self.feature[tree, node], axis=1) <= self.threshold[tree, node]
            following = np.where(low, self.left[tree, node], self.right[tree, node])
            if (following == node).all():
                return self.probability[tree, node].mean(axis=1)
            node = following


def _node_arrays(forest: RandomForestClassificationModel, spark: SparkSession) -> list[np.ndarray]:
    """The nodes of a forest, read from its stored form; their number is bounded by trees and depth."""
    path = scratch_dir(spark, "secret-forest")
    forest.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    shape = (max(n.treeID for n in nodes) + 1, max(n.id for n in nodes) + 1)
    feature, left, right = (np.zeros(shape, int) for _ in range(3))
    threshold, probability = np.zeros(shape), np.zeros(shape)
    for n in nodes:
        at = n.treeID, n.id
        leaf = n.leftChild < 0
        left[at], right[at] = (n.id, n.id) if leaf else (n.leftChild, n.rightChild)
        if not leaf:
            feature[at], threshold[at] = n.split.featureIndex, n.split.leftCategoriesOrThreshold[0]
        probability[at] = n.impurityStats[1] / sum(n.impurityStats) if len(n.impurityStats) > 1 else 0.0
    return [feature, threshold, left, right, probability]


def fit_secret_model(findings: DataFrame, trees: int = 40, depth: int = 8, most: int = 20_000) -> SecretModel:
    """Train on ``before, candidate, after, path, is_secret``; nulls in text columns are empty.

    Repeated findings count once.  About ``most`` of the others are used, chosen by their
    hash, and the words around them are the dictionary.
    """
    text = ["before", "candidate", "after", "path"]
    usable = findings.where("candidate != '' and is_secret is not null").fillna("", text).select(*text, "is_secret").distinct()
    share = most / max(usable.count(), most)
    rows = usable.where(F.pmod(F.xxhash64(*text), F.lit(1 << 20)) < share * (1 << 20)).toPandas().sort_values(text)
    dictionary = frozenset(w.lower() for words in [*rows["before"], *rows["after"]]
                           for w in re.findall(r"[A-Za-z]{4,}", words))
    made = [(float(r.is_secret), features(r.candidate, r.before, r.after, r.path, dictionary))
            for r in rows.itertuples()]
    table = findings.sparkSession.createDataFrame(made, "label double, features array<double>")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(
        table.withColumn("features", array_to_vector("features")))
    return SecretModel(*_node_arrays(forest, findings.sparkSession), dictionary)


def find_secrets(documents: DataFrame, model: SecretModel, path: Column | None = None, id_col: str = "doc_id",
                 text_col: str = "text", least_probability: float = 0.5) -> DataFrame:
    """``doc_id, start, length, probability`` of every secret, by its place in the whole text.

    The secrets themselves are not repeated.  ``path`` says where a document is
    from; without one, or if it is null, it is empty.  Null texts hold nothing.
    """
    def candidates(batches):
        for batch in batches:
            rows = []
            for doc_id, text, where in zip(*(c.to_pylist() for c in batch.columns)):
                for m in CANDIDATE.finditer(text or ""):
                    start, end = m.span(m.lastgroup)
                    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
                    rows.append((doc_id, start, end - start,
                                 features(text[start:end], before, after, where or "", model.dictionary)))
            for first in range(0, len(rows), _JUDGED):
                *places, made = zip(*rows[first:first + _JUDGED])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in places), pa.array(model.judge(np.array(made)))],
                    ["doc_id", "start", "length", "probability"])

    rows = documents.select(F.col(id_col).cast("long"), F.col(text_col), (F.lit("") if path is None else path)
                            .cast("string").alias("__path"))
    found = rows.mapInArrow(candidates, "doc_id long, start long, length long, probability double")
    return found.where(F.col("probability") >= least_probability)
