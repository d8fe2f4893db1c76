"""Document quality by gradient-boosted trees over text statistics.

The trees are histogram trees (MLlib bins every statistic before it splits) and
are learned from labelled documents. For scoring they are flattened into arrays
that all documents of a batch walk through at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices, own_columns
from tickpress.session import cut_lineage

# Labelled documents used for learning, at most; a fixed pseudo-random choice by id.
TRAINING_ROWS = 20_000
TREES, DEPTH, STEP = 20, 4, 0.3

_BYTES = np.arange(256)
# Classes of UTF-8 bytes whose share of the text is a statistic.
BYTE_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, list(b" \t\r\n")),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "marks": np.isin(_BYTES, list(b"!#$%&*+-/<=>@\\^_`{|}~")),
    "quotes": np.isin(_BYTES, list(b"\"'()[]")),
    "other": _BYTES >= 128,
}
_CLASS_MATRIX = np.array(list(BYTE_CLASSES.values()), np.float64).T


def statistics(text: str | None) -> np.ndarray:
    """Statistics of one whole text; all are finite, also for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_MATRIX / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return np.r_[
        shares,
        np.log1p(len(words)),
        (len(data) - len(words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        len(set(lines)) / len(lines),
        len(lines) / n,
    ]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` (array) of every document."""
    def compute(rows: pd.DataFrame) -> pd.DataFrame:
        found = [statistics(t) for t in rows["text"]]
        return pd.DataFrame({"doc_id": rows["doc_id"], "statistics": pd.Series(found, rows.index, object)})

    return map_slices(own_columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long")),
                      compute, doc_id=pa.int64(), statistics=pa.list_(pa.float64()))


@dataclass
class FlatTrees:
    """Boosted trees as arrays over all nodes; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float = 0.0

    @classmethod
    def constant(cls, probability: float) -> FlatTrees:
        """No trees: every document gets the same score."""
        none = np.empty(0, np.int64)
        odds = np.clip(probability, 1e-6, 1 - 1e-6)
        return cls(none, none, none.astype(float), none, none, none.astype(float), 0, 0.5 * np.log(odds / (1 - odds)))

    @classmethod
    def from_model(cls, model: GBTClassificationModel) -> FlatTrees:
        nodes: list[list] = []

        def add(node, weight: float) -> int:
            at = len(nodes)
            nodes.append([0, 0.0, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = split.featureIndex(), split.threshold()
                nodes[at][2:4] = add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        roots = [add(tree._call_java("rootNode"), weight)
                 for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
        feature, threshold, left, right, value = map(np.array, zip(*nodes, strict=True))
        return cls(np.array(roots), feature, threshold, left, right, value, model.getMaxDepth())

    def tell_apart(self) -> bool:
        """Whether any tree splits; if none does, every document gets the same score."""
        return bool((self.left != np.arange(len(self.left))).any())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.base + self.value[at].sum(axis=1))))


def learn_trees(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> FlatTrees:
    """Trees from ``doc_id``, ``statistics`` and ``label`` (0 or 1).

    Learns from ``max_rows`` rows at most. Without labels of both kinds every
    document gets the share of label 1 as its score, or 0.5 without any label.
    """
    sample = cut_lineage(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select(
        array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label")))
    share = sample.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return FlatTrees.constant(0.5 if share is None else share)
    return FlatTrees.from_model(
        GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, maxBins=64, minInstancesPerNode=5, seed=7).fit(sample))


def learn_quality(found: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "quality") -> FlatTrees:
    """Trees from the statistics of documents and their ``labels``; see ``score_quality``."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    return learn_trees(found.join(known if learn is None else known.where(learn), "doc_id"))


def score_statistics(found: DataFrame, trees: FlatTrees) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``document_statistics``."""
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": rows["doc_id"], "score": trees.score(np.stack(rows["statistics"].to_numpy()))})

    return map_slices(found, score, doc_id=pa.int64(), score=pa.float64())


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that its label is 1.

    ``labels`` has ``doc_id`` and the 0 or 1 in ``label``; rows with another label or
    none teach nothing. ``learn`` is a condition on ``doc_id`` that holds out labelled
    rows where it is false. Only the text enters a score. Null and empty texts are
    scored like any other; repeated documents each get their row.
    """
    found = cut_lineage(document_statistics(docs, doc_id, text))
    return score_statistics(found, learn_quality(found, labels, learn, label))
