"""Quality scores from gradient-boosted trees over statistics of the whole text.

MLlib grows the trees from histograms of binned statistics. They are then flattened
into arrays, and one numpy expression per level moves all rows of a batch down all trees.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import labelled_texts, read, text_of
from tablekit.session import materialize

TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 20, 4, 64
UPPER, LOWER, DIGIT, SPACE, STOP, SYMBOL = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[128:] = LOWER  # letters outside ASCII count as lower case
    for kind, first, last in ((UPPER, "A", "Z"), (LOWER, "a", "z"), (DIGIT, "0", "9")):
        kinds[ord(first):ord(last) + 1] = kind
    kinds[list(b" \t\n\r\v\f")] = SPACE
    kinds[list(b".,;:?'\"-()")] = STOP
    return kinds


KINDS = _byte_kinds()


def text_statistics(text: str) -> list[float]:
    """Length, letter case, symbols, repetition and line structure of one text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * 13
    count = len(words)
    by_kind = np.bincount(KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=6)
    letters, size = max(1, by_kind[UPPER] + by_kind[LOWER]), by_kind.sum()
    used = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [float(x) for x in (
        np.log1p(count), letters / count, by_kind[UPPER] / letters, by_kind[DIGIT] / size, by_kind[STOP] / size,
        by_kind[SYMBOL] / size, len(used) / count, max(used.values()) / count,
        sum(map(eq, words, words[1:])) / count, sum(w.isupper() for w in words) / count,
        used["|"] / count, len(set(lines)) / len(lines), len(lines) / count)]


class Forest(NamedTuple):
    """All trees in shared arrays: a row goes to ``left`` or the node behind it; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(DEPTH):
            node = self.left[node] + (np.take_along_axis(rows, self.feature[node], axis=1) > self.threshold[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def flatten(model) -> Forest:
    """The trees of an MLlib model as arrays, with each tree's weight in its leaves."""
    roots, nodes = [], []
    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(len(nodes))
        nodes.append(None)
        todo = [(roots[-1], tree._call_java("rootNode"))]
        while todo:
            at, node = todo.pop()
            if node.subtreeDepth() == 0:
                nodes[at] = (0, np.inf, at, weight * node.prediction())
                continue
            left = len(nodes)
            nodes += [None, None]
            nodes[at] = (node.split().featureIndex(), node.split().threshold(), left, 0.0)
            todo += [(left, node.leftChild()), (left + 1, node.rightChild())]
    feature, threshold, left, value = map(np.array, zip(*nodes))
    return Forest(np.array(roots), feature, threshold, left, value)


def constant(share: float) -> Forest:
    """A forest of one leaf that gives every text the same score."""
    share = min(max(share, 0.01), 0.99)
    return Forest(*map(np.array, ([0], [0], [np.inf], [0], [np.log(share / (1 - share)) / 2])))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
        max_rows: int = TRAINING_ROWS) -> Forest:
    """Trees learned from at most about ``max_rows`` labelled documents whose ids are ``usable``.

    If the labels hold one value only, every text gets that value's score; without
    labels every score is 0.5.
    """
    measured = F.pandas_udf(lambda texts: texts.map(text_statistics), "array<double>")
    rows = materialize(labelled_texts(docs, labels, label, max_rows, usable).select(
        F.col("label").cast("double").alias("label"), measured("text").alias("statistics")), "statistics")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return constant(0.5 if low is None else low)
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=7)
    return flatten(learner.fit(rows.select("label", array_to_vector("statistics").alias("features"))))


def quality_score(text_col: str, forest: Forest) -> Column:
    """Column with the probability that the whole text is of good quality; null texts count as empty."""
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)))

    return F.pandas_udf(scores, "double")(text_of(text_col))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    forest = fit(docs, read(spark, root, "labels"), F.coalesce(~held_out, F.lit(False)))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score("text", forest).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
