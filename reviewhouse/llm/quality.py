"""Scores document quality with gradient-boosted trees over statistics of the text.

Spark's gradient-boosted trees (which split on histograms of binned features)
are trained on the statistics of labelled documents.  For scoring, the trees are
flattened into arrays, so that a batch of documents walks down all trees level
by level in numpy, in the same pass that reads the texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import bounded_sample, write_and_reread

TRAINING_ROWS = 20_000  # labelled documents to learn from, about
TREES, DEPTH, BINS, STEP = 20, 5, 64, 0.3
GOOD = 0.7              # documents scored at least this high are kept

FEATURES = ["log_chars", "log_words", "word_chars", "letters", "capitals", "digits", "blanks", "marks", "symbols",
            "non_ascii", "lines", "short_lines", "repeated_lines", "distinct_words", "top_word", "repeated_neighbours",
            "long_words", "words_with_symbols", "sentences", "one_letter_words"]

# Classes of code points below 128: letters, capitals, digits, white space, punctuation of prose; the rest are symbols.
_CLASS = np.full(129, 5, np.uint8)
for _number, _signs in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                  " \t\r\n\f\v", ".,;:!?'\"()-"]):
    _CLASS[[ord(c) for c in _signs]] = _number
_CLASS[128] = 6


def statistics(text: str | None) -> list[float]:
    """The numbers in ``FEATURES`` for a whole text; a null text counts as empty."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small, capital, digit, blank, mark, symbol, other = np.bincount(_CLASS[np.minimum(codes, 128)], minlength=7)
    n = max(1, len(text))
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    counts = Counter(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return [np.log1p(len(text)), np.log1p(len(words)), sizes.sum() / n_words, (small + capital + other) / n,
            capital / max(1, small + capital), digit / n, blank / n, mark / n, symbol / n, other / n,
            len(lines) / n_words, sum(len(line) < 30 for line in lines) / n_lines, 1 - len(set(lines)) / n_lines,
            len(counts) / n_words, max(counts.values(), default=0) / n_words,
            sum(map(str.__eq__, words, words[1:])) / n_words, (sizes > 20).sum() / n_words,
            symbol / n_words, text.count(". ") / n_words, (sizes == 1).sum() / n_words]


@dataclass
class FlatTrees:
    """All nodes of all trees in arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> FlatTrees:
        nodes, roots = [], []

        def add(node) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = split.featureIndex(), split.threshold()
                nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
            return at

        for tree in model._java_obj.trees():
            roots.append(add(tree.rootNode()))
        feature, threshold, left, right, value = map(np.array, zip(*nodes))
        return cls(feature, threshold, left, right, value, np.array(roots), np.array(model.treeWeights), DEPTH)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        own = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[own, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.value[at] @ self.weights)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FlatTrees | None:
    """Learn from about ``rows`` documents with a quality label; None if the labels show fewer than two classes.

    Rows of ``labels`` without doc_id or quality are left out.
    """

    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = bounded_sample(known, "doc_id", rows)
    table = write_and_reread(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(statistics_of("text").alias("statistics"), F.col("quality").cast("double").alias("label")), "statistics")
    if table.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    trainer = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS,
                            stepSize=STEP, minInstancesPerNode=5, seed=1)
    return FlatTrees.of(trainer.fit(table.select("label", array_to_vector("statistics").alias("features"))))


def quality_score(docs: DataFrame, trees: FlatTrees | None):
    """Column with the quality score of ``text``; 0.5 for every text if nothing could be learnt."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None or not len(texts):
            return pd.Series(0.5, texts.index)
        return pd.Series(shared.value.score(np.array([statistics(text) for text in texts])))

    return score(F.col("text").cast("string"))


def score_documents(docs: DataFrame, trees: FlatTrees | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``GOOD`` on) for every row of ``docs``; null texts count as empty."""
    return docs.select("doc_id", quality_score(docs, trees).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, trees: FlatTrees | None) -> DataFrame:
    """The rows of ``docs`` that score at least ``GOOD``, unchanged; all of them if nothing could be learnt."""
    return docs if trees is None else docs.where(quality_score(docs, trees) >= GOOD)
