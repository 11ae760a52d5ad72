"""A quality score from a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Each path from a
root to a node is a rule, a conjunction of comparisons; a logistic model with
an L1 penalty keeps few of them and weighs them. What is left is compiled to
one Spark column over the statistics, so scoring needs no model object.

A null or empty text has every statistic 0 and is scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words",
    "symbol_share",
    "exclamation_share",
    "upper_share",
    "digit_share",
    "distinct_word_share",
    "echoed_word_share",
    "word_length",
    "repeated_line_share",
)
# Labelled rows that a fit uses at most: those with the smallest hash of their id.
TRAINING_ROWS = 10_000


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a tuple of (statistic, greater, threshold)."""

    intercept: float
    rules: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 as a column over a struct of statistics."""
        terms = (F.when(_holds(rule, stats), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules)
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _holds(rule: tuple[tuple[str, bool, float], ...], stats: Column) -> Column:
    tests = (stats[name] > F.lit(at) if greater else stats[name] <= F.lit(at) for name, greater, at in rule)
    return reduce(Column.__and__, tests)


def describe(text: str | None) -> tuple[float, ...]:
    """The statistics of one text, in the order of `STATISTICS`."""
    words = text.encode("utf-8", "replace").split() if text else []
    if not words:
        return (0.0,) * len(STATISTICS)
    letters = np.bincount(np.frombuffer(b"".join(words), np.uint8), minlength=256)
    size, n = int(letters.sum()), len(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return (
        float(np.log2(n)),
        float(letters[list(b"#*$%&|<>{}[]\\^~=@_")].sum() / size),
        float(letters[33] / size),
        float(letters[65:91].sum() / size),
        float(letters[48:58].sum() / size),
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        size / n,
        1 - len(set(lines)) / max(1, len(lines)),
    )


def _describe_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([describe(t) for t in texts], columns=list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Struct column with the statistics of a text column."""
    return F.pandas_udf(_describe_batches, ", ".join(f"{name} double" for name in STATISTICS))(text)


def _paths(node, names: tuple[str, ...], above: tuple = ()) -> Iterator[tuple]:
    """Every rule of a fitted tree: the comparisons on the way to each node below the root."""
    if above:
        yield above
    if node.subtreeDepth() > 0:
        split = node.split()
        name, at = names[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), names, (*above, (name, False, at)))
        yield from _paths(node.rightChild(), names, (*above, (name, True, at)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, penalty: float = 0.002, rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on the labelled documents, ``rows`` of them at most.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are
    left out. If only one label occurs, or none, the model is that constant.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    stats = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", text_statistics(F.col("text")).alias("s"))
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(stats.select("label", "s.*"))
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, ones = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if ones in (0, n):
            return RuleModel(float(np.log((ones + 1) / (n - ones + 1))), ())
        forest = RandomForestClassifier(numTrees=12, maxDepth=3, featureSubsetStrategy="onethird", seed=7).fit(sample)
        rules = list(dict.fromkeys(p for t in forest._call_java("trees") for p in _paths(t.rootNode(), STATISTICS)))
        if not rules:
            return RuleModel(float(np.log((ones + 1) / (n - ones + 1))), ())
        row = F.struct(*STATISTICS)
        held = sample.select("label", *(_holds(r, row).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
        held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(held)
        weights = lasso.coefficients.toArray()
        return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))
    finally:
        sample.unpersist()


def keep_by_quality(docs: DataFrame, model: RuleModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their columns unchanged."""
    return docs.where(model.score(text_statistics(F.col("text"))) >= least)
