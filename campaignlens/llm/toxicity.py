"""A toxicity score from gradient-boosted trees over a few dense features of a text.

Which words are toxic is learned, not listed: of the labelled texts, those word
starts and words count that occur in toxic texts nearly only. Characters put in
place of letters ("1d10t") are read as those letters. A text's features are how many
such words it has and how close they stand to "you", and its shares of
capitals, punctuation and disguised words. Boosted trees turn them into a
score, and an isotonic regression on other texts makes that a probability.

The labelled sample has three parts: words are learned from one, trees from the
second, probabilities from the third. A null or empty text has every feature 0
and is scored like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "toxic_share",
    "toxic_words",
    "distinct_toxic_words",
    "toxic_near_you",
    "you_share",
    "capital_share",
    "shouted_share",
    "exclamation_share",
    "punctuation_share",
    "disguised_share",
)
# Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
NEAR = 5  # words
PUNCTUATION = ".,;:!?\"'()[]{}<>«»¡¿…-_*#~"
# Characters that stand in for letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None, "_": None})
STARTS = (4, 5, 6)  # letters of a word start
# Labelled rows that a fit uses at most, those with the smallest hash of their id, and entries of its word list.
TRAINING_ROWS, LEXICON_SIZE = 20_000, 2_000
REMEMBERED_WORDS = 200_000  # per task, about 200 bytes each
SHOUTED = re.compile(r"\b[A-Z]{3,}\b")


def plain_word(word: str) -> tuple[str, bool]:
    """A lower-case word without punctuation and disguise, and whether it was disguised."""
    if word.isalpha():
        return word, False
    bare = word.strip(PUNCTUATION)
    if bare.isalpha() or not any(map(str.isalpha, bare)):
        return bare, False
    plain = bare.translate(DISGUISES)
    return plain, plain.isalpha()


def entries(word: str) -> list[str]:
    """What a word list may know a word by: its starts, marked by a hyphen, and the word itself."""
    return [*(f"{word[:n]}-" for n in STARTS if len(word) >= n), word]


class Lexicon:
    """A word list that remembers the latest words it was asked for."""

    def __init__(self, listed: frozenset[str]):
        self.listed = listed
        self.find = lru_cache(maxsize=REMEMBERED_WORDS)(self._find)

    def _find(self, word: str) -> tuple[str | None, bool, bool]:
        """The entry that lists a lower-case word, whether it means "you" and whether it is disguised."""
        plain, hidden = plain_word(word)
        return next((e for e in entries(plain) if e in self.listed), None), plain in SECOND_PERSON, hidden


def describe(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """The features of one text, in the order of `FEATURES`."""
    words = text.lower().split() if text else []
    if not words:
        return (0.0,) * len(FEATURES)
    toxic, yours, disguised = {}, set(), set()
    for word in set(words):
        entry, you, hidden = lexicon.find(word)
        if entry:
            toxic[word] = entry
        if you:
            yours.add(word)
        if hidden:
            disguised.add(word)
    hits, you, hidden = ([i for i, w in enumerate(words) if w in some] if some else [] for some in (toxic, yours, disguised))
    near = 0
    if hits and you:
        after, places = np.searchsorted(you, hits), np.array(you)
        gaps = np.minimum(np.abs(places[np.minimum(after, len(you) - 1)] - hits), np.abs(places[np.maximum(after - 1, 0)] - hits))
        near = int((gaps <= NEAR).sum())
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = len(words), max(1, int(letters[33:].sum()))
    return (
        len(hits) / n,
        float(np.log1p(len(hits))),
        float(len(set(toxic.values()))),
        near / len(hits) if hits else 0.0,
        len(you) / n,
        float(letters[65:91].sum() / size),
        len(SHOUTED.findall(text)) / n,
        float(letters[33] / n),
        float(letters[[33, 44, 46, 58, 59, 63]].sum() / n),
        len(hidden) / n,
    )


def text_features(text: Column, listed: frozenset[str]) -> Column:
    """Struct column with the features of a text column."""

    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(listed)
        for texts in batches:
            yield pd.DataFrame([describe(t, lexicon) for t in texts], columns=list(FEATURES))

    return F.pandas_udf(described, ", ".join(f"{name} double" for name in FEATURES))(text)


def _texts_with_entry(among: frozenset[str] | None = None) -> Callable:
    """Counts the texts of each batch that have an entry, for all entries or those ``among`` them."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for first in range(0, len(docs), 500):
                texts: Counter[str] = Counter()
                for text in docs["text"].iloc[first : first + 500]:
                    found = {e for w in set((text or "").lower().split()) for e in entries(plain_word(w)[0])}
                    texts.update(found if among is None else found & among)
                yield pd.DataFrame(texts.items(), columns=["entry", "texts"])

    return counted


def toxic_words(sample: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """The ``size`` entries found in most toxic texts, of those with at least five in six of their texts toxic.

    Only the 20 * ``size`` most frequent entries of toxic texts are looked up in the others.
    """

    def counts(label: int, among: frozenset[str] | None = None) -> DataFrame:
        found = sample.where(F.col("label") == label).select("text").mapInPandas(_texts_with_entry(among), "entry string, texts long")
        return found.where("entry <> ''").groupBy("entry").agg(F.sum("texts").alias("texts"))

    toxic = {r.entry: r.texts for r in counts(1).where("texts >= 3").orderBy(F.desc("texts"), "entry").limit(20 * size).collect()}
    clean = {r.entry: r.texts for r in counts(0, frozenset(toxic)).collect()}
    pure = [e for e, n in toxic.items() if n >= 5 * clean.get(e, 0)]
    return frozenset(pure[:size])


@dataclass(frozen=True)
class ToxicityModel:
    """A word list, boosted trees and their calibration; without trees, one probability for all texts."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score, between 0 and 1, of every row of ``docs`` (doc_id, text)."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base).alias("score"))
        rows = docs.select("doc_id", text_features(F.col("text"), self.lexicon).alias("f")).select("doc_id", "f.*")
        judged = self.calibration.transform(_judged(self.trees, rows))
        return judged.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _judged(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the labelled documents, ``rows`` of them at most.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out. If one part of the sample has only one label, the model is the share of toxic texts.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    # Equal texts lie in one part, so no part is judged by what another has learned by heart.
    part = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(4))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", part.alias("part"))
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {(r.kind, r.label) for r in sample.select(F.least("part", F.lit(2)).alias("kind"), "label").distinct().collect()}
        n, ones = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if len(found) < 6:
            return ToxicityModel(frozenset(), None, None, (ones + 1) / (n + 2))
        # Parts 2 and 3 teach the words, 0 the trees and 1 the probabilities.
        lexicon = toxic_words(sample.where("part >= 2"))
        described: Callable[[str], DataFrame] = lambda where: (
            sample.where(where).select("label", text_features(F.col("text"), lexicon).alias("f")).select("label", "f.*")
        )
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, predictionCol="guess").fit(_vectors(described("part = 0")))
        calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score")
        return ToxicityModel(lexicon, trees, calibration.fit(_judged(trees, described("part = 1"))), ones / n)
    finally:
        sample.unpersist()
