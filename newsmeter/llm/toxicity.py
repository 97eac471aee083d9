"""Score the toxicity of documents with a chain of linear models.

Each category has a logistic model over the counts of words and of their first
letters, by which inflected forms of a word are known.  Models stand in a chain: a
later one also sees the probabilities that the earlier ones give.  In training
these come from models that did not see the document, so that a later model
learns how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Longer words also count by so many first letters.
STEM_LETTERS = 4
FOLDS = 4
#: Words in a model, least documents with a word, and the weight of the penalty on large coefficients.
MODEL_WORDS, WORD_DOCUMENTS, PENALTY = 400, 3, 1.0
#: A toxic document is severe if it has at least so many words that mark toxic ones.
SEVERE_WORDS = 3


def word_counts(text: str) -> Counter:
    """How often each word occurs, and each beginning of longer words, written with a hyphen."""
    words = Counter(WORD.findall(text.lower()))
    counts = Counter(words)
    for word, count in words.items():
        if len(word) > STEM_LETTERS:
            counts[word[:STEM_LETTERS] + "-"] += count
    return counts


class Counts:
    """Word counts of the training texts, as parallel arrays of document, word and count."""

    def __init__(self, texts: Iterator[str]):
        self.number: dict[str, int] = {}
        rows, words, counts = [], [], []
        for i, text in enumerate(texts):
            found = word_counts(text)
            rows.append(np.full(len(found), i, np.int32))
            words.append(np.array([self.number.setdefault(w, len(self.number)) for w in found], np.int32))
            counts.append(np.array(list(found.values()), np.float32))
        self.row, self.word, self.count = (np.concatenate(x) for x in (rows, words, counts))
        self.size = len(rows)
        self.words = list(self.number)

    def telling(self, label: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much more documents with the label use each word than others (log ratio), and its evidence."""
        seen = rows[self.row]
        per_class = [np.bincount(self.word[seen], (label[self.row] == c)[seen], len(self.words)) for c in (0, 1)]
        share = [(n + 0.1) / (1 + (rows & (label == c)).sum()) for c, n in enumerate(per_class)]
        ratio = np.log(share[1] / share[0])
        rare = sum(per_class) < WORD_DOCUMENTS
        return np.where(rare, 0, ratio), np.where(rare, 0, np.maximum(per_class[1] * ratio, -0.2 * per_class[0] * ratio))

    def matrix(self, words: np.ndarray) -> np.ndarray:
        """Documents x words, with the logarithms of the counts."""
        column = np.full(len(self.words), -1)
        column[words] = np.arange(len(words))
        chosen = column[self.word] >= 0
        result = np.zeros((self.size, len(words)))
        result[self.row[chosen], column[self.word[chosen]]] = np.log1p(self.count[chosen])
        return result


def fit_logistic(features: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Coefficients, the last one the constant, by Newton's method with a penalty on all others."""
    features = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(features.shape[1], PENALTY)
    penalty[-1] = 1e-3
    weights = np.zeros(features.shape[1])
    for _ in range(10):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (label - p) - penalty * weights
        weights += np.linalg.solve((features.T * (p * (1 - p))) @ features + np.diag(penalty), slope)
    return weights


@dataclass
class Link:
    """One model of the chain: a weight for each word and each earlier category, and a constant."""

    category: str
    words: dict[str, float]
    earlier: list[float]
    constant: float

    def probability(self, counts: Counter, earlier: list[float]) -> float:
        score = self.constant + sum(w * p for w, p in zip(self.earlier, earlier))
        score += sum(self.words[w] * log1p(counts[w]) for w in self.words.keys() & counts.keys())
        return 1 / (1 + exp(-max(-30.0, min(30.0, score))))


@dataclass
class Chain:
    """Models in their order, and the least probability of the last category that rejects a document."""

    links: list[Link]
    threshold: float

    def probabilities(self, text: str) -> list[float]:
        counts, found = word_counts(text), []
        for link in self.links:
            found.append(link.probability(counts, found))
        return found

    def score(self, text: Column) -> Column:
        """A double for each category, in the fields of a struct."""
        names = [link.category for link in self.links]

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def scores(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.probabilities(t or "") for t in texts], columns=names, dtype="float64")

        return scores(text)


def best_threshold(probability: np.ndarray, label: np.ndarray) -> float:
    """The middle of the probabilities between which the F1 score is highest; one half without both classes."""
    if label.min() == label.max():
        return 0.5
    order = np.argsort(-probability)
    f1 = 2 * np.cumsum(label[order]) / (np.arange(1, len(order) + 1) + label.sum())
    best = int(f1.argmax())
    return float((probability[order][best] + probability[order][min(best + 1, len(order) - 1)]) / 2)


def train_chain(texts: list[str], toxic: np.ndarray) -> Chain:
    """Train on texts with labels 0 and 1, for the categories ``severe`` and ``toxic``.

    Labels say only whether a text is toxic; severe ones are the toxic texts with
    several words that mark toxic texts.
    """
    counts, everything = Counts(iter(texts)), np.ones(len(texts), bool)
    ratio, evidence = counts.telling(toxic, everything)
    marks = (ratio > 2.5) & (evidence > 10)
    marked = np.bincount(counts.row, counts.count * marks[counts.word], len(texts))
    labels = {"severe": toxic * (marked >= SEVERE_WORDS), "toxic": toxic}

    fold = np.arange(len(texts)) % FOLDS
    links: list[Link] = []
    outside = np.zeros((len(texts), 0))  # probabilities by models that did not see the document
    for category, label in labels.items():
        def fit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words = np.argsort(-counts.telling(label, rows)[1], kind="stable")[:MODEL_WORDS]
            features = np.column_stack([counts.matrix(words), outside])
            return words, features, fit_logistic(features[rows], label[rows])

        unseen = np.zeros(len(texts))
        for held in range(FOLDS):
            _, features, weights = fit(fold != held)
            unseen[fold == held] = 1 / (1 + np.exp(-np.clip(features[fold == held] @ weights[:-1] + weights[-1], -30, 30)))
        words, _, weights = fit(everything)
        links.append(Link(category, {counts.words[w]: float(x) for w, x in zip(words, weights)},
                          weights[len(words):-1].tolist(), float(weights[-1])))
        outside = np.column_stack([outside, unseen])
    return Chain(links, best_threshold(outside[:, -1], toxic))


def train_on_documents(docs: DataFrame, labels: DataFrame, max_documents: int = 6000) -> Chain | None:
    """Train on the texts of at most ``max_documents`` rows of ``labels`` (doc_id, toxic), chosen by hash.

    Of documents that repeat a doc_id one counts, whichever text comes first by hash.

    Without a labelled text there is nothing to learn and the result is None.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).groupBy("doc_id").agg(F.max("_toxic").alias("_toxic")))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "_toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train_chain([r["text"] for r in rows], np.array([r["_toxic"] for r in rows], float)) if rows else None


def score_documents(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """One row per document row: doc_id, severe and toxic (probabilities) and rejected.

    A null text counts as empty.  Without a chain all probabilities are 0 and
    nothing is rejected.  Repeated rows stay repeated; no documents give an empty
    result; other columns are ignored.
    """
    if chain is None:
        return docs.select("doc_id", F.lit(0.0).alias("severe"), F.lit(0.0).alias("toxic"), F.lit(False).alias("rejected"))
    return (docs.select("doc_id", chain.score(F.col("text")).alias("_score")).select("doc_id", "_score.*")
            .withColumn("rejected", F.col("toxic") >= chain.threshold))


def without_toxic(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_documents`` would not reject."""
    return docs if chain is None else docs.where(chain.score(F.col("text"))["toxic"] < chain.threshold)
