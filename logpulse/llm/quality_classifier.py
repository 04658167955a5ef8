"""Quality classifier: regularised quadratic discriminant over text statistics.

Every text is turned into a few statistics (share of symbols, of repeated
words, of capitals, length of words, lines and sentences ...), each transformed
so that its distribution is closer to normal. For each class the mean and a
shrunk covariance are learnt; the score is the logistic of the difference
between the two log densities, from Mahalanobis distances by the inverse
Cholesky factors, which the model keeps.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import sample_at_most

#: Labelled rows that a model is fitted on at most, about.
TRAINING_ROWS = 20_000
#: Share of the pooled variance that is mixed into each class covariance.
SHRINKAGE = 0.2
#: Documents that score below are rejected.
THRESHOLD = 0.3
SYMBOLS = b"#*$%&|<>{}[]=\\^~_@+/"
MARKS = b"!?"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"


def statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of a whole text; null counts as empty."""
    text = text or b""
    words = text.split()
    size, n = len(text) + 1, len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    stops = text.count(b".") + text.count(b"!") + text.count(b"?")
    return [
        np.log1p(n),
        np.log1p(size / (n + 1)),
        np.sqrt(share(SYMBOLS)),
        np.sqrt(share(MARKS)),
        np.sqrt(share(CAPITALS)),
        np.sqrt(share(DIGITS)),
        np.sqrt(sum(map(eq, words, words[1:])) / (n + 1)),
        np.log((len(set(words)) + 1) / (n + 1)) / np.log(n + 3),
        np.sqrt(1 - (len(set(lines)) + 1) / (len(lines) + 1)),
        np.log1p(n / (stops + 1)),
    ]


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log densities' constants of class 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        densities = [
            constant - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
            for mean, factor, constant in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Each class covariance is mixed with the pooled variances, so it can be
    inverted even when a statistic never varies within the class. Without rows of both
    classes nothing tells them apart, and every text scores 0.5."""
    if len(set(labels)) < 2:
        size = len(statistics(None))
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2))
    spread = np.diag(rows.var(axis=0) + 1e-6)
    means, factors, constants = [], [], []
    for label in (0, 1):
        own = rows[labels == label]
        centred = own - own.mean(axis=0)
        covariance = (1 - shrinkage) * centred.T @ centred / len(own) + shrinkage * spread
        lower = np.linalg.cholesky(covariance)
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(len(own) / len(rows)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Discriminant:
    """Learn from the documents (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``label`` 0 or 1) names; null labels and ids are left out.

    About ``rows`` labels at most are used, drawn by a hash of the id, so what
    the driver receives is bounded. Unless both classes occur, all texts score 0.5.
    """
    chosen = sample_at_most(labels.where("label IN (0, 1) AND doc_id IS NOT NULL"), rows, F.col("doc_id"))
    measured = F.pandas_udf(_measure, "array<double>").asNondeterministic()
    sample = (
        documents.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
        .select("label", measured(F.col("text").cast("binary")).alias("statistics"))
        .toPandas()
    )
    return fit_discriminant(np.array(sample["statistics"].tolist()), sample["label"].to_numpy())


def score(documents: DataFrame, model: Discriminant, column: str = "score") -> DataFrame:
    """Add ``score``, or ``column`` (0 to 1, higher is better) for the whole ``text``."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

    scored = F.pandas_udf(of, "double").asNondeterministic()
    return documents.withColumn(column, scored(F.col("text").cast("binary")))


def _measure(texts: pd.Series) -> pd.Series:
    return texts.map(statistics, na_action=None)
