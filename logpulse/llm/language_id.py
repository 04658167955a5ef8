"""Language identification in two steps: first the language family, then the
language among its close relatives.

Texts are turned into hashed counts of three-byte sequences. One linear support
vector machine per family tells it from all others. Within a family, one
machine for every pair of languages votes, and most votes win.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import hash_share

#: ISO 639-1 codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "semitic": ("am", "ar", "he", "mt"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"
#: Training rows a language has at most, about, and the number of features.
ROWS_PER_LANGUAGE = 1_500
FEATURES = 1_024
LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters separate words and carry no language.
LETTERS_ONLY = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """Hashed counts of three-byte sequences over the whole text, scaled to length 1."""
    data = np.frombuffer((text or "").lower().encode().translate(LETTERS_ONLY), np.uint8).astype(np.uint32)
    codes = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> 22
    counts = np.sqrt(np.bincount(codes, minlength=FEATURES)).astype(np.float32)
    return counts / max(np.linalg.norm(counts), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 0.01, steps: int = 20) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge
    loss, by Newton steps over the rows inside the margin. Both sides weigh
    the same, however many rows they have."""
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    importance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights, inside = np.zeros(x.shape[1]), None
    for _ in range(steps):
        now = y * (x @ weights) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        near = x[inside] * importance[inside, None]
        weights = np.linalg.solve(near.T @ x[inside] + penalty * np.eye(x.shape[1]), near.T @ y[inside])
    return weights


@dataclass
class LanguageModel:
    """Machines for each family, and for each pair of languages within one."""

    families: dict[str, list[str]]
    family_machines: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.families or not LETTER.search(text):
            return UNDETERMINED, 0.0
        row = np.append(features(text), 1.0)
        margins = self.family_machines @ row
        best = int(margins.argmax())
        certainty = _logistic(margins[best])
        languages = list(self.families.values())[best]
        if len(languages) == 1:
            return languages[0], certainty
        votes = {language: [0, 0.0] for language in languages}
        for pair in combinations(languages, 2):
            margin = float(self.pairs[pair] @ row)
            for language, own in zip(pair, (margin, -margin)):
                votes[language][0] += own > 0
                votes[language][1] += own
        winner = max(languages, key=lambda language: votes[language])
        return winner, certainty * _logistic(votes[winner][1] / (len(languages) - 1))


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -50, 50))))


def fit(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``.

    Rows without a text or language are left out. Of every language about
    ``rows_per_language`` rows are used, drawn by a hash of the id, so what the
    driver receives grows with the number of languages only. Without any rows
    the model answers ``und`` to everything.
    """
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, np.zeros((0, FEATURES + 1)), {})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)))
    counted = F.pandas_udf(_rows, "binary")
    sample = (
        known.where(hash_share(F.col("doc_id")) < share[F.col("lang")])
        .select("lang", counted.asNondeterministic()("text").alias("row"))
        .toPandas()
    )
    rows = np.stack([np.frombuffer(row, np.float32) for row in sample["row"]])
    return fit_languages(rows, sample["lang"].to_numpy())


def fit_languages(rows: np.ndarray, langs: np.ndarray) -> LanguageModel:
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    machines = [fit_machine(rows, np.isin(langs, members)) for members in families.values()]
    pairs = {}
    for members in families.values():
        for one, other in combinations(members, 2):
            both = (langs == one) | (langs == other)
            pairs[one, other] = fit_machine(rows[both], langs[both] == one)
    return LanguageModel(families, np.array(machines), pairs)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole ``text``; a text
    that is null or holds no letter is ``und`` with score 0."""

    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    predicted = F.pandas_udf(of, "struct<lang_pred: string, score: double>").asNondeterministic()
    rows = documents.drop("lang_pred", "score").withColumn("_predicted", predicted("text"))
    return rows.select("*", "_predicted.lang_pred", "_predicted.score").drop("_predicted")


def _rows(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: features(text).tobytes())
