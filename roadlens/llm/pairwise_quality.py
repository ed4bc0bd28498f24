"""Quality scores learned from pairs in which one text is preferred to another."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text_profile import SYMBOL, WORD, character_classes, repeated_lines, repeated_words

TEXTS_AT_ONCE = 512
#: Score that a text at the quantile cut gets.
CUT_SCORE = 0.3


def text_features(text: str) -> list[float]:
    """What a text looks like, as numbers of similar size; an empty text gives zeros."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * 15
    n, chars = len(words), character_classes(text)
    classes = chars / chars.sum()
    lines = text.count("\n") + 1
    letters = max(1, int(chars[:3].sum()))
    same_as_last = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        np.log1p(n) / 5,
        1 / n,
        sum(map(len, words)) / n / 10,
        len(set(words)) / n,
        repeated_words(words) / n,
        same_as_last / n,
        repeated_lines(text) / lines,
        np.log1p(n / lines) / 5,
        min(1.0, len(SYMBOL.findall(text)) / n),
        chars[1] / letters,
        *classes[[2, 3, 6, 7]],
        text.count("!") / n,
    ]


@dataclass
class PairwiseModel:
    """A linear score over standardised features, and the score at the quantile cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that rise with preference; the cut lies at ``CUT_SCORE``."""
        raw = ((features - self.mean) / self.scale).clip(-8, 8) @ self.weights - self.cut
        return 1 / (1 + (1 - CUT_SCORE) / CUT_SCORE * np.exp(-raw.clip(-500, 500)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs_per_text: int = 8, penalty: float = 1e-3, steps: int = 30, seed: int = 7) -> PairwiseModel:
    """Bradley-Terry fit: the chance that a good text beats a bad one is the logistic of their score difference.

    Every text meets ``pairs_per_text`` random texts of the other label.  With fewer than one text
    of either label there is nothing to prefer, and every text scores alike.
    """
    size = features.shape[1]
    mean = features.mean(axis=0) if len(features) else np.zeros(size)
    scale = np.maximum(features.std(axis=0), 1e-3) if len(features) else np.ones(size)
    x = ((features - mean) / scale).clip(-8, 8)
    yes, no = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(size)
    if not len(yes) or not len(no):
        return PairwiseModel(mean, scale, weights, -1.0 if len(yes) else 1.0 if len(no) else 0.0)
    rng = np.random.default_rng(seed)
    better = np.concatenate([np.repeat(yes, pairs_per_text), rng.choice(yes, len(no) * pairs_per_text)])
    worse = np.concatenate([rng.choice(no, len(yes) * pairs_per_text), np.repeat(no, pairs_per_text)])
    difference = x[better] - x[worse]
    for _ in range(steps):  # Newton's method on the logistic loss
        chance = 1 / (1 + np.exp(-(difference @ weights).clip(-30, 30)))
        slope = difference.T @ (chance - 1) / len(difference) + penalty * weights
        bend = (difference * (chance * (1 - chance))[:, None]).T @ difference / len(difference) + penalty * np.eye(size)
        weights = weights - np.linalg.solve(bend, slope)
    raw = np.sort(x @ weights)
    return PairwiseModel(mean, scale, weights, float((raw[len(no) - 1] + raw[len(no)]) / 2))


def features_column(text: str):
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t or "") for t in texts], dtype=object)

    return features(F.col(text))


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000
) -> PairwiseModel:
    """Fit the scores to at most ``sample`` labelled texts, chosen by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (1 preferred, 0 not); null ids and labels are
    left out.  The cut is the score quantile that equals the share of texts with label 0.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    chosen = known.orderBy(F.xxhash64("_id"), "_label").limit(sample)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    joined = texts.join(F.broadcast(chosen), "_id").select("_id", "_label", features_column("_text").alias("_features"))
    rows = sorted(joined.collect())
    size = len(text_features(""))
    features = np.array([r["_features"] for r in rows], dtype=float).reshape(len(rows), size)
    return fit_pairs(features, np.array([r["_label"] == 1 for r in rows], dtype=bool))


def score_quality(docs: DataFrame, model: PairwiseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1 and say whether it lies above the quantile cut.

    Returns ``id_col``, ``score`` and ``predicted`` (1 if the score is at least ``CUT_SCORE``), one
    row per input row.  Null texts count as empty; other columns are not read.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        found = [model.score(np.array([text_features(t or "")])) for t in texts]
        return pd.Series(np.concatenate(found) if found else np.empty(0))

    scored = docs.select(F.col(id_col).alias("_id"), scores(F.col(text_col)).alias("score"))
    return scored.select(F.col("_id").alias(id_col), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
