"""Quality rules that compare a text's histograms with those of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.text_profile import CLASSES, SYMBOL, WORD, character_classes, repeated_lines, repeated_words

#: Counts that a task keeps before it passes them on.
COUNTS_HELD = 200_000
TEXTS_AT_ONCE = 512


@dataclass
class Limits:
    """How far a text may be from its language.

    A short text strays from any reference by chance, in proportion to one over its words, so
    each limit is ``tolerance + noise / words``.  Below the least number of words a histogram
    is not judged at all.
    """

    least_words: int = 20
    repeated_percent: int = 30
    class_tolerance: float = 0.025
    class_noise: float = 3.0
    class_least_words: int = 20
    word_tolerance: float = 0.10
    word_noise: float = 10.0
    word_least_words: int = 50


@dataclass
class References:
    """For each language the share of every character class and of its common words; the last share is all other words."""

    languages: list[str] = field(default_factory=list)
    classes: np.ndarray = field(default_factory=lambda: np.empty((0, len(CLASSES))))
    words: list[dict[str, float]] = field(default_factory=list)


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    return len(words), sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines(text), repeated_words(words)


def fails_base(n_words: int, n_repeat_words: int, limits: Limits) -> bool:
    return n_words < limits.least_words or 100 * n_repeat_words > limits.repeated_percent * n_words


def learn_references(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: int = 100,
    least_words: int = 2000,
    limits: Limits = Limits(),
) -> References:
    """Histograms of every language over all texts that pass the base rules.

    Tasks add up their own texts before anything is shuffled.  Only the ``common_words`` of
    each language reach the driver; a language with fewer than ``least_words`` words, a null
    label or null texts give no reference.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                words = WORD.findall(text)
                if len(words) < limits.least_words or fails_base(len(words), repeated_words(words), limits):
                    continue
                counts = held[lang]
                counts.update(text.lower().split())
                counts.update(dict(enumerate(character_classes(text).tolist())))
                if sum(map(len, held.values())) > COUNTS_HELD:
                    yield _rows(held)
                    held.clear()
        yield _rows(held)

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = known.mapInPandas(count, "lang string, word string, class int, n long")
    counts = stored(counts.groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "language-counts")
    total = counts.where("class is null").groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= least_words)
    totals = {r["lang"]: r["total"] for r in total.collect()}
    frequent = Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word")
    top = counts.where(F.col("lang").isin(list(totals))).withColumn("place", F.row_number().over(frequent))
    found = References(sorted(totals), np.zeros((len(totals), len(CLASSES))), [{} for _ in totals])
    numbers = {lang: i for i, lang in enumerate(found.languages)}
    for r in top.where(F.col("place") <= common_words).collect():
        i = numbers[r["lang"]]
        if r["class"] is None:
            found.words[i][r["word"]] = r["n"] / totals[r["lang"]]
        else:
            found.classes[i, r["class"]] = r["n"]
    found.classes /= np.maximum(found.classes.sum(axis=1, keepdims=True), 1)
    return found


def _rows(held: dict[str, Counter]) -> pd.DataFrame:
    rows = [(lang, None, k, n) if isinstance(k, int) else (lang, k, None, n) for lang, c in held.items() for k, n in c.items()]
    frame = pd.DataFrame(rows, columns=["lang", "word", "class", "n"])
    return frame.astype({"class": "Int32", "n": "int64"})


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance squared, in bits from 0 to 1, between the rows of ``p`` and the histogram ``q``."""
    middle = (p + q) / 2

    def to_middle(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return (to_middle(p) + to_middle(np.broadcast_to(q, p.shape))) / 2


class Judge:
    """Applies the limits to blocks of texts."""

    def __init__(self, references: References, limits: Limits) -> None:
        self.references, self.limits = references, limits
        self.numbers = {w: i for i, w in enumerate(sorted({w for ws in references.words for w in ws}))}
        self.columns = [np.array([self.numbers[w] for w in ws], dtype=np.int64) for ws in references.words]
        shares = [np.array([*ws.values()], dtype=float) for ws in references.words]
        self.shares = [np.append(s, max(0.0, 1 - s.sum())) for s in shares]

    def __call__(self, texts: list[str]) -> pd.DataFrame:
        base = np.array([base_counts(t) for t in texts], dtype=np.int64).reshape(-1, 5)
        n_words = base[:, 0]
        frame = pd.DataFrame(base, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        failed = np.array([fails_base(int(n), int(r), self.limits) for n, r in base[:, [0, 4]]], dtype=bool)
        classes = np.array([character_classes(t) for t in texts], dtype=float).reshape(-1, len(CLASSES))
        classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1)
        other = len(self.numbers)
        words = np.zeros((len(texts), other + 1))
        for i, text in enumerate(texts):
            found = [self.numbers.get(w, other) for w in text.lower().split()]
            words[i] = np.bincount(found, minlength=other + 1) / max(1, len(found))
        class_limit, word_limit = self._limits(np.maximum(n_words, 1))
        nearest = np.full((3, len(texts)), np.inf)
        for i, columns in enumerate(self.columns):
            own = words[:, columns]
            own = np.column_stack([own, np.maximum(0, 1 - own.sum(axis=1))])
            by_class = jensen_shannon(classes, self.references.classes[i])
            by_word = jensen_shannon(own, self.shares[i])
            excess = np.maximum(by_class / class_limit, by_word / word_limit)
            nearest = np.where(excess < nearest[0], [excess, by_class, by_word], nearest)
        frame["base_failed"] = failed
        frame["kept"] = ~failed & ((nearest[0] <= 1) | (not self.columns))
        frame["class_divergence"], frame["word_divergence"] = np.where(np.isfinite(nearest[1:]), nearest[1:], np.nan)
        return frame

    def _limits(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.limits
        by_class = np.where(n >= x.class_least_words, x.class_tolerance + x.class_noise / n, np.inf)
        return by_class, np.where(n >= x.word_least_words, x.word_tolerance + x.word_noise / n, np.inf)


def judge_by_divergence(
    docs: DataFrame,
    references: References,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: Limits = Limits(),
    lang_col: str = "lang",
) -> DataFrame:
    """Base counts and verdict for every text.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``class_divergence`` and
    ``word_divergence``, one row per input row; other columns are not read.  A text is kept
    if it passes the base rules and both histograms lie within the limits of at least one
    language.  Null, empty and blank texts have no words and fail.  Without references, and for
    texts whose label in ``lang_col`` (if there is such a column) names a language without one, the
    base rules decide alone, and the divergences are NaN.
    """
    judge = Judge(references, limits)
    # The histograms of a block grow with the number of languages.
    at_once = max(1, TEXTS_AT_ONCE * 64 // max(64, len(references.languages)))
    label = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    result = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, class_divergence double, word_divergence double"
    )

    @F.pandas_udf(result)
    def verdicts(texts: pd.Series, labels: pd.Series) -> pd.DataFrame:
        blocks = [texts.iloc[i : i + at_once].fillna("").tolist() for i in range(0, len(texts), at_once)]
        frame = pd.concat([judge(b) for b in blocks or [[]]], ignore_index=True)
        unknown = (labels.notna() & ~labels.isin(references.languages)).to_numpy(dtype=bool)
        frame.loc[unknown, "kept"] = ~frame.loc[unknown, "base_failed"]
        frame.loc[unknown, ["class_divergence", "word_divergence"]] = np.nan
        return frame

    return docs.select(F.col(id_col).alias("_id"), verdicts(F.col(text_col), label).alias("_v")).select(F.col("_id").alias(id_col), "_v.*")
