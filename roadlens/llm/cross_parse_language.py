"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Symbols of the automata: padding, anything but a letter, the commonest letters, and shared codes for all other letters.
SYMBOLS, SHARED = 64, 8
PAD, GAP = 0, 1
#: Characters that are parsed in step with each other; the last phrase of each run is cut there.
RUN = 512
#: Characters of text that are parsed at once; bounds memory on very long texts.
CHARS_AT_ONCE = 1 << 21


class SuffixAutomaton:
    """All substrings of one text, as the transitions of the smallest automaton that accepts them."""

    def __init__(self, symbols: list[int]) -> None:
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in symbols:
            state = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = state
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] != length[p] + 1:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = copy
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    q = copy
                link[state] = q
            last = state

    def edges(self) -> np.ndarray:
        """Rows of state, symbol and next state."""
        return np.array([(s, c, t) for s, out in enumerate(self.next) for c, t in out.items()], dtype=np.int32).reshape(-1, 3)


def parse_table(edges: np.ndarray) -> np.ndarray:
    """Steps of the greedy longest-match parse: twice the next state's row, plus one where a new phrase begins."""
    states = int(edges[:, [0, 2]].max(initial=0)) + 1
    restart = np.zeros(SYMBOLS, dtype=np.int32)
    first = edges[edges[:, 0] == 0]
    restart[first[:, 1]] = first[:, 2]
    table = np.tile(restart * SYMBOLS * 2 + 1, (states, 1))
    table[edges[:, 0], edges[:, 1]] = edges[:, 2] * SYMBOLS * 2
    table[:, PAD] = np.arange(states) * SYMBOLS * 2
    return table.ravel()


class LanguageModel:
    """Suffix automata of labelled text, one per language."""

    def __init__(self, texts: dict[str, str]) -> None:
        letters = pd.Series([c for t in texts.values() for c in t.lower() if c.isalpha()], dtype=object).value_counts()
        frequent = sorted(letters.index, key=lambda c: (-letters[c], c))[: SYMBOLS - SHARED - 2]
        self.codes = {c: i + 2 for i, c in enumerate(sorted(frequent))}
        self.languages = sorted(texts)
        symbols = [self.symbols(texts[x])[0] for x in self.languages]
        self.edges = [SuffixAutomaton(s.tolist()).edges() for s in symbols]
        self.phrase_bits = np.log2([len(s) + 2 for s in symbols])
        self._tables: list[np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": None}

    def symbols(self, text: str) -> tuple[np.ndarray, int]:
        """The text's letters as codes, each run of other characters as one gap; and the number of letters."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        codes = _letter_codes()[points]
        for c, code in self.codes.items():
            codes[points == ord(c)] = code
        gap = codes == GAP
        codes = codes[~(gap & np.concatenate([[True], gap[:-1]]))]
        return codes, len(points) - int(gap.sum())

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the bits its phrases take in every language, and its number of letters."""
        if self._tables is None:
            self._tables = [parse_table(e) for e in self.edges]
        parts = [self.symbols(t) for t in texts]
        runs = np.array([max(1, -(-len(s) // RUN)) for s, _ in parts])
        grid = np.zeros((int(runs.sum()), RUN), dtype=np.int32)
        starts = np.cumsum(runs) - runs
        flat = grid.ravel()
        for (s, _), at in zip(parts, starts, strict=True):
            flat[at * RUN : at * RUN + len(s)] = s
        columns = np.ascontiguousarray(grid.T)
        out = np.empty((len(texts), len(self.languages)))
        for i, table in enumerate(self._tables):
            state = np.zeros(len(grid), dtype=np.int32)
            phrases = np.ones(len(grid), dtype=np.int32)
            for column in columns:
                step = table[state + column]
                phrases += step & 1
                state = step >> 1
            out[:, i] = np.add.reduceat(phrases, starts) * self.phrase_bits[i]
        return out, np.array([n for _, n in parts])

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language and certainty of each text."""
        lang = np.full(len(texts), UNKNOWN, dtype=object)
        score = np.zeros(len(texts))
        at = 0
        while at < len(texts) and self.languages:
            end, chars = at, 0
            while end < len(texts) and (end == at or chars < CHARS_AT_ONCE):
                chars += len(texts[end] or "")
                end += 1
            bits, letters = self.bits([t or "" for t in texts[at:end]])
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            known = letters > 0
            lang[at:end][known] = np.array(self.languages, dtype=object)[best[known]]
            score[at:end][known] = share[known]
            at = end
        return pd.DataFrame({"lang": lang, "score": score})


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every code point before the frequent letters get their own."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(letters, SYMBOLS - SHARED + np.arange(0x110000) % SHARED, GAP).astype(np.int32)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = 400, sample_chars: int = 40_000
) -> LanguageModel:
    """Build the automata from a bounded sample of labelled text.

    Each language gives ``sample_texts`` texts, chosen by a hash of the text so that the choice
    does not depend on their order, each with a share of ``sample_chars`` characters from a place that the hash
    chooses too, so that shared headers and footers do not fill the sample; repeated texts count once.
    Rows with a null or empty label or text teach nothing.
    """
    part = 2 * sample_chars // sample_texts
    key = F.xxhash64(text_col)
    place = F.pmod(key, F.greatest(F.length(text_col) - part, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.select(F.col(lang_col).alias("lang"), key.alias("key"), F.substring(F.col(text_col), place, F.lit(part)).alias("text"))
    order = Window.partitionBy("lang").orderBy("key")
    once = rows.where("lang <> '' and text <> ''").groupBy("lang", "key").agg(F.min("text").alias("text"))
    # A frequent language is thinned out in parts first, so that no task sees all of it.
    parts = Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy("key")
    once = once.withColumn("n", F.row_number().over(parts)).where(F.col("n") <= sample_texts)
    picked = once.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_texts)
    texts: dict[str, str] = {}
    for r in picked.orderBy("lang", "key").collect():
        texts[r["lang"]] = (texts.get(r["lang"], "") + "\n" + r["text"])[: sample_chars + 1]
    return LanguageModel(texts)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_as: str = "lang_pred", score_as: str = "lang_score"
) -> DataFrame:
    """Add the predicted language and its probability to every row.

    A text is cut greedily into the longest phrases that occur in a language's sample; a phrase
    costs the bits that point into that sample, and the language with the fewest bits wins (the
    first by name on a tie).  The score is that language's share when bits are read as
    probabilities.  Null texts and texts without letters get ``und`` and 0.  Existing columns
    named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    found = docs.withColumn("_language", predict(F.col(text_col)))
    return found.withColumns({lang_as: F.col("_language.lang"), score_as: F.col("_language.score")}).drop("_language")
