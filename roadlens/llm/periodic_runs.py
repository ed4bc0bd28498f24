"""Passages that repeat themselves at once, found as runs of the word sequence from its Lyndon words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
#: An odd factor for polynomial hashes modulo 2**64, and its inverse.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Words that are compared at once while a run is extended.
STEP = 256

Run = tuple[int, int, int]  # start, length, period


def lyndon_array(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    This is the first phase of Baier's suffix sorter.  Suffixes are grouped by their first symbol.  From the
    highest group down, every suffix of a group looks for the nearest one before it in a lower group.  A suffix
    found n times in a row takes the group's word n times at the end of its own, and moves to a new group
    right above its old one.  The word that a group ends up with is the longest Lyndon word of its suffixes.
    """
    values = sorted(set(symbols))
    rank = {v: g for g, v in enumerate(values)}
    group = [rank[s] for s in symbols]
    members: list[list[int]] = [[] for _ in values]
    for i, g in enumerate(group):
        members[g].append(i)
    word, lengths = [1] * len(values), [1] * len(symbols)
    lower, higher = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    left, right = list(range(-1, len(symbols))), list(range(1, len(symbols) + 1))
    g = len(values) - 1
    while g >= 0:
        found: dict[tuple[int, int], list[int]] = {}
        own, near, times = word[g], -1, 0
        for i in members[g]:
            if group[i] != g:  # moved to a higher group
                continue
            lengths[i] = own
            before, after = left[i], right[i]
            left[after] = before
            if before >= 0:
                right[before] = after
            if before == near:
                times += 1
                continue
            if near >= 0:
                found.setdefault((times, group[near]), []).append(near)
            near, times = before, 1
        if near >= 0:
            found.setdefault((times, group[near]), []).append(near)
        members[g] = []
        for times, old in sorted(found, reverse=True):
            new, top = len(members), higher[old]
            moved = found[times, old]
            members.append(moved)
            word.append(word[old] + times * own)
            for i in moved:
                group[i] = new
            lower.append(old)
            higher.append(top)
            higher[old] = lower[top] = new
        g = lower[g]
    return lengths


def repeating_stretches(codes: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Longest stretches in which every word lies in a window of ``window`` words that the text holds twice.

    ``codes`` are 64-bit numbers, equal for equal words; should different ones agree, a stretch is longer than it need be.
    """
    if len(codes) <= window:
        return []
    powers = np.full(len(codes), FACTOR, dtype=np.uint64)
    inverse = np.full(len(codes), INVERSE, dtype=np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * np.cumprod(powers), dtype=np.uint64)])
    keys = (sums[window:] - sums[:-window]) * np.cumprod(inverse)[: len(codes) - window + 1]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(keys, twice))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _matches(ids: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards by ``step``, equal the one a period before."""
    total, size = 0, STEP
    while True:
        if step > 0:
            now, past = ids[at + total : at + total + size], ids[at + total - period : at + total - period + size]
        else:
            end = at + 1 - total
            begin = max(period, end - size)
            now, past = ids[begin : max(begin, end)][::-1], ids[begin - period : max(begin, end) - period][::-1]
        differ = np.flatnonzero(now != past[: len(now)])
        if len(differ):
            return total + int(differ[0])
        total += len(now)
        if len(now) < size:
            return total
        size *= 2


def runs_of_words(ids: np.ndarray, least_words: int, least_periods: int) -> list[Run]:
    """All runs of at least so many words and periods, by start and then period."""
    found: set[Run] = set()
    numbers = np.unique(ids, return_inverse=True)[1]
    for symbols in (numbers, -numbers):
        period = np.array(lyndon_array(symbols.tolist()))
        # A run this long holds a Lyndon word of its period that follows itself at once.
        start = np.flatnonzero(np.arange(len(ids)) + 2 * period <= len(ids))
        period = period[start]
        same = (ids[start] == ids[start + period]) & (ids[start + period - 1] == ids[start + 2 * period - 1])
        reached: dict[int, int] = {}
        for at, p in zip(start[same].tolist(), period[same].tolist(), strict=True):
            if at + 2 * p <= reached.get(p, 0):
                continue
            end = at + p + _matches(ids, at + p, p, 1)
            first = at - _matches(ids, at + p - 1, p, -1)
            if end - at >= 2 * p:
                reached[p] = end
                if end - first >= max(least_words, least_periods * p):
                    found.add((first, end - first, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def text_runs(words: list[str], least_words: int, least_periods: int) -> list[Run]:
    """The runs of a text.  Only stretches that could hold one are searched, and each is searched in full."""
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs: list[Run] = []
    # Of a run with the fewest words or periods, at least this many in a row come again one period later.
    for begin, end in repeating_stretches(codes, max(1, least_words * (least_periods - 1) // least_periods)):
        number: dict[str, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words[begin:end]], dtype=np.int64)
        runs += [(begin + start, length, period) for start, length, period in runs_of_words(ids, least_words, least_periods)]
    return runs


def without_repeats(words: list[str], runs: list[Run]) -> list[str]:
    """The words, of every run only the first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def strongest_run(runs: list[Run]) -> Run | None:
    """The run with the most periods, on a tie the first one and then the one with the smallest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Find where texts repeat a passage several times in a row.

    A run is a stretch of words that repeats with a smallest period of p words, fills at least
    ``least_words`` words and ``least_periods`` periods, and goes on with that period on neither side.  Words are
    told apart exactly; anything but blanks and the controls from tab to carriage return belongs to a word.

    Returns one row per input row: ``id_col``; ``runs``, structs of ``start`` (word number, from 0), ``length`` and
    ``period`` by start and then period; ``strongest``, the run with the most periods (null without runs; ties go to
    the smallest start, then period); and ``collapsed``, the words joined by blanks without what runs repeat after
    their first period.  Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows are searched
    each, other columns are not read, and an empty table gives an empty result.
    """
    if least_periods < 3:
        raise ValueError("runs are searched from three periods on")
    run = "struct<start: bigint, length: bigint, period: bigint>"

    @F.pandas_udf(f"runs array<{run}>, strongest {run}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        def shown(found: Run | None) -> dict | None:
            return None if found is None else dict(zip(("start", "length", "period"), found, strict=True))

        rows = []
        for text in texts:
            words = WORD.findall(text or "")
            runs = text_runs(words, least_words, least_periods)
            rows.append(([shown(r) for r in runs], shown(strongest_run(runs)), " ".join(without_repeats(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])

    found = docs.select(F.col(f"`{id_col}`").alias("_id"), search(F.col(f"`{text_col}`")).alias("_found"))
    return found.select(F.col("_id").alias(id_col), "_found.*")
