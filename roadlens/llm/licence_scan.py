"""Licence notices and whole licences, found by their wording and by how much the known text helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices that name a public licence or open its text, by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ),
    "BSD-3-Clause": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
}
#: Words that every notice and licence has at least one of, in any letter case.
CUE = r"(?i)licen[sc]e|permission is|redistribut|\bCC[ 0-]|copyright"
TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
FOUND = "array<struct<line:int,block:int,licence:string,reduction:double,shared_words:int,differences:array<string>,notice_text:string>>"


def known_notices() -> dict[str, tuple[str, ...]]:
    """The short notices, and the whole text of each licence in the folder ``licences``."""
    whole = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("roadlens.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")}
    return {name: (*NOTICES.get(name, ()), *([whole[name]] if name in whole else [])) for name in sorted({*NOTICES, *whole})}


def conditional_sizes(block: str, notice: str, level: int = 19) -> tuple[int, int]:
    """Compressed size of a block alone, and with a notice as zstandard's raw dictionary."""
    data = block.encode("utf-8", "replace")
    return len(_compressor(None, level).compress(data)), len(_compressor(notice, level).compress(data))


@lru_cache(maxsize=256)
def _compressor(notice: str | None, level: int):
    import zstandard

    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if notice is None:
        return zstandard.ZstdCompressor(level=level, **plain)
    known = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=level, dict_data=known, **plain)


def wording_difference(ours: list[str], theirs: list[str]) -> tuple[int, int, int, list[str]]:
    """Where a notice stands among the words ``ours``: first word, end, shared words, and what differs.

    The differences are ``-word`` for every word of the notice that is missing and ``+word`` for
    words that stand between its own.  A shared word too far from the others to belong to the notice is left out.
    """
    matches = [m for m in SequenceMatcher(None, ours, theirs, autojunk=False).get_matching_blocks() if m.size]
    best, start, gain = (0, 0, 0), 0, 0
    for i, m in enumerate(matches):
        between = m.a - matches[i - 1].a - matches[i - 1].size if i else 0
        # A shared word counts twice, since it would be missing otherwise.
        start, gain = (start, gain - between) if gain > between else (i, 0)
        gain += 2 * m.size
        best = max(best, (gain, -start, i + 1))
    matches = matches[-best[1] : best[2]]
    if not matches:
        return 0, 0, 0, ["-" + w for w in theirs]
    differences = ["-" + w for w in theirs[: matches[0].b]]
    for one, two in zip(matches, matches[1:], strict=False):
        differences += ["-" + w for w in theirs[one.b + one.size : two.b]] + ["+" + w for w in ours[one.a + one.size : two.a]]
    last = matches[-1]
    return matches[0].a, last.a + last.size, sum(m.size for m in matches), differences + ["-" + w for w in theirs[last.b + last.size :]]


class Notice:
    """One known text with the places of its word pairs."""

    def __init__(self, licence: str, text: str) -> None:
        self.licence, self.text, self.words = licence, text, TOKEN.findall(text.lower())
        self.pairs = {pair: i for i, pair in reversed([*enumerate(zip(self.words, self.words[1:], strict=False))])}
        self.slack = max(6, len(self.words) // 3)

    def places(self, pairs: dict[tuple[str, str], list[int]]) -> list[tuple[int, int]]:
        """Ranges of words, little longer than the notice, where a tenth of its word pairs are at about their own places."""
        shared = pairs.keys() & self.pairs.keys()
        starts = Counter((at - self.pairs[pair]) // self.slack for pair in shared for at in pairs[pair])
        begins = [n * self.slack for n, hits in sorted(starts.items()) if hits >= len(self.words) / 10]
        return [(max(0, n - self.slack), n + len(self.words) + 2 * self.slack) for n in begins]


def find_notices(
    text: str, known: list[Notice], cue: re.Pattern, least_reduction: float, least_shared: int, most_different: int, different_share: float
) -> list[tuple]:
    """All notices of a text in order; of those that overlap, the one whose wording fits best."""
    tokens = [(m.start(), m.end(), m.group().lower()) for m in TOKEN.finditer(text)]
    words, starts = [t[2] for t in tokens], [t[0] for t in tokens]
    cues = [m.start() for m in cue.finditer(text)]
    pairs: dict[tuple[str, str], list[int]] = {}
    for i, pair in enumerate(zip(words, words[1:], strict=False)):
        pairs.setdefault(pair, []).append(i)
    fits = {}
    for notice in known:
        for begin, end in notice.places(pairs):
            end = min(end, len(words))
            if begin >= end or bisect_left(cues, starts[begin]) == bisect_left(cues, tokens[end - 1][1]):
                continue
            first, last, shared, differences = wording_difference(words[begin:end], notice.words)
            if shared < least_shared or len(differences) > max(most_different, different_share * len(notice.words)):
                continue
            block = text[starts[begin + first] : tokens[begin + last - 1][1]]
            alone, given = conditional_sizes(block, notice.text)
            if 1 - given / alone >= least_reduction:
                order = (len(differences) - shared, given, notice.licence, begin + first)
                fits[order] = (begin + first, begin + last, notice.licence, 1 - given / alone, shared, differences, block)
    chosen: list[tuple] = []
    for _, fit in sorted(fits.items()):
        if all(fit[1] <= other[0] or other[1] <= fit[0] for other in chosen):
            chosen.append(fit)
    rows, in_line = [], Counter()
    for first, _, *found in sorted(chosen):
        line = text.count("\n", 0, starts[first])
        rows.append((line, in_line[line], *found))
        in_line[line] += 1
    return rows


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, tuple[str, ...]] | None = None,
    cue: str = CUE,
    least_reduction: float = 0.3,
    least_shared: int = 4,
    most_different: int = 2,
    different_share: float = 0.3,
) -> DataFrame:
    """Licence notices and whole licences in every text.

    Returns one row per notice: ``id_col``, ``line`` in which it begins (from 0), ``block`` (its
    number among the notices of that line, from 0), ``licence``, ``reduction`` (share of its compressed
    size that the known text saves), ``shared_words``, ``differences`` and ``notice_text``.  Null and
    empty texts have none; repeated rows are reported for each row; other columns are not read.

    Texts with a word that licences use are cut where word pairs of a known text stand at about their
    own places, over line ends and inside longer lines.  A cut is a notice if it differs by at most
    ``most_different`` words, or ``different_share`` of a longer text, and the known text as a
    raw dictionary saves ``least_reduction`` of its compressed size.
    """
    known = known_notices() if notices is None else notices
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.col("_text").rlike(cue))

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        prepared, pattern = _prepared(tuple((name, text) for name, own in known.items() for text in own)), re.compile(cue)
        limits = (least_reduction, least_shared, most_different, different_share)
        names = ("line", "block", "licence", "reduction", "shared_words", "differences", "notice_text")
        own = {t: [dict(zip(names, r, strict=True)) for r in find_notices(t, prepared, pattern, *limits)] for t in texts.unique()}
        return texts.map(own)

    return rows.select(F.col("_id").alias(id_col), F.explode(found("_text")).alias("_found")).select(F.col(f"`{id_col}`"), "_found.*")


@lru_cache(maxsize=8)
def _prepared(notices: tuple[tuple[str, str], ...]) -> list[Notice]:
    return [Notice(name, text) for name, text in notices]
