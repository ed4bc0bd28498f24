"""Counts that describe how a text is written, shared by the quality operators."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

WORD = re.compile(r"[^ \t-\r]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
#: Words in the windows that show repetition.
WINDOW = 8
#: Classes of characters, as numbered by :func:`character_classes`.
CLASSES = ("lower", "upper", "other letter", "digit", "blank", "line break", "sentence mark", "symbol")


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words, a power of two, that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    starts, width = np.arange(len(words)), 1
    while width < window:  # runs of twice the width repeat only where both halves do
        whole = starts[starts + width < len(words)]
        whole = whole[(runs[whole] >= 0) & (runs[whole + width] >= 0)]
        pairs, counts = np.unique(runs[whole] * (int(runs.max()) + 1) + runs[whole + width], return_inverse=True, return_counts=True)[1:]
        starts = whole[counts[pairs] > 1]
        runs = np.full(len(words), -1)
        runs[starts] = pairs[counts[pairs] > 1]
        width *= 2
        if not len(starts):
            return 0
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[starts] += 1
    covered[starts + window] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=1)
def _class_of_code_point() -> np.ndarray:
    classes = np.full(0x110000, CLASSES.index("symbol"), dtype=np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            classes[i] = 0 if c.islower() else 1 if c.isupper() else 2
        elif c.isnumeric():
            classes[i] = 3
        elif c.isspace():
            classes[i] = 5 if c == "\n" else 4
    for c in ".,;:!?'\"()-–—…¿¡«»“”„‘’、。":
        classes[ord(c)] = 6
    return classes


def character_classes(text: str) -> np.ndarray:
    """How many characters of each of the :data:`CLASSES` the text has."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.bincount(_class_of_code_point()[points], minlength=len(CLASSES))
