"""Text expressions: substring tests, digit extraction, age parsing, rendering.

All are JVM-side built-ins, so they stay inside whole-stage code generation.
Numbers read out of text use ``try_cast``: a label with no digits yields NULL
instead of raising a cast error, whatever ``spark.sql.ansi.enabled`` says.
Casts are only applied to text already known to be digits, because a failed
``try_cast`` is expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL text never contains anything."""
    return F.coalesce(_col(c).contains(text), F.lit(False))


def first_digit_run(c: str | Column) -> Column:
    """The first maximal run of ASCII digits as an int, NULL when there is none or it is too large for one.

    ``regexp_substr`` yields NULL for a label without digits, so the cast
    only sees digit strings; casting the empty text a failed
    ``regexp_extract`` returns would take Spark's slow error path once per
    such row.
    """
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("int")


def damage_level(c: str | Column) -> Column:
    """Damage level of a scale label: ``'DAMAGED 7 HIGHEST'`` gives 7, ``'NA'`` NULL."""
    return first_digit_run(c)


def first_digit_run_exceeds(c: str | Column, threshold: int) -> Column:
    """Whether the first digit run, read as a number of any length, exceeds ``threshold``; never NULL."""
    digits = F.ltrim(F.regexp_substr(_col(c), F.lit("[0-9]+")), F.lit("0"))
    limit = str(threshold)
    longer = F.length(digits) > len(limit)
    return F.coalesce(longer | ((F.length(digits) == len(limit)) & (digits > limit)), F.lit(False))


def is_severe_damage(scale_1: str | Column, scale_2: str | Column, threshold: int = 4) -> Column:
    """True when either damage scale's level exceeds ``threshold``; never NULL."""
    return first_digit_run_exceeds(scale_1, threshold) | first_digit_run_exceeds(scale_2, threshold)


def parse_age(c: str | Column) -> Column:
    """A recorded age: 1 to 3 ASCII digits after trimming blanks, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike("^[0-9]{1,3}$"), trimmed.try_cast("int"))


def format_key_count(key: str | Column, n: str | Column) -> Column:
    """Render ``'<key> - <count>'``; a NULL key is written as ``None``."""
    return F.concat(F.coalesce(_col(key), F.lit("None")), F.lit(" - "), _col(n).cast("string"))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all values of a row: equal for rows equal in ``columns``, NULL equal to NULL, and for no others.

    Every value is preceded by its length in bytes, so that neighbouring texts cannot run together.
    """
    values = F.array(*[F.col(c).cast("string") for c in columns])
    sized = F.transform(values, lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.unhex(F.sha2(F.array_join(sized, ","), 256))
