"""Grouped counts and sums, distinct counts and NULL-propagating measures.

All aggregates are two-phase (partial per task, final after the shuffle),
so a group holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is an ordinary group key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_non_null(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Non-NULL values of ``column`` per key combination."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def group_sums(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Several sums per key: ``sums`` maps output name to input column.

    A sum ignores NULLs and is NULL when all of its values are NULL.
    """
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in sums.items()])


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row with the exact number of distinct non-NULL ``column`` values."""
    return df.agg(F.count_distinct(column).alias(name))


def add_measures(a: str | Column, b: str | Column) -> Column:
    """``a + b``, NULL if either is NULL."""
    a_col = F.col(a) if isinstance(a, str) else a
    b_col = F.col(b) if isinstance(b, str) else b
    return a_col + b_col
