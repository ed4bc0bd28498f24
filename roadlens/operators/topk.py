"""Deterministic top-k selections.

Ties at the cut go to the smaller key, with NULL keys last, so results do
not depend on partitioning or row order.  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: every task keeps only its own k best rows and one
task merges at most ``k`` rows per input partition, so no full sort and no
shuffle of the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then keys ascending (NULL last)."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, k: int, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties to the smaller key."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def top_row(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The single row with the largest ``measure``; no row if ``df`` is empty."""
    return top_k(df, measure, 1, keys)


def numbered_top_n(
    df: DataFrame, measure: str, n: int, keys: Sequence[str], position: str = "position"
) -> DataFrame:
    """The first ``n`` rows in ranking order, numbered 1..n, ties cut.

    The numbering window runs over the at most ``n`` rows kept by the limit,
    so its single partition is bounded by ``n``.
    """
    order = ranking_order(measure, keys)
    kept = df.orderBy(*order).limit(n)
    return kept.withColumn(position, F.row_number().over(Window.orderBy(*order)))
