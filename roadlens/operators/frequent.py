"""Frequent-value lists and filters that keep rows whose value is frequent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.topk import top_k


def most_frequent(
    df: DataFrame,
    column: str,
    n: int,
    excluded: Sequence[str] = (),
    count_name: str = "count",
    weight: str | None = None,
) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``column`` with their row counts.

    Values in ``excluded`` are left out; ties at the cut go to the smaller
    value.  The count is a two-phase aggregate (map-side partial counts), so a
    value holding most rows costs one partial row per task.  Where ``df`` is
    counted already, ``weight`` names its column of row counts.
    """
    values = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(excluded)))
    counts = values.groupBy(column).agg((F.sum(weight) if weight else F.count("*")).alias(count_name))
    return top_k(counts, count_name, n, [column])


def keep_frequent_values(
    df: DataFrame,
    column: str,
    n: int,
    excluded: Sequence[str] = (),
    population: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``n`` most frequent values.

    Frequencies are counted over ``population`` (``df`` itself by default),
    so two such filters can rank independently over the same full table.  The
    list has at most ``n`` rows by construction, so broadcasting it for the
    semi-join is bounded whatever the input size.
    """
    values = most_frequent(population if population is not None else df, column, n, excluded, weight=weight)
    return df.join(F.broadcast(values.select(column)), column, "left_semi")
