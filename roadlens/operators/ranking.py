"""Dense-rank operators: global rank bands, full rankings, per-group leaders.

Ranks are dense and descending: equal measures share a rank, the next
distinct measure takes the next integer, and NULL measures share the rank
after the smallest non-null measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(
    df: DataFrame, measure: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank of ``measure`` (descending, NULL last) as ``name``.

    Without ``partition_by`` only the distinct measures are ranked in one task
    and joined back, so rows that tie never meet there.  That suits totals of
    counts: n different ones add up to at least n * (n - 1) / 2, so even ten
    billion casualties leave fewer than 150,000.
    """
    order = F.col(measure).desc_nulls_last()
    if partition_by:
        return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*partition_by).orderBy(order)))
    levels = df.select(F.col(measure).alias("_level")).distinct()
    ranked = levels.withColumn(name, F.row_number().over(Window.orderBy(F.col("_level").desc_nulls_last())))
    return df.join(ranked, F.col(measure).eqNullSafe(F.col("_level"))).drop("_level")


def rank_band(df: DataFrame, measure: str, low: int, high: int, name: str) -> DataFrame:
    """Rows whose global dense rank by ``measure`` lies in ``[low, high]``, ties kept.

    Only the ``high`` largest distinct measure values can have a rank in the
    band.  They are found with a bounded top-k (at most ``high`` rows), ranked
    there, and broadcast back to ``df`` with a NULL-safe equality, so no task
    ever sees more than ``high`` rows of the ranking and the input is never
    gathered into one partition.
    """
    levels = df.select(measure).distinct().orderBy(F.col(measure).desc_nulls_last()).limit(high)
    ranked = levels.withColumn(
        name, F.row_number().over(Window.orderBy(F.col(measure).desc_nulls_last()))
    ).where(F.col(name).between(low, high))
    band = F.broadcast(ranked.withColumnRenamed(measure, "_band_level"))
    joined = df.join(band, df[measure].eqNullSafe(band["_band_level"]), "inner")
    return joined.drop("_band_level")


def top_per_group(
    df: DataFrame, group: Sequence[str], measure: str, max_rank: int = 1, name: str | None = None
) -> DataFrame:
    """Rows whose dense rank by ``measure`` within ``group`` is at most ``max_rank``.

    With ``max_rank=1`` these are each group's leaders, all ties kept.  The
    rank filter lets Spark insert a ``WindowGroupLimit`` that drops losing
    rows before the window's shuffle.
    """
    rank_col = name or "_group_rank"
    ranked = dense_rank_desc(df, measure, rank_col, partition_by=group)
    kept = ranked.where(F.col(rank_col) <= max_rank)
    return kept if name else kept.drop(rank_col)
