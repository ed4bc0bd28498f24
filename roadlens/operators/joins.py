"""Joins on the unit key and join-pair counting without materialising pairs.

Equality joins never match NULL keys.  Semi- and anti-joins first reduce the
right side to its distinct keys, so a key repeated in a third of the right
table costs one row after the map-side partial aggregate.

:func:`fanout_counts` answers "how many joined rows per group" questions
exactly, from per-key counts: each side is aggregated to
``(key, attributes) -> rows`` before the shuffle, the small aggregates are
joined, and the products of the counts are summed.  The join then sees at
most one row per key and attribute combination, so hot or repeated keys
cannot skew it and the pair explosion is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.predicates import key_not_null
from roadlens.sources.schemas import UNIT_KEY


def unit_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Inner join on a composite key, keeping every matching pair."""
    return left.join(right, list(keys), "inner")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key combinations of ``df``."""
    return df.where(key_not_null(*keys)).select(*keys).distinct()


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Rows of ``left`` with at least one ``right`` row on ``keys``; multiplicity kept."""
    return left.join(distinct_keys(right, keys), list(keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Rows of ``left`` with no ``right`` row on ``keys``; NULL-key rows always stay."""
    return left.join(distinct_keys(right, keys), list(keys), "left_anti")


def keyed_counts(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str] = (), name: str = "rows"
) -> DataFrame:
    """Rows per non-NULL key and attribute combination."""
    return (
        df.where(key_not_null(*keys))
        .groupBy(*keys, *attributes)
        .agg(F.count(F.lit(1)).alias(name))
    )


def fanout_counts(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    keys: Sequence[str] = UNIT_KEY,
    name: str = "pairs",
    group_by: Sequence[str] | None = None,
    selective: int | None = None,
) -> DataFrame:
    """Count the rows an inner join of all ``sides`` on ``keys`` would produce.

    ``sides`` lists ``(DataFrame, attributes)``: each side's rows matter only
    through its key and the listed attribute columns.  The result has one row
    per combination of ``group_by`` columns (by default all attributes) with
    ``name`` = the number of joined rows, exactly as
    ``left.join(right, keys).groupBy(...).count()`` would give.

    ``selective`` names a side with few rows for its table (for example killed
    drivers).  It joins as plain filtered rows instead of counts, the form from
    which Spark can build a runtime Bloom filter (see
    :func:`roadlens.session.recommended_conf`) that drops the other sides' rows
    before they are shuffled.  The other sides are still counted per key first.
    """
    counted = []
    for i, (df, attributes) in enumerate(sides):
        if i == selective:
            counted.append(df.where(key_not_null(*keys)).select(*keys, *attributes, F.lit(1).alias(f"_n{i}")))
        else:
            counted.append(keyed_counts(df, keys, attributes, f"_n{i}"))
    joined = counted[0]
    for other in counted[1:]:
        joined = joined.join(other, list(keys), "inner")
    product = F.col("_n0")
    for i in range(1, len(counted)):
        product = product * F.col(f"_n{i}")
    if group_by is None:
        group_by = [a for _, attrs in sides for a in attrs]
    return joined.groupBy(*group_by).agg(F.sum(product).alias(name))


def total_fanout(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    keys: Sequence[str] = UNIT_KEY,
    name: str = "pairs",
    selective: int | None = None,
) -> DataFrame:
    """One row: the number of rows the inner join of ``sides`` would produce (0 if none)."""
    per_key = fanout_counts(
        [(df, ()) for df, _ in sides], keys, name="_k", group_by=list(keys), selective=selective
    )
    return per_key.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias(name))
