"""One-pass approximate aggregates built on Spark's mergeable sketches.

* distinct counts use the HyperLogLog sketch (``hll_sketch_agg``).  With
  ``lg_config_k = 16`` the relative standard error is about 0.4 %, and small
  inputs are counted exactly because the sketch keeps individual hashes
  until it grows large;
* frequent items use ``approx_top_k`` (a frequent-items sketch): counts are
  exact while fewer distinct values than ``max_items_tracked`` occur and
  otherwise off by a bounded share of all rows;
* quantiles use ``percentile_approx`` whose rank error is ``1 / accuracy``.

Every sketch is built per task and merged, so the work is one scan plus a
shuffle of fixed-size sketches, whatever the number of rows or distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_CONFIG_K = 16
DEFAULT_ITEMS_TRACKED = 100_000
DEFAULT_QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str | Column, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> Column:
    """Aggregate: a HyperLogLog sketch of the non-NULL values of ``column``."""
    return F.hll_sketch_agg(column, lg_config_k)


def approx_distinct(
    df: DataFrame, column: str, name: str, lg_config_k: int = DEFAULT_LG_CONFIG_K
) -> DataFrame:
    """One row: estimated number of distinct non-NULL ``column`` values (0 when none)."""
    estimate = F.hll_sketch_estimate(distinct_sketch(column, lg_config_k))
    return df.agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(name))


def approx_top_values(
    df: DataFrame,
    column: str,
    k: int,
    name: str,
    max_items_tracked: int = DEFAULT_ITEMS_TRACKED,
) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` with estimated counts."""
    values = df.where(F.col(column).isNotNull())
    sketch = values.agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_items_tracked)})").alias("_top")
    )
    items = sketch.select(F.explode("_top").alias("_item"))
    return items.select(
        F.col("_item.item").alias(column), F.col("_item.count").cast("double").alias(name)
    )


def approx_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_QUANTILE_ACCURACY,
) -> DataFrame:
    """One row with an approximate quantile of ``value`` per probability (NULLs ignored)."""
    quantiles = F.percentile_approx(value, list(probabilities), accuracy)
    row = df.agg(quantiles.alias("_q"))
    return row.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
