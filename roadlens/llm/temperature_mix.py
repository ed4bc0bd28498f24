"""Mixing sources by temperature, dealt out as permuted blocks within a token budget."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

#: Exponents tried at once; each pass over the source table narrows the search by this factor.
TRIED_AT_ONCE = 31
PASSES = 5
#: Fewest blocks of a source, so that small sources are spread over the mix too.
LEAST_BLOCKS = 64
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column, zero for null; the default measure of tokens."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    tokens: Column | None = None,
    budget_tokens: int | None = None,
    max_repeats: float | None = 4.0,
    least_entropy: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Deal out rows so that sources approach equal weight, as far as the limits allow.

    A source with share p of all tokens gets a weight in proportion to p ** a.  The exponent a
    runs from 0 (equal weights) to 1 (natural weights).  With ``least_entropy`` it is the largest
    at which the weights still have that many bits, without it 0.  Then it is raised until no source
    is read more than ``max_repeats`` times, if that is given.

    ``budget_tokens`` is what the mix should hold; None takes the smallest budget that reads
    every row at least once, so that nothing is lost and rare sources repeat.  A source's rows lie in
    blocks of at most about ``block_tokens`` tokens, and every pass takes the blocks in another
    order; the last pass stops within the block in which the source's budget ends.

    Returns all columns of ``docs`` and ``_pass`` (from 0) and ``_position`` (0 to 1, the place in
    the mix at which sources keep their weights), one row each time a row is read.  A null source is a
    source of its own; rows without tokens are read once in every whole pass.  An empty table gives an empty mix.
    Columns of ``docs`` with these two names are replaced.
    """
    # The input row travels as one struct, so that its columns cannot clash with those of the plan.
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("_pass", "_position")]
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.col(f"`{source_col}`").alias("source"),
        (word_count("text") if tokens is None else tokens).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), *columns).alias("key"),
    )
    sizes = stored(rows.groupBy("source").agg(F.sum("tokens").alias("size")), "mix-sources").where(F.col("size") > 0)
    plan = _plan(sizes, budget_tokens, max_repeats, least_entropy).withColumnRenamed("source", "planned")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left").drop("planned")
    joined = joined.withColumn("repeats", F.coalesce("repeats", F.lit(1.0)))
    # A power of two, so that every odd step visits each block once.
    wanted = F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.coalesce("size", F.lit(1)) / block_tokens))
    joined = joined.withColumn("blocks", F.pow(F.lit(2), F.ceil(F.log2(wanted))).cast("long"))
    joined = joined.withColumn("block", F.pmod("key", "blocks"))
    whole = F.floor("repeats").cast("int")
    every = joined.where(whole > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), whole - 1)))
    mixed = every.unionByName(_last_pass(joined.where(F.col("repeats") > whole).withColumn("pass", whole)))
    # Rows lie in their block's share of the pass, at a place of their own.
    inside = F.pmod(F.xxhash64("key", "pass"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("pass") + (_turn() + inside) / F.col("blocks")) / F.col("repeats")
    return mixed.select("row.*", F.col("pass").alias("_pass"), F.least(place, F.lit(1.0)).alias("_position"))


def _turn() -> Column:
    """When a block's turn comes in a pass: a permutation of the source's blocks that differs by source and pass."""
    step = F.pmod(F.xxhash64("source", "pass"), F.col("blocks")).bitwiseOR(F.lit(1))
    first = F.pmod(F.xxhash64("pass", "source"), F.col("blocks"))
    return F.pmod(step * F.col("block") + first, F.col("blocks"))


def _last_pass(rows: DataFrame) -> DataFrame:
    """Rows of the blocks, in this pass's order, that the rest of each source's budget reaches."""
    blocks = rows.groupBy("source", "block", "blocks", "pass", "repeats", "size").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy("source").orderBy(_turn()).rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.col("repeats") - F.col("pass")) * F.col("size")
    reached = blocks.withColumn("room", rest - F.coalesce(F.sum("held").over(before), F.lit(0))).where("room > 0")
    reached = stored(reached.select(F.col("source").alias("from"), F.col("block").alias("reached"), "room", "held"), "mix-blocks")
    found = rows.join(reached, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("reached"))).drop("from", "reached")
    within = Window.partitionBy("source", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cut = found.where("held > room").withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    return found.where("held <= room").unionByName(cut.where("before < room").drop("before")).drop("held", "room")


def _plan(sizes: DataFrame, budget: int | None, max_repeats: float | None, least_entropy: float | None) -> DataFrame:
    """How often each source is read: ``source``, ``size`` and ``repeats``."""
    total, smallest, largest = sizes.agg(F.sum("size"), F.min("size"), F.max("size")).first()
    if not total:
        return sizes.withColumn("repeats", F.lit(1.0))

    def repeats(a: float, norm: float, size: float) -> float:
        """Times a source of this size is read; with no budget the largest source, which repeats least, is read once."""
        if budget is None:
            return (size / largest) ** (a - 1)
        return budget * (size / total) ** a / norm / size

    low = 0.0
    if least_entropy is not None:
        low = search_exponent(sizes, total, lambda a, norm, entropy: entropy < least_entropy)
    if max_repeats is not None:
        low = max(low, search_exponent(sizes, total, lambda a, norm, entropy: repeats(a, norm, smallest) <= max_repeats))
    norm = _sums(sizes, total, [low])[0][0]
    share = F.col("size") / total
    read = F.pow(F.col("size") / largest, F.lit(low - 1)) if budget is None else F.pow(share, F.lit(low)) * budget / norm / F.col("size")
    return sizes.withColumn("repeats", F.round(read, 9))


def search_exponent(sizes: DataFrame, total: int, holds: Callable[[float, float, float], bool]) -> float:
    """Smallest exponent from 0 to 1 at which ``holds`` becomes true, 1 if it never does.

    ``holds`` gets the exponent, the sum of the powered shares and the entropy of the weights.
    It is a bisection that tries several cuts in each pass, since a pass over the sources gives
    them all at once and no list of sources reaches the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED_AT_ONCE + 1) for i in range(TRIED_AT_ONCE + 1)]
        found = next((i for i, (a, s) in enumerate(zip(tried, _sums(sizes, total, tried), strict=True)) if holds(a, *s)), None)
        if found == 0:
            return tried[0]
        low, high = (tried[-1], high) if found is None else (tried[found - 1], tried[found])
    return high


def _sums(sizes: DataFrame, total: int, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the sum of the powered shares, and the entropy of the weights in bits."""
    share = F.col("size") / total
    powers = [F.sum(F.pow(share, F.lit(a))) for a in exponents]
    logs = [F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in exponents]
    row = sizes.agg(*[c.alias(f"c{i}") for i, c in enumerate(powers + logs)]).first()
    n = len(exponents)
    return [(row[i], (math.log(row[i]) - a * row[n + i] / row[i]) / math.log(2)) for i, a in enumerate(exponents)]
