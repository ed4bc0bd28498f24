"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond": every step replaces each
    node's edges by edges to its smallest neighbour, so the table never grows and
    chains shorten geometrically.  Each round is written to the shared folder.
    """
    current = stored(_downward(edges), "component-edges")
    state = _digest(current)
    while state[0]:
        current = stored(_small_star(_large_star(current)), "component-edges")
        after = _digest(current)
        if after == state:
            break
        state = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger to its smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def linked_by_value(rows: DataFrame, node: str, value: str, parts: int = 64) -> DataFrame:
    """Edges that chain all nodes which share a value, in the form that :func:`connected_components` takes.

    Nodes of one value are dealt into ``parts`` groups.  Each node gets an edge to the
    smallest of its group, and that one an edge to the smallest of the value.  So a value that a
    third of all rows share is spread over many tasks and costs one edge a node, not one a pair.
    Rows with a NULL node or value link nothing.
    """
    part = F.pmod(F.xxhash64(node), F.lit(parts)).alias("part")
    pairs = rows.where(F.col(node).isNotNull() & F.col(value).isNotNull()).select(F.col(node).alias("node"), F.col(value).alias("value"), part)
    groups = pairs.groupBy("value", "part").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = groups.groupBy("value").agg(F.min("low").alias("lowest"), F.max("high").alias("highest")).where("lowest < highest")
    heads = groups.join(shared, "value").select(F.col("low").alias("a"), F.col("lowest").alias("b"))
    wide = groups.where("low < high").select("value", "part", "low")
    members = pairs.join(wide, ["value", "part"]).select(F.col("node").alias("a"), F.col("low").alias("b"))
    return heads.unionByName(members).where("a != b")
