"""Approximate nearest neighbours by the order in which vectors see shared pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

#: Different vectors indexed together by one task, and queries that meet them at once.
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 16384


def nearest_by_permutation(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = 512,
    prefix: int = 64,
    rerank_share: float = 0.15,
    rerank_least: int = 400,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, other than the query's own row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first with
    ties to the smaller id.  Both tables need ``id_col`` and ``vector_col``; other columns
    are not read.  Rows with a null id, a null or zero vector, null or non-finite
    components, or another length than most vectors take no part.  With fewer candidates
    than ``k`` all are returned; an empty table gives an empty result.

    Equal vectors are indexed once, with the ``k + 1`` smallest ids that have them, so
    copies take no room from other neighbours.  A sample of at most ``pivots`` different
    vectors is the frame of reference.  Every vector is
    represented by its ``prefix`` nearest pivots in order, and posted under each of them
    with its position.  A query reads the posting lists of its own pivots, which gives the
    footrule distance to every posted vector; the closest ``rerank_share`` of each block,
    ``rerank_least`` over all blocks at least, are ranked again by their exact inner products.
    """
    usable = _usable(vectors, id_col, vector_col)
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size, rows = (common["n"], common["count"]) if common else (0, 0)
    usable = stored(_different(usable.where(F.size("vector") == size), k + 1, _blocks(rows)), "different-vectors")
    total = usable.count()
    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == size)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    frame = np.array([r["vector"] for r in sample], dtype=np.float64).reshape(len(sample), size)
    blocks = _blocks(total)
    query_blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    share = min(1.0, max(rerank_share, rerank_least / max(total, 1)))
    rows = usable.withColumn("block", _one_of(blocks)).withColumn("asked", _each_of(query_blocks))
    asked = asked.withColumn("block", _each_of(blocks)).withColumn("asked", _one_of(query_blocks))
    found = (
        rows.groupBy("block", "asked")
        .cogroup(asked.groupBy("block", "asked"))
        .applyInArrow(_search(frame, k, min(prefix, len(sample)), share), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _blocks(rows: int) -> int:
    return -(-rows // ROWS_PER_BLOCK) or 1


def _different(rows: DataFrame, most: int, parts: int) -> DataFrame:
    """Each vector once, with its smallest id and its ``most`` smallest ids in order.

    The ids of a vector are first gathered in parts of bounded size, so a frequent vector never meets in one task.
    """
    some = rows.groupBy("vector", _one_of(parts).alias("part")).agg(F.slice(F.array_sort(F.collect_set("id")), 1, most).alias("ids"))
    every = some.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))
    return every.select(F.col("ids")[0].alias("id"), "ids", "vector")


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.where(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def pivot_order(vectors: np.ndarray, frame: np.ndarray, prefix: int) -> np.ndarray:
    """For each vector the numbers of its ``prefix`` nearest pivots, nearest first."""
    return np.argsort(-(vectors @ frame.T), axis=1, kind="stable")[:, :prefix]


class PivotFiles:
    """Posting lists of one block: under each pivot, the rows that see it early and at which position."""

    def __init__(self, vectors: np.ndarray, frame: np.ndarray, prefix: int) -> None:
        order = pivot_order(vectors, frame, prefix)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.rows, self.positions = np.divmod(by_pivot, prefix)
        self.ends = np.cumsum(np.bincount(order.ravel(), minlength=len(frame)))
        self.size, self.prefix = len(vectors), prefix

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every row to a query's pivot order; pivots outside a prefix count as just behind it.

        Two prefixes without a shared pivot are ``prefix * (prefix + 1)`` apart; a pivot at
        positions i and j brings them closer by twice ``prefix - max(i, j)``.
        """
        spans = [slice(self.ends[p - 1] if p else 0, self.ends[p]) for p in order]
        rows = np.concatenate([self.rows[s] for s in spans])
        gain = np.concatenate([self.prefix - np.maximum(self.positions[s], i) for i, s in enumerate(spans)])
        closer = np.bincount(rows, weights=gain, minlength=self.size)
        return self.prefix * (self.prefix + 1) - 2 * closer


def _search(frame: np.ndarray, k: int, prefix: int, share: float):
    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        query_ids = np.empty(0, "i8")
        if len(rows) and len(asked):
            first, vectors = _arrays(rows, frame.shape[1])
            ids = rows["ids"].combine_chunks()
            ids, copies = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
            ends = np.cumsum(copies)
            query_ids, query_vectors = _arrays(asked, frame.shape[1])
            files = PivotFiles(vectors, frame, prefix)
            keep = min(len(first), max(k + 1, int(np.ceil(share * len(first)))))
            for query, vector, order in zip(query_ids, query_vectors, pivot_order(query_vectors, frame, prefix), strict=True):
                near = np.argpartition(files.footrule(order), keep - 1)[:keep]
                scores = vectors[near] @ vector
                # One vector more than asked for, since the query's own may have no other id.
                best = np.lexsort((first[near], -scores))[: k + 1]
                own = np.concatenate([ids[ends[i] - copies[i] : ends[i]] for i in near[best]])
                scores = np.repeat(scores[best], copies[near[best]])
                own, scores = own[own != query], scores[own != query]
                best = np.lexsort((own, -scores))[:k]
                found.append((own[best], scores[best]))
        asked_by = np.repeat(query_ids, [len(own) for own, _ in found])
        own, scores = (np.concatenate(x) for x in zip((np.empty(0, "i8"), np.empty(0, "f8")), *found, strict=True))
        return pa.table({"query_id": asked_by, "vec_id": own, "score": scores})

    return search


def _arrays(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), flat.astype(np.float64).reshape(-1, size)
