"""Near-duplicate groups by SimHash fingerprints and shared bit blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.storage import stored
from roadlens.operators.components import connected_components

WORD = re.compile(r"[^ \t-\r]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Rows of one bit-block bucket that a single task compares with each other.
CELL_ROWS = 2048


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words."""
    words = WORD.findall(text.translate(LOWER)) if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int):
    """Fingerprints of a text column as signed longs."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        made = np.fromiter((simhash(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(made.view(np.int64))

    return fingerprints(F.col(text))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group texts whose fingerprints are chained by at most ``max_distance`` differing bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest id of the group), one row per input row; other columns of ``docs`` are
    not read.  Null, empty and blank texts have fingerprint zero and are linked like
    any other; a null id joins no group.  An empty table gives an empty result.

    Equal fingerprints collapse first, so exact copies never meet in a join.  The
    distinct ones are cut into more blocks than bits may differ; close pairs agree on
    at least the spare blocks, so every choice of spare blocks is a bucket key.
    Buckets are compared inside tasks and return only a spanning tree of their links;
    buckets over ``CELL_ROWS`` are dealt out as pairs of slices to several tasks.
    """
    prints = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), fingerprint_column(text_col, shingle_words).alias("print")), "fingerprints"
    )
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = _links(distinct, _block_count(distinct.count(), max_distance), max_distance)
    groups = connected_components(links)
    owner = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(owner, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _block_count(fingerprints: int, max_distance: int) -> int:
    """Fewest blocks at which a bucket of unrelated fingerprints holds less than one other on average."""
    blocks = max_distance + 2
    while blocks < max_distance + 6 and fingerprints > 2 ** (BITS * (blocks - max_distance) / blocks):
        blocks += 1
    return blocks


def block_masks(blocks: int, spare: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of ``spare`` of the ``blocks`` slices of 64 bits."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    slices = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.array(sum(chosen), dtype=np.uint64).view(np.int64)) for chosen in combinations(slices, spare)]


def _links(distinct: DataFrame, blocks: int, max_distance: int) -> DataFrame:
    masks = block_masks(blocks, blocks - max_distance)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    rows = distinct.where("first is not null").select("first", "print", F.explode(keys).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > CELL_ROWS)
    slices = F.ceil(F.col("count") / (CELL_ROWS // 2))
    own = F.pmod(F.xxhash64("print"), slices)
    other = F.explode(F.expr("filter(sequence(0L, slices - 1), x -> x != own)"))
    shared = rows.join(large, "bucket").select("first", "print", "bucket", slices.alias("slices"), own.alias("own"))
    shared = shared.select("first", "print", "bucket", "own", other.alias("other")).select(
        "first", "print", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")
    )
    small = rows.join(large.select("bucket"), "bucket", "left_anti").select("first", "print", "bucket")
    cells = small.unionByName(shared).repartition("bucket").sortWithinPartitions("bucket")
    return cells.mapInArrow(_compare(max_distance), "a long, b long")


def _compare(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, dtype=np.int64)] * 3
        for batch in batches:
            now = [np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("first", "print", "bucket"), strict=True)]
            cut = int(np.searchsorted(now[2], now[2][-1])) if len(now[2]) else 0
            kept = [x[cut:] for x in now]
            yield from _linked(*[x[:cut] for x in now], max_distance)
        yield from _linked(*kept, max_distance)

    return compare


def _linked(first: np.ndarray, prints: np.ndarray, bucket: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Edges from each row to the root of its linked set, within buckets that lie together."""
    root = np.arange(len(first))
    left, step = np.arange(len(first)), 0
    while True:
        step += 1
        left = left[left + step < len(first)]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= max_distance]
        close = close[root[close] != root[close + step]]
        for i in close.tolist():
            a, b = _find(root, i), _find(root, i + step)
            root[max(a, b)] = min(a, b)
        if len(close):
            while (root != (up := root[root])).any():
                root = up
    own = np.flatnonzero(root != np.arange(len(root)))
    if len(own):
        yield pa.RecordBatch.from_arrays([pa.array(first[own]), pa.array(first[root[own]])], names=["a", "b"])


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)
