"""Packing tokenised documents into fixed-length sequences by length patterns."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.byte_tokens import byte_encoder
from roadlens.llm.storage import stored

PIECES = T.ArrayType(
    T.StructType(
        [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
)
#: Steps of the non-negative fit; its cost does not depend on the number of documents.
FIT_STEPS = 400
#: Shares of the fitted repeats that are tried.
SHARES_TAKEN = (1.0, 0.9, 0.5)
#: Pieces that are numbered together within one length.
PIECES_PER_BUCKET = 50_000


def pieces_of(ids: bytes, capacity: int, with_ids: bool) -> list[tuple]:
    """Cut one document's ids so that every piece but the first fills a sequence."""
    total = len(ids) // 4
    out, start = [], 0
    length = total % capacity or capacity
    while start < total:
        part = ids[4 * start : 4 * (start + length)]
        out.append((len(out), start, length, zlib.crc32(part), np.frombuffer(part, dtype="<i4").tolist() if with_ids else None))
        start, length = start + length, capacity
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document, closed by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, with ``with_ids``, the token ``ids``.  Only documents
    longer than a sequence are cut.  Null and empty texts are the end id alone; repeated
    rows are packed once each; other columns are not read; an empty table packs to nothing.

    Pieces are stored with their lengths.  Only the histogram of lengths, at most
    ``capacity`` numbers, reaches the driver, where :func:`plan_packing` decides what is
    packed with what.  Each piece then finds its place from its number among the
    pieces of its length.
    """

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        encoder = byte_encoder(tokenizer_file)
        ids = (np.array([*encoder.encode(t or ""), end_id], dtype="<u4") for t in texts)
        return pd.Series([pieces_of(i.tobytes(), capacity, with_ids) for i in ids], dtype=object)

    pieces = stored(docs.select(F.col(id_col).alias("_id"), F.inline(cut(F.col(text_col)))), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)
    numbered = _numbered(pieces, sum(counts.values()))
    placed = numbered.select("*", _place(plan)("length", "number").alias("_place"))
    columns = [F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in buckets so that a frequent length is shared out."""
    buckets = -(-total // PIECES_PER_BUCKET) or 1
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_bucket").orderBy("_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(within))
    return ranked.join(starts, ["length", "_bucket"]).withColumn("number", F.col("_start") + F.col("_rank") - 1)


@dataclass
class PackingPlan:
    """Where the n-th piece of a length goes: runs of consecutive sequences with one offset."""

    first_slot: np.ndarray  # by length
    slot: np.ndarray  # first slot of each run, rising
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _place(plan: PackingPlan) -> Callable:
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        slot = plan.first_slot[length.to_numpy()] + number.to_numpy()
        run = np.searchsorted(plan.slot, slot, side="right") - 1
        return pd.DataFrame({"sequence_id": plan.sequence[run] + slot - plan.slot[run], "offset": plan.offset[run]})

    return place


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Pack a histogram of lengths into few sequences.

    Patterns of up to three lengths that fill a sequence exactly are fitted to the
    histogram by non-negative least squares; the rounded repeats are taken as far as pieces
    last, and what is left is packed best fit, longest first.  Some histograms pack
    better when part of each repeat is left to the second step, so the shares of
    :data:`SHARES_TAKEN` are tried and the plan with the fewest sequences wins.
    """
    held = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        held[length] = n
    patterns = full_patterns(np.flatnonzero(held), capacity)
    repeats = fit_repeats(patterns, held) if len(patterns) else np.empty(0, dtype=np.int64)
    plans = [_take_patterns(patterns, np.floor(repeats * share).astype(np.int64), held, capacity) for share in SHARES_TAKEN]
    return _runs(min(plans, key=lambda groups: sum(n for _, n in groups)), capacity)


def _take_patterns(patterns: np.ndarray, repeats: np.ndarray, held: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Groups of equal sequences: their lengths and how many there are."""
    left, groups = held.copy(), []
    order = np.argsort(-repeats, kind="stable")
    for i in order[: np.count_nonzero(repeats)]:
        lengths = [int(x) for x in patterns[i] if x]
        n = min([int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in set(lengths))])
        if n > 0:
            groups.append((tuple(lengths), n))
            for x in lengths:
                left[x] -= n
    return groups + best_fit(left, capacity)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every choice of one to three of ``lengths``, repeats allowed, that adds up to ``capacity``; rows are padded by 0."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[ok], b[ok], c[ok]
    ok = present[a] & present[b] & present[c]
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Whole non-negative repeats whose lengths come close to ``counts`` in least squares.

    The multiplicative update keeps every repeat non-negative and never raises the error.
    Rounding carries each remainder on to the next pattern, so small repeats add up.
    """
    size = len(counts)
    goal = counts.astype(float)
    goal[0] = 0

    def project(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] = 0
        return x[patterns].sum(axis=1)

    repeats = np.full(len(patterns), goal.sum() / patterns.astype(bool).sum())
    wanted = project(goal)
    for _ in range(steps):
        made = sum(np.bincount(patterns[:, k], weights=repeats, minlength=size) for k in range(patterns.shape[1]))
        repeats *= wanted / np.maximum(project(made), 1e-12)
    total = np.floor(np.cumsum(repeats) + 0.5)
    return np.diff(total, prepend=0).astype(np.int64)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack counts of lengths, longest first, each into the fullest open sequences that still have room."""
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        n, space = int(left[length]), length
        while n > 0:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:
                room[capacity - length].append(((length,), n))
                # Sequences opened here have room for more of the same length when it is short.
                each = capacity // length
                if each > 1:
                    room[capacity - length].pop()
                    full, rest = divmod(n, each)
                    if full:
                        room[capacity - each * length].append(((length,) * each, full))
                    if rest:
                        room[capacity - rest * length].append(((length,) * rest, 1))
                break
            lengths, have = room[space].pop()
            take = min(n, have)
            if have > take:
                room[space].append((lengths, have - take))
            room[space - length].append(((*lengths, length), take))
            n -= take
            space = length
    return [group for groups in room for group in groups]


def _runs(groups: list[tuple[tuple[int, ...], int]], capacity: int) -> PackingPlan:
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for lengths, n in groups:
        offset = 0
        for length in lengths:
            runs[length].append((n, sequences, offset))
            offset += length
        sequences += n
    first_slot = np.zeros(capacity + 2, dtype=np.int64)
    slots, flat, at = [], [], 0
    for length, own in enumerate(runs):
        first_slot[length] = at
        for n, sequence, offset in own:
            slots.append(at)
            flat.append((sequence, offset))
            at += n
    table = np.array(flat, dtype=np.int64).reshape(-1, 2)
    return PackingPlan(first_slot, np.array(slots, dtype=np.int64), table[:, 0], table[:, 1], sequences)
