"""Linking the tokens that two tokenizers make of one text, by sparse matrix products over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadlens.llm.byte_tokens import byte_encoder
from roadlens.llm.storage import stored

#: Terms of a matrix product that are held before they are added up.
TERMS_AT_ONCE = 1 << 21
#: Characters that are aligned at once, of as many texts as hold them.
TEXT_AT_ONCE = 1 << 18
#: Links found in most documents are looked up in a table that every executor holds; it has fewer rows than this.
COMMON_LINKS = 200_000
NONE = np.empty(0, dtype=np.int64)

GROUPS, TEXT = "array<struct<a: array<int>, b: array<int>>>", "string"
ALIGNED = """n_a bigint, n_b bigint, n_groups bigint, groups {groups},
    links array<struct<a: int, b: int, pairs: bigint, shared_bytes: bigint>>"""


@dataclass
class Csr:
    """A sparse matrix: the columns and values of row i lie from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    columns: int

    @classmethod
    def from_entries(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int, columns: int) -> Csr:
        """Entries in any order; those at one place are added up."""
        place = row * columns + column
        if np.any(place[1:] < place[:-1]):
            order = np.argsort(place)
            place, value = place[order], value[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        value = np.add.reduceat(value, first) if len(first) else value
        row, column = np.divmod(place[first], columns)
        return cls(np.searchsorted(row, np.arange(rows + 1)), column, value, columns)

    def __matmul__(self, other: Csr) -> Csr:
        """Gustavson's product: row i adds up the other's rows that row i points at, each times its value."""
        terms = np.diff(other.start)[self.column]
        before = np.concatenate([[0], np.cumsum(terms)])
        rows, parts, top = len(self.start) - 1, [], 0
        while top < rows:
            limit = before[self.start[top]] + TERMS_AT_ONCE
            bottom = max(top + 1, int(np.searchsorted(before[self.start], limit, side="right")) - 1)
            own = slice(self.start[top], self.start[bottom])
            n, end = terms[own], before[self.start[bottom]]
            first = before[self.start[top]]
            source = np.repeat(other.start[self.column[own]] - (before[own] - first), n) + np.arange(end - first)
            row = np.repeat(np.repeat(np.arange(bottom - top), np.diff(self.start[top : bottom + 1])), n)
            value = np.repeat(self.value[own], n) * other.value[source]
            parts.append(Csr.from_entries(row, other.column[source], value, bottom - top, other.columns))
            top = bottom
        sizes = [NONE[:1], *[np.diff(p.start) for p in parts]]
        start = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return Csr(start, np.concatenate([NONE, *[p.column for p in parts]]), np.concatenate([NONE, *[p.value for p in parts]]), other.columns)

    @property
    def row(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))


@dataclass
class Alignment:
    """The tokens of one or more texts, one behind the other, and where both tokenizers end one at the same byte.

    Both cover the same bytes, so texts share no group.
    """

    a: np.ndarray
    b: np.ndarray
    a_size: np.ndarray
    b_size: np.ndarray

    def __post_init__(self) -> None:
        self.a_ends, self.b_ends = np.cumsum(self.a_size), np.cumsum(self.b_size)
        self.ends_a, self.ends_b = np.zeros((2, int(self.a_size.sum()) + 1), dtype=bool)
        self.ends_a[self.a_ends] = self.ends_b[self.b_ends] = True
        # The last token of each group; a token's group is the number of groups that end before it.
        self.a_last, self.b_last = self.ends_b[self.a_ends], self.ends_a[self.b_ends]
        self.a_group, self.b_group = _before(self.a_last), _before(self.b_last)
        self.groups = int(np.count_nonzero(self.a_last))

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of names that shares a group: the names, how many token pairs do, and the bytes these have in common.

        ``a`` and ``b`` name the tokens; those with one name are counted together.
        """
        a_names, a = np.unique(a, return_inverse=True)
        b_names, b = np.unique(b, return_inverse=True)
        # Bytes at which neither tokenizer begins a token have equal columns; they stand as one, which counts them.
        ends = np.flatnonzero(self.ends_a | self.ends_b)
        size = np.diff(ends, prepend=0)
        part = np.arange(len(ends))
        bytes_of_a = Csr.from_entries(a[_before(self.ends_a[ends])], part, np.ones_like(size), len(a_names), len(ends))
        b_of_bytes = Csr(np.arange(len(ends) + 1), b[_before(self.ends_b[ends])], size, len(b_names))
        overlap = bytes_of_a @ b_of_bytes
        groups_of_a = Csr.from_entries(a, self.a_group, np.ones_like(a), len(a_names), self.groups)
        b_of_groups = Csr.from_entries(self.b_group, b, np.ones_like(b), self.groups, len(b_names))
        shared = groups_of_a @ b_of_groups
        common = np.zeros(len(shared.column), dtype=np.int64)
        places = shared.row * len(b_names) + shared.column
        common[np.searchsorted(places, overlap.row * len(b_names) + overlap.column)] = overlap.value
        return a_names[shared.row], b_names[shared.column], shared.value, common

    def in_turn(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of the tokens when those of each group are listed together, A before B."""
        a_until, b_until = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (self.a_last, self.b_last))
        return np.arange(len(self.a)) + b_until[self.a_group], np.arange(len(self.b)) + a_until[self.b_group + 1]


def _before(marks: np.ndarray) -> np.ndarray:
    """The number of marks before each place."""
    return np.cumsum(marks) - marks


class TokenBytes:
    """The bytes of all tokens of a vocabulary, one behind the other."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self._start = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self._bytes[np.repeat(self._start[ids] - (ends - size), size) + np.arange(size.sum())]


class TokenAligner:
    """Encodes a text, with one leading space, by a byte-level BPE and by a sentencepiece model."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a = byte_encoder(byte_file, special=False)
        self.b = SentencePieceProcessor(model_file=piece_file)
        a_bytes = {i: token for token, i in self.a.ranks.items()}
        self.a_bytes = TokenBytes([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)])
        self.b_bytes = TokenBytes([self._piece(i) for i in range(self.b.get_piece_size())])
        self.a_size, self.b_size = self.a_bytes.size, self.b_bytes.size
        # Every id with what follows it in the text form of the groups.
        self.a_shown = [f"{i}{mark}" for i in range(len(self.a_size)) for mark in ",|"]
        self.shown = self.a_shown + [f"{i}{mark}" for i in range(len(self.b_size)) for mark in ",;"]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text; none if it is null or empty, or if a tokenizer changes its bytes.

        One tokenizer reads all texts before the other does, so that each keeps its tables in the processor's cache.
        """
        of_a = [self.a.encode_array(" " + text).astype(np.int64) if text else NONE for text in texts]
        of_b = [np.array(self.b.encode(text), dtype=np.int64) if text else NONE for text in texts]
        return [(a, b) if text and self._keep_bytes(text, a, b) else (NONE, NONE) for text, a, b in zip(texts, of_a, of_b)]

    def _keep_bytes(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        given = np.frombuffer(f" {text}".encode(), dtype=np.uint8)
        return np.array_equal(self.b_bytes.joined(b), given) and np.array_equal(self.a_bytes.joined(a), given)

    def groups_as_text(self, aligned: Alignment, tokens: np.ndarray) -> list[str]:
        """The groups of each text in one string, from the number of ``tokens`` of both kinds in each."""
        listed = np.empty(len(aligned.a) + len(aligned.b), dtype=np.int64)
        a, b = aligned.in_turn()
        listed[a] = 2 * aligned.a + aligned.a_last
        listed[b] = 2 * aligned.b + aligned.b_last + len(self.a_shown)
        parts = list(map(self.shown.__getitem__, listed.tolist()))
        ends = np.cumsum(tokens).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def token_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    return TokenAligner(byte_file, piece_file)


def _lists(sizes: np.ndarray, held: pa.Array) -> pa.Array:
    """A column of lists, from their sizes and what all of them hold."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), held)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", groups_as_text: bool = False) -> DataFrame:
    """Align the tokens (A) of a byte-level BPE file with those (B) of a sentencepiece model in every text.

    Returns one row per input row: ``id_col``; ``n_a`` and ``n_b``, its tokens; ``n_groups`` and ``groups``, the ids of both in
    the shortest stretches at whose ends both have a token end; and ``links``, every pair of ids with a token in one
    group: ``a``, ``b``, ``pairs`` (such pairs of tokens) and ``shared_bytes`` (bytes covered by both tokens).
    Both encode the text with one space before it; strings of special tokens are plain text.
    With ``groups_as_text`` the groups are one string such as ``5,7|3;9|4,4``, empty without tokens.

    Null and empty texts, and those whose bytes a tokenizer changes, have no tokens, groups or links.  Repeated rows
    are aligned each; other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(byte_file, piece_file)

        def batch(ids: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            n_a, n_b = (np.array([len(x[side]) for x in found]) for side in (0, 1))
            a, b = (np.concatenate([x[side] for x in found]) for side in (0, 1))
            aligned = Alignment(a, b, aligner.a_size[a], aligner.b_size[b])
            texts, many_a, many_b = np.arange(len(found)), len(aligner.a_size), len(aligner.b_size)
            text_of_a = np.repeat(texts, n_a)
            # Equal ids of different texts have different names, so that each text has its own links.
            a_names, b_names, pairs, common = aligned.links(text_of_a * many_a + a, np.repeat(texts, n_b) * many_b + b)
            if groups_as_text:
                groups = pa.array(aligner.groups_as_text(aligned, n_a + n_b), pa.string())
            else:
                sides = [(a, aligned.a_group), (b, aligned.b_group)]
                lists = [_lists(np.bincount(group, minlength=aligned.groups), pa.array(held, pa.int32())) for held, group in sides]
                groups = _lists(np.bincount(text_of_a[aligned.a_last], minlength=len(found)), pa.StructArray.from_arrays(lists, names=["a", "b"]))
            held = [pa.array(a_names % many_a, pa.int32()), pa.array(b_names % many_b, pa.int32()), pa.array(pairs), pa.array(common)]
            links = pa.StructArray.from_arrays(held, names=["a", "b", "pairs", "shared_bytes"])
            n_groups = pa.array(np.bincount(text_of_a[aligned.a_last], minlength=len(found)), pa.int64())
            columns = [ids, pa.array(n_a), pa.array(n_b), n_groups, groups, _lists(np.bincount(a_names // many_a, minlength=len(found)), links)]
            return pa.RecordBatch.from_arrays(columns, names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

        for read in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(read.column(1)):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= TEXT_AT_ONCE or i == read.num_rows - 1:
                    yield batch(read.column(0).slice(first, len(texts)), aligner.encode(texts))
                    texts, first, size = [], i + 1, 0

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {id_type}, {ALIGNED.format(groups=TEXT if groups_as_text else GROUPS)}").withColumnRenamed("id", id_col)


def count_links(links: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, from one row per document and pair.

    Returns ``a``, ``b``, ``docs`` and ``best``: whether no other ``b`` is linked to ``a`` in more documents.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame, row_col: str = "row", links_col: str = "links") -> DataFrame:
    """How common the links of each document are in the whole corpus.

    ``aligned`` is a stored table with a different ``row_col`` in every row.  Returns ``row_col``; ``n_best``, its
    links whose pair is the commonest of its A id, ties included; and ``count_sum``, over its links the documents
    that hold their pair.  Rows without links are left out.

    The pairs that most documents hold are looked up where the documents lie, since a join would gather them in a
    few tasks; no other pair can then make up more than a small part of the joined rows.
    """
    links = aligned.select(F.col(row_col).alias("row"), F.inline(links_col)).select("row", "a", "b", "pairs")
    counts = stored(count_links(links), "link-counts")
    edge = counts.orderBy(F.desc("docs")).limit(COMMON_LINKS).agg(F.count("*"), F.min("docs")).first()
    least = edge[1] if edge[0] == COMMON_LINKS else 0
    common = F.broadcast(counts.where(F.col("docs") > least))
    measures = [F.sum(F.when(F.col("best"), F.col("pairs")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("pairs")).alias("count_sum")]
    rated = links.join(common, ["a", "b"]).groupBy("row").agg(*measures)
    if least:
        rare = links.join(common, ["a", "b"], "left_anti").join(counts.where(F.col("docs") <= least), ["a", "b"])
        rated = rated.unionByName(rare.groupBy("row").agg(*measures)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rated.withColumnRenamed("row", row_col)
