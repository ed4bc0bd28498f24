"""Packing training examples under several limits at once: tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding
from tokenizers import Tokenizer

from roadlens.llm.byte_tokens import byte_encoder

#: Runs of anything but white space as Unicode defines it; the tokenizer drops white space and joins no tokens over it.
CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Controls at which Python splits, though they are no white space.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: A word of letters whose lower case is one letter each and which Unicode normalization leaves alone.
WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Such a word before an ASCII mark, between which the tokenizer always splits.
WORD_THEN_MARK = re.compile(rf"({WORD.pattern}+)([!-/:-@\[-^`{{-~].*)", re.DOTALL)
#: Stands for the end of a word; no word holds this character.
WORD_END = "\0"
#: Chunks whose ids are remembered, and the longest that is; together they bound the memory.
REMEMBERED, LONGEST_REMEMBERED = 1 << 20, 32
#: Examples, and their tokens, among which the next one for a sequence is chosen.
WINDOW_EXAMPLES, WINDOW_TOKENS = 256, 1 << 22
#: Pieces that leave a task together.
PIECES_AT_ONCE = 4096


def word_encoding(tokenizer_file: str) -> Encoding | None:
    """Merges the bytes of one lower-case word, closed by ``WORD_END``, several times faster than the tokenizers library.

    None unless the file is a byte-level BPE of lower-case words whose tokens are numbered in the order of the merges.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        held = json.load(file)
    model, steps = held["model"], json.dumps([held["normalizer"], held["pre_tokenizer"]])
    if model.get("end_of_word_suffix") != "</w>" or '"Lowercase"' not in steps or '"ByteLevel"' not in steps:
        return None
    end = WORD_END.encode()
    tokens = byte_encoder(tokenizer_file).ranks.items()
    ranks = {t[:-4] + end if t.endswith(b"</w>") else t: i for t, i in tokens}
    merged = [model["vocab"]["".join(m).replace(" ", "")] for m in model["merges"]]
    # Closing the last byte of a word must come before all merges.
    order = [max(ranks.get(bytes([b]) + end, len(ranks)) for b in range(256)), *merged]
    if order != sorted(order):
        return None
    return Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder(dict):
    """Ids of a text by a tokenizers file that drops white space, encoding every frequent chunk only once."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = word_encoding(tokenizer_file)

    def __missing__(self, chunk: str) -> bytes:
        parts = WORD_THEN_MARK.fullmatch(chunk)
        if parts:
            ids = self[parts[1]] + self[parts[2]]
        elif self.words and len(chunk) <= LONGEST_REMEMBERED and WORD.fullmatch(chunk):
            ids = array("I", self.words.encode_ordinary(chunk.lower() + WORD_END)).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as unsigned numbers of four bytes."""
        chunks = CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    """Tokens that are still to be placed; those from ``loss_from`` on bear loss."""

    key: object
    ids: np.ndarray
    loss_from: int
    start: int = 0

    @property
    def tokens(self) -> int:
        return len(self.ids) - self.start

    @property
    def loss_tokens(self) -> int:
        return len(self.ids) - max(self.start, self.loss_from)


#: A piece of an example: the example, where it starts and ends.
Piece = tuple[Example, int, int]


class SequencePacker:
    """Fills one sequence after another from a window of examples.

    The next example is the one among those that fit whole whose demands have the largest dot
    product with what the sequence still has room for, each counted in shares of its limit.  When
    none fits, the one that fills most of the room is cut.
    """

    def __init__(self, limits: Limits) -> None:
        self.limits = limits
        self.examples: list[Example] = []
        self.tokens = 0

    def add(self, example: Example) -> None:
        self.examples.append(example)
        self.tokens += example.tokens

    @property
    def full(self) -> bool:
        return len(self.examples) >= WINDOW_EXAMPLES or self.tokens >= WINDOW_TOKENS

    def next_sequence(self) -> list[Piece]:
        most = self.limits
        tokens = np.array([e.tokens for e in self.examples], dtype=np.int64)
        loss = np.array([e.loss_tokens for e in self.examples], dtype=np.int64)
        room, segments, loss_room, pieces = most.tokens, most.segments, most.loss_tokens, []
        taken: set[int] = set()
        while room and segments and len(taken) < len(tokens):
            # Every example is one segment, so segments weigh the same for all of them.
            gain = tokens * (room / most.tokens**2) + loss * (loss_room / most.loss_tokens**2)
            gain[(tokens > room) | (loss > loss_room)] = -1
            best = int(gain.argmax())
            length = int(tokens[best])
            if gain[best] < 0:
                longest = np.minimum(np.minimum(tokens, room), tokens - loss + loss_room)
                longest[list(taken)] = 0
                best = int(longest.argmax())
                length = int(longest[best])
                if not length:
                    break
            example = self.examples[best]
            pieces.append((example, example.start, example.start + length))
            loss_before = example.loss_tokens
            example.start += length
            room, segments, loss_room = room - length, segments - 1, loss_room - (loss_before - example.loss_tokens)
            # The rest of a cut example goes into another sequence.
            taken.add(best)
            tokens[best] = most.tokens + 1
        self.examples = [e for e in self.examples if e.tokens]
        self.tokens -= most.tokens - room
        return pieces


def without_padding(pieces: list[Piece], tokens: int) -> Iterator[list[Piece]]:
    """The sequence itself if it is full, else its tokens in sequences whose lengths are powers of two."""
    left = sum(end - start for _, start, end in pieces)
    if left == tokens:
        yield pieces
        return
    rest = pieces[::-1]
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            example, start, end = rest.pop()
            cut = min(end, start + room)
            part.append((example, start, cut))
            room -= cut - start
            if cut < end:
                rest.append((example, cut, end))
        yield part


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Place every example, closed by ``end_id``, in sequences that keep all ``limits``.

    An example is the text, after the prompt if ``prompt_col`` names one; the prompt's tokens bear no
    loss.  Examples are cut where that fills a sequence.  What cannot be filled, such as the last
    sequence of a task, is divided into sequences whose lengths are powers of two, which need no padding either.

    Returns one row per piece: ``id_col``, ``start`` (tokens of the example before it), ``length``,
    ``loss_tokens``, ``ids_crc32``, ``doc_tokens`` (of the whole example), ``sequence_id``, ``offset`` and, with
    ``with_ids``, the ``ids``.  Null and empty texts are the end id alone.  Repeated rows and ids are
    packed once each, other columns are not read, and an empty table packs to nothing.

    Every task packs the rows it reads, in one pass and with a window of bounded size, so nothing is
    shuffled and a lost task is simply run again.  Sequence ids are unique but have gaps.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit of a sequence must be at least 1")
    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(f"`{prompt_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), prompt.alias("prompt"), F.col(f"`{text_col}`").alias("text"))
    longs = ["start", "length", "loss_tokens", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    fields = [T.StructField("id", rows.schema["id"].dataType), *[T.StructField(n, T.LongType()) for n in longs]]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = chunk_encoder(tokenizer_file), SequencePacker(limits)
        numbers = count(TaskContext.get().partitionId() << 40)
        types = [pa.int64()] * len(longs) + ([pa.list_(pa.int32())] if with_ids else [])

        def packed_pieces() -> Iterator[tuple]:
            for part in without_padding(packer.next_sequence(), limits.tokens):
                offset, sequence = 0, next(numbers)
                for example, start, end in part:
                    ids, loss = example.ids[start:end], max(0, end - max(start, example.loss_from))
                    place = (start, end - start, loss, zlib.crc32(ids.tobytes()), len(example.ids), sequence, offset)
                    yield (example.key, *place, *([ids.astype(np.int32)] if with_ids else []))
                    offset += end - start

        def batch(found: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
            columns = zip(zip(*found, strict=True), [key_type, *types], strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=[f.name for f in fields])

        key_type, found, closing = pa.null(), [], array("I", [end_id]).tobytes()
        for read in batches:
            key_type = read.column(0).type
            for key, before, text in zip(*[c.to_pylist() for c in read.columns], strict=True):
                head = encoder.encode(before or "")
                ids = np.frombuffer(head + encoder.encode(text or "") + closing, dtype="<u4")
                packer.add(Example(key, ids, len(head) // 4))
                while packer.full:
                    found += packed_pieces()
            if found:
                yield batch(found, key_type)
                found = []
        while packer.examples:
            found += packed_pieces()
            if len(found) >= PIECES_AT_ONCE or not packer.examples:
                yield batch(found, key_type)
                found = []

    packed = rows.mapInArrow(pack, T.StructType(fields))
    return packed.withColumnRenamed("id", id_col)
