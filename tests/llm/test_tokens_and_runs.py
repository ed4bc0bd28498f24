"""Periodic runs, token links and packing under several limits, each against a brute-force version."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlens.llm import token_alignment
from roadlens.llm.byte_tokens import LONG_BLANKS, byte_encoder
from roadlens.llm.periodic_runs import find_runs, lyndon_array, text_runs
from roadlens.llm.queries import tokenizer_file
from roadlens.llm.token_alignment import align_tokens, rate_links, token_aligner
from roadlens.llm.vector_packing import ChunkEncoder, Limits, pack_examples
from tests.llm.test_documents import ODD, made_up_text, table


def runs_by_comparing(words: list[str], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for p in range(1, n // least_periods + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            own = words[start : end + p]
            if len(own) >= max(least_words, least_periods * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((start, len(own), p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_are_the_longest():
    rng = random.Random(1)
    for _ in range(500):
        s = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 14))
        longest = [max(n for n in range(1, len(s) - i + 1) if all(s[i : i + n] < s[i + k : i + n] for k in range(1, n))) for i in range(len(s))]
        assert lyndon_array(s) == longest


def test_runs_equal_comparing_every_period():
    rng = random.Random(2)
    for _ in range(1500):
        words: list[str] = []
        while len(words) < 60:
            passage = rng.choices("abc", k=rng.randint(1, 6))
            words += (passage * 9)[: rng.randint(1, 40)] if rng.random() < 0.6 else passage
        least, periods = rng.choice([(24, 3), (6, 3), (5, 4)])
        assert text_runs(words, least, periods) == runs_by_comparing(words, least, periods)


def test_repeated_passages_are_collapsed(spark):
    texts = [*ODD, "start " + "la di da " * 9 + "end", ("x " * 30 + "y ") * 3, "so " * 200_000]
    rows = {r["doc_id"]: r for r in find_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        assert [tuple(r) for r in rows[i]["runs"]] == runs_by_comparing(words, 24, 3)
    assert rows[len(ODD)]["collapsed"] == "start la di da end" and tuple(rows[len(ODD)]["strongest"]) == (1, 27, 3)
    assert len(rows[len(ODD) + 1]["runs"]) == 4 and rows[len(ODD) + 1]["strongest"]["start"] == 0
    assert rows[len(texts) - 1]["collapsed"] == "so" and rows[0]["collapsed"] == "" and rows[0]["strongest"] is None
    assert find_runs(table(spark, ["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError, match="three periods"):
        find_runs(table(spark, ["x"]), least_periods=2)


BLANKS = " " * (2 * LONG_BLANKS)


@pytest.mark.parametrize("text", [BLANKS, "\n" * (2 * LONG_BLANKS), f"prose{BLANKS}\tgoes on", "a<|endoftext|>b" + BLANKS])
def test_long_blanks_have_the_ids_of_the_tokenizer(text):
    known = Tokenizer.from_file(tokenizer_file())
    for special in (True, False):
        known.encode_special_tokens = not special
        assert byte_encoder(tokenizer_file(), special).encode(text) == known.encode(text, add_special_tokens=False).ids


def test_millions_of_blanks_in_prose():
    text = "some\tprose" + " " * 2_500_000 + "\n\t" * 1_250_000 + "goes on"
    assert byte_encoder(tokenizer_file()).encode(text) == Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids


def linked_by_counting(text: str | None) -> tuple[list, Counter, Counter]:
    """Groups, linked pairs and common bytes of one text, token by token."""
    aligner = token_aligner(tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    known = Tokenizer.from_file(tokenizer_file())
    known.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    groups, pairs, common = [], Counter(), Counter()
    ends: list[dict[int, tuple[int, int]]] = []
    for ids, size in ((known.encode(" " + text, add_special_tokens=False).ids, aligner.a_size), (pieces.encode(text), aligner.b_size)) if text else ():
        at, own = 0, {}
        for i in ids:
            own[at + int(size[i])] = (i, at)
            at += int(size[i])
        ends.append(own)
    start = 0
    for end in sorted(ends[0].keys() & ends[1].keys()) if text else ():
        a, b = ([(i, s, e) for e, (i, s) in own.items() if start < e <= end] for own in ends)
        groups.append(([x[0] for x in a], [x[0] for x in b]))
        for i, s, e in a:
            for j, t, f in b:
                pairs[i, j] += 1
                common[i, j] += max(0, min(e, f) - max(s, t))
        start = end
    return groups, pairs, common


def test_token_links_equal_comparing_all_tokens(spark, monkeypatch):
    texts = [*ODD, "<s> it's</s> <|endoftext|>  \r\n\t 12345 ====", "Übergrößenträger naïve 東京 ​", *[made_up_text(40, i) for i in range(30)]]
    docs = table(spark, texts)
    found = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in found.collect()}
    shown = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), groups_as_text=True)
    as_text = {r["doc_id"]: r["groups"] for r in shown.collect()}
    per_doc, docs_with = {}, Counter()
    for i, text in enumerate(texts):
        groups, pairs, common = linked_by_counting(text)
        assert [(g["a"], g["b"]) for g in rows[i]["groups"]] == groups
        assert as_text[i] == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups) and rows[i]["n_groups"] == len(groups)
        assert {(x["a"], x["b"]): (x["pairs"], x["shared_bytes"]) for x in rows[i]["links"]} == {k: (n, common[k]) for k, n in pairs.items()}
        assert (rows[i]["n_a"], rows[i]["n_b"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        per_doc[i] = pairs
        docs_with.update(pairs.keys())
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in docs_with.items():
        best[a] = max(best[a], n)
    expected = {
        i: (sum(n for k, n in pairs.items() if docs_with[k] == best[k[0]]), sum(n * docs_with[k] for k, n in pairs.items()))
        for i, pairs in per_doc.items()
        if pairs
    }
    for common_links in (200_000, 20):  # all links in the common table, and nearly none
        monkeypatch.setattr(token_alignment, "COMMON_LINKS", common_links)
        rated = rate_links(found.withColumnRenamed("doc_id", "row")).collect()
        assert {r["row"]: (r["n_best"], r["count_sum"]) for r in rated} == expected
    assert align_tokens(docs.limit(0), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).count() == 0


def checked_sequences(rows, examples: dict[int, list[int]], limits: Limits) -> dict[int, list]:
    """Every id lies in exactly one piece, pieces leave no gap, and no limit is broken."""
    placed: dict[int, list] = defaultdict(list)
    sequences: dict[int, list] = defaultdict(list)
    for r in rows:
        placed[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert placed.keys() == examples.keys()
    for i, ids in examples.items():
        own = sorted(placed[i], key=lambda r: r["start"])
        assert [x for r in own for x in r["ids"]] == ids and all(r["doc_tokens"] == len(ids) for r in own)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) for r in own)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == limits.tokens or at & (at - 1) == 0
        assert at <= limits.tokens and len(pieces) <= limits.segments and sum(r["loss_tokens"] for r in pieces) <= limits.loss_tokens
    return sequences


def test_examples_are_packed_whole_and_without_padding(spark):
    file = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    texts = [*ODD, "Á don't.  <|endoftext|>x\x1cy z, É'S (ok). e.g.̸", *[made_up_text(7 * i, i) for i in range(150)]]
    docs = table(spark, texts)
    examples = {i: [*known.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for limits in (Limits(512, 64, 512), Limits(512, 2, 100), Limits(64, 1, 1)):
        rows = pack_examples(docs, file, limits=limits, with_ids=True).collect()
        sequences = checked_sequences(rows, examples, limits)
        if limits.segments > 2:
            assert len(sequences) <= sum(map(len, examples.values())) / 512 + 10 * docs.rdd.getNumPartitions()
    assert pack_examples(docs.limit(0), file).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(docs, file, limits=Limits(0))


def test_prompts_bear_no_loss(spark):
    """Prompts and answers are made up."""
    file = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    rows = [(i, made_up_text(5 * (i % 40), i), made_up_text(i % 9, i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    limits = Limits(256, 16, 64)
    packed = pack_examples(docs, file, prompt_col="prompt", limits=limits, with_ids=True).collect()
    parts = {i: [known.encode(t, add_special_tokens=False).ids for t in (p, x)] for i, p, x in rows}
    checked_sequences(packed, {i: [*p, *x, 1] for i, (p, x) in parts.items()}, limits)
    assert sum(r["loss_tokens"] for r in packed) == sum(len(x) + 1 for _, x in parts.values())


def test_repeated_rows_and_ids_are_each_packed(spark):
    docs = table(spark, ["one two three"] * 50).withColumn("doc_id", F.lit(None).cast("long"))
    rows = pack_examples(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert sum(r["length"] for r in rows) == 200 and {r["doc_id"] for r in rows} == {None}


def test_plain_words_are_merged_without_the_tokenizers_library():
    """The words are made up."""
    file, rng = tokenizer_file("word_bpe_49k.json"), random.Random(8)
    known, encoder = Tokenizer.from_file(file), ChunkEncoder(file)
    texts = [" ".join("".join(rng.choices("etaoinsrhlduETAßéÉÿÀ", k=rng.randint(1, 32))) for _ in range(50)) for _ in range(100)]
    encoder.tokenizer = None
    assert all(list(memoryview(encoder.encode(t)).cast("I")) == known.encode(t, add_special_tokens=False).ids for t in texts)
