"""Operators on document tables, with hand-made rows: nulls, blanks, repeats, clashing columns, empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import queries
from roadlens.llm.cross_parse_language import SuffixAutomaton, identify_language, learn_languages
from roadlens.llm.disclosure import Disclosure, find_personal_data, remove_personal_data, revealing_terms
from roadlens.llm.divergence_rules import References, jensen_shannon, judge_by_divergence, learn_references
from roadlens.llm.licence_scan import find_licences, known_notices
from roadlens.llm.pairwise_quality import learn_quality, score_quality
from roadlens.llm.byte_tokens import byte_encoder
from roadlens.llm.pattern_packing import pack_documents, plan_packing
from roadlens.llm.simhash_groups import near_duplicate_groups, simhash
from roadlens.llm.temperature_mix import mix_sources
from roadlens.llm.text_profile import repeated_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, id string, component string, tokens string"


def table(spark, texts, langs=None, sources=None):
    """Documents with columns that clash with names the operators use inside."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t or ""), "x", "y", "z", "w") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_text(words: int, seed: int, alphabet: str = "abcdefgh") -> str:
    """Invented words, for the tests only."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words))


ODD = [None, "", " \n\t ", "1 2 3", "word", "word", "x" * 5000, "é ß 中文 \U0001f600", made_up_text(3000, 1)]


def test_repeated_words_equal_counting_every_window():
    rng = random.Random(3)
    for _ in range(200):
        words = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randint(0, 60))
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(covered)


def test_near_copies_are_grouped_like_comparing_all_pairs(spark):
    texts = [made_up_text(80, i) for i in range(20)]
    texts += [t + " extra" for t in texts[:10]] + [t.replace(" ", "  ", 3) for t in texts[:5]] + ODD
    rows = near_duplicate_groups(table(spark, texts)).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints == {i: simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in texts:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_large_buckets_are_compared_in_slices(spark, monkeypatch):
    monkeypatch.setattr("roadlens.llm.simhash_groups.CELL_ROWS", 8)
    texts = [made_up_text(300, 1) + f" end{i}" for i in range(60)]
    rows = near_duplicate_groups(table(spark, texts)).collect()
    monkeypatch.undo()
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(spark, texts)).collect()} == {
        r["doc_id"]: r["component_id"] for r in rows
    }


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [2, 3, 2, 2, 3, 4]
    automaton = SuffixAutomaton(text)
    real = {tuple(text[i:j]) for i in range(6) for j in range(i + 1, 7)}
    rng = random.Random(1)
    for word in [*real, *[tuple(rng.choices([2, 3, 4], k=rng.randint(1, 5))) for _ in range(200)]]:
        state = 0
        for c in word:
            state = automaton.next[state].get(c) if state is not None else None
        assert (state is not None) == (word in real)


def test_language_of_texts_not_seen_before(spark):
    langs = ["xx" if i % 2 else "yy" for i in range(60)]
    texts = [made_up_text(60, i, "abcdefg" if i % 2 else "efghijk") for i in range(60)]
    model = learn_languages(table(spark, [*texts, None, "un"], [*langs, "xx", None]))
    new = table(spark, [made_up_text(20, 900, "abcdefg"), made_up_text(20, 901, "efghijk"), *ODD])
    found = [(r["lang_pred"], r["lang_score"]) for r in identify_language(new, model).orderBy("doc_id").collect()]
    assert [x[0] for x in found[:6]] == ["xx", "yy", "und", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found)
    nothing = learn_languages(new.limit(0))
    assert {r["lang_pred"] for r in identify_language(new, nothing).collect()} == {"und"}


def test_divergence_verdicts(spark):
    good = [" ".join(["the of and to", made_up_text(6, i)] * 1) for i in range(2000)]
    good = [" ".join(good[i * 40 : i * 40 + 40]) for i in range(50)]
    junk = [re.sub(" ", "### ", good[0]), good[1].upper(), "same words " * 100]
    docs = table(spark, [*good, *junk, *ODD], [*["en"] * 50, *[None] * (3 + len(ODD))])
    rows = judge_by_divergence(docs, learn_references(docs)).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows[:53]] == [True] * 50 + [False] * 3
    assert rows[52]["base_failed"] and not rows[50]["base_failed"]
    assert all(r["base_failed"] for r in rows[53:61])
    alone = judge_by_divergence(docs, References()).orderBy("doc_id").collect()
    assert all(r["kept"] != r["base_failed"] for r in alone)
    assert jensen_shannon(np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([0.0, 1.0]))[0] == 1


def test_clean_texts_of_every_language_are_kept(spark):
    """70 large languages and a small one, each with its own common words (all invented)."""
    texts, langs = [], []
    for i in range(71):
        common = made_up_text(12, 5000 + i).split()
        rng = random.Random(i)
        for j in range(12 if i < 70 else 2):
            texts.append(" ".join(w for k in range(100) for w in (rng.choice(common), made_up_text(1, 1000 * i + 100 * j + k))))
            langs.append(f"l{i:02}")
    docs = table(spark, [*texts, "same words " * 100], [*langs, "l70"])
    references = learn_references(docs)
    assert references.languages == [f"l{i:02}" for i in range(70)]
    rows = judge_by_divergence(docs, references).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * len(texts) + [False]


def test_quality_of_held_out_texts(spark):
    texts = [made_up_text(60, i) + "." if i % 2 else made_up_text(60, i).replace(" ", " | ") for i in range(80)]
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, i % 2, "c") for i in range(40)] + [(3, None, "c"), (None, 1, "c")], "doc_id long, quality int, text string")
    rows = score_quality(docs, learn_quality(docs, labels)).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows[40:80]] == [i % 2 for i in range(40)]
    assert len(rows) == 80 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    untaught = score_quality(docs, learn_quality(docs, labels.limit(0)))
    assert untaught.select("score").distinct().count() == 1


# Made-up personal data.
PERSONAL = "Mail jo.doe+1@mail.example.com. or 10.0.0.255, 10.0.0.256; card 4111 1111-1111 1111 or 4111111111111112, call +1 (555) 010-9999."


def test_personal_data_spans(spark):
    docs = table(spark, [PERSONAL, "é\U0001f600 a@b.co_x@d.com 1.2.3.4.5.6.7.8", "9" * 30000 + "@" + "a." * 3000, *ODD])
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    found = [[(s["kind"], s["match"]) for s in r["personal"]] for r in rows]
    assert found[0] == [
        ("email", "jo.doe+1@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert [(s["start"], s["end"]) for s in rows[1]["personal"]] == [(3, 9), (9, 17), (18, 25), (26, 33)]
    assert all(not f for f in found[3:]) and all(not r["terms"] for r in rows)
    for r in rows[:2]:
        text = docs.where(F.col("doc_id") == r["doc_id"]).first()["text"]
        assert all(text[s["start"] : s["end"]] == s["match"] for s in r["personal"])


def test_personal_data_is_replaced(spark):
    docs = table(spark, [PERSONAL, *ODD])
    rows = remove_personal_data(docs).orderBy("doc_id").collect()
    assert rows[0]["text"] == "Mail [EMAIL]. or [IP], 10.0.0.256; card [CARD] or 4111111111111112, call [PHONE]."
    assert [r["text"] for r in rows[1:]] == ODD
    assert remove_personal_data(docs.limit(0)).columns == docs.columns


def test_terms_that_reveal_an_entity_are_removed(spark):
    # Made-up address; "zorro" stands only near it, "hello" everywhere.
    near = [f"hello {made_up_text(4, i)} zorro owner@example.org {made_up_text(4, 50 + i)}" for i in range(6)]
    docs = table(spark, [*near, *[f"hello {made_up_text(9, 100 + i)}" for i in range(200)], *[near[0]] * 5])
    terms = {r["term"]: r["told"] for r in revealing_terms(docs).collect()}
    assert set(terms) == {"zorro"} and terms["zorro"] > 0.95
    clean = remove_personal_data(docs).orderBy("doc_id").collect()
    assert "zorro" not in clean[0]["text"] and "hello" in clean[0]["text"]
    assert [s["kind"] for s in find_personal_data(docs).where("doc_id = 0").first()["terms"]] == ["removed"]
    general = remove_personal_data(docs, limits=Disclosure(remove=2)).where("doc_id = 1").first()["text"]
    assert "[TERM]" in general


@pytest.mark.parametrize("texts", [1, 2, 3])
def test_terms_beside_a_rare_entity_are_judged(spark, texts):
    # Made-up address and name; the words around them are common.
    near = [f"hello there {'again ' * i}zorro owner@example.org hello" for i in range(texts)]
    docs = table(spark, [*near, *[f"hello there again {made_up_text(9, 100 + i)}" for i in range(300)]])
    assert {r["term"] for r in revealing_terms(docs).collect()} == {"zorro"}
    assert not any("zorro" in r["text"] for r in remove_personal_data(docs).where(F.col("doc_id") < texts).collect())
    alone = table(spark, ["a word owner@example.org and owner@example.org"])
    assert remove_personal_data(alone).first()["text"] == "a word [EMAIL] and [EMAIL]"


def test_a_revealing_name_inside_the_address(spark):
    # Made-up name and address.
    near = [f"hello there {'again ' * i}zorro wrote: zorro@example.org, hello" for i in range(6)]
    docs = table(spark, [*near, *[f"hello there again wrote {made_up_text(9, 100 + i)}" for i in range(300)]])
    for limits, name in ((Disclosure(remove=0.8), ""), (Disclosure(remove=2), "[TERM]")):
        clean = remove_personal_data(docs, limits=limits).where("doc_id = 0").first()["text"]
        assert clean == f"hello there {name} wrote: [EMAIL], hello"


def test_licence_notices(spark):
    texts = ["Text\nReleased under the MIT License.\nmore", "Licensed under CC BY-NC 4.0.", "A licence to kill was never permission for this", *ODD]
    texts.append("long " * 3000 + "This work is licensed under the GNU General Public License, version 3." + " end" * 3000)
    rows = find_licences(table(spark, texts)).orderBy("doc_id", "line").collect()
    assert {(r["doc_id"], r["line"], r["licence"]) for r in rows[:2]} == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0")}
    assert [(r["doc_id"], r["licence"]) for r in rows[2:]] == [(len(texts) - 1, "GPL-3.0")]
    assert rows[0]["differences"] == [] and 0 < rows[0]["reduction"] < 1
    assert find_licences(table(spark, ["Released under the MIT License."]).limit(0)).count() == 0


def test_licence_notices_inside_prose(spark):
    """A notice is found whatever stands around it in its line (the prose is made up)."""
    notice = "Released under the MIT License."
    texts = [f"{made_up_text(n, n)} the {made_up_text(3, 1)} {notice} {made_up_text(n, n + 1)} license" for n in (4, 10, 50, 400)]
    texts.append(f"{texts[2]} Licensed under CC BY-NC 4.0. {made_up_text(50, 7)}")
    rows = find_licences(table(spark, texts)).orderBy("doc_id", "block").collect()
    assert [(r["doc_id"], r["block"], r["licence"]) for r in rows] == [*[(i, 0, "MIT") for i in range(5)], (4, 1, "CC-BY-NC-4.0")]
    assert all(r["differences"] == [] for r in rows) and rows[3]["notice_text"] == notice[:-1]


def test_whole_licences_and_their_changed_clauses(spark):
    whole = {name: texts[-1] for name, texts in known_notices().items() if len(texts[-1]) > 1000}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"} <= set(whole)
    names = sorted(whole)
    wrapped = [made_up_text(30, i) + "\n" + re.sub(r"((?:\S+\s+){9})", r"\1\n", whole[name]) for i, name in enumerate(names)]
    changed = whole["MIT"].replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS PROVIDED")
    rows = find_licences(table(spark, [*wrapped, changed])).orderBy("doc_id", "line").collect()
    assert [(r["doc_id"], r["licence"]) for r in rows] == [*enumerate(names), (len(names), "MIT")]
    assert all(r["line"] == 1 and r["differences"] == [] for r in rows[:-1])
    assert sorted(rows[-1]["differences"]) == sorted("+" + w for w in "the software shall be used for good not evil".split())


def test_mix_reads_every_row_and_repeats_rare_sources(spark):
    sources = ["big"] * 300 + ["small"] * 30 + [None] * 10
    docs = table(spark, [made_up_text(20, i) for i in range(340)], sources=sources)
    rows = mix_sources(docs, max_repeats=2.0, block_tokens=100).collect()
    read = Counter(r["doc_id"] for r in rows)
    assert set(read) == set(range(340)) and all(read[i] == 1 for i in range(300))
    assert 40 < sum(read[i] for i in range(300, 340)) <= 80
    assert all(0 <= r["_position"] <= 1 for r in rows)
    budget = mix_sources(docs, budget_tokens=2000, max_repeats=4.0, block_tokens=100).collect()
    assert 2000 <= 20 * len(budget) <= 2000 + 3 * 20
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_meets_an_entropy(spark):
    docs = table(spark, ["a b c d"] * 160, sources=["big"] * 128 + ["small"] * 32)
    rows = mix_sources(docs, budget_tokens=64_000, max_repeats=None, least_entropy=0.9, block_tokens=40).collect()
    share = sum(r["source"] == "small" for r in rows) / len(rows)
    assert abs(-share * np.log2(share) - (1 - share) * np.log2(1 - share) - 0.9) < 0.01


def test_packing_is_an_exact_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = queries.tokenizer_file()
    known = tokenizers.Tokenizer.from_file(file)
    texts = [*ODD, "a  b\r\n\n c d <|endoftext|> it's", *[made_up_text(3 * i, i) for i in range(120)]]
    rows = pack_documents(table(spark, texts), file, capacity=256, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids[:-1] == byte_encoder(file).encode(text or "")
        assert all(r["length"] == 256 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    assert pack_documents(table(spark, ["x"]).limit(0), file).count() == 0


def test_packing_plans_stay_close_to_the_bound():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 1025, 50_000), rng.geometric(0.01, 50_000).clip(1, 1024), np.full(999, 300)):
        counts = Counter(lengths.tolist())
        least = -(-lengths.sum() // 1024) if len(counts) > 1 else 333
        assert least <= plan_packing(counts, 1024).sequences <= 1.01 * least


def test_fold_of_held_out_rows_depends_on_the_id(spark, data_dir):
    rows = queries.document_languages(spark, str(data_dir / "sf0.001")).collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert os.environ["TOKENIZER_DIR"]


def test_a_shared_header_in_another_language_does_not_mislead(spark):
    """Invented languages; every text opens with the same 300 characters of a third one."""
    header = made_up_text(80, 77, "xyzuvw")[:300] + "\n"
    texts = [header + made_up_text(200, i, "abcdefg" if i % 2 else "efghijk") for i in range(60)]
    model = learn_languages(table(spark, texts, ["xx" if i % 2 else "yy" for i in range(60)]))
    new = table(spark, [made_up_text(12, 900 + i, "abcdefg" if i % 2 else "efghijk") for i in range(40)])
    rows = identify_language(new, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["xx" if i % 2 else "yy" for i in range(40)]


def test_every_part_of_the_mix_holds_each_source_by_weight(spark):
    sources = ["big"] * 6000 + ["middle"] * 3000 + [f"small {i}" for i in range(1000)]
    docs = table(spark, ["a b c"] * 10_000, sources=sources)
    rows = mix_sources(docs, max_repeats=2.0, block_tokens=100).select("source", "_position", "_pass", "doc_id").collect()
    for name in ("big", "middle", "small"):
        own = [r["_position"] for r in rows if r["source"].startswith(name)]
        tenths = Counter(int(min(p, 0.999999) * 10) for p in own)
        assert all(abs(tenths[i] - len(own) / 10) < 0.1 * len(own) / 10 + 3 * (len(own) / 10) ** 0.5 for i in range(10))
    order = {n: [r["doc_id"] for r in sorted(rows, key=lambda r: r["_position"]) if r["_pass"] == n and r["source"] == "middle"] for n in (0, 1)}
    assert order[0][: len(order[1])] != order[1]


def test_thin_evidence_changes_only_texts_with_the_entity(spark):
    """A made-up name that stands beside a made-up address once, and one that does so in five surroundings."""
    near = ["hello there thinly jo@example.org hello there", *[f"hello {made_up_text(3, 40 + i)} thickly al@example.org there" for i in range(5)]]
    far = ["hello thinly there again", "hello thickly there again"]
    docs = table(spark, [*near, *far, *[f"hello there again {made_up_text(9, 100 + i)}" for i in range(400)]])
    texts = [r["text"] for r in remove_personal_data(docs).orderBy("doc_id").collect()]
    assert "thinly" not in texts[0] and texts[6] == far[0]
    assert not any("thickly" in t for t in texts)
    assert texts[8:] == [r["text"] for r in docs.where("doc_id >= 8").orderBy("doc_id").collect()]


def test_spans_of_a_long_log_equal_plain_patterns(spark):
    """Made-up addresses, more than fit into one block."""
    text = " ".join(f"é10.{i % 300}.7.{i % 256} u{i}@example.org" for i in range(3000))
    found = find_personal_data(table(spark, [text])).first()["personal"]
    expected = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    expected += [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(x) < 256 for x in m.group().split("."))]
    assert [(s["start"], s["end"]) for s in found] == sorted(expected)
