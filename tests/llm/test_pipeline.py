"""The document pipeline, stage by stage, on a few made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark):
    words = ["lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor " + f"incididunt{i} " * 3 for i in range(20)]
    texts = [*words, words[0], "12345 67890", None, "", words[1] + " write to made.up@example.com"]
    clashing = ["node", "_language", "lang_pred", "lang_score", "_pass", "_position", "terms", "digest", "_id", "key", "row", "id", "tokens"]
    rows = [(i, t, "la", "s1" if i % 3 else "s2", len(t or ""), *["x"] * len(clashing)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clashing))
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert all(r[c] == "x" for r in docs.collect() for c in clashing)
    assert not {21, 22, 23} & set(kept["language"]) and 20 in kept["language"]
    assert 20 not in kept["near copies"] and 0 in kept["near copies"]
    assert not any("@" in t for t in kept["personal data"].values())
    assert set(kept["source mix"]) == set(kept["personal data"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(kept["source mix"])
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "")
    assert empty.count() == 0


def test_near_copies_without_an_id_or_with_a_shared_one(spark):
    """One row of each group stays, and no clean document is lost, whatever the ids are (rows are made up)."""
    clean = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(4)]
    rows = [(None, clean[0]), (None, clean[1]), (5, clean[2]), (5, clean[2]), (5, clean[3]), (7, clean[1]), (3, clean[3]), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near copies"](spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, clean[0]), (7, clean[1]), (5, clean[2]), (3, clean[3]), (8, "")], key=str)


def test_texts_that_fit_several_languages_are_kept(spark):
    """Three made-up languages that cannot be told apart."""
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(t, x) for t in ("lorem ipsum dolor", "De.") for x in ("l1", "l2", "l3")])]
    docs = spark.createDataFrame([*rows, (6, "12 34", "l1")], "doc_id long, text string, lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
