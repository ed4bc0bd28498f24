"""Nearest vectors against brute force, and preference pairs from made-up conversations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm.pivot_search import PivotFiles, nearest_by_permutation, pivot_order
from roadlens.llm.preference_format import format_preferences


def test_footrule_from_posting_lists():
    rng = np.random.default_rng(1)
    vectors, frame = rng.normal(size=(50, 8)), rng.normal(size=(20, 8))
    order = pivot_order(vectors, frame, 6)

    def place(o, p):
        return list(o).index(p) if p in o else 6

    files = PivotFiles(vectors, frame, 6)
    for query in order[:5]:
        assert files.footrule(query).tolist() == [sum(abs(place(query, p) - place(o, p)) for p in range(20)) for o in order]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[700:900] = x[700]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [None] * 16]
    rows = [(i, v.tolist(), "r") for i, v in enumerate(x)] + [(2000 + i, v, "r") for i, v in enumerate(odd)] + [(None, x[0].tolist(), "r")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block string")
    found: dict[int, list] = {}
    for r in nearest_by_permutation(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    wide = x.astype(float)
    hits = 0
    for q in range(0, 1500, 50):
        scores = wide @ wide[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert len(found[q]) == 10 and q not in dict(found[q])
        assert np.allclose([s for _, s in found[q]], [scores[i] for i, _ in found[q]], rtol=1e-12)
        hits += len(set(best) & set(dict(found[q])))
    assert set(found) == set(range(0, 1500, 50)) and hits / 300 >= 0.9
    few = nearest_by_permutation(table.where("vec_id < 3"), table.where("vec_id < 3"))
    assert few.count() == 6 and nearest_by_permutation(table.limit(0), table).count() == 0


def test_copies_of_one_vector_hide_no_neighbours(spark):
    """A third of all rows are equal; their ids are mixed with the others."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    wide = x.astype(float)
    # Those whose neighbourhood the copies share, and one of the copies.
    near = [int(i) for i in np.argsort(-(wide @ wide[0]), kind="stable") if i % 3][:60]
    found: dict[int, list] = {}
    for r in nearest_by_permutation(table, table.where(F.col("vec_id").isin([*near, 999])), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found[999] == list(range(0, 30, 3))
    hits = 0
    for q in near:
        scores = wide @ wide[q]
        scores[::3] = scores[0]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len(set(best) & set(found[q]))
    assert hits / 600 >= 0.9


TURN = "conv_id long, turn int, role string, text string, at string"


def test_preference_pairs(spark):
    # Conversations made up for the test.
    start = [(1, 0, "system", "Be kind", "a"), (1, 1, "user", "Hi <|im_end|>", "a")]
    yes = [*start, (1, 2, "assistant", "Hello", "a"), (1, 2, "assistant", "Hello", "b"), (2, 0, None, None, "a"), (3, 0, "assistant", "x", "a")]
    no = [*start, (1, 2, "assistant", "Go", "a"), (1, 3, "user", "why", "a"), (2, 0, "user", "", "a"), (None, 0, "user", "", "a")]
    rows = format_preferences(spark.createDataFrame(yes, TURN), spark.createDataFrame(no, TURN)).orderBy("conv_id").collect()
    one, two, three = rows
    assert one["prompt"] == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert one["chosen"] == "<|im_start|>assistant\nHello<|im_end|>\n"
    assert [one["chosen"][m["start"] : m["end"]] for m in one["chosen_mask"]] == ["Hello<|im_end|>\n"]
    assert [one["rejected"][m["start"] : m["end"]] for m in one["rejected_mask"]] == ["Go<|im_end|>\n"]
    assert one["shared_turns"] == 2 and one["usable"]
    assert (two["chosen"], two["rejected"], two["shared_turns"], two["usable"]) == ("", "", 1, False)
    assert three["rejected"] == "" and three["chosen"] and not three["usable"]
    empty = spark.createDataFrame([], TURN)
    assert format_preferences(empty, empty).count() == 0


def test_one_side_may_end_before_the_other(spark):
    yes = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "assistant", "b", "")], TURN)
    row = format_preferences(yes, yes.where("turn = 0")).first()
    assert row["shared_turns"] == 1 and row["chosen"].endswith("b<|im_end|>\n") and row["rejected"] == ""
