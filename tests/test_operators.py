"""Operators against brute-force versions on small random tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from roadlens.operators.frequent import keep_frequent_values, most_frequent
from roadlens.operators.joins import anti_join, fanout_counts, semi_join, total_fanout
from roadlens.operators.ranking import rank_band, top_per_group
from roadlens.operators.topk import numbered_top_n, top_k
from roadlens.plans import breakdowns
from tests import rows as made

KEYED = StructType(
    [
        StructField("CRASH_ID", LongType()),
        StructField("UNIT_NBR", IntegerType()),
        StructField("attr", StringType()),
    ]
)


def random_side(spark, seed, n, keys=6, attrs=("a", "b", "c", None)):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        crash = rnd.choice([1, 2, 3, None]) if rnd.random() < 0.1 else rnd.randint(1, 3)
        nbr = None if rnd.random() < 0.1 else rnd.randint(1, keys // 3)
        rows.append((crash, nbr, rnd.choice(attrs)))
    return spark.createDataFrame(rows, KEYED)


def brute_pairs(left, right, right_attr=False):
    out = {}
    lr, rr = left.collect(), right.collect()
    for a in lr:
        for b in rr:
            if a.CRASH_ID is None or a.UNIT_NBR is None:
                continue
            if (a.CRASH_ID, a.UNIT_NBR) == (b.CRASH_ID, b.UNIT_NBR):
                k = (a.attr, b.attr) if right_attr else (a.attr,)
                out[k] = out.get(k, 0) + 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fanout_counts_equal_join_counts(spark, seed):
    left = random_side(spark, seed, 40)
    right = random_side(spark, seed + 100, 40)
    keys = ["CRASH_ID", "UNIT_NBR"]
    got = {(r.attr,): r.pairs for r in fanout_counts([(left, ["attr"]), (right, [])], keys).collect()}
    assert got == brute_pairs(left, right)
    r2 = right.withColumnRenamed("attr", "attr2")
    got2 = {(r.attr, r.attr2): r.pairs for r in fanout_counts([(left, ["attr"]), (r2, ["attr2"])], keys).collect()}
    assert got2 == brute_pairs(left, right, right_attr=True)
    assert total_fanout([(left, ()), (right, ())], keys).collect()[0][0] == sum(brute_pairs(left, right).values())
    joined = left.join(right.drop("attr"), keys).groupBy("attr").count()
    assert {(r.attr,): r["count"] for r in joined.collect()} == got


@pytest.mark.parametrize("seed", [4, 5])
def test_three_way_fanout(spark, seed):
    a, b, c = (random_side(spark, seed + i, 30) for i in range(3))
    keys = ["CRASH_ID", "UNIT_NBR"]
    expected = a.join(b.drop("attr"), keys).join(c.drop("attr"), keys).groupBy("attr").count()
    got = fanout_counts([(a, ["attr"]), (b, []), (c, [])], keys, name="n")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_semi_and_anti_join_keep_multiplicity_and_null_keys(spark):
    left = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (1, None, "y"), (2, 2, "z")], KEYED)
    right = spark.createDataFrame([(1, 1, "r"), (1, 1, "r"), (1, None, "r")], KEYED)
    keys = ["CRASH_ID", "UNIT_NBR"]
    assert sorted(r.attr for r in semi_join(left, right, keys).collect()) == ["x", "x"]
    assert sorted(r.attr for r in anti_join(left, right, keys).collect()) == ["y", "z"]


def test_top_k_breaks_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "k string, n long")
    assert [tuple(r) for r in top_k(df, "n", 3, ["k"]).collect()] == [("a", 2), ("b", 2), (None, 2)]
    assert [tuple(r) for r in top_k(df, "n", 2, ["k"]).collect()] == [("a", 2), ("b", 2)]


def test_numbered_top_n_cuts_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 4), ("d", 1)], "k string, n long")
    got = [tuple(r) for r in numbered_top_n(df, "n", 3, ["k"]).orderBy("position").collect()]
    assert got == [("a", 5, 1), ("b", 5, 2), ("c", 4, 3)]


def test_rank_band_with_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [("a", 10), ("b", 10), ("c", 8), ("d", None), ("e", None), ("f", 3)], "k string, t long"
    )
    got = sorted((r.k, r.r) for r in rank_band(df, "t", 2, 4, "r").collect())
    assert got == [("c", 2), ("d", 4), ("e", 4), ("f", 3)]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("s1", "a", 3), ("s1", "b", 3), ("s1", "c", 1), ("s2", "a", 2), (None, "z", 1)], "g string, k string, n long"
    )
    got = sorted((r.g or "", r.k) for r in top_per_group(df, ["g"], "n").collect())
    assert got == [("", "z"), ("s1", "a"), ("s1", "b"), ("s2", "a")]


def test_most_frequent_and_keep_frequent_values(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["x"] * 3 + ["y"] * 3 + ["NA"] * 9 + [None] * 9 + ["z"]], "v string"
    )
    assert [tuple(r) for r in most_frequent(df, "v", 2, ["NA"]).collect()] == [("x", 3), ("y", 3)]
    kept = keep_frequent_values(df, "v", 1, ["NA"])
    assert kept.groupBy("v").count().collect()[0].asDict() == {"v": "x", "count": 3}
    population = spark.createDataFrame([("z",)], "v string")
    assert keep_frequent_values(df, "v", 1, (), population=population).count() == 1


def test_keyed_tables_with_only_null_keys(spark):
    left = spark.createDataFrame([(None, None, "a")], KEYED)
    assert fanout_counts([(left, ["attr"]), (left, [])]).count() == 0
    assert total_fanout([(left, ()), (left, ())]).collect()[0][0] == 0


@pytest.mark.parametrize("selective", [0, 1, 2])
def test_selective_side_does_not_change_counts(spark, selective):
    a, b, c = (random_side(spark, 40 + i, 30) for i in range(3))
    keys = ["CRASH_ID", "UNIT_NBR"]
    sides = [(a, ["attr"]), (b.withColumnRenamed("attr", "attr_b"), ["attr_b"]), (c.drop("attr"), [])]
    plain = fanout_counts(sides, keys, name="n")
    focused = fanout_counts(sides, keys, name="n", selective=selective)
    assert sorted(map(tuple, focused.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_grouped_counts_and_sums(spark):
    from roadlens.operators.aggregates import add_measures, count_rows, group_count, group_count_non_null, group_sums

    df = spark.createDataFrame(
        [("a", 1, 2), ("a", None, 3), ("b", None, None), (None, 4, 1)], "k string, d int, i int"
    )
    assert sorted(tuple(r) for r in group_count(df, ["k"]).collect() if r.k) == [("a", 2), ("b", 1)]
    non_null = {r.k: r.n for r in group_count_non_null(df, ["k"], "d", "n").collect()}
    assert non_null == {"a": 1, "b": 0, None: 1}
    sums = {r.k: (r.d, r.i, r.t) for r in group_sums(df, ["k"], {"d": "d", "i": "i"}).withColumn("t", add_measures("d", "i")).collect()}
    assert sums == {"a": (1, 5, 6), "b": (None, None, None), None: (4, 1, 5)}
    assert count_rows(df.where("k = 'z'"), "n").collect()[0].n == 0


def test_unit_key_join_keeps_every_pair_and_skips_null_keys(spark):
    from roadlens.operators.joins import unit_key_join

    left = random_side(spark, 77, 25)
    right = random_side(spark, 78, 25).withColumnRenamed("attr", "attr_r")
    joined = unit_key_join(left, right, ["CRASH_ID", "UNIT_NBR"])
    assert joined.where("CRASH_ID IS NULL OR UNIT_NBR IS NULL").count() == 0
    counted = total_fanout([(left, ()), (right, ())], ["CRASH_ID", "UNIT_NBR"]).collect()[0][0]
    assert joined.count() == counted


def test_ranking_of_all_makes_keeps_ties_and_puts_unknown_totals_last(spark):
    table = made.units(
        spark,
        made.unit(1, 1, VEH_MAKE_ID="A", DEATH_CNT=1, TOT_INJRY_CNT=2),
        made.unit(2, 1, VEH_MAKE_ID="B", DEATH_CNT=0, TOT_INJRY_CNT=3),
        made.unit(3, 1, VEH_MAKE_ID="C", DEATH_CNT=0, TOT_INJRY_CNT=1),
        made.unit(4, 1, VEH_MAKE_ID="D"),
        made.unit(5, 1, VEH_MAKE_ID=None),
    )
    ranks = {r["VEH_MAKE_ID"]: r["casualty_rank"] for r in breakdowns.make_casualty_ranking(table).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 2, "D": 3, None: 3}
