"""Property tests: counted join pairs equal a brute-force join on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from roadlens.operators.joins import anti_join, fanout_counts, semi_join, total_fanout

SCHEMA = StructType(
    [StructField("CRASH_ID", LongType()), StructField("UNIT_NBR", IntegerType()), StructField("attr", StringType())]
)
KEYS = ["CRASH_ID", "UNIT_NBR"]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(1, 2)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "NA", ""])),
)
table = st.lists(row, max_size=12)


def matches(a, b):
    return a[0] is not None and a[1] is not None and (a[0], a[1]) == (b[0], b[1])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=table, right=table, selective=st.sampled_from([None, 0, 1]))
def test_pair_counts_equal_brute_force(spark, left, right, selective):
    expected = Counter()
    for a in left:
        for b in right:
            if matches(a, b):
                expected[(a[2], b[2])] += 1
    l_df = spark.createDataFrame(left, SCHEMA)
    r_df = spark.createDataFrame(right, SCHEMA).withColumnRenamed("attr", "attr_r")
    got = fanout_counts([(l_df, ["attr"]), (r_df, ["attr_r"])], KEYS, name="n", selective=selective).collect()
    assert Counter({(r.attr, r.attr_r): r.n for r in got}) == expected
    total = total_fanout([(l_df, ()), (r_df, ())], KEYS, name="n", selective=selective).collect()[0][0]
    assert total == sum(expected.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=table, right=table)
def test_semi_and_anti_join_partition_the_left_side(spark, left, right):
    l_df = spark.createDataFrame(left, SCHEMA)
    r_df = spark.createDataFrame(right, SCHEMA)
    kept = Counter(tuple(r) for r in semi_join(l_df, r_df, KEYS).collect())
    dropped = Counter(tuple(r) for r in anti_join(l_df, r_df, KEYS).collect())
    assert kept + dropped == Counter(left)
    assert kept == Counter(a for a in left if any(matches(a, b) for b in right))
