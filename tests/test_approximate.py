"""Approximate queries against exact brute-force counts, within their stated bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.functions.text import parse_age
from roadlens.plans import analyses, approximate
from roadlens.sources.extract import load_extract
from tests.rows import person, persons, unit, units

EXTRACTS = ["sf0.001", "odd", "sf0.01"]


def value(df):
    return df.collect()[0][0]


@pytest.mark.parametrize("extract", EXTRACTS)
def test_approx_male_fatal_crashes(spark, data_dir, extract):
    d = str(data_dir / extract)
    exact = value(jobs.male_fatal_crashes(spark, d))
    estimate = value(jobs.approx_male_fatal_crashes(spark, d))
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("extract", EXTRACTS)
def test_approx_insured_severe_damage_crashes(spark, data_dir, extract):
    d = str(data_dir / extract)
    exact = value(jobs.insured_severe_damage_crashes(spark, d))
    estimate = value(jobs.approx_insured_severe_damage_crashes(spark, d))
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("extract", EXTRACTS + ["sf0.1"])
def test_approx_distinct_vehicles(spark, data_dir, extract):
    d = str(data_dir / extract)
    t = load_extract(spark, d)
    exact = t.units.where(F.col("VIN").isNotNull()).select("VIN").distinct().count()
    estimate = value(jobs.approx_distinct_vehicles(spark, d))
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("extract", EXTRACTS + ["sf0.1"])
def test_approx_top_makes(spark, data_dir, extract):
    d = str(data_dir / extract)
    units_df = load_extract(spark, d).units
    total = units_df.count()
    exact = {
        r.VEH_MAKE_ID: r.n
        for r in units_df.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.VEH_MAKE_ID: r.units_estimate for r in jobs.approx_top_makes(spark, d).collect()}
    assert len(got) == min(5, len(exact))
    for make, estimate in got.items():
        assert abs(estimate - exact[make]) <= 0.02 * exact[make]
    fifth = sorted(exact.values(), reverse=True)[min(5, len(exact)) - 1]
    for make, n in exact.items():
        if n > fifth + 0.02 * total:
            assert make in got


@pytest.mark.parametrize("extract", EXTRACTS + ["sf0.1"])
def test_approx_age_quantiles(spark, data_dir, extract):
    d = str(data_dir / extract)
    ages = sorted(
        r.age
        for r in load_extract(spark, d).persons.select(parse_age("PRSN_AGE").alias("age")).collect()
        if r.age is not None
    )
    got = jobs.approx_person_age_quantiles(spark, d).collect()[0]
    n = len(ages)
    for q, estimate in [(0.5, got.age_p50), (0.9, got.age_p90)]:
        lo = sum(1 for a in ages if a < estimate)
        hi = sum(1 for a in ages if a <= estimate)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_age_parsing_rules(spark):
    # Made-up ages covering blanks, placeholders and out-of-pattern text.
    raw = [" 42", "7 ", "0", "120", "NA", "", None, "1234", "4 2", "-5", "12.0"]
    p = persons(spark, *[person(1, i, PRSN_AGE=a) for i, a in enumerate(raw)])
    got = [r.a for r in p.select(parse_age("PRSN_AGE").alias("a")).orderBy("UNIT_NBR").collect()]
    assert got == [42, 7, 0, 120, None, None, None, None, None, None, None]


def test_small_distinct_counts_are_exact(spark):
    u = units(spark, *[unit(c, 1, DEATH_CNT=3) for c in range(1, 20)])
    p = persons(spark, *[person(c, 1, PRSN_GNDR_ID="MALE") for c in range(1, 20)])
    assert value(analyses.male_fatal_crashes(u, p)) == 19
    assert value(approximate.approx_male_fatal_crashes(u, p)) == 19.0


def test_approx_counts_of_nothing_are_zero(spark):
    u, p = units(spark), persons(spark)
    assert value(approximate.approx_male_fatal_crashes(u, p)) == 0.0
    assert value(approximate.approx_distinct_vehicles(u)) == 0.0
