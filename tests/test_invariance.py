"""Results do not depend on ANSI mode, shuffle partition count or input row order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.plans import analyses, breakdowns
from roadlens.sources.extract import load_extract
from tests.helpers import normalise


def all_results(t):
    return {
        "male": analyses.male_fatal_crashes(t.units, t.persons),
        "two": analyses.two_wheeler_count(t.units),
        "airbag": analyses.fatal_no_airbag_makes(t.units, t.persons),
        "hnr": analyses.licensed_hit_and_run(t.units, t.persons),
        "state": analyses.top_non_female_state(t.persons),
        "band": analyses.casualty_ranked_makes(t.units),
        "eth": analyses.top_ethnicity_by_body_style(t.units, t.persons),
        "zip": analyses.alcohol_driver_zips(t.units, t.persons),
        "severe": analyses.insured_severe_damage_crashes(t.units, t.charges, t.damages),
        "speed": analyses.speeding_makes(t.units, t.charges, t.persons),
        "levels": breakdowns.unit_damage_levels(t.units),
        "charges": breakdowns.top_charge_texts(t.charges),
    }


def collect_all(t):
    return {k: normalise(v.collect()) for k, v in all_results(t).items()}


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    return collect_all(load_extract(spark, str(data_dir / "odd")))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ansi_mode_does_not_matter(spark, data_dir, baseline, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert collect_all(load_extract(spark, str(data_dir / "odd"))) == baseline
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize("partitions", ["1", "37"])
def test_partition_count_does_not_matter(spark, data_dir, baseline, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert collect_all(load_extract(spark, str(data_dir / "odd"))) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_row_order_does_not_matter(spark, data_dir, baseline):
    t = load_extract(spark, str(data_dir / "odd"))

    def shuffled(df):
        return df.repartition(5).orderBy(F.rand(7))

    mixed = type(t)(*(shuffled(df) for df in (t.units, t.persons, t.charges, t.damages, t.endorsements, t.restrictions)))
    assert collect_all(mixed) == baseline
