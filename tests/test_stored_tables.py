"""Corrections of a stored table, cleaned tables, linked crashes and the risk model, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.plans import cleaning
from roadlens.plans.fatality_risk import read_strengths, score_fatality_risk, train_fatality_risk
from roadlens.session import fresh_path
from roadlens.sources import parted
from roadlens.sources.extract import load_extract
from roadlens.sources.parted import PartedTable, load_corrections
from roadlens.sources.schemas import TABLE_SCHEMAS, UNITS
from tests.rows import person, persons, unit, units


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_corrections_replace_whole_crashes(spark):
    table = PartedTable(spark, fresh_path(spark, "units"), UNITS, ["CRASH_ID"], parts=8)
    assert table.read().count() == 0
    first = units(spark, *[unit(i, n, DEATH_CNT=0) for i in range(40) for n in (1, 2)], unit(None, 1))
    load_corrections(table, first)
    later = units(spark, unit(3, 1, DEATH_CNT=1), unit(3, 1, DEATH_CNT=1), unit(100, 1), unit(None, 2))
    expected = rows_of(first.where("CRASH_ID <> 3").unionByName(later))
    for _ in range(2):
        load_corrections(table, later)
        assert rows_of(table.read()) == expected
    load_corrections(table, later.limit(0))
    assert rows_of(table.read()) == expected


def test_corrections_by_two_keys_are_the_same_in_parts_too_large_for_a_task(spark, monkeypatch):
    for most in (parted.NEW_ROWS_A_TASK, 0):
        monkeypatch.setattr(parted, "NEW_ROWS_A_TASK", most)
        table = PartedTable(spark, fresh_path(spark, "units"), UNITS, ["CRASH_ID", "UNIT_NBR"], parts=2)
        first = units(spark, *[unit(i, n) for i in (1, 2, None) for n in (1, 1, 2, None)])
        later = units(spark, unit(1, None, VIN="x"), unit(None, 1, VIN="x"), unit(None, None, VIN="x"), unit(2, 1, VIN="x"), unit(2, 1, VIN="x"))
        load_corrections(table, first)
        load_corrections(table, later)
        left = units(spark, unit(1, 1), unit(1, 1), unit(1, 2), unit(2, 2), unit(2, None), unit(None, 2))
        assert rows_of(table.read()) == rows_of(left.unionByName(later))


def test_corrections_leave_other_parts_and_survive_a_stop(spark):
    table = PartedTable(spark, fresh_path(spark, "units"), UNITS, ["CRASH_ID"], parts=8)
    load_corrections(table, units(spark, *[unit(i, 1) for i in range(40)]))
    before = set(table.read().inputFiles())
    load_corrections(table, units(spark, unit(3, 9)))
    part = units(spark, unit(3, 9)).select(table.part_of()).first()[0]
    assert {f for f in before if f"_part={part}/" not in f} == before & set(table.read().inputFiles())
    held = rows_of(table.read())

    def broken(rows):
        return rows.withColumn("UNIT_NBR", F.raise_error(F.lit("stopped")).cast("int"))

    with pytest.raises(Exception, match="stopped"):
        table.replace({part}, broken)
    assert rows_of(table.read()) == held
    table.replace({part}, lambda rows: rows.limit(0))
    assert rows_of(table.read()) == Counter({r: n for r, n in held.items() if r[0] not in {x["CRASH_ID"] for x in crashes_in(spark, table, part)}})


def crashes_in(spark, table, part):
    return units(spark, *[unit(i, 1) for i in range(40)]).where(table.part_of() == part).select("CRASH_ID").collect()


def test_cleaning_keeps_or_explains_every_row_and_is_stable(spark, data_dir):
    raw = load_extract(spark, str(data_dir / "odd")).by_name()
    first, second = fresh_path(spark, "cleaned"), fresh_path(spark, "cleaned")
    cleaning.clean_tables(raw, first)
    kept = {name: cleaning.read_cleaned(spark, first, name) for name in TABLE_SCHEMAS}
    cleaning.clean_tables(kept, second)
    for name in TABLE_SCHEMAS:
        aside = cleaning.read_set_aside(spark, first, name)
        assert rows_of(kept[name]) + rows_of(aside.drop("reason")) == rows_of(raw[name].distinct())
        assert rows_of(cleaning.read_cleaned(spark, second, name)) == rows_of(kept[name])
        assert cleaning.read_set_aside(spark, second, name).count() == 0


def test_reasons_for_setting_rows_aside(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    tables["crash_units"] = units(spark, unit(1, 1), unit(1, 1), unit(2, 1), unit(2, 1, VIN="x"), unit(3, None))
    tables["crash_persons"] = persons(spark, person(1, 1, PRSN_NBR=1), person(1, 1), person(2, 1, PRSN_NBR=1))
    tables["crash_damages"] = spark.createDataFrame([(1, "FENCE"), (2, "FENCE"), (None, "FENCE")], TABLE_SCHEMAS["crash_damages"])
    folder = fresh_path(spark, "cleaned")
    cleaning.clean_tables(tables, folder)
    reasons = {name: Counter(r["reason"] for r in cleaning.read_set_aside(spark, folder, name).collect()) for name in TABLE_SCHEMAS}
    assert reasons["crash_units"] == {cleaning.CONFLICTING_ROWS: 2, cleaning.INCOMPLETE_KEY: 1}
    assert reasons["crash_persons"] == {cleaning.INCOMPLETE_KEY: 1, cleaning.MISSING_UNIT: 1}
    assert reasons["crash_damages"] == {cleaning.MISSING_UNIT: 2}


def test_risk_follows_the_circumstances_and_survives_reloading(spark):
    """Made-up people: the unrestrained die ten times as often."""
    people = [
        person(i, 1, PRSN_NBR=1, PRSN_REST_ID=belt, DEATH_CNT=int(i % 10 < (5 if belt == "NONE" else 0) or i % 20 == 0), PRSN_AGE=str(20 + i % 3))
        for i in range(400)
        for belt in ("NONE", "LAP BELT")
    ]
    table, path = persons(spark, *people), fresh_path(spark, "risk")
    cars = units(spark, *[unit(i, 1, UNIT_DESC_ID="MOTOR VEHICLE") for i in range(300)], unit(1, 1, UNIT_DESC_ID="A"))
    train_fatality_risk(table, cars, path)
    rows = score_fatality_risk(table, cars, path).collect()
    assert len(rows) == len(people) and all(0 <= r["risk"] <= 1 for r in rows)
    assert abs(sum(r["risk"] for r in rows) / len(rows) - sum(p["DEATH_CNT"] for p in people) / len(people)) < 0.001
    odds = {(r["circumstance"], r["value"]): r["log_odds"] for r in read_strengths(spark, path).collect()}
    assert odds["PRSN_REST_ID", "NONE"] > odds["PRSN_REST_ID", "LAP BELT"] + 1
    unseen = persons(spark, person(None, None, PRSN_REST_ID="NEW KIND"), person(9, 1))
    assert all(0 <= r["risk"] <= 1 for r in score_fatality_risk(unseen, cars, path).collect())
