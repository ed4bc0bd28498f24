"""Builders for small hand-written crash tables (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.schemas import CHARGES, DAMAGES, PERSONS, UNITS


def _table(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def units(spark: SparkSession, *rows: dict) -> DataFrame:
    return _table(spark, UNITS, list(rows))


def persons(spark: SparkSession, *rows: dict) -> DataFrame:
    return _table(spark, PERSONS, list(rows))


def charges(spark: SparkSession, *rows: dict) -> DataFrame:
    return _table(spark, CHARGES, list(rows))


def damages(spark: SparkSession, *rows: dict) -> DataFrame:
    return _table(spark, DAMAGES, list(rows))


def unit(crash: int | None, nbr: int | None, **cols) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, **cols}


def person(crash: int | None, nbr: int | None, **cols) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, **cols}


CAR = "PASSENGER CAR, 4-DOOR"
