"""Reports and extracts keep every row: NULL, empty and blank values, and text with line breaks."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.plans import breakdowns
from roadlens.plans.reports import run_report
from roadlens.plans.validation import crash_table_validation
from roadlens.session import fresh_path
from roadlens.sources.csv import read_delimited, write_delimited
from roadlens.sources.ingest import ingest_csv_extract, read_stored_table
from roadlens.sources.schemas import CHARGES, TABLE_SCHEMAS
from tests.rows import charges, person, persons, unit, units


def test_one_column_report_keeps_null_and_blank_makes(spark):
    makes = [None, "", "  ", 'A "B", C', "two\nlines"]
    common = {"VEH_COLOR_ID": "BLU", "VEH_LIC_STATE_ID": "TX"}
    tables = {
        "crash_units": units(spark, *[unit(i, 1, VEH_MAKE_ID=m, **common) for i, m in enumerate(makes)]),
        "crash_charges": charges(spark, *[{"CRASH_ID": i, "UNIT_NBR": 1, "CHARGE": "SPEEDING"} for i in range(5)]),
        "crash_persons": persons(spark, *[person(i, 1, DRVR_LIC_CLS_ID="CLASS C") for i in range(5)]),
    }
    folder = fresh_path(spark, "report")
    returned = run_report(spark, tables, "analytics_code_10", folder)
    assert sorted((r[0] for r in returned.collect()), key=repr) == sorted(makes, key=repr)
    written = "".join(r[0] for r in spark.read.text(f"{folder}/analytics_code_10", wholetext=True).collect())
    assert written.startswith("VEH_MAKE_ID\n") and '""\n' in written and '"  "\n' in written


def test_line_breaks_survive_or_are_set_aside(spark):
    rows = charges(
        spark,
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": "1", "CHARGE": "a\nb", "CITATION_NBR": "7"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": "1", "CHARGE": "whole", "CITATION_NBR": None},
    )
    path = fresh_path(spark, "charges")
    write_delimited(rows, path)
    assert sorted(read_delimited(spark, path, CHARGES, multi_line=True).collect()) == sorted(rows.collect())
    tables = fresh_path(spark, "tables")
    ingest_csv_extract(spark, {"crash_charges": path}, tables)
    assert [r["CHARGE"] for r in read_stored_table(spark, tables, "crash_charges").collect()] == ["whole"]
    assert read_stored_table(spark, tables, "crash_charges", "set_aside").count() == 2
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ingest_csv_extract(spark, {"crash_charges": path}, tables, multi_line=True)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_stored_table(spark, tables, "crash_charges").count() == 2
    assert read_stored_table(spark, tables, "crash_charges", "set_aside").count() == 0


def test_validation_counts_copies_and_conflicts(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    tables["crash_units"] = units(spark, unit(1, 1), unit(1, 1), unit(1, 1, VIN="x"), unit(2, None), unit(2, None, VIN="y"))
    tables["crash_charges"] = charges(spark, {"CRASH_ID": None}, {"CRASH_ID": None}, {"CRASH_ID": 9, "UNIT_NBR": 1})
    found = {(r["table_name"], r["rule"]): r["rows"] for r in crash_table_validation(tables).collect()}
    assert found["crash_units", "repeated_row"] == 1 and found["crash_units", "conflicting_key"] == 1
    assert found["crash_charges", "null_crash_id"] == 2 and found["crash_charges", "missing_unit"] == 1
    assert found["crash_persons", "null_crash_id"] == 0 and len(found) == 18


def test_crash_summary_does_not_multiply_rows(spark):
    u = units(spark, unit(1, 1, DEATH_CNT=1, VEH_HNR_FL="Y"), unit(1, 2, DEATH_CNT=2, TOT_INJRY_CNT=4), unit(2, 1))
    c = charges(spark, *[{"CRASH_ID": 1, "CHARGE": x} for x in ("NA", "", None)], {"CRASH_ID": 3, "CHARGE": "x"})
    rows = breakdowns.crash_day_summary(u, c).orderBy("CRASH_ID").collect()
    assert [tuple(r) for r in rows] == [(1, 3, 4, True, 2), (2, None, None, False, 0)]


def test_endorsements_count_units_once(spark):
    p = persons(spark, *[person(1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_CLS_ID="CLASS A")] * 2, person(1, 1, PRSN_TYPE_ID="PEDESTRIAN"))
    e = spark.createDataFrame([(1, 1, "NONE"), (1, 1, "NONE"), (1, None, "X")], TABLE_SCHEMAS["driver_endorsements"])
    rows = breakdowns.endorsements_by_licence_class(p, e).withColumn("units", F.col("units").cast("int")).collect()
    assert [tuple(r) for r in rows] == [("CLASS A", "NONE", 1)]
