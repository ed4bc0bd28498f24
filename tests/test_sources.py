"""CSV scans and sinks, CSV ingest and the report job, written to fresh folders."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.plans import reports
from roadlens.sources.csv import read_delimited, write_delimited, write_single_csv
from roadlens.sources.extract import load_extract, read_table
from roadlens.sources.ingest import ingest_csv_extract, read_stored_table
from roadlens.sources.schemas import CHARGES, TABLE_SCHEMAS, UNITS
from tests.helpers import normalise
from tests.rows import CAR, person, persons, unit, units


def fresh(scratch, name):
    return str(scratch / f"{name}-{uuid.uuid4().hex}")


def data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


# Made-up charge texts exercising quoting, blanks, NULLs and non-ASCII letters.
TRICKY = [
    (1, 1, "1", "SPEEDING", "A1"),
    (2, None, None, None, None),
    (3, 2, "", "", ""),
    (4, 3, " 2", " lead and trail ", "x"),
    (5, 4, "NA", 'says "hi", ok', "ČESKÁ, é"),
    (6, 5, "\\", "back\\slash", "a|b"),
    (7, 6, "   ", '"quoted" start', 'end "'),
    (7, 6, "   ", '"quoted" start', 'end "'),
]


@pytest.mark.parametrize("sep", [",", "|", "\t"])
def test_delimited_round_trip_is_exact(spark, scratch, sep):
    df = spark.createDataFrame(TRICKY, CHARGES)
    path = fresh(scratch, "delimited")
    write_delimited(df, path, sep=sep)
    back = read_delimited(spark, path, CHARGES, sep=sep)
    assert normalise(back.collect()) == normalise(TRICKY)


def test_scan_binds_by_position_and_reads_na_as_text(spark, scratch):
    folder = scratch / f"scan-{uuid.uuid4().hex}"
    folder.mkdir()
    (folder / "c.csv").write_text('X,Y,Z,W,V\n1,NA,NA,"A, B",\n2,,"",,z\n')
    rows = read_delimited(spark, str(folder), CHARGES).orderBy("CRASH_ID").collect()
    assert tuple(rows[0]) == (1, None, "NA", "A, B", None)
    assert tuple(rows[1]) == (2, None, "", None, "z")


def test_single_csv_sink_replaces_the_folder(spark, scratch):
    folder = fresh(scratch, "report")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("x", 5), ("y", 7), ("z", 6)], "DRVR_ZIP string, people long")
    write_single_csv(first, folder)
    write_single_csv(second.repartition(3), folder, order_by=[second.people.desc()])
    files = data_files(folder)
    assert len(files) == 1
    lines = open(os.path.join(folder, files[0])).read().splitlines()
    assert lines == ["DRVR_ZIP,people", "y,7", "z,6", "x,5"]


def test_ingest_sets_aside_missing_crash_ids_and_reruns(spark, scratch):
    # Made-up unit rows; one breaks the declared non-null CRASH_ID.
    u = units(spark, unit(1, 1, VEH_MAKE_ID="A"), unit(None, 2, VEH_MAKE_ID="B"), unit(3, 1, VEH_MAKE_ID=""))
    p = persons(spark, person(None, 1, PRSN_GNDR_ID="MALE"), person(1, 1, PRSN_GNDR_ID="FEMALE"))
    src = fresh(scratch, "csv")
    write_delimited(u, f"{src}/units")
    write_delimited(p, f"{src}/persons")
    table_dir = fresh(scratch, "tables")
    paths = {"crash_units": f"{src}/units", "crash_persons": f"{src}/persons"}
    for _ in range(2):
        ingest_csv_extract(spark, paths, table_dir)
    stored = read_stored_table(spark, table_dir, "crash_units")
    assert sorted((r.CRASH_ID, r.VEH_MAKE_ID) for r in stored.collect()) == [(1, "A"), (3, "")]
    aside = read_stored_table(spark, table_dir, "crash_units", status="set_aside").collect()
    assert [(r.CRASH_ID, r.UNIT_NBR) for r in aside] == [(None, 2)]
    assert read_stored_table(spark, table_dir, "crash_persons").count() == 1
    assert stored.schema == UNITS


def test_ingest_round_trips_a_whole_extract(spark, scratch, data_dir):
    extract = str(data_dir / "odd")
    src = fresh(scratch, "csv-extract")
    paths = {}
    for table in TABLE_SCHEMAS:
        paths[table] = f"{src}/{table}.csv"
        write_delimited(read_table(spark, extract, table), paths[table])
    table_dir = fresh(scratch, "tables")
    ingest_csv_extract(spark, paths, table_dir)
    for table in TABLE_SCHEMAS:
        original = read_table(spark, extract, table)
        stored = read_stored_table(spark, table_dir, table)
        assert stored.exceptAll(original).count() == 0
        assert original.exceptAll(stored).count() == 0


def test_csv_extract_loads_like_parquet(spark, scratch, data_dir):
    extract = str(data_dir / "sf0.001")
    csv_dir = fresh(scratch, "csv-extract")
    for table in TABLE_SCHEMAS:
        write_delimited(read_table(spark, extract, table), f"{csv_dir}/{table}.csv")
    a = load_extract(spark, csv_dir, fmt="csv").units
    b = load_extract(spark, extract).units
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_job_from_a_configuration(spark, scratch, data_dir):
    extract = str(data_dir / "sf0.001")
    inputs = fresh(scratch, "inputs")
    write_delimited(read_table(spark, extract, "crash_units"), f"{inputs}/Units_use.csv")
    write_delimited(read_table(spark, extract, "crash_persons"), f"{inputs}/Primary_Person_use.csv")
    out = fresh(scratch, "outputs")
    config = {
        "input": {"inputpath": inputs, "units": "Units_use.csv", "person": "Primary_Person_use.csv"},
        "output_path": out,
        "analytics_code": "analytics_code_3",
    }
    config = json.loads(json.dumps(config))
    rows = reports.run_configured_report(spark, config).collect()
    folder = os.path.join(out, "analytics_code_3")
    files = data_files(folder)
    assert len(files) == 1
    lines = open(os.path.join(folder, files[0])).read().splitlines()
    assert lines[0] == "VEH_MAKE_ID,total_crashes"
    counts = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert counts == sorted(counts, reverse=True) and len(rows) == len(lines) - 1


def test_report_rejects_unknown_analysis(spark, scratch):
    with pytest.raises(ValueError):
        reports.run_configured_report(
            spark, {"input": {"inputpath": "/nonexistent"}, "output_path": str(scratch), "analytics_code": "x"}
        )


def test_state_report_renders_null_state_as_none(spark, scratch):
    p = persons(spark, person(1, 1, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID=None))
    out = fresh(scratch, "out")
    rows = reports.run_report(spark, {"crash_persons": p}, "analytics_code_5", out).collect()
    assert [r.b for r in rows] == ["None - 1"]


def test_report_of_cars_quotes_styles(spark, scratch):
    u = units(spark, unit(1, 1, VEH_BODY_STYL_ID=CAR))
    p = persons(spark, person(1, 1, PRSN_ETHNICITY_ID="WHITE"))
    out = fresh(scratch, "out")
    reports.run_report(spark, {"crash_units": u, "crash_persons": p}, "analytics_code_7", out)
    folder = os.path.join(out, "analytics_code_7")
    lines = open(os.path.join(folder, data_files(folder)[0])).read().splitlines()
    assert lines == ["VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID", '"PASSENGER CAR, 4-DOOR",WHITE']
    text = StructType([StructField("VEH_BODY_STYL_ID", StringType()), StructField("PRSN_ETHNICITY_ID", StringType())])
    assert tuple(read_delimited(spark, folder, text).collect()[0]) == (CAR, "WHITE")


def test_empty_report_still_has_one_file_with_a_header(spark, scratch):
    p = persons(spark, person(1, 1, PRSN_GNDR_ID="FEMALE"))
    out = fresh(scratch, "out")
    assert reports.run_report(spark, {"crash_persons": p}, "analytics_code_5", out).collect() == []
    folder = os.path.join(out, "analytics_code_5")
    assert data_files(folder) and len(data_files(folder)) == 1
    assert open(os.path.join(folder, data_files(folder)[0])).read().splitlines() == ["a,b"]


def test_text_with_line_breaks_is_written_in_small_files(spark, scratch):
    rows = units(spark, *[unit(i, 1, VIN="two\nlines") for i in range(25)]).coalesce(1)
    folder = fresh(scratch, "small-files")
    write_delimited(rows, folder, rows_per_file=10)
    assert len([f for f in data_files(folder) if f.endswith(".csv")]) == 3
    assert read_delimited(spark, folder, UNITS, multi_line=True).exceptAll(rows).count() == 0


def test_ingest_does_not_sort_rows_by_status(spark, scratch):
    folder, tables = fresh(scratch, "csv"), fresh(scratch, "tables")
    write_delimited(units(spark, unit(1, 1), unit(None, 1)), folder, compression="gzip")
    ingest_csv_extract(spark, {"crash_units": folder}, tables, multi_line=True)
    assert all(f.endswith(".parquet") for f in data_files(f"{tables}/crash_units"))
    assert read_stored_table(spark, tables, "crash_units").count() == 1
