"""Report rows and CSV inputs whose texts hold line breaks, quotes and blanks; damage levels of any length."""

from __future__ import annotations

import pytest

from roadlens.plans import analyses, breakdowns
from roadlens.plans.reports import ANALYSIS_CODES, build_report, run_all_reports, run_configured_report, run_report
from roadlens.sources.csv import write_delimited
from roadlens.sources.extract import read_table
from tests.rows import CAR, charges, damages, person, persons, unit, units

MAKES = ['TAMORI\n"X"', " LEADING", "TRAILING ", "", 'say "hi", twice', "a\r\nb", None]


def made_up_extract(spark):
    """Made-up makes with awkward texts, each with its own number of casualties, drivers and charges."""
    rows = [unit(i, 1, VEH_MAKE_ID=m, DEATH_CNT=10 - i, TOT_INJRY_CNT=i, VEH_BODY_STYL_ID=CAR) for i, m in enumerate(MAKES)]
    people = [
        person(i, 1, PRSN_TYPE_ID="DRIVER", DEATH_CNT=1, PRSN_AIRBAG_ID="NOT DEPLOYED", PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP=m, PRSN_ETHNICITY_ID=m or "x")
        for i, m in enumerate(MAKES)
        for _ in range(9 - i)
    ]
    return {
        "crash_units": units(spark, *rows),
        "crash_persons": persons(spark, *people),
        "crash_charges": charges(spark, {"CRASH_ID": 0, "UNIT_NBR": 1, "CHARGE": "SPEED\nING"}),
        "crash_damages": damages(spark, {"CRASH_ID": 0, "DAMAGED_PROPERTY": "NO DAMAGE\n"}),
    }


@pytest.mark.parametrize("code", ANALYSIS_CODES)
def test_written_reports_come_back_unchanged(spark, scratch, code):
    tables = made_up_extract(spark)
    report = build_report(code, tables)
    expected = sorted(map(tuple, report.rows.select(*report.columns).collect()), key=repr)
    assert sorted(map(tuple, run_report(spark, tables, code, str(scratch / "awkward")).collect()), key=repr) == expected


def test_configured_csv_input_is_read_whole(spark, scratch):
    tables, base = made_up_extract(spark), scratch / "delivered"
    for name, table in tables.items():
        write_delimited(table, str(base / f"{name}.csv"))
    inputs = {"inputpath": str(base), "units": "crash_units.csv"}
    rows = run_configured_report(spark, {"input": inputs, "output_path": str(scratch / "configured"), "analytics_code": "analytics_code_6"})
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        map(tuple, analyses.casualty_ranked_makes(tables["crash_units"]).select(*rows.columns).collect()), key=repr
    )
    assert read_table(spark, str(base), "crash_units", "csv").count() == len(MAKES)


def test_all_reports_over_csv_equal_each_report_by_itself(spark, scratch):
    tables, base = made_up_extract(spark), scratch / "all-delivered"
    for name, table in tables.items():
        write_delimited(table, str(base / f"{name}.csv"))
    rows = run_all_reports(spark, str(base), str(scratch / "all")).collect()
    for code in ANALYSIS_CODES:
        report = build_report(code, tables)
        shown = [c for c in report.columns if c != "a"]
        expected = [[None if v is None else str(v) for v in r] for r in report.rows.select(*shown).collect()]
        assert sorted((r["fields"] for r in rows if r["analytics_code"] == code), key=repr) == sorted(expected, key=repr)


def test_damage_levels_of_any_length(spark):
    labels = ["DAMAGED 4", "DAMAGED 5", "0000000000000004", "0005", "2147483648", "9" * 60, "0" * 60, "NA", None, "x 10 y 2"]
    rows = units(spark, *[unit(1, i, VEH_DMAG_SCL_2_ID=x) for i, x in enumerate(labels)])
    severe = {r["UNIT_NBR"]: r["severe"] for r in breakdowns.unit_damage_levels(rows).collect()}
    assert [severe[i] for i in range(len(labels))] == [False, True, False, True, True, True, False, False, False, True]
