"""Report layouts and the report job.

A report is the result of one analysis, reduced to the columns a reader
needs and written as one header CSV into ``<output>/<analysis code>``,
replacing whatever that folder held.  Single-number analyses become one
labelled row ``a`` (the question) and ``b`` (the answer); ranked analyses
keep their key columns and are written in ranking order.

Analysis codes are ``analytics_code_1`` to ``analytics_code_10``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens.functions.text import format_key_count
from roadlens.plans import analyses
from roadlens.session import stored
from roadlens.sources.csv import read_delimited, read_single_column, write_single_csv
from roadlens.sources.extract import read_table
from roadlens.sources.schemas import TABLE_SCHEMAS

# Question labels written in column ``a`` of single-answer reports.
LABELS = {
    "analytics_code_1": "Crashes with a unit of more than 2 deaths that carried a male",
    "analytics_code_2": "Motorcycle units",
    "analytics_code_4": "Hit-and-run units paired with licensed drivers",
    "analytics_code_5": "Licence state with the most non-female people",
    "analytics_code_9": "Crashes noted NO DAMAGE with a severely damaged insured unit",
}

# Tables each analysis reads.
ANALYSIS_TABLES = {
    "analytics_code_1": ["crash_units", "crash_persons"],
    "analytics_code_2": ["crash_units"],
    "analytics_code_3": ["crash_units", "crash_persons"],
    "analytics_code_4": ["crash_units", "crash_persons"],
    "analytics_code_5": ["crash_persons"],
    "analytics_code_6": ["crash_units"],
    "analytics_code_7": ["crash_units", "crash_persons"],
    "analytics_code_8": ["crash_units", "crash_persons"],
    "analytics_code_9": ["crash_units", "crash_charges", "crash_damages"],
    "analytics_code_10": ["crash_units", "crash_charges", "crash_persons"],
}

ANALYSIS_CODES = list(ANALYSIS_TABLES)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _L = StringType(), LongType()


@dataclass(frozen=True)
class Report:
    """Rows to write, the order to write them in and the written schema."""

    rows: DataFrame
    order: list[Column]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def labelled_answer(result: DataFrame, label: str, measure: Column, as_text: bool = False) -> DataFrame:
    """One row per result row: the question ``a`` (``label``) and the answer ``b`` (``measure``).

    With ``as_text`` the answer is written as decimal text.
    """
    answer = measure.cast("string") if as_text else measure
    return result.select(F.lit(label).alias("a"), answer.alias("b"))


def _labelled(code: str, result: DataFrame, measure: Column, as_text: bool = False) -> Report:
    rows = labelled_answer(result, LABELS[code], measure, as_text)
    return Report(rows, [], _schema(("a", _S), ("b", _S if as_text else _L)))


def _desc_then(measure: str, *keys: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def _code_1(t: Mapping[str, DataFrame]) -> Report:
    crashes = analyses.male_fatal_crashes(t["crash_units"], t["crash_persons"])
    return _labelled("analytics_code_1", crashes, F.col("crashes"))


def _code_2(t: Mapping[str, DataFrame]) -> Report:
    return _labelled("analytics_code_2", analyses.two_wheeler_count(t["crash_units"]), F.col("units"))


def _code_3(t: Mapping[str, DataFrame]) -> Report:
    rows = analyses.fatal_no_airbag_makes(t["crash_units"], t["crash_persons"])
    schema = _schema(("VEH_MAKE_ID", _S), ("total_crashes", _L))
    return Report(rows, _desc_then("total_crashes", "VEH_MAKE_ID"), schema)


def _code_4(t: Mapping[str, DataFrame]) -> Report:
    pairs = analyses.licensed_hit_and_run(t["crash_units"], t["crash_persons"])
    return _labelled("analytics_code_4", pairs, F.col("pairs"))


def _code_5(t: Mapping[str, DataFrame]) -> Report:
    top = analyses.top_non_female_state(t["crash_persons"])
    rendered = format_key_count("DRVR_LIC_STATE_ID", "people")
    return Report(labelled_answer(top, LABELS["analytics_code_5"], rendered), [], _schema(("a", _S), ("b", _S)))


def _code_6(t: Mapping[str, DataFrame]) -> Report:
    rows = analyses.casualty_ranked_makes(t["crash_units"])
    order = [F.col("casualty_rank").asc(), F.col("VEH_MAKE_ID").asc_nulls_last()]
    schema = _schema(
        ("VEH_MAKE_ID", _S), ("TOTAL_DEATHS", _L), ("TOTAL_INJURIES", _L), ("TOTAL_DEATH_INJURIES_CNT", _L)
    )
    return Report(rows, order, schema)


def _code_7(t: Mapping[str, DataFrame]) -> Report:
    rows = analyses.top_ethnicity_by_body_style(t["crash_units"], t["crash_persons"])
    order = [F.col("VEH_BODY_STYL_ID").asc_nulls_last(), F.col("PRSN_ETHNICITY_ID").asc_nulls_last()]
    return Report(rows, order, _schema(("VEH_BODY_STYL_ID", _S), ("PRSN_ETHNICITY_ID", _S)))


def _code_8(t: Mapping[str, DataFrame]) -> Report:
    rows = analyses.alcohol_driver_zips(t["crash_units"], t["crash_persons"]).withColumnRenamed("people", "count")
    return Report(rows, _desc_then("count", "DRVR_ZIP"), _schema(("DRVR_ZIP", _S), ("count", _L)))


def _code_9(t: Mapping[str, DataFrame]) -> Report:
    crashes = analyses.insured_severe_damage_crashes(t["crash_units"], t["crash_charges"], t["crash_damages"])
    return _labelled("analytics_code_9", crashes, F.col("crashes"), as_text=True)


def _code_10(t: Mapping[str, DataFrame]) -> Report:
    rows = analyses.speeding_makes(t["crash_units"], t["crash_charges"], t["crash_persons"])
    return Report(rows, _desc_then("charges", "VEH_MAKE_ID"), _schema(("VEH_MAKE_ID", _S)))


# Analysis code -> report builder.
REPORT_BUILDERS: dict[str, Callable[[Mapping[str, DataFrame]], Report]] = {
    "analytics_code_1": _code_1,
    "analytics_code_2": _code_2,
    "analytics_code_3": _code_3,
    "analytics_code_4": _code_4,
    "analytics_code_5": _code_5,
    "analytics_code_6": _code_6,
    "analytics_code_7": _code_7,
    "analytics_code_8": _code_8,
    "analytics_code_9": _code_9,
    "analytics_code_10": _code_10,
}


def build_report(code: str, tables: Mapping[str, DataFrame]) -> Report:
    """The report of analysis ``code`` over ``tables`` (table name -> DataFrame)."""
    if code not in REPORT_BUILDERS:
        raise ValueError(f"unknown analysis {code!r}; expected one of {ANALYSIS_CODES}")
    return REPORT_BUILDERS[code](tables)


def write_report(report: Report, folder: str) -> None:
    """Replace ``folder`` with one header CSV of the report, rows in report order."""
    write_single_csv(report.rows, folder, order_by=report.order, columns=report.columns)


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a written report back with its report schema."""
    if len(schema.fields) == 1:
        return read_single_column(spark, folder, schema.fields[0])
    return read_delimited(spark, folder, schema, multi_line=True)


def run_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    code: str,
    output_dir: str,
) -> DataFrame:
    """Run analysis ``code``, write ``<output_dir>/<code>`` and return the written rows."""
    report = build_report(code, tables)
    folder = f"{output_dir.rstrip('/')}/{code}"
    write_report(report, folder)
    return read_report(spark, folder, report.schema)


# Keys of the input mapping in a report configuration -> table names.
CONFIG_TABLE_KEYS = {
    "units": "crash_units",
    "person": "crash_persons",
    "charges": "crash_charges",
    "damages": "crash_damages",
    "endorse": "driver_endorsements",
    "restrict": "driver_restrictions",
}


def tables_from_config(spark: SparkSession, inputs: Mapping, code: str) -> dict[str, DataFrame]:
    """Declare scans of the tables analysis ``code`` needs, from a configuration's input mapping.

    ``inputs`` holds ``inputpath`` (a folder) and a file name per table key
    (``units``, ``person``, ``charges``, ``damages``, ``endorse``,
    ``restrict``).  Files ending in ``.csv`` are read as header CSV bound by
    position to the declared schema; other files are read as Parquet.  Texts may
    hold line breaks, so each CSV file is read by one task; where none does,
    ``"multi_line": false`` lets many tasks share a large file.
    """
    base = inputs["inputpath"].rstrip("/")
    by_table = {table: key for key, table in CONFIG_TABLE_KEYS.items()}
    tables = {}
    for table in ANALYSIS_TABLES[code]:
        path = f"{base}/{inputs[by_table[table]]}"
        schema = TABLE_SCHEMAS[table]
        if path.lower().endswith(".csv"):
            tables[table] = read_delimited(spark, path, schema, multi_line=inputs.get("multi_line", True))
        else:
            tables[table] = spark.read.schema(schema).parquet(path)
    return tables


def run_configured_report(spark: SparkSession, config: Mapping) -> DataFrame:
    """Run the report a configuration names.

    ``config`` has ``input`` (see :func:`tables_from_config`),
    ``output_path`` and ``analytics_code``.  An unknown analysis code is
    rejected before anything is read.
    """
    code = config["analytics_code"]
    if code not in ANALYSIS_TABLES:
        raise ValueError(f"unknown analysis {code!r}; expected one of {ANALYSIS_CODES}")
    tables = tables_from_config(spark, config["input"], code)
    return run_report(spark, tables, code, config["output_path"])


def extract_tables(spark: SparkSession, extract_dir: str, code: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Declare scans of the tables analysis ``code`` needs from an extract folder."""
    if code not in ANALYSIS_TABLES:
        raise ValueError(f"unknown analysis {code!r}; expected one of {ANALYSIS_CODES}")
    return {t: read_table(spark, extract_dir, t, fmt) for t in ANALYSIS_TABLES[code]}


def run_all_reports(spark: SparkSession, extract_dir: str, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Run all ten reports over one extract and return what they wrote.

    Every table is read from the extract once and kept as a typed copy in the shared folder for all reports.  Each
    report replaces its folder ``<output_dir>/<code>``.  Returns one row for each written one: ``analytics_code``
    and ``fields``, its values as text in column order, without the question of a labelled answer.
    """
    names = sorted({t for tables in ANALYSIS_TABLES.values() for t in tables})
    tables = {t: stored(read_table(spark, extract_dir, t, fmt), t) for t in names}
    written = []
    for code in ANALYSIS_CODES:
        rows = run_report(spark, tables, code, output_dir)
        values = [F.col(c).cast("string") for c in rows.columns if not (code in LABELS and c == "a")]
        written.append(rows.select(F.lit(code).alias("analytics_code"), F.array(*values).alias("fields")))
    return reduce(DataFrame.unionByName, written)
