"""Loading a crash extract: one DataFrame per table, read lazily.

An extract is a folder holding one file (or folder of part files) per table,
named after the table: ``crash_units.parquet`` or ``crash_units.csv`` and so
on.  Parquet is the default storage format; CSV extracts are bound to the
declared schemas by position (see :mod:`roadlens.sources.csv`).

Every table is read with its declared schema, so no schema inference or
footer merging runs on the driver, and Catalyst prunes columns and pushes
filters into the scan of whatever an analysis selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.csv import read_delimited
from roadlens.sources.schemas import EVENTS, TABLE_SCHEMAS


def table_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of ``table`` inside the extract folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one extract table by its declared schema.

    CSV texts may hold line breaks unless ``multi_line`` is off, which lets many tasks share one file.
    """
    schema = TABLE_SCHEMAS[table]
    path = table_path(base_dir, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_delimited(spark, path, schema, multi_line=multi_line)
    raise ValueError(f"unsupported extract format {fmt!r}; use 'parquet' or 'csv'")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user events that lie beside the extract."""
    return spark.read.schema(EVENTS).parquet(table_path(base_dir, "events"))


@dataclass(frozen=True)
class CrashExtract:
    """The six tables of one extract, as lazily read DataFrames."""

    units: DataFrame
    persons: DataFrame
    charges: DataFrame
    damages: DataFrame
    endorsements: DataFrame
    restrictions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Tables keyed by their table names."""
        return {
            "crash_units": self.units,
            "crash_persons": self.persons,
            "crash_charges": self.charges,
            "crash_damages": self.damages,
            "driver_endorsements": self.endorsements,
            "driver_restrictions": self.restrictions,
        }


def load_extract(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> CrashExtract:
    """Declare scans of all six tables under ``base_dir``; nothing is read yet."""
    return CrashExtract(
        units=read_table(spark, base_dir, "crash_units", fmt),
        persons=read_table(spark, base_dir, "crash_persons", fmt),
        charges=read_table(spark, base_dir, "crash_charges", fmt),
        damages=read_table(spark, base_dir, "crash_damages", fmt),
        endorsements=read_table(spark, base_dir, "driver_endorsements", fmt),
        restrictions=read_table(spark, base_dir, "driver_restrictions", fmt),
    )
