"""Ingest of a CSV crash extract into typed Parquet tables.

Each extract file is read once, bound by position to its table's declared
schema, and written once.  Rows that break a declared non-null ``CRASH_ID``
(units and persons) are set aside rather than dropped: every table is
written with a ``status`` column, ``stored`` for the rows of the table and
``set_aside`` for the rejected ones, so one scan of the source feeds both
and rows are written as they are read, without sorting them by status.

Each table's folder is replaced as a whole, so running the ingest again
after an interruption leaves the same tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.sources.csv import read_delimited
from roadlens.sources.schemas import NON_NULL_CRASH_ID_TABLES, TABLE_SCHEMAS

STATUS = "status"
STORED = "stored"
SET_ASIDE = "set_aside"
TORN = "_torn_line"


def _with_status(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(STATUS, StringType(), True)])


def stored_table_path(table_dir: str, table: str) -> str:
    return f"{table_dir.rstrip('/')}/{table}"


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Add the ``status`` column: rows missing a declared non-null crash id, and torn rows, are set aside."""
    rejected = F.col("CRASH_ID").isNull() if table in NON_NULL_CRASH_ID_TABLES else F.lit(False)
    if TORN in df.columns:
        rejected = rejected | F.col(TORN).isNotNull()
    return df.withColumn(STATUS, F.when(rejected, SET_ASIDE).otherwise(STORED)).drop(TORN)


def store_table(df: DataFrame, table_dir: str, table: str) -> str:
    """Write one table, replacing its folder; returns the folder."""
    path = stored_table_path(table_dir, table)
    classify_rows(df, table).write.mode("overwrite").parquet(path)
    return path


def ingest_csv_extract(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    table_dir: str,
    sep: str = ",",
    multi_line: bool = False,
) -> dict[str, str]:
    """Read each table's CSV file by its declared schema and store it under ``table_dir``.

    ``csv_paths`` maps table names (``crash_units``, ``crash_persons``, ...)
    to header CSV files or folders.  Returns table name -> stored folder.
    Text with line breaks needs ``multi_line``; without it the rows that such
    text is torn into are set aside, not stored cut.
    """
    stored = {}
    for table, path in csv_paths.items():
        df = read_delimited(spark, path, TABLE_SCHEMAS[table], sep=sep, multi_line=multi_line, torn_as=TORN)
        stored[table] = store_table(df, table_dir, table)
    return stored


def read_stored_table(spark: SparkSession, table_dir: str, table: str, status: str = STORED) -> DataFrame:
    """Rows of a stored table (or, with ``status='set_aside'``, its rejected rows)."""
    schema = _with_status(TABLE_SCHEMAS[table])
    df = spark.read.schema(schema).parquet(stored_table_path(table_dir, table))
    return df.where(F.col(STATUS) == status).drop(STATUS)
