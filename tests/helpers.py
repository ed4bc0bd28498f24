"""Helpers for comparing Spark results with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "crash_units",
    "crash_persons",
    "crash_charges",
    "crash_damages",
    "driver_endorsements",
    "driver_restrictions",
    "events",
]


def duckdb_rows(extract_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the extract's Parquet tables."""
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{extract_dir / (t + '.parquet')}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and math.isfinite(v):
        # Sums of floating-point values depend on their order in the last digits.
        return int(v) if v == int(v) else float(f"{v:.9g}")
    return v


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted so that order does not matter."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, extract_dir: Path, sql: str) -> None:
    """Spark result equals the DuckDB result as a multiset, with the same column names."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(extract_dir, sql)
    assert s_names == d_names
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    assert a == b
