"""Plain-SQL statements of what the queries return, for checking them with another engine.

Each ``sql/<name>.sql`` file states in DuckDB's SQL dialect what a query
returns, over views named after the extract tables (``crash_units``,
``crash_persons``, ...).  The test suite runs them with DuckDB and compares
the rows with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_sql_names() -> list[str]:
    """Names of all stored SQL statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
