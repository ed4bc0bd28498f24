"""Data-quality checks of an extract against its declared keys.

Nothing in an extract enforces keys or references; these checks count the
rows that break what the schemas imply, one result row per (table, rule):

* ``null_crash_id``   -- rows whose CRASH_ID is NULL (all tables);
* ``repeated_row``    -- rows that repeat an earlier row exactly, NULL
  equal to NULL (all tables);
* ``conflicting_key`` -- distinct implied keys without NULL parts that occur
  in two or more different rows (units and persons);
* ``missing_unit``    -- rows with a complete unit key that no unit row has
  (persons, charges, endorsements, restrictions).

Equal rows are counted once per table; every other number of the table is
derived from those groups.  Units and persons have many columns, so their rows
are compared by key and SHA-256 digest, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.predicates import key_not_null
from roadlens.functions.text import row_digest
from roadlens.operators.joins import anti_join
from roadlens.sources.schemas import PERSON_KEY, UNIT_KEY

# Implied keys checked for conflicting rows.
IMPLIED_KEYS = {"crash_units": UNIT_KEY, "crash_persons": PERSON_KEY}

# Tables whose rows point at a unit.
UNIT_REFERENCING_TABLES = ["crash_persons", "crash_charges", "driver_endorsements", "driver_restrictions"]


def table_checks(table: str, df: DataFrame) -> DataFrame:
    """Null-id, repeat and (for keyed tables) key-conflict counts of one table, one row per rule."""
    key = IMPLIED_KEYS.get(table, ["CRASH_ID"])
    rows = df.select(*key, row_digest(df.columns).alias("_digest")) if table in IMPLIED_KEYS else df
    variants = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    keys = variants.groupBy(*key).agg(F.count("*").alias("_variants"), F.sum("_copies").alias("_rows"))
    rules = {
        "null_crash_id": F.sum(F.when(F.col("CRASH_ID").isNull(), F.col("_rows"))),
        "repeated_row": F.sum(F.col("_rows") - F.col("_variants")),
    }
    if table in IMPLIED_KEYS:
        rules["conflicting_key"] = F.count_if(key_not_null(*key) & (F.col("_variants") >= 2))
    found = [F.struct(F.lit(rule).alias("rule"), F.coalesce(n, F.lit(0)).cast("bigint").alias("rows")) for rule, n in rules.items()]
    return keys.agg(F.array(*found).alias("_found")).select(F.lit(table).alias("table_name"), F.inline("_found"))


def crash_table_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule) with the number of offending rows or keys.

    ``tables`` maps table names to DataFrames (see
    :meth:`roadlens.sources.extract.CrashExtract.by_name`).
    """
    results: list[DataFrame] = []
    units = tables["crash_units"]
    for table, df in tables.items():
        results.append(table_checks(table, df))
        if table in UNIT_REFERENCING_TABLES:
            dangling = anti_join(df.where(key_not_null(*UNIT_KEY)).select(*UNIT_KEY), units, UNIT_KEY)
            results.append(dangling.agg(F.lit(table).alias("table_name"), F.lit("missing_unit").alias("rule"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, results)
