"""Analysis-ready crash tables: no repeated, contradictory or dangling rows.

Every row of the raw tables is stored once, either as kept or with the reason why it was set aside.
Tables are judged by their keys: the few keys that are shared or lack a unit are looked up while the
wide rows stay where they are read.  Where such keys are many, Spark joins them by a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.functions.predicates import key_not_null
from roadlens.operators.joins import distinct_keys
from roadlens.session import stored
from roadlens.sources.schemas import PERSON_KEY, TABLE_SCHEMAS, UNIT_KEY

KEPT, INCOMPLETE_KEY, CONFLICTING_ROWS, MISSING_UNIT = "kept", "incomplete key", "conflicting rows", "missing unit"
#: Tables whose rows must be one for each value of their own key.
OWN_KEYS = {"crash_units": UNIT_KEY, "crash_persons": PERSON_KEY}


def _marked(rows: DataFrame, keys: Sequence[str], known: DataFrame, mark: str) -> DataFrame:
    """Adds ``mark``: true where the keys of a row, NULL equal to NULL, are among the different ones in ``known``, else NULL."""
    known = known.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias(mark))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(known, same, "left").drop(*[f"_{k}" for k in keys])


def _different(rows: DataFrame, own_key: Sequence[str]) -> DataFrame:
    """The different rows of a table, with ``_conflicting`` true where others have the same key.

    Only rows that share their key can be equal, so only these are compared whole.
    """
    shared = rows.groupBy(*own_key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*own_key)
    marked = _marked(rows, own_key, stored(shared, "shared-keys"), "_shared")
    alone = marked.where(F.col("_shared").isNull()).drop("_shared").withColumn("_conflicting", F.lit(False))
    compared = stored(marked.where("_shared").drop("_shared").distinct(), "rows-with-shared-keys")
    repeated = compared.groupBy(*own_key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return alone.unionByName(_marked(compared, own_key, repeated, "_conflicting"))


def _judged(rows: DataFrame, own_key: Sequence[str], unit_keys: DataFrame | None) -> DataFrame:
    """The different rows of a table with the ``reason`` each is kept or set aside for."""
    columns = rows.columns
    reasons: list[tuple[Column, str]] = []
    different = _different(rows, own_key) if own_key else rows.distinct()
    if own_key:
        reasons += [(~key_not_null(*own_key), INCOMPLETE_KEY), (F.col("_conflicting"), CONFLICTING_ROWS)]
    if unit_keys is not None:
        keys = unit_keys.columns
        without = stored(rows.select(*keys).distinct().join(unit_keys, keys, "left_anti"), "keys-without-unit")
        different = _marked(different, keys, without, "_without_unit")
        reasons.append((F.col("_without_unit"), MISSING_UNIT))
    reason = F.lit(KEPT)
    for condition, name in reversed(reasons):
        reason = F.when(condition, name).otherwise(reason)
    return different.select(*columns, reason.alias("reason"))


def clean_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Store every table beneath ``output_dir`` without rows that would distort joined counts.

    Rows that are equal in all columns become one.  Set aside are units and persons whose own key has a NULL part or
    is shared by different rows, since nothing tells which is current, and rows of the other tables
    and persons whose unit, or for damages whose crash, is not kept.  Tables are replaced; cleaning kept rows again keeps them all.
    """
    spark = tables["crash_units"].sparkSession

    def store(name: str, unit_keys: DataFrame | None) -> None:
        judged = _judged(tables[name], OWN_KEYS.get(name, ()), unit_keys)
        judged.write.mode("overwrite").parquet(f"{output_dir}/{name}")

    store("crash_units", None)
    units = read_cleaned(spark, output_dir, "crash_units")
    unit_keys, crashes = units.select(*UNIT_KEY), distinct_keys(units, ["CRASH_ID"])
    for name in TABLE_SCHEMAS:
        if name != "crash_units":
            store(name, crashes if name == "crash_damages" else unit_keys)


def _stored(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    schema = StructType([*TABLE_SCHEMAS[name].fields, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(f"{output_dir}/{name}")


def read_cleaned(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The kept rows of a cleaned table."""
    return _stored(spark, output_dir, name).where(F.col("reason") == KEPT).drop("reason")


def read_set_aside(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The rows of a table that were set aside, with the ``reason``."""
    return _stored(spark, output_dir, name).where(F.col("reason") != KEPT)
