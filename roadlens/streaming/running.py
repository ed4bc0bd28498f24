"""Running answers kept in streaming state while unit rows arrive.

Each ``running_*`` function turns a streaming units DataFrame (see
:func:`roadlens.streaming.landing.read_landed_units`) into a streaming
aggregate.  :func:`start_snapshot_query` runs such an aggregate and, after
every micro-batch, publishes the complete current result.  Every result has
a folder of its own and is announced only once it is whole, so readers never
see a part of one.  A micro-batch replayed after a failure publishes the same
result again.

The person table is static for the stream-static joins.  Only the columns
the join needs are kept, aggregated to one row per unit key, and written
once as a table bucketed by the unit key in the shared folder.  In every
micro-batch only the batch's own rows are shuffled into the same buckets;
the join builds its hash table from those few rows and streams the bucketed
static table past it, so the static side is neither re-read from the person
table nor shuffled or sorted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlens.functions.predicates import is_licensed_driver, is_two_wheeler
from roadlens.operators.joins import distinct_keys, keyed_counts
from roadlens.session import fresh_path, read_if_written
from roadlens.sources.schemas import UNIT_KEY


#: Announces finished snapshots: one row for each.
PUBLISHED = "batch long, folder string"


def bucketed_by_unit_key(df: DataFrame, name: str, buckets: int | None = None, table: str | None = None) -> DataFrame:
    """Write ``df`` once as a table bucketed by the unit key and return that table.

    The files go to a new folder under the shared folder; the table is
    registered in the session catalog as ``table``, or under a new name starting with
    ``name``.  A ``table`` that exists is used as it is, so a restarted job finds the
    one it wrote before; drop it when the person table has changed.
    ``buckets`` defaults to ``spark.sql.shuffle.partitions``, the partition
    count micro-batches shuffle to, so batches meet the buckets directly.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = table or f"{name}_{uuid.uuid4().hex}"
    if spark.catalog.tableExists(table):
        return spark.table(table)
    (
        df.write.bucketBy(buckets, *UNIT_KEY)
        .sortBy(*UNIT_KEY)
        .option("path", fresh_path(spark, name))
        .saveAsTable(table)
    )
    return spark.table(table)


def running_two_wheeler_count(units: DataFrame) -> DataFrame:
    """Running count of motorcycle unit rows: one row, ``units``."""
    return units.where(is_two_wheeler()).agg(F.count(F.lit(1)).alias("units"))


def running_make_casualty_totals(units: DataFrame) -> DataFrame:
    """Running per-make sums of unit deaths and injuries (NULL while all values are NULL)."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.sum("DEATH_CNT").alias("TOTAL_DEATHS"), F.sum("TOT_INJRY_CNT").alias("TOTAL_INJURIES")
    )


def male_unit_keys(persons: DataFrame, table: str | None = None) -> DataFrame:
    """Distinct unit keys with a person recorded exactly as MALE, materialised once."""
    males = persons.where(F.col("PRSN_GNDR_ID") == "MALE")
    return bucketed_by_unit_key(distinct_keys(males, UNIT_KEY), "male_unit_keys", table=table)


def licensed_drivers_per_unit(persons: DataFrame, table: str | None = None) -> DataFrame:
    """Licensed driver rows per unit key, materialised once."""
    drivers = keyed_counts(persons.where(is_licensed_driver()), UNIT_KEY, (), "drivers")
    return bucketed_by_unit_key(drivers, "licensed_drivers_per_unit", table=table)


def running_male_fatal_crashes(units: DataFrame, male_keys: DataFrame, min_deaths: int = 2) -> DataFrame:
    """Running count of distinct crashes with a unit of over ``min_deaths`` deaths and a male.

    ``male_keys`` comes from :func:`male_unit_keys`.  Qualifying crash ids
    are de-duplicated in streaming state, so a crash whose qualifying units
    arrive in different batches counts once.
    """
    qualifying = units.where(F.col("DEATH_CNT") > min_deaths).select(*UNIT_KEY)
    # male_keys holds each unit key once, so the inner join keeps exactly the matching rows.
    matched = qualifying.hint("shuffle_hash").join(male_keys, UNIT_KEY, "inner")
    return matched.dropDuplicates(["CRASH_ID"]).agg(F.count(F.lit(1)).alias("crashes"))


def running_licensed_hit_and_run(units: DataFrame, drivers_per_unit: DataFrame) -> DataFrame:
    """Running count of hit-and-run unit and licensed-driver pairs: one row, ``pairs``.

    ``drivers_per_unit`` comes from :func:`licensed_drivers_per_unit`.
    """
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY)
    paired = hit_and_run.hint("shuffle_hash").join(drivers_per_unit, UNIT_KEY, "inner")
    return paired.agg(F.coalesce(F.sum("drivers"), F.lit(0)).cast("bigint").alias("pairs"))


def start_snapshot_query(
    result: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate and publish its full result beneath ``snapshot_dir`` after each batch.

    Earlier results stay there until the owner of the folder clears them.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{snapshot_dir}/{folder}")
        notice = batch.sparkSession.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(folder).alias("folder"))
        notice.write.mode("append").parquet(f"{snapshot_dir}/published")

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_snapshot(spark: SparkSession, snapshot_dir: str, schema: StructType) -> DataFrame:
    """The last published result of a snapshot query; no rows while nothing is published."""
    published = read_if_written(spark, f"{snapshot_dir}/published", PUBLISHED)
    last = published.agg(F.max_by("folder", "batch")).first()[0]
    return spark.read.schema(schema).parquet(f"{snapshot_dir}/{last}") if last else spark.createDataFrame([], schema)
