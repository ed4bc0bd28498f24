"""Streaming jobs: files land in waves, each job stops and restarts from its checkpoint."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens.plans import analyses
from roadlens.sources.csv import write_delimited
from roadlens.sources.extract import read_table
from roadlens.streaming import landing, running
from tests import rows as made
from tests.helpers import normalise


def fresh(scratch, name):
    return str(scratch / f"{name}-{uuid.uuid4().hex}")


def waves(spark, extract_dir, parts=4):
    """The whole units table cut into ``parts`` disjoint pieces that together hold every row."""
    units = read_table(spark, extract_dir, "crash_units")
    return units.randomSplit([1.0] * parts, seed=7)


def run_waves(pieces, landing_dir, start, writer=None):
    for i, piece in enumerate(pieces):
        if writer:
            writer(piece, landing_dir)
        else:
            piece.coalesce(1).write.mode("append").parquet(landing_dir)
        if i % 2 == 1:
            start().awaitTermination()


@pytest.fixture(scope="module")
def extract(data_dir):
    return str(data_dir / "odd")


def test_units_ingest_is_exactly_once_across_restarts(spark, scratch, extract):
    land_dir, table, ckpt = fresh(scratch, "land"), fresh(scratch, "table"), fresh(scratch, "ckpt")
    run_waves(waves(spark, extract), land_dir, lambda: landing.start_units_ingest(spark, land_dir, table, ckpt))
    landing.start_units_ingest(spark, land_dir, table, ckpt).awaitTermination()
    stored = landing.read_ingested_units(spark, table)
    original = read_table(spark, extract, "crash_units")
    assert stored.count() == original.count()
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


def test_csv_landing_ingest(spark, scratch, extract):
    land_dir, table, ckpt = fresh(scratch, "land"), fresh(scratch, "table"), fresh(scratch, "ckpt")

    def land_csv(piece, target):
        staged = fresh(scratch, "staged")
        write_delimited(piece.coalesce(1), staged)
        # Move the finished file into the landing folder in one step.
        for name in os.listdir(staged):
            if name.endswith(".csv"):
                os.rename(os.path.join(staged, name), os.path.join(target, f"{uuid.uuid4().hex}.csv"))

    def start():
        return landing.start_units_ingest(spark, land_dir, table, ckpt, fmt="csv")

    os.makedirs(land_dir)
    run_waves(waves(spark, extract), land_dir, start, writer=land_csv)
    stored = landing.read_ingested_units(spark, table)
    original = read_table(spark, extract, "crash_units")
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


def snapshot_run(spark, scratch, extract, build, schema):
    land_dir, snap, ckpt = fresh(scratch, "land"), fresh(scratch, "snap"), fresh(scratch, "ckpt")

    def start():
        stream = landing.read_landed_units(spark, land_dir, max_files_per_trigger=1)
        return running.start_snapshot_query(build(stream), snap, ckpt)

    run_waves(waves(spark, extract), land_dir, start)
    return running.read_snapshot(spark, snap, schema).collect()


def test_running_two_wheeler_count(spark, scratch, extract):
    rows = snapshot_run(
        spark, scratch, extract, running.running_two_wheeler_count, StructType([StructField("units", LongType())])
    )
    exact = analyses.two_wheeler_count(read_table(spark, extract, "crash_units")).collect()
    assert rows == exact


def test_running_make_totals(spark, scratch, extract):
    schema = StructType(
        [StructField("VEH_MAKE_ID", StringType()), StructField("TOTAL_DEATHS", LongType()), StructField("TOTAL_INJURIES", LongType())]
    )
    rows = snapshot_run(spark, scratch, extract, running.running_make_casualty_totals, schema)
    exact = analyses.make_casualty_totals(read_table(spark, extract, "crash_units")).drop("TOTAL_DEATH_INJURIES_CNT")
    assert normalise(rows) == normalise(exact.collect())


def test_running_male_fatal_crashes(spark, scratch, extract):
    persons = read_table(spark, extract, "crash_persons")
    keys = running.male_unit_keys(persons)
    rows = snapshot_run(
        spark,
        scratch,
        extract,
        lambda s: running.running_male_fatal_crashes(s, keys),
        StructType([StructField("crashes", LongType())]),
    )
    exact = analyses.male_fatal_crashes(read_table(spark, extract, "crash_units"), persons).collect()
    assert rows == exact


def test_running_licensed_hit_and_run(spark, scratch, extract):
    persons = read_table(spark, extract, "crash_persons")
    drivers = running.licensed_drivers_per_unit(persons)
    rows = snapshot_run(
        spark,
        scratch,
        extract,
        lambda s: running.running_licensed_hit_and_run(s, drivers),
        StructType([StructField("pairs", LongType())]),
    )
    exact = analyses.licensed_hit_and_run(read_table(spark, extract, "crash_units"), persons).collect()
    assert rows == exact


def test_readers_see_only_announced_snapshots(spark, scratch):
    """A result that is still being written, or that no notice names, is never read."""
    snap = str(scratch / "half-written")
    spark.range(3).write.parquet(f"{snap}/batch-0-a")
    spark.range(5).write.parquet(f"{snap}/batch-1-b")
    spark.createDataFrame([(0, "batch-0-a")], running.PUBLISHED).write.parquet(f"{snap}/published")
    assert running.read_snapshot(spark, snap, spark.range(1).schema).count() == 3


def test_a_named_helper_table_is_written_once(spark):
    table = "male_keys_written_once"
    first = running.male_unit_keys(made.persons(spark, made.person(1, 1, PRSN_GNDR_ID="MALE")), table)
    again = running.male_unit_keys(made.persons(spark), table)
    assert first.collect() == again.collect() and again.count() == 1
    spark.sql(f"DROP TABLE {table}")
