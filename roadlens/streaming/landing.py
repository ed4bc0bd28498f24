"""Exactly-once ingest of unit extract files that land in a folder.

The file source remembers in the checkpoint which files it has taken, and
the Parquet file sink commits each micro-batch's files in its own
``_spark_metadata`` log, so a batch replayed after a failure is neither
lost nor stored twice.  Files must appear in the landing folder atomically
(written elsewhere and renamed in, as Spark's own writers do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.sources.csv import UNQUOTED_EMPTY_MARKER
from roadlens.sources.schemas import UNITS


def read_landed_units(
    spark: SparkSession,
    landing_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """A streaming DataFrame of the unit rows of files landing in ``landing_dir``.

    ``fmt`` is ``parquet`` or ``csv`` (header CSV bound by position to the
    declared units schema, read like :func:`roadlens.sources.csv.read_delimited`);
    ``multi_line`` allows line breaks in CSV text.
    """
    reader = spark.readStream.schema(UNITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(landing_dir)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("multiLine", multi_line)
            .option("enforceSchema", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", UNQUOTED_EMPTY_MARKER)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(landing_dir)
        )
    raise ValueError(f"unsupported landing format {fmt!r}; use 'parquet' or 'csv'")


def start_units_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Start appending landed unit files to the Parquet table at ``table_dir``.

    With ``available_now`` the query takes every file present, in as many
    micro-batches as needed, and stops; otherwise it runs continuously,
    every ``processing_time`` when given.  Restarting with the same
    ``checkpoint_dir`` resumes where the last committed batch ended.
    ``max_files_per_trigger`` keeps the batches of a large backlog small, and
    ``multi_line`` reads CSV text that holds line breaks.
    """
    stream = read_landed_units(spark, landing_dir, fmt, max_files_per_trigger, multi_line)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested_units(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored units table: only files committed by the sink are read."""
    return spark.read.schema(UNITS).parquet(table_dir)
