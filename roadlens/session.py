"""Session settings and the shared work folder.

:func:`recommended_conf` lists the settings the analyses are planned for:
adaptive execution (runtime re-planning, partition coalescing, skew-join
splitting) and runtime broadcast only below a fixed size.

:func:`shared_dir` returns the folder the cluster names in
``spark.checkpoint.dir``; reports, ingest tables and streaming checkpoints
default to folders beneath it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Spark settings for running the analyses at scale."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256MB",
        "spark.sql.parquet.filterPushdown": "true",
        # Lets a rare side of any table size filter the large side before its shuffle.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
    }


def streaming_conf() -> dict[str, str]:
    """Settings for the streaming jobs: state kept in RocksDB, so large state spills to disk."""
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (a single
    machine, as in tests), a fresh temporary folder is taken and set as the
    checkpoint folder.  On a cluster the setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        if str(spark.conf.get("spark.master", "")).startswith("local"):
            path = tempfile.mkdtemp(prefix="roadlens-")
            spark.conf.set("spark.checkpoint.dir", path)
            return path
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` beneath the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and later stages know the table's true size when they choose a join.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
