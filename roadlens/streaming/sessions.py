"""Sessions of users, kept up to date while their events stream in, however late these come.

A session is a longest possible run of one user's events in which each comes less than a set pause
after the one before.  Spark's own session windows drop events behind the watermark; here they still
extend, join or add sessions.  So sessions lie in a stored table, and each micro-batch replaces the parts
that hold its users.  The table's label names the last batch, so one that is run again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from roadlens.session import stored
from roadlens.sources.parted import PartedTable

SESSIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("events", LongType()),
        StructField("total_value", DoubleType()),
    ]
)


@dataclass(frozen=True)
class SessionRules:
    """Seconds without an event that end a session, and seconds an event may be behind the newest one before it is late."""

    pause: int = 6 * 3600
    lateness: int = 24 * 3600


def single_events(events: DataFrame) -> DataFrame:
    """Every event as a session of its own; those without a user or a time belong to none."""
    timed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return timed.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"), F.col("value").alias("total_value"))


def join_sessions(sessions: DataFrame, pause: int, within: Sequence[str] = ()) -> DataFrame:
    """Join sessions of a user that are less than ``pause`` seconds apart, or only those that also agree on ``within``."""
    keys = ["user_id", *within]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.timestamp_diff("MICROSECOND", before, F.col("session_start")) >= pause * 1_000_000
    begins = sessions.withColumn("_begins", F.coalesce(apart, F.lit(True)).cast("int"))
    # Sessions with equal ends may come in any order, but none of them begins a session after the first.
    numbered = begins.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("total_value").alias("total_value"),
    ).select(*keys, *SESSIONS.names[1:])


def user_sessions(events: DataFrame, rules: SessionRules = SessionRules()) -> DataFrame:
    """The sessions of a table of events.

    Events are joined within each day first, so a user with a large part of all events is worked
    on by many tasks, and only the few sessions of each day meet in one.
    """
    daily = single_events(events).withColumn("_day", F.to_date("session_start"))
    return join_sessions(join_sessions(daily, rules.pause, ["_day"]).drop("_day"), rules.pause)


def session_table(spark: SparkSession, path: str, parts: int = 64) -> PartedTable:
    return PartedTable(spark, path, SESSIONS, ["user_id"], parts)


def start_session_query(
    events: DataFrame,
    table: PartedTable,
    checkpoint_dir: str,
    rules: SessionRules = SessionRules(),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` equal to the sessions of all streamed events so far.

    Started again with the same table and ``checkpoint_dir``, the query goes on where it stopped.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        done, newest = _label(table)
        if batch_id <= done:
            return
        latest = batch.agg(F.max("ts")).first()[0]
        fresh = stored(user_sessions(batch, rules), "batch-sessions")
        parts = {r[0] for r in fresh.select(table.part_of()).distinct().collect()}
        label = f"{batch_id} {max(filter(None, (newest, latest and latest.isoformat())), default='')}"
        table.replace(parts, lambda held: join_sessions(held.unionByName(fresh), rules.pause), label)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _label(table: PartedTable) -> tuple[int, str | None]:
    """The last batch in the table, and the newest time among all events so far."""
    batch, _, newest = (table.label() or "-1").partition(" ")
    return int(batch), newest or None


def finished_sessions(table: PartedTable, rules: SessionRules = SessionRules()) -> DataFrame:
    """The sessions that only late events could still change; they are corrected when such events arrive."""
    newest = F.lit(_label(table)[1]).cast("timestamp_ntz")
    return table.read().where(F.timestamp_diff("SECOND", F.col("session_end"), newest) >= rules.pause + rules.lateness)
