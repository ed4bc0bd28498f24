"""What a user did before each event: the last click before a purchase, pauses and running totals.

One user may hold a large part of all events.  So a user's time is cut into spans, which are worked on
by different tasks; what a span must know of earlier ones is handed on by one small row for each span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600
SECONDS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)"


def _with_span(events: DataFrame, seconds: int) -> DataFrame:
    """Adds ``_at``, the event's time in microseconds, and ``_span``, the number of its span of time."""
    timed = events.withColumn("_at", F.expr(SECONDS))
    return timed.withColumn("_span", F.floor(F.col("_at") / F.lit(seconds * 1_000_000)))


def _earlier_spans(order: str = "_span") -> Window:
    return Window.partitionBy("user_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _is_timed() -> Column:
    return F.col("user_id").isNotNull() & F.col("ts").isNotNull()


def purchase_last_click(events: DataFrame, span_seconds: int = DAY) -> DataFrame:
    """Every purchase with the user's latest click before it.

    Of clicks at the same time the one with the smallest id counts; a click at the time of the purchase is not
    before it.  Purchases without such a click, or without a user or a time, keep NULLs.
    """
    rows = events.where(F.col("event_type").isin("purchase", "click")).select("event_id", "user_id", "ts", "event_type", "value")
    timed = _with_span(rows.where(_is_timed()), span_seconds)
    # The latest click has the largest time and then the smallest id.
    click = F.when(F.col("event_type") == "click", F.struct("_at", (-F.col("event_id")).alias("minus_id")))
    last = timed.groupBy("user_id", "_span").agg(F.max(click).alias("last"))
    carried = last.select("user_id", "_span", F.max("last").over(_earlier_spans()).alias("_carried"))
    before = Window.partitionBy("user_id", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = timed.withColumn("_own", F.max(click).over(before)).where("event_type = 'purchase'")
    joined = found.join(carried, ["user_id", "_span"]).withColumn("_click", F.coalesce("_own", "_carried"))
    credited = joined.select(
        "event_id", "user_id", "ts", "value", (-F.col("_click.minus_id")).alias("click_id"), ((F.col("_at") - F.col("_click._at")) / 1e6).alias("seconds_since_click")
    )
    untimed = rows.where(~_is_timed() & (F.col("event_type") == "purchase"))
    return credited.unionByName(untimed.select("event_id", "user_id", "ts", "value"), allowMissingColumns=True)


def user_event_history(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Every event with the user's pause before it, and running totals up to it.

    ``value_<n>_days`` adds up the values of the last ``window_days`` days, all others run from the user's first
    event.  Events at the same time see each other.  Sums are NULL while there is no value, and all measures are
    NULL for events without a user or a time.
    """
    length = window_days * DAY
    rows = events.select("event_id", "user_id", "ts", "value")
    timed = _with_span(rows.where(_is_timed()), length)
    spans = timed.groupBy("user_id", "_span").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("_at").alias("latest")
    )
    carried = spans.select(
        "user_id",
        "_span",
        F.sum("n").over(_earlier_spans()).alias("_n"),
        F.sum("total").over(_earlier_spans()).alias("_total"),
        F.max("latest").over(_earlier_spans()).alias("_latest"),
    )
    # Each span also sees the rows of the one before it, as far back as the window reaches.
    copies = timed.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_place", F.col("_span") + F.col("_copy"))
    here = Window.partitionBy("user_id", "_place").orderBy("_at")
    recent = F.sum("value").over(here.rangeBetween(1 - length * 1_000_000, Window.currentRow))
    own = F.when(F.col("_copy") == 0, F.col("value"))
    so_far = here.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measured = copies.select(
        "event_id",
        "user_id",
        "ts",
        "_at",
        "_span",
        "_copy",
        F.max("_at").over(here.rangeBetween(Window.unboundedPreceding, -1)).alias("_previous"),
        F.count(F.when(F.col("_copy") == 0, 1)).over(so_far).alias("_own_n"),
        F.sum(own).over(so_far).alias("_own_total"),
        recent.alias("_recent"),
    ).where("_copy = 0")

    def plus(carried_over: str, own: str) -> Column:
        return F.coalesce(F.col(carried_over) + F.col(own), F.col(carried_over), F.col(own))

    joined = measured.join(carried, ["user_id", "_span"]).select(
        "event_id",
        "user_id",
        "ts",
        ((F.col("_at") - F.coalesce("_previous", "_latest")) / 1e6).alias("seconds_since_previous"),
        plus("_n", "_own_n").alias("events_so_far"),
        plus("_total", "_own_total").alias("value_so_far"),
        F.col("_recent").alias(f"value_{window_days}_days"),
    )
    return joined.unionByName(rows.where(~_is_timed()).select("event_id", "user_id", "ts"), allowMissingColumns=True)
