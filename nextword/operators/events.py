"""Operators over the search-box event log.

The log is delivered at least once, so repeated deliveries of an event are
collapsed first. Events repeat identically, so ``distinct`` over the columns a
report needs is enough, and it runs as a hash aggregation with map-side
combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event over ``columns`` (which must include ``event_id``)."""
    return events.select(*columns).distinct()


def micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end`` (timestamps without time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: client, events, first and last event time, final query, abandoned.

    ``submitted`` is the text of the session's latest submit (by event time, then
    event id), as stored; ``abandoned`` is true when there is no submit.
    """
    is_submit = F.col("action") == "submit"
    order = F.when(is_submit, F.struct("event_time", "event_id"))
    return events.groupBy("session_id").agg(
        F.max("client").alias("client"),
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
        F.max_by(F.when(is_submit, F.col("typed")), order).alias("submitted"),
        (F.count(F.when(is_submit, 1)) == 0).alias("abandoned"),
    )


def acceptance_by_day(events: DataFrame) -> DataFrame:
    """Per day and client: events with suggestions shown, accepts and their ratio."""
    grouped = events.groupBy(F.to_date("event_time").alias("day"), "client").agg(
        F.sum(F.when(F.col("has_shown"), 1).otherwise(0)).cast("long").alias("with_suggestions"),
        F.sum(F.when(F.col("action") == "accept", 1).otherwise(0)).cast("long").alias("accepts"),
    )
    rate = F.when(F.col("with_suggestions") > 0, F.col("accepts") / F.col("with_suggestions"))
    return grouped.withColumn("acceptance_rate", rate.cast("double"))


def recall_by_client(accepts: DataFrame) -> DataFrame:
    """Per client: accepts, accepts whose word was on screen, and their ratio."""
    grouped = accepts.groupBy("client").agg(
        F.count(F.lit(1)).alias("accepts"),
        F.sum(F.when(F.col("in_shown"), 1).otherwise(0)).cast("long").alias("in_shown"),
    )
    return grouped.withColumn("recall", (F.col("in_shown") / F.col("accepts")).cast("double"))


def lateness_by_day(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of event time: events, late arrivals and the worst delay in seconds."""
    delay = micros_between("event_time", "received_at")
    per_event = events.select(F.to_date("event_time").alias("day"), delay.alias("_delay"))
    return per_event.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("_delay") > late_after_seconds * 1_000_000, 1).otherwise(0)).cast("long").alias("late_events"),
        F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )
