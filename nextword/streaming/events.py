"""Streaming over the search-box event log: keystroke suggestions, activity
sessions and trending first words.

Event times are wall-clock timestamps without time zone; they are turned into
instants for watermarks and back for output. Repeated deliveries of an event
are dropped with ``dropDuplicatesWithinWatermark`` on the event id, which keeps
ids only for a limited time.

Append-mode results are final once emitted. A replay of a finite log ends with
the watermark short of the last events, so ``finish_*`` computes the sessions
or hours that were still open, from the events after the last emitted ones,
and adds them to the emitted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextword.functions import text as T
from nextword.operators import suggest as S
from nextword.streaming.common import as_instant, as_wall_time, read_stream

# How long after an event was read a copy of it is still recognised.
REDELIVERY_WINDOW = "7 days"
# Events arrive up to about three days after they happen.
MAX_LATENESS = "4 days"
# A session ends after 30 minutes without events. A gap of exactly 30 minutes
# keeps the session open, so the window gap is one microsecond longer.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000 + 1


# --- keystroke suggestions ---------------------------------------------------


def _typing_once(events: DataFrame) -> DataFrame:
    """Each typing event once, however late it arrives.

    Ids are remembered by the time at which the stream reads them, so an event is never
    behind the watermark and dropped.
    """
    typing = events.where(F.col("action").isin("keystroke", "accept") & F.col("typed").isNotNull())
    read = typing.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", REDELIVERY_WINDOW)
    return read.dropDuplicatesWithinWatermark(["event_id"]).drop("_read_at")


def suggest_stream(events: DataFrame, ranked_model: DataFrame, max_n: int = 5) -> DataFrame:
    """Next-word suggestions for each typing event of a stream, answered once per id.

    A stream-static equi-join of the key phrase (last max_n - 1 tokens) with the
    ranked model; the model is fixed for the run.
    """
    keyed = _typing_once(events).select("event_id", T.last_words(T.tokens("typed"), max_n - 1).alias("key_phrase"))
    return S.predict_next_word(keyed, ranked_model).select("event_id", "following_word", "count", "rank")


def completion_stream(events: DataFrame, index: DataFrame, max_n: int = 5) -> DataFrame:
    """Multi-word completions for each typing event of a stream, answered once per id.

    A stream-static equi-join of the typed prefix with a precomputed prefix
    index (at most its top rows per prefix).
    """
    keyed = _typing_once(events).select("event_id", T.joined_or_null(T.tokens("typed")).alias("prefix"))
    return S.lookup_prefix(keyed, index).select("event_id", "rank", "completion", "count")


def start_completions(
    spark: SparkSession, source: str, schema: StructType, index: DataFrame, sink: str, checkpoint: str,
    available_now: bool = True,
):
    """Answer the typing events under ``source`` with completions into a Parquet sink."""
    writer = (
        completion_stream(read_stream(spark, source, schema), index)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def start_suggestions(
    spark: SparkSession, source: str, schema: StructType, ranked_model: DataFrame, sink: str, checkpoint: str,
    available_now: bool = True,
):
    """Answer the typing events under ``source`` into a Parquet sink, exactly once."""
    writer = (
        suggest_stream(read_stream(spark, source, schema), ranked_model)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


# --- activity sessions -------------------------------------------------------


def _distinct_events(events: DataFrame) -> DataFrame:
    return (
        events.select("event_id", "session_id", "action", as_instant("event_time").alias("ts"))
        .withWatermark("ts", MAX_LATENESS)
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def session_stream(events: DataFrame) -> DataFrame:
    """Activity sessions of a stream, each emitted once the watermark passes its end."""
    gap = f"{SESSION_GAP_MICROS} microseconds"
    sessions = _distinct_events(events).groupBy("session_id", F.session_window("ts", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("action") == "submit", 1).otherwise(0)).cast("long").alias("submits"),
    )
    return sessions.select(
        "session_id",
        as_wall_time(F.col("w.start")).alias("session_start"),
        as_wall_time(F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "n_events",
        "submits",
    )


def start_sessions(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                   available_now: bool = True):
    """Write final activity sessions of the events under ``source`` to a Parquet sink.

    Sessions are merged inside each partition before the shuffle, so a very
    busy session id sends partial sessions rather than every event to its task.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    writer = (
        session_stream(read_stream(spark, source, schema))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def sessionize(events: DataFrame) -> DataFrame:
    """Batch sessions of distinct events: a gap over 30 minutes starts a new one.

    The same session window as the stream, run as a batch aggregation over the
    events a finite replay left open (at most the watermark delay of events).
    """
    gap = f"{SESSION_GAP_MICROS} microseconds"
    timed = events.select("session_id", "action", as_instant("event_time").alias("ts"))
    sessions = timed.groupBy("session_id", F.session_window("ts", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("action") == "submit", 1).otherwise(0)).cast("long").alias("submits"),
    )
    return sessions.select(
        "session_id",
        as_wall_time(F.col("w.start")).alias("session_start"),
        as_wall_time(F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "n_events",
        "submits",
    )


def finish_sessions(spark: SparkSession, emitted: DataFrame, events: DataFrame) -> DataFrame:
    """Emitted sessions plus those still open when a finite replay ended.

    Emitted sessions are final, so every other event of a session id comes after
    its last emitted session ends; those events are sessionized in batch.
    """
    last_end = emitted.groupBy("session_id").agg(F.max("session_end").alias("_last_end"))
    distinct = events.select("event_id", "session_id", "action", "event_time").distinct()
    tail = distinct.join(last_end, "session_id", "left").where(
        F.col("_last_end").isNull() | (F.col("event_time") > F.col("_last_end"))
    ).drop("_last_end")
    return emitted.unionByName(sessionize(tail))


# --- trending first words ----------------------------------------------------

# An hour's counts are final two hours after it ends; the watermark keeps its
# state a little longer so that no counted event is ever dropped as late.
HOUR_ALLOWANCE_HOURS = 2
HOUR_STATE = "6 hours"


def _counted_submits(events: DataFrame) -> DataFrame:
    """Submits with a first word that arrived within the allowance of their hour."""
    hour = F.date_trunc("hour", F.col("event_time"))
    deadline = F.timestamp_add("HOUR", F.lit(1 + HOUR_ALLOWANCE_HOURS), hour)
    first = F.try_element_at(T.tokens("typed"), F.lit(1))
    return events.where((F.col("action") == "submit") & (F.col("received_at") <= deadline)).select(
        "event_id", first.alias("first_word"), "event_time"
    ).where(F.col("first_word").isNotNull())


def trending_stream(events: DataFrame) -> DataFrame:
    """Per clock hour and first word, counted submits; emitted once the hour is final."""
    counted = (
        _counted_submits(events)
        .withColumn("ts", as_instant("event_time"))
        .withWatermark("ts", HOUR_STATE)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    per_hour = counted.groupBy(F.window("ts", "1 hour").alias("w"), "first_word").agg(
        F.count(F.lit(1)).alias("submits")
    )
    return per_hour.select(as_wall_time(F.col("w.start")).alias("window_start"), "first_word", "submits")


def start_trending(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                   available_now: bool = True):
    """Write final hourly first-word counts of the events under ``source`` to a Parquet sink."""
    writer = (
        trending_stream(read_stream(spark, source, schema))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def finish_trending(emitted: DataFrame, events: DataFrame, top: int = 3) -> DataFrame:
    """Emitted hours plus hours still open at the end of a replay, ranked per hour.

    Hours are independent, so the open ones are the hours after the last
    emitted hour, counted in batch with the same rule.
    """
    last = emitted.select(F.max("window_start")).scalar()
    distinct = events.select("event_id", "action", "typed", "event_time", "received_at").distinct()
    counted = _counted_submits(distinct).select(
        "event_id", "first_word", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")
    ).distinct()
    open_hours = (
        counted.where(last.isNull() | (F.col("window_start") > last))
        .groupBy("window_start", "first_word")
        .agg(F.count(F.lit(1)).alias("submits"))
    )
    rows = emitted.unionByName(open_hours.select("window_start", "first_word", "submits"))
    w = Window.partitionBy("window_start").orderBy(F.col("submits").desc(), F.col("first_word").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
