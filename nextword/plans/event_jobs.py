"""Jobs that summarize and validate the search-box event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators import events as E
from nextword.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "typed_inputs", *columns)


def session_final_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: events, time span, the query finally submitted, or abandoned."""
    events = E.distinct_events(
        _events(spark, tables_dir), "event_id", "session_id", "client", "action", "typed", "event_time"
    )
    return E.session_summary(events).select(
        "session_id", "client", "n_events", "first_event_at", "last_event_at", "submitted", "abandoned"
    )


def suggestion_acceptance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and client: the share of events with suggestions shown that accepted one."""
    raw = _events(spark, tables_dir, "event_id", "client", "action", "shown", "event_time")
    flagged = raw.select(
        "event_id", "client", "action", "event_time", (F.coalesce(F.size("shown"), F.lit(0)) > 0).alias("has_shown")
    )
    events = E.distinct_events(flagged, "event_id", "client", "action", "event_time", "has_shown")
    return E.acceptance_by_day(events).select("day", "client", "with_suggestions", "accepts", "acceptance_rate")


def served_suggestion_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: how often the accepted word was among the suggestions on screen."""
    raw = _events(spark, tables_dir, "event_id", "client", "action", "chosen", "shown")
    accepts = raw.where((F.col("action") == "accept") & F.col("chosen").isNotNull()).select(
        "event_id",
        "client",
        F.coalesce(F.array_contains(F.col("shown"), F.col("chosen")), F.lit(False)).alias("in_shown"),
    )
    return E.recall_by_client(E.distinct_events(accepts, "event_id", "client", "in_shown")).select(
        "client", "accepts", "in_shown", "recall"
    )


def late_input_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events, late arrivals (over an hour) and the worst delay in seconds."""
    events = E.distinct_events(_events(spark, tables_dir), "event_id", "event_time", "received_at")
    return E.lateness_by_day(events).select("day", "events", "late_events", "max_delay_seconds")


# --- SQL statements of the same results ------------------------------------

SESSION_FINAL_QUERIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, client, action, typed, event_time FROM typed_inputs)
SELECT session_id, max(client) AS client, count(*) AS n_events,
       min(event_time) AS first_event_at, max(event_time) AS last_event_at,
       arg_max(typed, (event_time, event_id)) FILTER (WHERE action = 'submit') AS submitted,
       count(*) FILTER (WHERE action = 'submit') = 0 AS abandoned
FROM e GROUP BY session_id
"""

SUGGESTION_ACCEPTANCE_BY_DAY_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, client, action, event_time, coalesce(len(shown), 0) > 0 AS has_shown FROM typed_inputs
)
SELECT CAST(event_time AS DATE) AS day, client,
       CAST(count(*) FILTER (WHERE has_shown) AS BIGINT) AS with_suggestions,
       CAST(count(*) FILTER (WHERE action = 'accept') AS BIGINT) AS accepts,
       CASE WHEN count(*) FILTER (WHERE has_shown) > 0
            THEN CAST(count(*) FILTER (WHERE action = 'accept') AS DOUBLE) / count(*) FILTER (WHERE has_shown) END
           AS acceptance_rate
FROM e GROUP BY 1, 2
"""

SERVED_SUGGESTION_RECALL_SQL = """
WITH a AS (
    SELECT DISTINCT event_id, client, coalesce(list_contains(shown, chosen), false) AS in_shown
    FROM typed_inputs WHERE action = 'accept' AND chosen IS NOT NULL
)
SELECT client, count(*) AS accepts, CAST(count(*) FILTER (WHERE in_shown) AS BIGINT) AS in_shown,
       CAST(count(*) FILTER (WHERE in_shown) AS DOUBLE) / count(*) AS recall
FROM a GROUP BY client
"""

LATE_INPUT_REPORT_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, event_time, received_at FROM typed_inputs
)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', event_time, received_at) > 3600000000) AS BIGINT)
           AS late_events,
       CAST(floor(max(date_diff('microsecond', event_time, received_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
"""
