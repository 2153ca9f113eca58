"""Queries over task run history and statement history (health monitoring)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsentry.functions.timeops import boundaries_crossed, cutoff, ts_lit

DEFAULT_TASK = "REFRESH_WALLET_METRICS"


def failed_runs(runs: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """Runs in state ``FAILED`` scheduled in the last two hours (inclusive, no upper bound).

    Repeated rows give repeated output, as each collected row is reported.
    """
    return (runs.filter((F.col("state") == "FAILED")
                        & (F.col("scheduled_time") >= ts_lit(cutoff(as_of, hours=hours))))
            .select("name", "state", "error_code", "error_message"))


def failure_log_rows(runs: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """Recent failures in the failure-log layout, stamped with the scan time."""
    return failed_runs(runs, as_of, hours).select(
        ts_lit(as_of).alias("log_timestamp"), F.col("name").alias("task_name"),
        "state", "error_code", "error_message")


def recent_runs(runs: DataFrame, task: str = DEFAULT_TASK, n: int = 10) -> DataFrame:
    """The ``n`` latest runs of one task (exact name) with durations in seconds.

    Identical collected rows count once.  Ties on the scheduled time go to the
    smaller query id, NULLs last.  The duration counts second boundaries
    crossed and is NULL while the run has not completed.
    """
    one_task = runs.filter(F.col("name") == task).dropDuplicates()
    return (one_task
            .orderBy(F.col("scheduled_time").desc(), F.col("query_id").asc_nulls_last())
            .limit(n)
            .select("name", "state", "scheduled_time", "completed_time",
                    boundaries_crossed("SECOND", F.col("scheduled_time"),
                                       F.col("completed_time")).cast("long").alias("duration_sec"),
                    "return_value", "query_id"))


def search_query_history(queries: DataFrame, as_of, text: str = DEFAULT_TASK,
                         hours: float = 2, n: int = 10) -> DataFrame:
    """The ``n`` latest statements of the last two hours whose text mentions ``text``.

    Matching is case-insensitive ``ILIKE '%text%'``: ``_`` in the text matches
    any single character (so ``refresh-wallet-metrics`` matches) and ``%`` any
    run.  The start-time bound is strict.  Identical rows count once.
    """
    hits = queries.filter(F.col("query_text").ilike(f"%{text}%")
                          & (F.col("start_time") > ts_lit(cutoff(as_of, hours=hours))))
    return (hits.dropDuplicates()
            .orderBy(F.col("start_time").desc(), F.col("query_id"))
            .limit(n))


FAILED_RUNS_SQL = """
SELECT name, state, error_code, error_message FROM run_history
WHERE state = 'FAILED' AND scheduled_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 2 HOUR
"""

FAILURE_LOG_APPEND_SQL = """
SELECT TIMESTAMPTZ '2026-11-01 00:00:00+00' AS log_timestamp, name AS task_name, state,
       error_code, error_message FROM run_history
WHERE state = 'FAILED' AND scheduled_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 2 HOUR
"""

RECENT_RUNS_SQL = """
SELECT name, state, scheduled_time, completed_time,
       CAST(epoch(date_trunc('second', completed_time)) - epoch(date_trunc('second', scheduled_time)) AS BIGINT)
         AS duration_sec,
       return_value, query_id
FROM (SELECT DISTINCT * FROM run_history WHERE name = 'REFRESH_WALLET_METRICS')
ORDER BY scheduled_time DESC, query_id ASC NULLS LAST LIMIT 10
"""

SEARCH_QUERY_HISTORY_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM query_history
               WHERE query_text ILIKE '%REFRESH_WALLET_METRICS%'
                 AND start_time > TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 2 HOUR)
ORDER BY start_time DESC, query_id LIMIT 10
"""
