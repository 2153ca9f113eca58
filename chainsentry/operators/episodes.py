"""Standing threshold breaches as episodes, instead of one log row per evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsentry.functions.timeops import cutoff, ts_lit

KEY = ["rule_name", "wallet", "period"]


def alert_episodes(log: DataFrame, as_of) -> DataFrame:
    """One row per episode of a breach: its start, last alert, number of alerts and peak.

    Alerts of one rule, wallet and period belong to one episode while no more than an
    hour lies between them.  It is active if its last alert is at most an hour
    older than ``as_of``.  Alerts of one clock hour can't lie further apart, so they
    are added up first; windows then see an hour per row, however long a breach stands.
    """
    hours = (log.filter("status = 'ALERT'")
             .groupBy(*KEY, F.date_trunc("hour", "alert_time").alias("hour"))
             .agg(F.min("alert_time").alias("first"), F.max("alert_time").alias("last"),
                  F.count("*").alias("n"), F.max("metric_value").alias("peak")))
    in_order = Window.partitionBy(*KEY).orderBy("hour")
    gap = F.col("first") > F.lag("last").over(in_order) + F.expr("INTERVAL 1 HOUR")
    return (hours.withColumn("opens", F.coalesce(gap, F.lit(False)).cast("int"))
            .withColumn("episode", F.sum("opens").over(in_order))
            .groupBy(*KEY, "episode")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("last_alert_at"),
                 F.sum("n").alias("n_alerts"), F.max("peak").alias("peak_value"))
            .withColumn("active", F.col("last_alert_at") >= ts_lit(cutoff(as_of, hours=1))).drop("episode"))


ALERT_EPISODES_SQL = """
WITH marked AS (
  SELECT *, COALESCE(alert_time > LAG(alert_time) OVER w + INTERVAL 1 HOUR, FALSE) AS opens
  FROM alert_rules_log WHERE status = 'ALERT'
  WINDOW w AS (PARTITION BY rule_name, wallet, period ORDER BY alert_time)
), numbered AS (
  SELECT *, SUM(opens::INT) OVER (PARTITION BY rule_name, wallet, period ORDER BY alert_time) AS episode FROM marked
)
SELECT rule_name, wallet, period, MIN(alert_time) AS started_at, MAX(alert_time) AS last_alert_at,
       COUNT(*) AS n_alerts, MAX(metric_value) AS peak_value,
       MAX(alert_time) >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 1 HOUR AS active
FROM numbered GROUP BY rule_name, wallet, period, episode
"""
