"""The watchlist in review: how each watched wallet stands, and who else might be watched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_candidates(tx: DataFrame, wallets: DataFrame) -> DataFrame:
    """Addresses outside ``wallets`` (wallet) that deal with two or more of them.

    Only rows observed for a watched wallet count.  Null and empty addresses are left
    out.  An address takes part in a transaction once, however many rows repeat it.
    """
    watched = wallets.select("wallet").distinct()
    rows = tx.join(watched, F.col("observed_wallet") == F.col("wallet"), "left_semi")
    parts = rows.select("tx_id", "observed_wallet", "timestamp_utc", F.explode(F.array("from_address", "to_address")).alias("address"))
    return (parts.filter("address <> ''").groupBy("address")
            .agg(F.countDistinct("observed_wallet").alias("n_wallets"), F.countDistinct("tx_id").alias("n_tx"),
                 F.min("timestamp_utc").alias("first_at"), F.max("timestamp_utc").alias("last_at"))
            .filter("n_wallets >= 2").join(watched, F.col("address") == F.col("wallet"), "left_anti"))


def wallet_watch_report(wallets: DataFrame, first_pages: DataFrame, tx: DataFrame, alerts: DataFrame,
                        anomalies: DataFrame, reached: DataFrame) -> DataFrame:
    """One row per watched wallet: last poll and activity, its alerts and anomalies, and flagged funds.

    ``first_pages`` are the answered first pages of all polls, ``reached`` the addresses
    that flagged funds reached.  Each input is added up per wallet before it is joined.
    """
    kind = lambda name: F.count_if(F.col("anomaly_type") == name)
    per_wallet = [
        first_pages.groupBy("wallet").agg(F.max("fetched_at").alias("last_polled_at")),
        tx.groupBy(F.col("observed_wallet").alias("wallet")).agg(F.max("timestamp_utc").alias("last_tx_at")),
        alerts.groupBy("wallet").agg(F.count("*").alias("rule_alerts")),
        anomalies.groupBy("wallet").agg(kind("large_transaction").alias("large_transactions"), kind("burst_activity").alias("bursts"),
                                        kind("new_counterparty").alias("new_counterparties")),
        reached.select(F.col("address").alias("wallet"), F.col("first_reached_at").alias("flagged_funds_at"))]
    report = wallets.select("wallet").distinct()
    for part in per_wallet:
        report = report.join(part, "wallet", "left")
    return report.fillna(0, ["rule_alerts", "large_transactions", "bursts", "new_counterparties"])


WATCHLIST_CANDIDATES_SQL = """
WITH watched AS (SELECT DISTINCT trim(wallet, ' ') AS wallet FROM watchlist), parts AS (
  SELECT unnest([from_address, to_address]) AS address, * FROM transactions WHERE observed_wallet IN (FROM watched)
)
SELECT address, COUNT(DISTINCT observed_wallet) AS n_wallets, COUNT(DISTINCT tx_id) AS n_tx,
       MIN(timestamp_utc) AS first_at, MAX(timestamp_utc) AS last_at
FROM parts WHERE address <> '' AND address NOT IN (FROM watched)
GROUP BY address HAVING COUNT(DISTINCT observed_wallet) >= 2
"""
