"""Follow money from suspicious transfers onward through the recorded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.operators import anomalies


def flagged_arrivals(tx: DataFrame, as_of) -> DataFrame:
    """Where and when the money of the large transactions at ``as_of`` arrived: address, first_reached_at."""
    return (anomalies.large_rows(tx, as_of).filter("to_address is not null")
            .groupBy(F.col("to_address").alias("address")).agg(F.min("timestamp_utc").alias("first_reached_at")))


def trace_funds(spark: SparkSession, tx: DataFrame, arrivals: DataFrame, folder: str) -> DataFrame:
    """Every address that money from ``arrivals`` can have reached, and when first.

    An address passes money on with each transfer that it sends after the money
    came; amounts are not split.  Each round follows the transfers of those
    addresses only that the last round reached for the first time, or earlier than
    known.  Rounds are written below ``folder``, so a long chain costs rounds but
    neither a longer plan nor recomputation.  Circles end, as nobody is reached
    earlier by coming round again.
    """
    transfers = f"{folder}/transfers"
    (tx.filter("amount > 0 and from_address <> to_address")
     .select("from_address", "to_address", "timestamp_utc").distinct().write.parquet(transfers))
    transfers, number = spark.read.parquet(transfers), 0

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/round-{number:06d}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/round-{number:06d}/{name}")

    known = earlier = save(arrivals, "known")
    while not earlier.isEmpty():
        number += 1
        found = (transfers.join(earlier, (F.col("from_address") == F.col("address"))
                                & (F.col("timestamp_utc") > F.col("first_reached_at")))
                 .groupBy(F.col("to_address").alias("address")).agg(F.min("timestamp_utc").alias("found_at")))
        both = save(known.join(found, "address", "full_outer").select(
            "address", F.least("first_reached_at", "found_at").alias("first_reached_at"),
            (F.col("first_reached_at").isNull() | (F.col("found_at") < F.col("first_reached_at"))).alias("earlier")), "known")
        known, earlier = both.drop("earlier"), both.filter("earlier").drop("earlier")
    return known


TRACE_FLAGGED_FUNDS_SQL = """
WITH RECURSIVE recent AS (
  SELECT * FROM transactions WHERE timestamp_utc >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 30 DAY
), limits AS (
  SELECT observed_wallet, median(CAST(amount AS DOUBLE)) + 3 * stddev_samp(CAST(amount AS DOUBLE)) AS most
  FROM recent GROUP BY observed_wallet
), reached(address, arrived) AS (
  SELECT to_address, timestamp_utc FROM recent JOIN limits USING (observed_wallet)
  WHERE CAST(amount AS DOUBLE) > most AND to_address IS NOT NULL
  UNION
  SELECT t.to_address, t.timestamp_utc FROM reached r JOIN transactions t
    ON t.from_address = r.address AND t.timestamp_utc > r.arrived
  WHERE t.amount > 0 AND t.to_address IS NOT NULL
)
SELECT address, MIN(arrived) AS first_reached_at FROM reached GROUP BY address
"""
