"""Anomaly heuristics over the last 30 days of transactions.

Three rules, each written as aggregates that shrink the data before any
per-wallet ordering:

* ``large_transaction`` - amount above the wallet's median + 3 sample std.
  The exact median comes from distributed selection; the statistics are one
  row per wallet, joined back to the rows (AQE turns the join into a broadcast
  when the per-wallet table is small and splits the hot wallet's partition
  otherwise).
* ``burst_activity`` - latest active day above twice the mean of the last
  seven active days.  Rows are first reduced to (wallet, day) counts, so the
  per-wallet window holds at most one row per day of the look-back.
* ``new_counterparty`` - first use of each recipient except the wallet's very
  first.  The first row of each (wallet, recipient) pair is a ``min`` aggregate
  (map-side combined); the wallet's first pair is a second ``min`` over those.
  No window ever holds a wallet's rows.

Reasons are the monitoring messages in Spanish, as the alert consumers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.text import fixed, python_str
from chainsentry.functions.timeops import cutoff, ts_lit, utc_day
from chainsentry.operators.quantiles import exact_medians
from chainsentry.operators.window import trailing_window

LOOKBACK_DAYS = 30
STD_FACTOR = 3
BURST_DAYS = 7
BURST_FACTOR = 2
APPROX_ACCURACY = 10_000


def wallet_amount_stats(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """Per wallet: non-NULL amount count, exact median, sample std, median + 3 std.

    ``median`` is exact (the mean of the two middle values for an even count),
    found by distributed selection (:mod:`chainsentry.operators.quantiles`) so
    a hot wallet is never held in one buffer; the std is a streaming aggregate.
    The std is NULL below two amounts, and so is the threshold.
    """
    window_rows = trailing_window(tx, as_of, days)
    amount = F.col("amount").cast("double")
    medians = exact_medians(window_rows, "observed_wallet", "amount",
                            extra_aggs={"std_amount": F.stddev_samp(amount)}, spread="timestamp_utc")
    return (medians
            .select("observed_wallet", F.col("n").alias("n_amounts"),
                    F.col("median").alias("median_amount"), "std_amount",
                    (F.col("median") + F.lit(STD_FACTOR) * F.col("std_amount")).alias("threshold")))


def approx_wallet_median(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS,
                         accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per wallet: approximate median (a sample amount within a rank band), exact std.

    ``percentile_approx`` keeps a bounded quantile summary per wallet and merges
    summaries across tasks, so a hot wallet never has to be sorted; the rank
    error is at most ``n / accuracy``.
    """
    amount = F.col("amount").cast("double")
    return (trailing_window(tx, as_of, days)
            .groupBy("observed_wallet")
            .agg(F.count(amount).alias("n_amounts"),
                 F.percentile_approx(amount, 0.5, accuracy).alias("approx_median"),
                 F.stddev_samp(amount).alias("std_amount"))
            .withColumn("approx_threshold",
                        F.col("approx_median") + F.lit(STD_FACTOR) * F.col("std_amount")))


def _large_rows(window_rows: DataFrame, stats: DataFrame, median_col: str,
                threshold_col: str) -> DataFrame:
    amount = F.col("amount").cast("double")
    reason = F.concat(F.lit("El monto "), fixed(amount, 2),
                      F.lit(" supera 3 desviaciones estándar sobre la mediana ("),
                      fixed(F.col(median_col), 2), F.lit(")"))
    return (window_rows.select("observed_wallet", "tx_id", "amount")
            .join(stats.select("observed_wallet", median_col, threshold_col), "observed_wallet")
            .filter(amount > F.col(threshold_col))
            .select(F.col("observed_wallet").alias("wallet"),
                    F.col("tx_id").alias("transaction_id"),
                    F.lit("large_transaction").alias("anomaly_type"),
                    amount.alias("amount"), reason.alias("reason")))


def large_transaction(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """Rows whose amount exceeds their wallet's median + 3 sample std.

    The row counts in its own statistics; a repeated row flags twice; NULL
    amounts and NULL thresholds never flag.
    """
    window_rows = trailing_window(tx, as_of, days)
    return _large_rows(window_rows, wallet_amount_stats(tx, as_of, days),
                       "median_amount", "threshold")


def large_rows(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """The whole fact-table rows that :func:`large_transaction` flags."""
    limits = wallet_amount_stats(tx, as_of, days).select("observed_wallet", "threshold")
    return (trailing_window(tx, as_of, days).join(limits, "observed_wallet")
            .filter(F.col("amount").cast("double") > F.col("threshold")).drop("threshold"))


def counterparty_snapshot(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """The pairs that :func:`incremental_new_counterparty` remembers after its run at ``as_of``.

    Each (wallet, recipient) pair of the look-back with the first and last time it was
    seen there.  A later run can start from it as its ``state``.
    """
    return (trailing_window(tx, as_of, days).groupBy("observed_wallet", "to_address")
            .agg(F.min("timestamp_utc").alias("first_seen"), F.max("timestamp_utc").alias("last_seen")))


def approx_large_transaction(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS,
                             accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Large-transaction flags with the approximate wallet median."""
    window_rows = trailing_window(tx, as_of, days)
    return _large_rows(window_rows, approx_wallet_median(tx, as_of, days, accuracy),
                       "approx_median", "approx_threshold")


def wallet_daily_counts(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """Rows per wallet and UTC calendar day in the window (later days included)."""
    return (trailing_window(tx, as_of, days)
            .groupBy("observed_wallet", utc_day("timestamp_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count")))


def burst_activity(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS,
                   active_days: int = BURST_DAYS, factor: int = BURST_FACTOR) -> DataFrame:
    """Wallets whose latest active day has more than twice the mean of the last 7.

    Only wallets with at least seven active days qualify.  The test
    ``today > 2 * sum / 7`` is done in integers as ``7 * today > 2 * sum``.
    """
    daily = wallet_daily_counts(tx, as_of, days)
    recent_first = Window.partitionBy("observed_wallet").orderBy(F.col("day").desc())
    last_days = (daily.withColumn("rk", F.row_number().over(recent_first))
                 .filter(F.col("rk") <= active_days))
    per_wallet = (last_days.groupBy("observed_wallet")
                  .agg(F.count(F.lit(1)).alias("n_days"),
                       F.sum("tx_count").alias("total"),
                       F.max_by("tx_count", "day").alias("today")))
    avg = F.col("total").cast("double") / F.lit(float(active_days))
    reason = F.concat(F.lit("Frecuencia diaria ("), F.col("today").cast("string"),
                      F.lit(") es > 2x del promedio semanal ("), fixed(avg, 1), F.lit(")"))
    return (per_wallet
            .filter((F.col("n_days") == active_days)
                    & (F.lit(active_days) * F.col("today") > F.lit(factor) * F.col("total")))
            .select(F.col("observed_wallet").alias("wallet"),
                    F.lit(None).cast("string").alias("transaction_id"),
                    F.lit("burst_activity").alias("anomaly_type"),
                    F.lit(None).cast("double").alias("amount"),
                    reason.alias("reason")))


def _pair_firsts(rows: DataFrame) -> DataFrame:
    """First row of each (wallet, recipient) pair by (time, tx id); NULL is a recipient."""
    first = F.min(F.struct("timestamp_utc", "tx_id", "amount")).alias("f")
    return (rows.groupBy("observed_wallet", "to_address").agg(first)
            .select("observed_wallet", "to_address", "f.timestamp_utc", "f.tx_id", "f.amount"))


def _wallet_firsts(pair_firsts: DataFrame) -> DataFrame:
    """The recipient each wallet met first, from its pairs' first rows."""
    return (pair_firsts.groupBy("observed_wallet")
            .agg(F.min(F.struct("timestamp_utc", "tx_id", "to_address")).alias("w"))
            .select("observed_wallet", F.col("w.to_address").alias("first_to")))


def _counterparty_rows(flagged: DataFrame) -> DataFrame:
    reason = F.concat(F.lit("Transferencia a nueva wallet destino: "), python_str(F.col("to_address")))
    return flagged.select(F.col("observed_wallet").alias("wallet"),
                          F.col("tx_id").alias("transaction_id"),
                          F.lit("new_counterparty").alias("anomaly_type"),
                          F.col("amount").cast("double").alias("amount"),
                          reason.alias("reason"))


def new_counterparty(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """First row of each new (wallet, recipient) pair, except the wallet's first pair."""
    firsts = _pair_firsts(trailing_window(tx, as_of, days))
    keep = (firsts.join(_wallet_firsts(firsts), "observed_wallet")
            .filter(~F.col("to_address").eqNullSafe(F.col("first_to"))))
    return _counterparty_rows(keep)


def detect_anomalies(tx: DataFrame, as_of, days: float = LOOKBACK_DAYS) -> DataFrame:
    """Large transactions, bursts and new counterparties, concatenated without dedup."""
    return (large_transaction(tx, as_of, days)
            .unionByName(burst_activity(tx, as_of, days))
            .unionByName(new_counterparty(tx, as_of, days)))


def counterparty_state(tx: DataFrame, start, end) -> DataFrame:
    """Pairs seen among rows with start <= ts < end, each with the last time it was seen."""
    rows = tx.filter((F.col("timestamp_utc") >= ts_lit(start)) & (F.col("timestamp_utc") < ts_lit(end)))
    return rows.groupBy("observed_wallet", "to_address").agg(F.max("timestamp_utc").alias("last_seen"))


def incremental_new_counterparty(new_rows: DataFrame, state: DataFrame, start, end):
    """New-counterparty flags among ``new_rows`` given the pairs already seen.

    ``state`` holds the pairs seen before ``new_rows``, as produced by
    :func:`counterparty_state` or by an earlier run.  A pair last seen before
    ``start``, the begin of the look-back, has left the window and counts as new
    again.  A new pair is flagged unless it is the first pair of a wallet without
    live pairs.  Returns ``(flags, updated_state)``.  The state then covers the
    rows before ``end``; the next run's new rows begin there.  Only the new rows
    and the state are read, never the whole window.
    """
    live = state.filter(F.col("last_seen") >= ts_lit(start))
    seen = live.select(F.col("observed_wallet").alias("_wallet"), F.col("to_address").alias("_to"))
    unseen = _pair_firsts(new_rows).join(
        seen, (F.col("observed_wallet") == F.col("_wallet")) & F.col("to_address").eqNullSafe(F.col("_to")),
        "left_anti")
    fresh_wallet_firsts = _wallet_firsts(
        unseen.join(live.select("observed_wallet").distinct(), "observed_wallet", "left_anti"))
    flagged = (unseen.join(fresh_wallet_firsts.withColumn("_fresh", F.lit(True)),
                           "observed_wallet", "left")
               .filter(F.col("_fresh").isNull()
                       | ~F.col("to_address").eqNullSafe(F.col("first_to"))))
    updated = (live.unionByName(counterparty_state(new_rows, start, end))
               .groupBy("observed_wallet", "to_address").agg(F.max("last_seen").alias("last_seen")))
    return _counterparty_rows(flagged), updated


_WINDOW_30 = ("timestamp_utc >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 30 DAY")

WALLET_AMOUNT_STATS_SQL = f"""
SELECT observed_wallet, COUNT(amount) AS n_amounts,
       median(CAST(amount AS DOUBLE)) AS median_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS std_amount,
       median(CAST(amount AS DOUBLE)) + 3 * stddev_samp(CAST(amount AS DOUBLE)) AS threshold
FROM transactions WHERE {_WINDOW_30}
GROUP BY observed_wallet
"""

WALLET_DAILY_COUNTS_SQL = f"""
SELECT observed_wallet, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS tx_count
FROM transactions WHERE {_WINDOW_30}
GROUP BY 1, 2
"""

LARGE_TRANSACTION_SQL = f"""
WITH w AS (SELECT * FROM transactions WHERE {_WINDOW_30}),
s AS (
  SELECT observed_wallet, median(CAST(amount AS DOUBLE)) AS med,
         median(CAST(amount AS DOUBLE)) + 3 * stddev_samp(CAST(amount AS DOUBLE)) AS thr
  FROM w GROUP BY observed_wallet
)
SELECT w.observed_wallet AS wallet, w.tx_id AS transaction_id, 'large_transaction' AS anomaly_type,
       CAST(w.amount AS DOUBLE) AS amount,
       'El monto ' || printf('%.2f', CAST(w.amount AS DOUBLE)) ||
       ' supera 3 desviaciones estándar sobre la mediana (' || printf('%.2f', s.med) || ')' AS reason
FROM w JOIN s USING (observed_wallet)
WHERE CAST(w.amount AS DOUBLE) > s.thr
"""

BURST_ACTIVITY_SQL = f"""
WITH d AS (
  SELECT observed_wallet, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n
  FROM transactions WHERE {_WINDOW_30} GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY observed_wallet ORDER BY day DESC) AS rk FROM d
), a AS (
  SELECT observed_wallet, COUNT(*) AS n_days, SUM(n) AS total, arg_max(n, day) AS today
  FROM r WHERE rk <= 7 GROUP BY observed_wallet
)
SELECT observed_wallet AS wallet, CAST(NULL AS VARCHAR) AS transaction_id,
       'burst_activity' AS anomaly_type, CAST(NULL AS DOUBLE) AS amount,
       'Frecuencia diaria (' || CAST(today AS VARCHAR) || ') es > 2x del promedio semanal (' ||
       printf('%.1f', total / 7.0) || ')' AS reason
FROM a WHERE n_days = 7 AND 7 * today > 2 * total
"""

_NEW_COUNTERPARTY_TEMPLATE = f"""
WITH w AS (SELECT * FROM transactions WHERE {_WINDOW_30}),
p AS (
  SELECT *, row_number() OVER (PARTITION BY observed_wallet, to_address
                               ORDER BY timestamp_utc, tx_id, amount NULLS FIRST) AS rn
  FROM w
), f AS (
  SELECT *, row_number() OVER (PARTITION BY observed_wallet
                               ORDER BY timestamp_utc, tx_id, to_address NULLS FIRST) AS wr
  FROM p WHERE rn = 1
)
SELECT observed_wallet AS wallet, tx_id AS transaction_id, 'new_counterparty' AS anomaly_type,
       CAST(amount AS DOUBLE) AS amount,
       'Transferencia a nueva wallet destino: ' || COALESCE(to_address, 'None') AS reason
FROM f WHERE wr > 1
"""

COUNTERPARTY_SNAPSHOT_SQL = f"""
SELECT observed_wallet, to_address, MIN(timestamp_utc) AS first_seen, MAX(timestamp_utc) AS last_seen
FROM transactions WHERE {_WINDOW_30} GROUP BY observed_wallet, to_address
"""

NEW_COUNTERPARTY_SQL = _NEW_COUNTERPARTY_TEMPLATE

INCREMENTAL_NEW_COUNTERPARTY_SQL = (
    _NEW_COUNTERPARTY_TEMPLATE + " AND timestamp_utc >= TIMESTAMPTZ '2026-10-31 00:00:00+00'")

DETECT_ANOMALIES_SQL = (
    "SELECT * FROM (" + LARGE_TRANSACTION_SQL + ") UNION ALL SELECT * FROM ("
    + BURST_ACTIVITY_SQL + ") UNION ALL SELECT * FROM (" + NEW_COUNTERPARTY_SQL + ")"
)

