"""Threshold rules: table-driven count and volume limits over trailing windows.

A rule row ``(rule_name, period_days, threshold)`` belongs to the count family
when its name starts with ``Transaction Count Rule`` and to the volume family
when it starts with ``Transaction Volume Rule`` (case-sensitive); other rows
never match.  A transaction pairs with a family rule when
``timestamp_utc >= as_of - period_days days``; a wallet breaches the rule when
its pair count (count family) or summed amount (volume family) is strictly
above the threshold.

Plan shape: the direct formulation is a theta join of every transaction
with every rule.  Here the rules contribute only their distinct look-back
periods to the plan: one pass over the transactions computes, per wallet,
a conditional count and sum for each period (partial aggregation before the
shuffle), and the result is joined to the rules on ``period_days``.  The
shuffle carries one small row per wallet and map task, whatever the data size,
and no transaction row is ever duplicated per rule.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainsentry import schemas
from chainsentry.functions.timeops import as_utc, cutoff, grid, seconds_text, ts_lit

COUNT_PREFIX = "Transaction Count Rule"
VOLUME_PREFIX = "Transaction Volume Rule"

# The rules seeded with the monitoring tables: count and volume limits over
# 7 and 30 days (name, period in days, threshold).
DEFAULT_THRESHOLDS = [
    ("Transaction Count Rule - 7d", 7, 100.0),
    ("Transaction Count Rule - 30d", 30, 300.0),
    ("Transaction Volume Rule - 7d", 7, 500000.0),
    ("Transaction Volume Rule - 30d", 30, 2000000.0),
]

# Rule tables are small control tables.  Their size is checked before they
# are broadcast or turned into plan parameters; beyond these bounds the
# shuffle-based paths are used instead.
MAX_BROADCAST_RULES = 10_000
MAX_PERIOD_COLUMNS = 64

DAY_US = 86_400_000_000

# Differences of two DECIMAL(38,8) running sums would be typed DECIMAL(39,8)
# and rounded to 6 places; as DECIMAL(37,8) operands they stay exact.
SUMMAND = DecimalType(37, 8)


def thresholds_table(spark: SparkSession, rows=None) -> DataFrame:
    """The thresholds table: the seeded rules, or caller-supplied rows."""
    return spark.createDataFrame(rows if rows is not None else DEFAULT_THRESHOLDS,
                                 schemas.ALERT_THRESHOLDS)


def family_rules(rules: DataFrame) -> DataFrame:
    """Rule rows of a known family with a period, tagged ``family``."""
    fam = (F.when(F.col("rule_name").startswith(COUNT_PREFIX), F.lit("count"))
           .when(F.col("rule_name").startswith(VOLUME_PREFIX), F.lit("volume")))
    return (rules.select("rule_name", "period_days", "threshold", fam.alias("family"))
            .filter(F.col("family").isNotNull() & F.col("period_days").isNotNull()))


def rule_groups(rules: DataFrame) -> DataFrame:
    """Distinct family rules; ``copies`` says how often each stands in the table.

    Identical rule rows are one group to which every row adds its pairs, so the
    group's count and sum are those of one rule times the copies.
    """
    return (family_rules(rules).groupBy("rule_name", "period_days", "threshold", "family")
            .agg(F.count(F.lit(1)).alias("copies")))


_PAIR_SCHEMA = ("tx_id string, observed_wallet string, timestamp_utc timestamp, "
                "amount decimal(38,8), rule_name string, period_days int, threshold double, "
                "family string")
_ALERT_FAMILY_SCHEMA = ("rule_name string, wallet string, period string, metric_value double, "
                        "threshold double, status string, family string, rule_value double")
_TIMED_ALERT_SCHEMA = ("evaluated_at timestamp, rule_name string, wallet string, period string, "
                       "metric_value double, threshold double, status string")


def _empty(like: DataFrame, schema: str) -> DataFrame:
    return like.sparkSession.createDataFrame([], schema)


def _small(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows (counted with a limit)."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, bound: int = MAX_BROADCAST_RULES) -> DataFrame:
    return F.broadcast(df) if _small(df, bound) else df


def all_periods(rules_f: DataFrame) -> list[int]:
    """Sorted distinct periods of the rules, a hand-kept control table."""
    return sorted(r[0] for r in rules_f.select("period_days").distinct().collect())


def _distinct_periods(rules_f: DataFrame, bound: int) -> list[int] | None:
    """Sorted distinct periods, or None when there are more than ``bound``."""
    rows = rules_f.select("period_days").distinct().limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return sorted(r[0] for r in rows)


def _days_back(as_of) -> F.Column:
    """Smallest whole number of days p with ``timestamp_utc >= as_of - p days``.

    Computed in integer microseconds: the ceiling of (as_of - ts) / 1 day.
    """
    as_us = int(as_utc(as_of).timestamp() * 1_000_000)
    diff = F.lit(as_us) - F.unix_micros("timestamp_utc")
    up = F.expr(f"({as_us} - unix_micros(timestamp_utc) + {DAY_US - 1}) DIV {DAY_US}")
    down = F.expr(f"-((unix_micros(timestamp_utc) - {as_us}) DIV {DAY_US})")
    return F.when(diff >= 0, up).otherwise(down)


def _expanded_rules(rules_f: DataFrame, p_min: int) -> DataFrame:
    """Each rule repeated once per days-back value k in [p_min, period_days]."""
    return rules_f.withColumn(
        "k", F.explode(F.sequence(F.lit(p_min).cast("long"), F.col("period_days").cast("long"))))


def rule_window_join(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Every (transaction, family rule) pair whose look-back contains the transaction.

    Repeated rows on either side give repeated pairs.  The transactions are
    first cut at the longest period (a literal, pushed to the scan).  With a
    rule table of checked small size the pairing is a broadcast nested-loop
    join; otherwise each rule is expanded over its days-back values and the
    pairing becomes an equi-join on that value.
    """
    rules_f = family_rules(rules)
    bounds = rules_f.agg(F.min("period_days").alias("lo"), F.max("period_days").alias("hi")).first()
    tx_cols = ["tx_id", "observed_wallet", "timestamp_utc", "amount"]
    out_cols = tx_cols + ["rule_name", "period_days", "threshold", "family"]
    if bounds["hi"] is None:
        return _empty(tx, _PAIR_SCHEMA)
    txw = tx.filter(F.col("timestamp_utc") >= ts_lit(cutoff(as_of, days=bounds["hi"]))).select(*tx_cols)
    if _small(rules_f, MAX_BROADCAST_RULES):
        cond = F.col("timestamp_utc") >= F.timestamp_add("DAY", -F.col("period_days"), ts_lit(as_of))
        return txw.join(F.broadcast(rules_f), cond, "inner").select(*out_cols)
    keyed = txw.withColumn("k", F.greatest(_days_back(as_of), F.lit(bounds["lo"]).cast("long")))
    return keyed.join(_expanded_rules(rules_f, bounds["lo"]), "k").select(*out_cols)


def _alerts_from_groups(groups: DataFrame) -> DataFrame:
    """Alert rows from (wallet, rule, n, s) groups: strict breaches only.

    ``rule_value`` is what one row of the rule measures, however often it is repeated.
    """
    measured = F.when(F.col("family") == "count", F.col("n").cast("double")).otherwise(F.col("s").cast("double"))
    return (groups.withColumn("rule_value", measured)
            .withColumn("metric_value", F.col("copies") * F.col("rule_value"))
            .filter((F.col("n") > 0) & (F.col("metric_value") > F.col("threshold")))
            .select("rule_name", F.col("observed_wallet").alias("wallet"),
                    F.concat(F.col("period_days").cast("string"), F.lit(" days")).alias("period"),
                    "metric_value", "threshold", F.lit("ALERT").alias("status"), "family", "rule_value"))


def rule_alerts(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Count- and volume-rule breaches at ``as_of``, with a ``family`` column.

    Identical rule rows form one group, to which each adds its pairs.  A group whose amounts are all NULL has
    a NULL sum and never breaches a volume rule; a NULL threshold never
    breaches.
    """
    rules_f = rule_groups(rules)
    periods = _distinct_periods(rules_f, MAX_PERIOD_COLUMNS)
    if periods is None:
        return _rule_alerts_by_day_buckets(tx, rules_f, as_of)
    if not periods:
        return _empty(tx, _ALERT_FAMILY_SCHEMA)
    txw = tx.filter(F.col("timestamp_utc") >= ts_lit(cutoff(as_of, days=max(periods))))
    aggs = []
    for i, p in enumerate(periods):
        inside = F.col("timestamp_utc") >= ts_lit(cutoff(as_of, days=p))
        aggs += [F.count_if(inside).alias(f"n{i}"),
                 F.sum(F.when(inside, F.col("amount"))).alias(f"s{i}")]
    per_wallet = txw.groupBy("observed_wallet").agg(*aggs)
    per_period = per_wallet.select(
        "observed_wallet",
        F.explode(F.array(*[F.struct(F.lit(p).alias("period_days"), F.col(f"n{i}").alias("n"),
                                     F.col(f"s{i}").alias("s"))
                            for i, p in enumerate(periods)])).alias("g")
    ).select("observed_wallet", "g.*")
    groups = per_period.join(broadcast_if_small(rules_f), "period_days")
    return _alerts_from_groups(groups)


def _rule_alerts_by_day_buckets(tx: DataFrame, rules_f: DataFrame, as_of) -> DataFrame:
    """Rule breaches for rule tables with many distinct periods.

    Rows are pre-aggregated per (wallet, days-back) and each rule is expanded
    over the days-back values it covers, so the pairing is an equi-join of two
    aggregated tables.
    """
    bounds = rules_f.agg(F.min("period_days").alias("lo"), F.max("period_days").alias("hi")).first()
    txw = tx.filter(F.col("timestamp_utc") >= ts_lit(cutoff(as_of, days=bounds["hi"])))
    buckets = (txw.withColumn("k", F.greatest(_days_back(as_of), F.lit(bounds["lo"]).cast("long")))
               .groupBy("observed_wallet", "k")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    groups = (buckets.join(_expanded_rules(rules_f, bounds["lo"]), "k")
              .groupBy("observed_wallet", "rule_name", "period_days", "threshold", "family", "copies")
              .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    return _alerts_from_groups(groups)


def count_rule_alerts(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Wallets whose row count in a count rule's look-back exceeds its threshold."""
    return (rule_alerts(tx, rules.filter(F.col("rule_name").startswith(COUNT_PREFIX)), as_of)
            .select(*schemas.ALERT_COLUMNS))


def volume_rule_alerts(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Wallets whose amount sum in a volume rule's look-back exceeds its threshold."""
    return (rule_alerts(tx, rules.filter(F.col("rule_name").startswith(VOLUME_PREFIX)), as_of)
            .select(*schemas.ALERT_COLUMNS))


def check_wallet_rules(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """All breaches at ``as_of``: count-rule alerts followed by volume-rule alerts.

    Both families come from one aggregation over one scan.
    """
    alerts = rule_alerts(tx, rules, as_of)
    return (alerts.withColumn("_order", F.when(F.col("family") == "count", 0).otherwise(1))
            .select(*schemas.ALERT_COLUMNS, "_order")
            .orderBy("_order", "rule_name", "wallet")
            .drop("_order"))


def rule_alerts_over_time(tx: DataFrame, rules: DataFrame, start, end,
                          step: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Replay the rules at every grid time t in [start, end], each seeing ts <= t.

    At time t a family rule with period p covers ``t - p days <= ts <= t``.
    Rows are pre-aggregated into (wallet, half-slot) buckets: the slot is the
    grid step containing the row, and the half tells whether the row sits
    exactly on the grid time (both window ends are inclusive grid times).
    One running sum per wallet over its buckets (a single linear pass; the
    per-wallet window holds buckets, bounded by the longest period, never the
    wallet's rows) is read at marker rows placed at each window's upper end
    and just before each window's lower end; a window's count and sum are the
    differences of the two readings.  Every transaction is read once.
    """
    times = grid(start, end, step)
    step_us = int(step.total_seconds() * 1_000_000)
    if DAY_US % step_us:
        raise ValueError("the replay step must divide a day")
    per_day = DAY_US // step_us
    base_us = int(times[0].timestamp() * 1_000_000)
    n_times = len(times)

    rules_f = rule_groups(rules)
    periods = all_periods(rules_f)
    out_cols = ["evaluated_at"] + schemas.ALERT_COLUMNS
    usable = [p for p in periods if p >= 0]
    if not usable:
        return _empty(tx, _TIMED_ALERT_SCHEMA)
    longest = max(usable)
    rows = tx.filter((F.col("timestamp_utc") >= ts_lit(cutoff(times[0], days=longest)))
                     & (F.col("timestamp_utc") <= ts_lit(times[-1])))
    d = F.unix_micros("timestamp_utc") - F.lit(base_us)
    rem = F.pmod(d, F.lit(step_us))
    half = F.lit(2) * ((d - rem) / F.lit(step_us)).cast("long") + F.when(rem != 0, 1).otherwise(0)
    buckets = (rows.withColumn("e", half)
               .groupBy("observed_wallet", "e")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                    F.count("amount").alias("na")))
    s_type = buckets.schema["s"].dataType
    # Markers: (i, -1) reads the running sum at grid time i (window upper end);
    # (i, p) reads it just before t_i - p days (window lower end).
    marks = [F.struct(F.lit(-1).alias("p"), (F.col("i") * 2).cast("long").alias("e"))]
    marks += [F.struct(F.lit(p).alias("p"), ((F.col("i") - p * per_day) * 2 - 1).cast("long").alias("e"))
              for p in usable]
    markers = (buckets.select("observed_wallet").distinct()
               .select("observed_wallet", F.explode(F.sequence(F.lit(0), F.lit(n_times - 1))).alias("i"))
               .select("observed_wallet", "i", F.explode(F.array(*marks)).alias("m"))
               .select("observed_wallet", "m.e", F.lit(0).cast("long").alias("n"),
                       F.lit(None).cast(s_type).alias("s"), F.lit(0).cast("long").alias("na"),
                       "i", "m.p"))
    both = (buckets.withColumn("i", F.lit(None).cast("int")).withColumn("p", F.lit(None).cast("int"))
            .unionByName(markers))
    run = Window.partitionBy("observed_wallet").orderBy("e").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    readings = (both.select("observed_wallet", "i", "p",
                            F.sum("n").over(run).alias("cn"),
                            F.coalesce(F.sum("s").over(run), F.lit(0).cast(s_type)).alias("cs"),
                            F.sum("na").over(run).alias("cna"))
                .filter(F.col("i").isNotNull()))
    upper = readings.filter(F.col("p") == -1).select(
        "observed_wallet", "i", F.col("cn").alias("un"), F.col("cs").alias("us"),
        F.col("cna").alias("una"))
    lower = readings.filter(F.col("p") >= 0)
    groups = (lower.join(upper, ["observed_wallet", "i"])
              .select("observed_wallet", "i", F.col("p").alias("period_days"),
                      (F.col("un") - F.col("cn")).alias("n"),
                      F.when(F.col("una") - F.col("cna") > 0,
                             F.col("us").cast(SUMMAND) - F.col("cs").cast(SUMMAND)).alias("s"))
              .join(broadcast_if_small(rules_f), "period_days"))
    at = F.timestamp_micros(F.lit(base_us) + F.col("i").cast("long") * F.lit(step_us))
    return _alerts_with_time(groups.withColumn("evaluated_at", at)).select(*out_cols)


def rule_alerts_at_times(tx: DataFrame, rules: DataFrame, times, step: timedelta,
                         periods: list[int] | None = None) -> DataFrame:
    """Rule breaches at several evaluation times over one table (no upper bound).

    ``times`` lie on a grid of ``step`` from ``times[0]``.  Equivalent to
    :func:`check_wallet_rules` at each time, but computed in one pass: per
    wallet, buckets of rows and marker rows just before each window's lower
    end share one running sum, and a window's count (or sum) is the wallet's
    total minus the reading at its lower marker.
    """
    times = [as_utc(t) for t in times]
    step_us = int(step.total_seconds() * 1_000_000)
    if DAY_US % step_us:
        raise ValueError("the evaluation step must divide a day")
    per_day = DAY_US // step_us
    base_us = int(times[0].timestamp() * 1_000_000)
    index = [round((int(t.timestamp() * 1_000_000) - base_us) / step_us) for t in times]
    rules_f = rule_groups(rules)
    if periods is None:
        periods = all_periods(rules_f)
    if not periods:
        return _empty(tx, _TIMED_ALERT_SCHEMA)
    longest = max(periods)
    earliest = min(times)
    rows = tx.filter(F.col("timestamp_utc") >= ts_lit(cutoff(earliest, days=longest)))
    d = F.unix_micros("timestamp_utc") - F.lit(base_us)
    rem = F.pmod(d, F.lit(step_us))
    half = F.lit(2) * ((d - rem) / F.lit(step_us)).cast("long") + F.when(rem != 0, 1).otherwise(0)
    buckets = (rows.withColumn("e", half)
               .groupBy("observed_wallet", "e")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                    F.count("amount").alias("na")))
    s_type = buckets.schema["s"].dataType
    marks = [F.struct(F.lit(p).alias("p"), ((F.col("i") - p * per_day) * 2 - 1).cast("long").alias("e"))
             for p in periods]
    markers = (buckets.select("observed_wallet").distinct()
               .select("observed_wallet", F.explode(F.array(*[F.lit(i) for i in index])).alias("i"))
               .select("observed_wallet", "i", F.explode(F.array(*marks)).alias("m"))
               .select("observed_wallet", "m.e", F.lit(0).cast("long").alias("n"),
                       F.lit(None).cast(s_type).alias("s"), F.lit(0).cast("long").alias("na"),
                       "i", "m.p"))
    both = (buckets.withColumn("i", F.lit(None).cast("int")).withColumn("p", F.lit(None).cast("int"))
            .unionByName(markers))
    run = Window.partitionBy("observed_wallet").orderBy("e").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("observed_wallet")
    readings = (both.select("observed_wallet", "i", "p",
                            (F.sum("n").over(whole) - F.sum("n").over(run)).alias("n"),
                            (F.coalesce(F.sum("s").over(whole), F.lit(0)).cast(SUMMAND)
                             - F.coalesce(F.sum("s").over(run), F.lit(0)).cast(SUMMAND)).alias("_s"),
                            (F.sum("na").over(whole) - F.sum("na").over(run)).alias("_na"))
                .filter(F.col("i").isNotNull())
                .select("observed_wallet", "i", F.col("p").alias("period_days"), "n",
                        F.when(F.col("_na") > 0, F.col("_s")).alias("s")))
    groups = readings.join(broadcast_if_small(rules_f), "period_days")
    at = F.timestamp_micros(F.lit(base_us) + F.col("i").cast("long") * F.lit(step_us))
    return _alerts_with_time(groups.withColumn("evaluated_at", at)).select(
        "evaluated_at", *schemas.ALERT_COLUMNS)


def _alerts_with_time(groups: DataFrame) -> DataFrame:
    metric = F.col("copies") * F.when(F.col("family") == "count", F.col("n").cast("double")).otherwise(
        F.col("s").cast("double"))
    return (groups.withColumn("metric_value", metric)
            .filter((F.col("n") > 0) & (F.col("metric_value") > F.col("threshold")))
            .select("evaluated_at", "rule_name", F.col("observed_wallet").alias("wallet"),
                    F.concat(F.col("period_days").cast("string"), F.lit(" days")).alias("period"),
                    "metric_value", "threshold", F.lit("ALERT").alias("status")))


def new_alert_log_rows(alerts: DataFrame, as_of, previous_max_id: int) -> DataFrame:
    """Alert rows in the log layout: fresh ids above ``previous_max_id``, time ``as_of``.

    Ids come from ``monotonically_increasing_id`` (partition index and row
    position), so they are distinct without a single-partition numbering step.
    """
    return alerts.select(
        (F.lit(previous_max_id + 1) + F.monotonically_increasing_id()).alias("alert_id"),
        "rule_name", "wallet", "period", "metric_value", "threshold", "status",
        ts_lit(as_of).alias("alert_time"))


def recent_alerts(log: DataFrame, as_of, hours: float = 1) -> DataFrame:
    """Log rows of the last hour (inclusive, no upper bound), newest first."""
    return (log.filter(F.col("alert_time") >= ts_lit(cutoff(as_of, hours=hours)))
            .orderBy(F.col("alert_time").desc(), F.col("alert_id")))


def alerts_export_rows(log: DataFrame, as_of, hours: float = 1) -> DataFrame:
    """The last hour's ``ALERT`` rows shaped for the JSON export, newest first."""
    return (log.filter((F.col("alert_time") >= ts_lit(cutoff(as_of, hours=hours)))
                       & (F.col("status") == "ALERT"))
            .orderBy(F.col("alert_time").desc(), F.col("alert_id"))
            .select(F.col("wallet").alias("WALLET"), F.col("rule_name").alias("RULE"),
                    F.col("metric_value").alias("VALUE"), F.col("threshold").alias("THRESHOLD"),
                    seconds_text("alert_time").alias("TIMESTAMP")))


def latest_alerts(log: DataFrame, as_of, n: int = 10) -> DataFrame:
    """The ``n`` newest alerts of the last hour (ties: smaller id first)."""
    return (recent_alerts(log, as_of).limit(n)
            .select("rule_name", "wallet", "metric_value", "threshold", "status", "alert_time"))


_RULES_CTE = """
WITH r AS (
  SELECT rule_name, period_days, threshold,
         CASE WHEN starts_with(rule_name, 'Transaction Count Rule') THEN 'count'
              WHEN starts_with(rule_name, 'Transaction Volume Rule') THEN 'volume' END AS family
  FROM alert_thresholds
  WHERE period_days IS NOT NULL
), g AS (
  SELECT r.rule_name, t.observed_wallet AS wallet, r.period_days, r.threshold, r.family,
         COUNT(*) AS n, SUM(t.amount) AS s
  FROM transactions t JOIN r
    ON t.timestamp_utc >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - r.period_days * INTERVAL 1 DAY
  WHERE r.family IS NOT NULL
  GROUP BY ALL
)
"""

COUNT_RULE_ALERTS_SQL = _RULES_CTE + """
SELECT rule_name, wallet, CAST(period_days AS VARCHAR) || ' days' AS period,
       CAST(n AS DOUBLE) AS metric_value, threshold, 'ALERT' AS status
FROM g WHERE family = 'count' AND n > threshold
"""

VOLUME_RULE_ALERTS_SQL = _RULES_CTE + """
SELECT rule_name, wallet, CAST(period_days AS VARCHAR) || ' days' AS period,
       CAST(s AS DOUBLE) AS metric_value, threshold, 'ALERT' AS status
FROM g WHERE family = 'volume' AND CAST(s AS DOUBLE) > threshold
"""

CHECK_WALLET_RULES_SQL = _RULES_CTE + """
SELECT rule_name, wallet, CAST(period_days AS VARCHAR) || ' days' AS period,
       CASE WHEN family = 'count' THEN CAST(n AS DOUBLE) ELSE CAST(s AS DOUBLE) END AS metric_value,
       threshold, 'ALERT' AS status
FROM g
WHERE CASE WHEN family = 'count' THEN CAST(n AS DOUBLE) ELSE CAST(s AS DOUBLE) END > threshold
"""

RULE_WINDOW_JOIN_SQL = """
SELECT t.tx_id, t.observed_wallet, t.timestamp_utc, t.amount, r.rule_name, r.period_days,
       r.threshold,
       CASE WHEN starts_with(r.rule_name, 'Transaction Count Rule') THEN 'count' ELSE 'volume' END AS family
FROM transactions t JOIN alert_thresholds r
  ON t.timestamp_utc >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - r.period_days * INTERVAL 1 DAY
WHERE starts_with(r.rule_name, 'Transaction Count Rule') OR starts_with(r.rule_name, 'Transaction Volume Rule')
"""

BACKFILL_RULE_ALERTS_SQL = """
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-31 00:00:00+00',
                                TIMESTAMPTZ '2026-11-01 00:00:00+00', INTERVAL 15 MINUTE)) AS t
), r AS (
  SELECT rule_name, period_days, threshold,
         CASE WHEN starts_with(rule_name, 'Transaction Count Rule') THEN 'count'
              WHEN starts_with(rule_name, 'Transaction Volume Rule') THEN 'volume' END AS family
  FROM alert_thresholds
  WHERE period_days IS NOT NULL
), g AS (
  SELECT times.t AS evaluated_at, r.rule_name, x.observed_wallet AS wallet, r.period_days,
         r.threshold, r.family, COUNT(*) AS n, SUM(x.amount) AS s
  FROM times JOIN r ON r.family IS NOT NULL
  JOIN transactions x
    ON x.timestamp_utc <= times.t
   AND x.timestamp_utc >= times.t - r.period_days * INTERVAL 1 DAY
  GROUP BY ALL
)
SELECT evaluated_at, rule_name, wallet, CAST(period_days AS VARCHAR) || ' days' AS period,
       CASE WHEN family = 'count' THEN CAST(n AS DOUBLE) ELSE CAST(s AS DOUBLE) END AS metric_value,
       threshold, 'ALERT' AS status
FROM g
WHERE CASE WHEN family = 'count' THEN CAST(n AS DOUBLE) ELSE CAST(s AS DOUBLE) END > threshold
"""

RECENT_ALERTS_SQL = """
SELECT * FROM alert_rules_log
WHERE alert_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 1 HOUR
ORDER BY alert_time DESC, alert_id
"""

ALERTS_EXPORT_ROWS_SQL = """
SELECT wallet AS "WALLET", rule_name AS "RULE", metric_value AS "VALUE", threshold AS "THRESHOLD",
       CASE WHEN date_trunc('second', alert_time) = alert_time
            THEN strftime(alert_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            ELSE strftime(alert_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END AS "TIMESTAMP"
FROM alert_rules_log
WHERE alert_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 1 HOUR AND status = 'ALERT'
ORDER BY alert_time DESC, alert_id
"""

LATEST_ALERTS_SQL = """
SELECT rule_name, wallet, metric_value, threshold, status, alert_time
FROM alert_rules_log
WHERE alert_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 1 HOUR
ORDER BY alert_time DESC, alert_id LIMIT 10
"""
