"""Threshold breaches over time, and what a change of the thresholds does to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.timeops import ts_lit
from chainsentry.operators.rules import DAY_US, SUMMAND, all_periods, broadcast_if_small, rule_alerts, rule_groups


def threshold_change(tx: DataFrame, before: DataFrame, after: DataFrame, as_of) -> DataFrame:
    """Which alerts start, end or stay when the rules ``after`` replace the rules ``before``.

    One row per rule name, wallet and period that alerts under either, whatever the
    number of thresholds it exceeds; metric_value is what one such rule measures.
    """
    alerts = [rule_alerts(tx, rules, as_of).select("rule_name", "wallet", "period", "rule_value", F.lit(new).alias("new"))
              for rules, new in ((before, False), (after, True))]
    return (alerts[0].union(alerts[1]).groupBy("rule_name", "wallet", "period")
            .agg(F.max("rule_value").alias("metric_value"), F.max("new").alias("later"), F.min("new").alias("only_later"))
            .select("rule_name", "wallet", "period", "metric_value",
                    F.when(F.col("only_later"), "starts").when(F.col("later"), "stays").otherwise("ends").alias("change")))


_PERIODS_SCHEMA = ("rule_name string, wallet string, period string, threshold double, started_at timestamp, "
                   "ended_at timestamp, peak_value double")
_MEASURES = ("n", "s", "amounts")

#: A wallet's history is cut into spans with about this many changes of a period at most.
SPAN_ROWS = 10_000
HOUR_US = 3_600_000_000


def breach_periods(tx: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Every unbroken period, to the microsecond, in which a wallet exceeded a rule.

    A transaction counts for a rule from its own time until ``period_days`` later, so
    what the rule measures changes only when one comes in or drops out.  Running sums
    over these changes are taken span by span, on top of the total of the spans before:
    a window sees the changes of one span, or one row per span, never all of a busy wallet.
    Transactions are moved between tasks once for each span that they change; their
    changes, several for every period, are made where they are summed.
    ``ended_at`` is the last instant of the breach, null if it stands at ``as_of``.
    """
    rules = rule_groups(rules).filter("period_days >= 0")
    periods = all_periods(rules)
    if not periods:
        return tx.sparkSession.createDataFrame([], _PERIODS_SCHEMA)
    dealt = _by_span(tx.filter(F.col("timestamp_utc") <= ts_lit(as_of)), periods)
    changes = _changes(dealt.join(_totals_before(dealt, periods, as_of), ["observed_wallet", "span"]), periods, as_of)
    changes = (changes.withColumns({f"{m}_earlier": F.col("earlier")[F.col("period_days")][m] for m in _MEASURES})
               .groupBy("observed_wallet", "period_days", "span", "at")
               .agg(*[F.sum(m).alias(m) for m in _MEASURES], *[F.first(f"{m}_earlier").alias(f"{m}_earlier") for m in _MEASURES]))

    within = (Window.partitionBy("observed_wallet", "period_days", "span").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exact = lambda m, value: value.cast(SUMMAND) if m == "s" else value
    state = changes.withColumns({f"{m}_now": exact(m, F.col(f"{m}_earlier")) + exact(m, F.sum(m).over(within)) for m in _MEASURES})
    state = state.withColumns({f"{m}_before": exact(m, F.col(f"{m}_now")) - exact(m, F.col(m)) for m in _MEASURES})

    rule = ["rule_name", "observed_wallet", "period_days", "threshold"]
    state = state.join(broadcast_if_small(rules), "period_days").withColumns({"now": _metric("now"), "before": _metric("before")})
    exceeds = lambda value: F.coalesce(F.col(value) > F.col("threshold"), F.lit(False))
    state = (state.select(*rule, "span", "at", "now", exceeds("now").alias("breached"), exceeds("before").alias("was_breached"))
             .filter("breached or was_breached")
             .withColumn("starts", (F.col("breached") & ~F.col("was_breached")).cast("int")))
    # Parts of a breach within a span, which then join across spans.
    parts = (state.withColumn("part", F.sum("starts").over(Window.partitionBy(*rule, "span").orderBy("at")))
             .groupBy(*rule, "span", "part")
             .agg(F.min("at").alias("first"), F.max(F.when(~F.col("breached"), F.col("at"))).alias("over"),
                  F.max(F.when(F.col("breached"), F.col("now"))).alias("peak"), F.max("starts").alias("starts")))
    return (parts.withColumn("breach", F.sum("starts").over(Window.partitionBy(*rule).orderBy("span", "part")))
            .groupBy(*rule, "breach")
            .agg(F.min("first").alias("started_at"), F.max("over").alias("over"), F.max("peak").alias("peak_value"))
            .select("rule_name", F.col("observed_wallet").alias("wallet"),
                    F.concat(F.col("period_days").cast("string"), F.lit(" days")).alias("period"), "threshold", "started_at",
                    F.timestamp_micros(F.unix_micros("over") - 1).alias("ended_at"), "peak_value"))


def _by_span(tx: DataFrame, periods: list[int]) -> DataFrame:
    """Every transaction once for each span in which it comes in or drops out, dealt out by wallet and span.

    The spans of a wallet are equally long, whole hours, and the shorter the busier its busiest hour is.
    """
    busiest = (tx.groupBy("observed_wallet", F.date_trunc("hour", "timestamp_utc").alias("hour")).agg(F.count("*").alias("n"))
               .groupBy("observed_wallet").agg(F.max("n").alias("n")))
    lengths = busiest.select("observed_wallet", (F.greatest(F.lit(1), F.floor(SPAN_ROWS / (2 * F.col("n")))) * HOUR_US).alias("length"))
    time = F.unix_micros("timestamp_utc")
    spans = F.array_distinct(F.array(_span(time), *[_span(time + p * DAY_US + 1) for p in periods]))
    return (tx.select("observed_wallet", "timestamp_utc", "amount").join(lengths, "observed_wallet")
            .withColumn("span", F.explode(spans)).repartition("observed_wallet", "span"))


def _span(time: Column) -> Column:
    return F.floor(time / F.col("length"))


def _changes(dealt: DataFrame, periods: list[int], as_of) -> DataFrame:
    """What each transaction changes in its span per period: rows, their amounts' sum and how many have one."""
    come_and_go = [F.struct(F.lit(p).alias("period_days"), F.lit(comes).alias("comes"),
                            (F.lit(0) if comes else F.lit(p * DAY_US + 1)).cast("long").alias("later"))
                   for p in periods for comes in (True, False)]
    rows = dealt.withColumn("move", F.explode(F.array(*come_and_go)))
    time = F.unix_micros("timestamp_utc") + F.col("move.later")
    signed = lambda value: F.when(F.col("move.comes"), value).otherwise(-value)
    return (rows.filter(_span(time) == F.col("span"))
            .withColumns({"period_days": F.col("move.period_days"), "at": F.timestamp_micros(time), "n": signed(F.lit(1)),
                          "s": signed(F.coalesce("amount", F.lit(0).cast(schemas.AMOUNT))),
                          "amounts": signed(F.col("amount").isNotNull().cast("int"))})
            .filter(F.col("at") <= ts_lit(as_of)))


def _totals_before(dealt: DataFrame, periods: list[int], as_of) -> DataFrame:
    """(observed_wallet, span, earlier): per period, the totals of all changes in the wallet's spans before."""
    totals = (_changes(dealt, periods, as_of).groupBy("observed_wallet", "span", "period_days")
              .agg(*[F.sum(m).alias(m) for m in _MEASURES]))
    before = Window.partitionBy("observed_wallet", "period_days").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.struct(*[F.coalesce(F.sum(m).over(before), F.lit(0)).cast(totals.schema[m].dataType).alias(m) for m in _MEASURES])
    return (totals.select("observed_wallet", "span", F.struct("period_days", earlier.alias("earlier")).alias("entry"))
            .groupBy("observed_wallet", "span").agg(F.map_from_entries(F.collect_list("entry")).alias("earlier")))


def _metric(when: str) -> Column:
    """What the rule rows measure; null without rows, or for a volume without amounts."""
    n, s, amounts = (F.col(f"{m}_{when}") for m in _MEASURES)
    return F.col("copies") * F.when((F.col("family") == "count") & (n > 0), n.cast("double")).when(
        (F.col("family") == "volume") & (amounts > 0), s.cast("double"))
