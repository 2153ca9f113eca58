"""Composite jobs: a polling cycle, a rule cycle, dashboards, health and views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.timeops import as_utc, key_text, ts_lit
from chainsentry.operators import anomalies, merge, metrics, normalize, reports, rules, runlog
from chainsentry.plans import alerting
from chainsentry.session import path_exists
from chainsentry.sources import archive, exports, explorer, tables
from chainsentry.sources.facts import StandingFacts


def stopping_wallet(cycle_pages: DataFrame, watchlist: DataFrame):
    """The first wallet of the list whose attempts all failed, with its place there; None without one."""
    wallets = explorer.watched_wallets(watchlist).withColumnRenamed("wallet", "observed_wallet")
    failed = explorer.failed_fetches(cycle_pages, watchlist).join(wallets, "observed_wallet")
    return failed.agg(F.min(F.struct("list_pos", "observed_wallet")).alias("stop")).first()["stop"]


def cycle_batch(pages: DataFrame, watchlist: DataFrame, cycle_at) -> tuple[DataFrame, str | None]:
    """First-page polls of one cycle for the wallets before the first exhausted one.

    Wallets are walked in watchlist order; when a wallet's three attempts all
    failed, that wallet and the ones after it are left out of the cycle and
    the second value names it (the cycle stopped early).
    """
    cycle_pages = pages.filter(F.col("cycle_at") == ts_lit(cycle_at))
    stop = stopping_wallet(cycle_pages, watchlist)
    polls = explorer.first_page_elements(cycle_pages, watchlist)
    if stop is None:
        return polls, None
    bound = F.struct(F.lit(stop["list_pos"]["file_path"]).alias("file_path"),
                     F.lit(stop["list_pos"]["row_index"]).cast("long").alias("row_index"))
    allowed = explorer.watched_wallets(watchlist).filter(F.col("list_pos") < bound)
    return (polls.join(allowed.select(F.col("wallet").alias("observed_wallet")),
                       "observed_wallet", "left_semi"), stop["observed_wallet"])


def merge_facts(spark: SparkSession, path: str, facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge load-projection rows into the versioned fact table at ``path`` and return it.

    The table begins as ``facts``.  The merged table is written as its new version;
    an empty batch leaves the current one in place.
    """
    if tables.current_version(spark, path) is None:
        tables.write_version(merge.upsert_transactions(facts, batch), path)
    else:
        batch = batch.persist()
        if not batch.isEmpty():
            current = tables.read_current(spark, path, schemas.TRANSACTIONS)
            tables.write_version(merge.upsert_transactions(current, batch), path)
        batch.unpersist()
    return tables.read_current(spark, path, schemas.TRANSACTIONS)


def etl_cycle(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, facts: DataFrame,
              alert_log: DataFrame, cycle_at, as_of, workspace: str) -> DataFrame:
    """One polling cycle end to end; returns the fact table after the cycle.

    Steps: fetch first pages (stopping at an exhausted wallet), archive the
    raw polls, parse and validate, archive valid records, quarantine rejects,
    merge into the workspace's standing fact table, which begins as ``facts``, and,
    unless the cycle stopped early, rewrite the lifetime metrics and write the anomaly
    and last-hour alert exports.  Last, a line for the cycle goes to the workspace's
    ``cycles`` log (:data:`schemas.CYCLE_REPORT`).

    Elements are parsed once for all steps.  Archives, quarantine and merge are
    written once per cycle, so a cycle that died half-way can run again.
    """
    name, table = key_text(cycle_at), StandingFacts(spark, f"{workspace}/transactions")
    table.start(facts)
    polls, stopped_at = cycle_batch(pages, watchlist, cycle_at)
    polls = polls.persist()
    derived = normalize.derive(polls).persist()
    valid = normalize.projection_from(derived).persist()

    def once(kind: str, write) -> None:
        path = f"{workspace}/{kind}/cycle={name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write(path)
    once("raw_archive", lambda path: archive.raw_snapshot_write(
        polls.select("observed_wallet", "fetched_at", "pos", "raw"), path))
    once("structured_archive", lambda path: archive.structured_snapshot_write(normalize.valid_records(derived), path))
    once("quarantine", lambda path: normalize.rejected_from(derived, normalize.QUARANTINED).write.mode("append").parquet(path))
    table.merge(valid, name)
    # The metrics and anomalies need neither the explorer's objects nor the senders.
    merged = table.read_dated().drop("raw", "from_address").persist()
    if stopped_at is None:
        tables.write_version(metrics.wallet_metrics(merged), f"{workspace}/wallet_metrics")
        exports.export(spark, lambda: anomalies.detect_anomalies(merged, as_of),
                       f"{workspace}/exports", "anomalies", as_of, schemas.ANOMALIES)
        exports.export(spark, lambda: rules.alerts_export_rows(alert_log, as_of),
                       f"{workspace}/exports", "alerts", as_of, schemas.ALERT_EXPORT)
    rows = merged.agg(F.count_if(F.col(tables.BATCH_COLUMN) == tables.batch_id(name)).alias("inserted"), F.count("*").alias("all")).first()
    keys = valid.select(*merge.KEY).distinct().count()
    line = spark.createDataFrame([(as_utc(cycle_at), stopped_at, keys, rows["inserted"], rows["all"])], schemas.CYCLE_REPORT)
    tables.append_batch(spark, line.coalesce(1), f"{workspace}/cycles", tables.batch_id(name))
    for kept in (merged, valid, derived, polls):
        kept.unpersist()
    return table.read()


def etl_service(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, facts: DataFrame,
                alert_log: DataFrame, workspace: str) -> DataFrame:
    """Run every recorded cycle in turn on the tables of ``workspace``; a row per cycle says what it changed.

    A cycle that stops at an exhausted wallet keeps what it merged, and the next one
    runs all the same.  Cycles that the workspace's log holds are done, so a service
    that was stopped goes on where it was.
    """
    for row in pages.groupBy("cycle_at").agg(F.max("requested_at").alias("ends_at")).orderBy("cycle_at").collect():
        if not tables.batch_done(spark, f"{workspace}/cycles", tables.batch_id(key_text(row.cycle_at))):
            etl_cycle(spark, pages, watchlist, facts, alert_log, row.cycle_at, row.ends_at, workspace)
    return tables.read_log(spark, f"{workspace}/cycles", schemas.CYCLE_REPORT)


def rule_alert_cycle(spark: SparkSession, tx: DataFrame, thresholds: DataFrame, log_path: str,
                     as_of, export_folder: str) -> DataFrame:
    """Evaluate the rules, append breaches to the log, export the last hour's alerts."""
    alerting.append_rule_alerts(spark, tx, thresholds, log_path, as_of)
    log = tables.read_log(spark, log_path, schemas.ALERT_RULES_LOG)
    return exports.export(spark, lambda: rules.alerts_export_rows(log, as_of), export_folder,
                          "alerts", as_of, schemas.ALERT_EXPORT)


DASHBOARD_SETS = ("wallet_activity_7d", "top_wallets_by_volume", "daily_trend_30d",
                  "latest_alerts", "dashboard_kpis")


def dashboard_sets(tx: DataFrame, alert_log: DataFrame, as_of) -> dict[str, DataFrame]:
    """Every result set of the dashboard, by name."""
    return {
        "wallet_activity_7d": reports.wallet_activity_7d(tx, as_of),
        "top_wallets_by_volume": reports.top_wallets_by_volume(tx, as_of),
        "daily_trend_30d": reports.daily_trend_30d(tx, as_of),
        "latest_alerts": rules.latest_alerts(alert_log, as_of),
        "dashboard_kpis": reports.dashboard_kpis(tx, as_of),
    }


def dashboard_table(tx: DataFrame, alert_log: DataFrame, as_of) -> DataFrame:
    """All result sets of the dashboard in one table.

    ``item`` is what a row is about: a wallet, a day or a headline figure's name.
    An alert is kept whole, as JSON in ``detail``.
    """
    sets = dashboard_sets(tx, alert_log, as_of)

    def part(name: str, rows: DataFrame, item, n_tx=None, amount=None, detail=None) -> DataFrame:
        columns = [F.lit(name), item, F.lit(None) if n_tx is None else n_tx, F.lit(None) if amount is None else amount,
                   F.lit(None) if detail is None else detail]
        return rows.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schemas.DASHBOARD)])
    c, figures = F.col, sets["dashboard_kpis"]
    parts = [part("wallet_activity_7d", sets["wallet_activity_7d"], c("wallet"), c("total_tx"), c("total_amount")),
             part("top_wallets_by_volume", sets["top_wallets_by_volume"], c("observed_wallet"), amount=c("volume")),
             part("daily_trend_30d", sets["daily_trend_30d"], c("day"), c("transactions")),
             part("latest_alerts", sets["latest_alerts"], c("wallet"), detail=F.to_json(F.struct("*")))]
    parts += [part("dashboard_kpis", figures, F.lit(name), c(name)) for name in ("active_wallets_7d", "tx_7d")]
    parts.append(part("dashboard_kpis", figures, F.lit("top5_volume_30d"), amount=c("top5_volume_30d")))
    return reduce(DataFrame.union, parts)


def dashboard_queries(spark: SparkSession, tx: DataFrame, alert_log: DataFrame, as_of,
                      folder: str) -> DataFrame:
    """Refresh every dashboard result set together, as new table versions.

    Returns one row per result set with its name, stored location and row
    count, read back from what was written.
    """
    sets = dashboard_sets(tx, alert_log, as_of)
    summaries = []
    for name, df in sets.items():
        where = tables.write_version(df, f"{folder}/{name}")
        summaries.append(spark.read.parquet(where).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("result_set"), F.lit(where).alias("location"),
                                 "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def etl_health_check(runs: DataFrame, queries: DataFrame, tx: DataFrame, as_of,
                     task: str = runlog.DEFAULT_TASK) -> DataFrame:
    """Health report in long form: ``section, name, state, at, value, detail``.

    Sections: ``recent_run`` (the task's ten latest runs, value = duration in
    seconds), ``statement`` (recent statements mentioning the task, value =
    1), and ``row_count`` (the fact table's row count).
    """
    r = runlog.recent_runs(runs, task).select(
        F.lit("recent_run").alias("section"), "name", "state",
        F.col("scheduled_time").alias("at"), F.col("duration_sec").alias("value"),
        F.col("query_id").alias("detail"))
    q = runlog.search_query_history(queries, as_of, task).select(
        F.lit("statement").alias("section"), F.col("user_name").alias("name"),
        F.col("execution_status").alias("state"), F.col("start_time").alias("at"),
        F.lit(1).cast("long").alias("value"), F.col("query_id").alias("detail"))
    n = reports.total_transactions(tx).select(
        F.lit("row_count").alias("section"), F.lit("transactions").alias("name"),
        F.lit(None).cast("string").alias("state"), F.lit(None).cast("timestamp").alias("at"),
        F.col("total_transacciones").cast("long").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    return r.unionByName(q).unionByName(n)


VIEW_NAMES = ("wallet_metrics_7d", "alert_rules_view", "wallet_metrics_view")


def publish_views(spark: SparkSession, tx: DataFrame, alert_log: DataFrame, as_of) -> DataFrame:
    """Register the seven-day metrics, last-hour alerts and recency report as views.

    Returns one row per view with its row count, computed through the views.
    """
    metrics.wallet_metrics_7d(tx, as_of).createOrReplaceTempView("wallet_metrics_7d")
    rules.recent_alerts(alert_log, as_of).createOrReplaceTempView("alert_rules_view")
    metrics.wallet_recency(tx, as_of).createOrReplaceTempView("wallet_metrics_view")
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, COUNT(*) AS rows FROM {v}" for v in VIEW_NAMES))
