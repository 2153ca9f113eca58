"""Runnable jobs over a folder of monitoring tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` (``transactions``, ``explorer_pages``, ``watchlist``,
``alert_thresholds``, ``alert_rules_log``, ``run_history``,
``query_history``, ``archive_entries``) and returns the job's result as a DataFrame.  Jobs that
write (archives, logs, exports, rebuilt tables) write under a fresh folder of
the shared work root (``spark.checkpoint.dir``) and return what they wrote,
read back.  Those that add to a table from run to run take a ``workspace``
folder: runs that name the same one continue from what the last has stored.  Evaluation times default to the period end the tables describe.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.timeops import cutoff, key_text, ts_lit
from chainsentry.operators import (
    anomalies, breaches, episodes, flows, merge, metrics, normalize, reconcile, reports, rules, runlog, settlement, tracing,
    watch, window,
)
from chainsentry.plans import alerting, cycles
from chainsentry.session import ensure_utc, new_run_dir
from chainsentry.sources import archive, exports, explorer, tables

AS_OF = "2026-11-01 00:00:00"
INCREMENTAL_SPLIT = "2026-10-31 00:00:00"
METRICS_BACKFILL = ("2026-10-25 00:00:00", "2026-11-01 00:00:00")
RULES_BACKFILL = ("2026-10-31 00:00:00", "2026-11-01 00:00:00")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return tables.read_named(spark, folder, name)


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    """First-page elements of every cycle, with each element already parsed."""
    return explorer.first_page_elements(_t(spark, folder, "explorer_pages"),
                                        _t(spark, folder, "watchlist"))


# ---- transaction-table reads -------------------------------------------------

def run_transactions_scan(spark, folder):
    ensure_utc(spark)
    return tables.transactions_scan(spark, tables.table_path(folder, "transactions"))


def run_trailing_window(spark, folder, as_of=AS_OF, days=30):
    return window.trailing_window(_t(spark, folder, "transactions"), as_of, days)


def run_total_transactions(spark, folder):
    return reports.total_transactions(_t(spark, folder, "transactions"))


def run_wallet_metrics(spark, folder):
    return metrics.wallet_metrics(_t(spark, folder, "transactions"))


def run_wallet_metrics_7d(spark, folder, as_of=AS_OF):
    return metrics.wallet_metrics_7d(_t(spark, folder, "transactions"), as_of)


def run_main_token_ratio(spark, folder, as_of=AS_OF, main_token=metrics.MAIN_TOKEN):
    return metrics.main_token_ratio(_t(spark, folder, "transactions"), as_of, main_token)


def run_wallet_recency(spark, folder, as_of=AS_OF):
    return metrics.wallet_recency(_t(spark, folder, "transactions"), as_of)


def run_approx_unique_tokens_7d(spark, folder, as_of=AS_OF):
    return metrics.approx_unique_tokens_7d(_t(spark, folder, "transactions"), as_of)


def run_wallet_activity_7d(spark, folder, as_of=AS_OF):
    return reports.wallet_activity_7d(_t(spark, folder, "transactions"), as_of)


def run_daily_trend_30d(spark, folder, as_of=AS_OF):
    return reports.daily_trend_30d(_t(spark, folder, "transactions"), as_of)


def run_top_wallets_by_volume(spark, folder, as_of=AS_OF, k=5):
    return reports.top_wallets_by_volume(_t(spark, folder, "transactions"), as_of, k)


def run_dashboard_kpis(spark, folder, as_of=AS_OF):
    return reports.dashboard_kpis(_t(spark, folder, "transactions"), as_of)


# ---- threshold rules -------------------------------------------------------------

def run_rule_window_join(spark, folder, as_of=AS_OF):
    return rules.rule_window_join(_t(spark, folder, "transactions"),
                                  _t(spark, folder, "alert_thresholds"), as_of)


def run_count_rule_alerts(spark, folder, as_of=AS_OF):
    return rules.count_rule_alerts(_t(spark, folder, "transactions"),
                                   _t(spark, folder, "alert_thresholds"), as_of)


def run_volume_rule_alerts(spark, folder, as_of=AS_OF):
    return rules.volume_rule_alerts(_t(spark, folder, "transactions"),
                                    _t(spark, folder, "alert_thresholds"), as_of)


def run_check_wallet_rules(spark, folder, as_of=AS_OF):
    return rules.check_wallet_rules(_t(spark, folder, "transactions"),
                                    _t(spark, folder, "alert_thresholds"), as_of)


def run_recent_alerts(spark, folder, as_of=AS_OF):
    return rules.recent_alerts(_t(spark, folder, "alert_rules_log"), as_of)


def run_alerts_export_rows(spark, folder, as_of=AS_OF):
    return rules.alerts_export_rows(_t(spark, folder, "alert_rules_log"), as_of)


def run_latest_alerts(spark, folder, as_of=AS_OF):
    return rules.latest_alerts(_t(spark, folder, "alert_rules_log"), as_of)


def _seeded_log(spark, folder, job, workspace):
    work = workspace or new_run_dir(spark, job)
    log_path = f"{work}/alert_rules_log"
    alerting.seed_log(spark, _t(spark, folder, "alert_rules_log"), log_path)
    return work, log_path


def run_alert_log_append(spark, folder, as_of=AS_OF, workspace=None):
    _, log_path = _seeded_log(spark, folder, "alert_log_append", workspace)
    return alerting.append_rule_alerts(spark, _t(spark, folder, "transactions"),
                                       _t(spark, folder, "alert_thresholds"), log_path, as_of)


def run_alerts_json_export(spark, folder, as_of=AS_OF):
    work = new_run_dir(spark, "alerts_json_export")
    log = _t(spark, folder, "alert_rules_log")
    return exports.export(spark, lambda: rules.alerts_export_rows(log, as_of),
                          f"{work}/exports", "alerts", as_of, schemas.ALERT_EXPORT)


def run_rule_alert_cycle(spark, folder, as_of=AS_OF, workspace=None):
    work, log_path = _seeded_log(spark, folder, "rule_alert_cycle", workspace)
    return cycles.rule_alert_cycle(spark, _t(spark, folder, "transactions"),
                                   _t(spark, folder, "alert_thresholds"), log_path, as_of,
                                   f"{work}/exports")


def run_backfill_rule_alerts(spark, folder, start=RULES_BACKFILL[0], end=RULES_BACKFILL[1]):
    replay = rules.rule_alerts_over_time(_t(spark, folder, "transactions"),
                                         _t(spark, folder, "alert_thresholds"), start, end,
                                         timedelta(minutes=15))
    work = new_run_dir(spark, "backfill_rule_alerts")
    replay_path = tables.write_version(replay, f"{work}/replay")
    stored = tables.read_table(spark, replay_path, replay.schema)
    alerting.append_replayed_alerts(spark, stored, f"{work}/alert_rules_log", "replay")
    return stored


def run_threshold_change(spark, folder, as_of=AS_OF, new_rules=None):
    """Write the thresholds table anew, by default with the seeded rules, and compare the alerts."""
    path = f"{new_run_dir(spark, 'threshold_change')}/alert_thresholds"
    tables.write_version(rules.thresholds_table(spark, new_rules), path)
    return breaches.threshold_change(_t(spark, folder, "transactions"), _t(spark, folder, "alert_thresholds"),
                                     tables.read_current(spark, path, schemas.ALERT_THRESHOLDS), as_of)


def run_breach_periods(spark, folder, as_of=AS_OF):
    return breaches.breach_periods(_t(spark, folder, "transactions"), _t(spark, folder, "alert_thresholds"), as_of)


# ---- anomalies ------------------------------------------------------------------

def run_wallet_amount_stats(spark, folder, as_of=AS_OF):
    return anomalies.wallet_amount_stats(_t(spark, folder, "transactions"), as_of)


def run_wallet_daily_counts(spark, folder, as_of=AS_OF):
    return anomalies.wallet_daily_counts(_t(spark, folder, "transactions"), as_of)


def run_large_transaction(spark, folder, as_of=AS_OF):
    return anomalies.large_transaction(_t(spark, folder, "transactions"), as_of)


def run_burst_activity(spark, folder, as_of=AS_OF):
    return anomalies.burst_activity(_t(spark, folder, "transactions"), as_of)


def run_new_counterparty(spark, folder, as_of=AS_OF):
    return anomalies.new_counterparty(_t(spark, folder, "transactions"), as_of)


def run_detect_anomalies(spark, folder, as_of=AS_OF):
    return anomalies.detect_anomalies(_t(spark, folder, "transactions"), as_of)


def run_approx_wallet_median(spark, folder, as_of=AS_OF):
    return anomalies.approx_wallet_median(_t(spark, folder, "transactions"), as_of)


def run_approx_large_transaction(spark, folder, as_of=AS_OF):
    return anomalies.approx_large_transaction(_t(spark, folder, "transactions"), as_of)


def run_anomalies_json_export(spark, folder, as_of=AS_OF):
    work = new_run_dir(spark, "anomalies_json_export")
    tx = _t(spark, folder, "transactions")
    return exports.export(spark, lambda: anomalies.detect_anomalies(tx, as_of),
                          f"{work}/exports", "anomalies", as_of, schemas.ANOMALIES)


def run_incremental_new_counterparty(spark, folder, as_of=AS_OF, split=INCREMENTAL_SPLIT, workspace=None):
    """New counterparties among rows from ``split`` on, given the pairs seen before.

    The pairs come from the last run in ``workspace``, whose ``as_of`` is this run's
    ``split``; a first run gathers them from the rows of the look-back before ``split``.
    """
    tx = _t(spark, folder, "transactions")
    start = cutoff(as_of, days=anomalies.LOOKBACK_DAYS)
    work = workspace or new_run_dir(spark, "incremental_new_counterparty")
    # A state is kept for each time it describes, so a run that is repeated starts from the same one.
    states, name = f"{work}/counterparty_state", lambda time: tables.batch_id(key_text(time))
    tables.append_batch(spark, anomalies.counterparty_state(tx, start, split), states, name(split))
    state = tables.read_batch(spark, states, name(split), _STATE_SCHEMA)
    new_rows = tx.filter(F.col("timestamp_utc") >= ts_lit(split))
    flags, updated = anomalies.incremental_new_counterparty(new_rows, state, start, as_of)
    flags_path = tables.write_version(flags, f"{work}/flags")
    tables.append_batch(spark, updated, states, name(as_of))
    return tables.read_table(spark, flags_path, schemas.ANOMALIES)


_STATE_SCHEMA = "observed_wallet string, to_address string, last_seen timestamp"


def run_counterparty_state_snapshot(spark, folder, as_of=AS_OF, workspace=None):
    """Write the pairs known at ``as_of`` with their first and last time.

    An incremental run in the same ``workspace`` whose ``split`` is ``as_of`` starts from them.
    """
    work = workspace or new_run_dir(spark, "counterparty_state_snapshot")
    snapshot = anomalies.counterparty_snapshot(_t(spark, folder, "transactions"), as_of)
    written = spark.read.schema(snapshot.schema).parquet(tables.write_version(snapshot, f"{work}/snapshot"))
    tables.append_batch(spark, written.drop("first_seen"), f"{work}/counterparty_state", tables.batch_id(key_text(as_of)))
    return written


def run_trace_flagged_funds(spark, folder, as_of=AS_OF):
    tx = _t(spark, folder, "transactions")
    return tracing.trace_funds(spark, tx, tracing.flagged_arrivals(tx, as_of), new_run_dir(spark, "trace_flagged_funds"))


def run_watchlist_candidates(spark, folder):
    return watch.watchlist_candidates(_t(spark, folder, "transactions"),
                                      explorer.watched_wallets(_t(spark, folder, "watchlist")))


def run_wallet_watch_report(spark, folder, as_of=AS_OF):
    tx, watchlist = _t(spark, folder, "transactions"), _t(spark, folder, "watchlist")
    return watch.wallet_watch_report(
        explorer.watched_wallets(watchlist), explorer.first_pages(_t(spark, folder, "explorer_pages"), watchlist), tx,
        run_check_wallet_rules(spark, folder, as_of), anomalies.detect_anomalies(tx, as_of),
        run_trace_flagged_funds(spark, folder, as_of))


def run_token_flow_history(spark, folder):
    return flows.token_flow_history(_t(spark, folder, "transactions"))


def run_alert_episodes(spark, folder, as_of=AS_OF):
    return episodes.alert_episodes(_t(spark, folder, "alert_rules_log"), as_of)


# ---- run history -----------------------------------------------------------------

def run_failed_runs(spark, folder, as_of=AS_OF):
    return runlog.failed_runs(_t(spark, folder, "run_history"), as_of)


def run_recent_runs(spark, folder, task=runlog.DEFAULT_TASK):
    return runlog.recent_runs(_t(spark, folder, "run_history"), task)


def run_search_query_history(spark, folder, as_of=AS_OF, text=runlog.DEFAULT_TASK):
    return runlog.search_query_history(_t(spark, folder, "query_history"), as_of, text)


def run_failure_log_append(spark, folder, as_of=AS_OF, workspace=None):
    work = workspace or new_run_dir(spark, "failure_log_append")
    return alerting.append_failures(spark, _t(spark, folder, "run_history"),
                                    f"{work}/failure_log", as_of)


def run_etl_health_check(spark, folder, as_of=AS_OF):
    return cycles.etl_health_check(_t(spark, folder, "run_history"),
                                   _t(spark, folder, "query_history"),
                                   _t(spark, folder, "transactions"), as_of)


# ---- metrics tables --------------------------------------------------------------

def run_wallet_metrics_refresh(spark, folder):
    work = new_run_dir(spark, "wallet_metrics_refresh")
    path = f"{work}/wallet_metrics"
    tables.write_version(metrics.wallet_metrics(_t(spark, folder, "transactions")), path)
    return tables.read_current(spark, path, schemas.WALLET_METRICS)


def run_metrics_history_append(spark, folder, as_of=AS_OF, workspace=None):
    work = workspace or new_run_dir(spark, "metrics_history_append")
    return alerting.append_metrics_snapshot(spark, _t(spark, folder, "transactions"),
                                            f"{work}/wallet_metrics_hist", as_of)


def run_backfill_metrics_history(spark, folder, start=METRICS_BACKFILL[0],
                                 end=METRICS_BACKFILL[1]):
    work = new_run_dir(spark, "backfill_metrics_history")
    return alerting.append_metrics_backfill(spark, _t(spark, folder, "transactions"),
                                            f"{work}/wallet_metrics_hist", start, end)


def run_dashboard_queries(spark, folder, as_of=AS_OF):
    work = new_run_dir(spark, "dashboard_queries")
    return cycles.dashboard_queries(spark, _t(spark, folder, "transactions"),
                                    _t(spark, folder, "alert_rules_log"), as_of,
                                    f"{work}/dashboard")


def run_publish_views(spark, folder, as_of=AS_OF):
    return cycles.publish_views(spark, _t(spark, folder, "transactions"),
                                _t(spark, folder, "alert_rules_log"), as_of)


# ---- explorer polls and parsing ------------------------------------------------

def run_fetch_first_page(spark, folder):
    return explorer.fetch_first_page(_t(spark, folder, "explorer_pages"),
                                     _t(spark, folder, "watchlist"))


def run_failed_fetches(spark, folder):
    """Watched wallets whose first page failed on all three attempts, per cycle."""
    return explorer.failed_fetches(_t(spark, folder, "explorer_pages"), _t(spark, folder, "watchlist"))


def run_fetch_all_pages(spark, folder, max_pages=explorer.MAX_PAGES, page_limit=explorer.PAGE_LIMIT):
    return explorer.fetch_all_pages(_t(spark, folder, "explorer_pages"),
                                    _t(spark, folder, "watchlist"), max_pages, page_limit)


def run_extract_id_and_time(spark, folder):
    return normalize.extract_id_and_time(_polls(spark, folder))


def run_resolve_addresses(spark, folder):
    return normalize.resolve_addresses(_polls(spark, folder))


def run_resolve_token(spark, folder):
    return normalize.resolve_token(_polls(spark, folder))


def run_scale_amount(spark, folder):
    return normalize.scale_amount(_polls(spark, folder))


def run_validate_transactions(spark, folder):
    """Each element with its reject reason; rejected ones are also written to a quarantine."""
    path = new_run_dir(spark, "validate_transactions")  # the elements are parsed once, for both results
    normalize.derive(_polls(spark, folder)).select(*normalize.QUARANTINED, "reject_reason").write.parquet(path)
    checked = spark.read.schema(normalize.QUARANTINE_SCHEMA).parquet(path)
    checked.filter("reject_reason is not null").write.parquet(new_run_dir(spark, "quarantine"))
    return checked.select("cycle_at", "observed_wallet", "pos", "fetched_at", "reject_reason")


def run_quarantine_scan(spark, folder):
    """Write the rejected elements of all polls to a quarantine and read it back."""
    path = f"{new_run_dir(spark, 'quarantine_scan')}/quarantine"
    normalize.rejected_from(normalize.derive(_polls(spark, folder)), normalize.QUARANTINED).write.parquet(path)
    return spark.read.schema(normalize.QUARANTINE_SCHEMA).parquet(path).select(
        "cycle_at", "observed_wallet", "pos", "fetched_at", "reject_reason", "raw")


def run_normalize_transactions(spark, folder):
    return normalize.normalize_transactions(_polls(spark, folder))


def run_load_projection(spark, folder):
    return normalize.load_projection(_polls(spark, folder))


def run_reject_counts(spark, folder):
    return normalize.reject_counts(_polls(spark, folder))


def run_upsert_transactions(spark, folder, workspace=None):
    work = workspace or new_run_dir(spark, "upsert_transactions")
    return cycles.merge_facts(spark, f"{work}/transactions", _t(spark, folder, "transactions"),
                              normalize.load_projection(_polls(spark, folder)))


def run_raw_snapshot_write(spark, folder):
    work = new_run_dir(spark, "raw_snapshot_write")
    polls = _polls(spark, folder).select("observed_wallet", "fetched_at", "pos", "raw")
    archive.raw_snapshot_write(polls, f"{work}/raw_archive")
    return archive.raw_snapshot_scan(spark, f"{work}/raw_archive")


def run_raw_snapshot_scan(spark, folder):
    work = new_run_dir(spark, "raw_snapshot_scan")
    polls = _polls(spark, folder).select("observed_wallet", "fetched_at", "pos", "raw")
    archive.raw_snapshot_write(polls, f"{work}/raw_archive")
    archive.unreadable_entries(spark, f"{work}/raw_archive").write.mode("append").parquet(
        f"{work}/unreadable_entries")
    return archive.raw_snapshot_scan(spark, f"{work}/raw_archive")


def run_structured_snapshot_write(spark, folder):
    work = new_run_dir(spark, "structured_snapshot_write")
    records = normalize.valid_records(normalize.derive(_polls(spark, folder)))
    archive.structured_snapshot_write(records, f"{work}/structured_archive")
    return archive.structured_snapshot_scan(spark, f"{work}/structured_archive")


def run_rebuild_from_archive(spark, folder):
    work = new_run_dir(spark, "rebuild_from_archive")
    polls = _polls(spark, folder).select("observed_wallet", "fetched_at", "pos", "raw")
    archive.raw_snapshot_write(polls, f"{work}/raw_archive")
    archived = archive.raw_snapshot_scan(spark, f"{work}/raw_archive")
    normalize.rejected_records(archived).write.mode("append").parquet(f"{work}/quarantine")
    path = f"{work}/transactions"
    tables.write_version(merge.rebuild(normalize.load_projection(archived)), path)
    return tables.read_current(spark, path, schemas.TRANSACTIONS)


def run_archive_reconciliation(spark, folder):
    return reconcile.archive_reconciliation(normalize.load_projection(_polls(spark, folder)), _t(spark, folder, "transactions"))


def run_settlement_status(spark, folder):
    return settlement.settlement_status(normalize.load_projection(_polls(spark, folder)))


def run_token_beneficiaries(spark, folder):
    return settlement.token_beneficiaries(normalize.load_projection(_polls(spark, folder)))


def run_poll_coverage(spark, folder):
    first = explorer.first_pages(_t(spark, folder, "explorer_pages"), _t(spark, folder, "watchlist"))
    return reconcile.poll_coverage(first, normalize.load_projection(explorer.page_elements(first)),
                                   _t(spark, folder, "transactions"))


def run_archive_entry_report(spark, folder):
    return archive.archive_entry_report(_t(spark, folder, "archive_entries"))


def run_etl_service(spark, folder, workspace=None):
    """Every recorded polling cycle in turn, on the standing tables of one workspace."""
    return cycles.etl_service(spark, _t(spark, folder, "explorer_pages"), _t(spark, folder, "watchlist"),
                              _t(spark, folder, "transactions"), _t(spark, folder, "alert_rules_log"),
                              workspace or new_run_dir(spark, "etl_service_run"))


def run_etl_cycle(spark, folder, cycle_at=None, workspace=None):
    """One polling cycle; by default the latest recorded cycle."""
    pages = _t(spark, folder, "explorer_pages")
    if cycle_at is None:
        cycle_at = pages.agg(F.max("cycle_at")).first()[0]
    as_of = (pages.filter(F.col("cycle_at") == ts_lit(cycle_at))
             .agg(F.max("requested_at")).first()[0])
    work = workspace or new_run_dir(spark, "etl_cycle")
    return cycles.etl_cycle(spark, pages, _t(spark, folder, "watchlist"),
                            _t(spark, folder, "transactions"), _t(spark, folder, "alert_rules_log"),
                            cycle_at, as_of, work)
