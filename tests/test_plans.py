"""Physical plans: pushed time filters, pruned columns, no Python, broadcast rules."""

from __future__ import annotations

import pytest

from chainsentry.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.run_check_wallet_rules, jobs.run_wallet_metrics_7d,
                                 jobs.run_detect_anomalies, jobs.run_top_wallets_by_volume,
                                 jobs.run_daily_trend_30d])
def test_time_filter_reaches_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "GreaterThanOrEqual(timestamp_utc" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.run_wallet_activity_7d(spark, sf001))
    assert "raw" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [jobs.run_normalize_transactions, jobs.run_check_wallet_rules,
                                 jobs.run_detect_anomalies, jobs.run_fetch_all_pages,
                                 jobs.run_backfill_metrics_history])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rule_pairing_broadcasts_the_rules(spark, sf001):
    plan = _plan(jobs.run_rule_window_join(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
