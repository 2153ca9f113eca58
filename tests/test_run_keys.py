"""Runs close together, failing exports and quarantined records."""

from __future__ import annotations

import datetime as dt

import pytest
from chainsentry.plans import jobs
from chainsentry.session import list_dir, work_root
from chainsentry.sources.tables import read_named


def test_rejected_records_are_quarantined(spark, sf001):
    rejects = jobs.run_validate_transactions(spark, sf001).filter("reject_reason is not null").count()
    folder = f"{work_root(spark)}/quarantine"
    kept = spark.read.parquet(f"{folder}/{list_dir(spark, folder)[-1]}")
    assert kept.filter("reject_reason is not null and raw is not null").count() == rejects > 0
