"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

AMOUNT = DecimalType(38, 8)


def _schema(*cols):
    return StructType([StructField(name, typ, True) for name, typ in cols])


TRANSACTIONS = _schema(
    ("tx_id", StringType()),
    ("timestamp_utc", TimestampType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("token", StringType()),
    ("amount", AMOUNT),
    ("observed_wallet", StringType()),
    ("raw", StringType()),
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

EXPLORER_PAGES = _schema(
    ("request_id", LongType()),
    ("cycle_at", TimestampType()),
    ("wallet", StringType()),
    ("page_start", IntegerType()),
    ("page_limit", IntegerType()),
    ("attempt", IntegerType()),
    ("requested_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

ARCHIVE_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("entry_name", StringType()),
    ("content", StringType()),
)

WATCHLIST = _schema(
    ("wallet", StringType()),
    ("label", StringType()),
    ("added_at", TimestampType()),
)

ALERT_THRESHOLDS = _schema(
    ("rule_name", StringType()),
    ("period_days", IntegerType()),
    ("threshold", DoubleType()),
)

ALERT_RULES_LOG = _schema(
    ("alert_id", LongType()),
    ("rule_name", StringType()),
    ("wallet", StringType()),
    ("period", StringType()),
    ("metric_value", DoubleType()),
    ("threshold", DoubleType()),
    ("status", StringType()),
    ("alert_time", TimestampType()),
)
ALERT_LOG_COLUMNS = [f.name for f in ALERT_RULES_LOG.fields]

ALERT_COLUMNS = ["rule_name", "wallet", "period", "metric_value", "threshold", "status"]

RUN_HISTORY = _schema(
    ("name", StringType()),
    ("state", StringType()),
    ("scheduled_time", TimestampType()),
    ("completed_time", TimestampType()),
    ("return_value", StringType()),
    ("query_id", StringType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
)

QUERY_HISTORY = _schema(
    ("query_id", StringType()),
    ("user_name", StringType()),
    ("warehouse_name", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("execution_status", StringType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
    ("query_text", StringType()),
)

FAILURE_LOG = _schema(
    ("log_timestamp", TimestampType()),
    ("task_name", StringType()),
    ("state", StringType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
)

WALLET_METRICS = _schema(
    ("observed_wallet", StringType()),
    ("total_tx", LongType()),
    ("tokens_unicos", LongType()),
    ("ultima_tx", TimestampType()),
    ("monto_total", AMOUNT),
)
WALLET_METRICS_COLUMNS = [f.name for f in WALLET_METRICS.fields]

ANOMALIES = _schema(
    ("wallet", StringType()),
    ("transaction_id", StringType()),
    ("anomaly_type", StringType()),
    ("amount", DoubleType()),
    ("reason", StringType()),
)
ANOMALY_COLUMNS = [f.name for f in ANOMALIES.fields]

ALERT_EXPORT = _schema(
    ("WALLET", StringType()),
    ("RULE", StringType()),
    ("VALUE", DoubleType()),
    ("THRESHOLD", DoubleType()),
    ("TIMESTAMP", StringType()),
)

CYCLE_REPORT = _schema(
    ("cycle_at", TimestampType()),
    ("stopped_at", StringType()),
    ("merged_keys", LongType()),
    ("inserted_rows", LongType()),
    ("fact_rows", LongType()),
)

DASHBOARD = _schema(
    ("result_set", StringType()),
    ("item", StringType()),
    ("n_tx", LongType()),
    ("amount", AMOUNT),
    ("detail", StringType()),
)

STRUCTURED_RECORD = _schema(
    ("pos", IntegerType()),
    ("transaction_id", StringType()),
    ("timestamp", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("token", StringType()),
    ("amount", StringType()),
    ("observed_wallet", StringType()),
    ("raw", StringType()),
)

TABLES = {
    "transactions": TRANSACTIONS,
    "explorer_pages": EXPLORER_PAGES,
    "watchlist": WATCHLIST,
    "alert_thresholds": ALERT_THRESHOLDS,
    "alert_rules_log": ALERT_RULES_LOG,
    "run_history": RUN_HISTORY,
    "query_history": QUERY_HISTORY,
    "archive_entries": ARCHIVE_ENTRIES,
}

__all__ = [
    "AMOUNT", "TRANSACTIONS", "EXPLORER_PAGES", "WATCHLIST", "ALERT_THRESHOLDS",
    "ALERT_RULES_LOG", "RUN_HISTORY", "QUERY_HISTORY", "FAILURE_LOG",
    "WALLET_METRICS", "ANOMALIES", "ALERT_EXPORT", "STRUCTURED_RECORD", "TABLES",
    "BooleanType", "DateType",
]
