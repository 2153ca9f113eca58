"""Parquet tables with declared schemas, append-only logs and overwrites.

Append-only logs (alert log, failure log, metrics history) are folders of
batches: each append is written to its own ``batch=<id>`` sub-folder in one
job.  A batch id is derived from what the append represents (for example the
evaluation time), so a replay finds the batch already present and appends
nothing, and a job retried after a lost executor rewrites only its own batch.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chainsentry import schemas
from chainsentry.session import list_dir, path_exists

BATCH_COLUMN = "batch"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` files."""
    return read_table(spark, table_path(folder, name), schemas.TABLES[name])


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created.  An existing table is never
    altered.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def transactions_scan(spark: SparkSession, path: str) -> DataFrame:
    """The transaction fact table, created empty first when absent."""
    create_if_absent(spark, path, schemas.TRANSACTIONS)
    return read_table(spark, path, schemas.TRANSACTIONS)


VERSION_PREFIX = "version="


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new current version of the table at ``path``.

    Versions are sibling folders ``version=<UTC time>-<suffix>``; readers take
    the newest complete one.  Earlier versions are left in place (a reader of
    the previous version is never disturbed, and retention is the operator's
    choice), so replacing a table never deletes while it is being read.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:6]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a versioned table, if any."""
    names = [n for n in list_dir(spark, path) if n.startswith(VERSION_PREFIX)]
    for name in sorted(names, reverse=True):
        candidate = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of a versioned table (empty when none was written)."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, version, schema)


def batch_id(text: str) -> str:
    """A folder-safe, non-numeric batch id (so partition discovery keeps it text)."""
    return "b-" + re.sub(r"[^0-9A-Za-z_.-]", "-", text)


def batch_done(spark: SparkSession, path: str, batch: str) -> bool:
    """True when ``batch`` was fully written to the log at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch}/_SUCCESS")


def append_batch(spark: SparkSession, df: DataFrame, path: str, batch: str) -> bool:
    """Append ``df`` to the log at ``path`` as batch ``batch``, once.

    Returns False, writing nothing, when the batch is already present.
    """
    if batch_done(spark, path, batch):
        return False
    # Append: an attempt that died before its job commit left only a
    # _temporary folder, so a retry completes the batch without deleting.
    df.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch}")
    return True


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches of a log, with the declared columns (batch column dropped)."""
    if not list_dir(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(schema.fields + [_batch_field()])
    return (spark.read.schema(full).option("basePath", path).parquet(path)
            .select(*[f.name for f in schema.fields]))


def read_batch(spark: SparkSession, path: str, batch: str, schema: StructType) -> DataFrame:
    """The rows of one batch of a log."""
    return read_table(spark, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch}", schema)


def _batch_field() -> StructField:
    return StructField(BATCH_COLUMN, StringType(), True)
