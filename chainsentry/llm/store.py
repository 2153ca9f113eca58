"""Intermediate tables of a running operator, in the cluster's shared folder.

A table written here cuts the lineage: a lost executor costs the tasks that
read it, not the steps that made it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainsentry.session import new_run_dir


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for one run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._made = 0

    def save(self, df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the written table.

        Python functions get at most ``batch_rows`` rows at once, where rows are large.
        """
        self._made += 1
        path = f"{self.root}/{self._made:02d}-{name}"
        usual = self.spark.conf.get(BATCH_CONF)
        if batch_rows and not 0 < int(usual) <= batch_rows:
            self.spark.conf.set(BATCH_CONF, str(batch_rows))
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(BATCH_CONF, usual)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_bucketed(self, df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``: grouping or joining by it then moves none of these rows."""
        self._made += 1
        table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
        (df.write.bucketBy(buckets, key).sortBy(key).format("parquet")
         .option("path", f"{self.root}/{self._made:02d}-{name}").saveAsTable(table))
        written = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # only the catalog's entry; the files stay
        return written
