"""Fetched records against the fact table: what is missing, different or new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsentry.operators.merge import KEY, latest_versions

COMPARED = ["timestamp_utc", "from_address", "to_address", "token", "amount"]


def archive_reconciliation(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Fetched records that ``facts`` lacks or holds with other values.

    ``batch`` has load-projection rows, of which each key's latest counts.  Columns:
    the key, status (``missing`` or ``different``), table_rows (rows with the key) and
    differing_fields, those in which at least one row differs.  Nulls equal nulls only.
    """
    fetched = latest_versions(batch).select(*KEY, F.struct(*COMPARED).alias("fetched"))
    stored = facts.select(*KEY, F.struct(*COMPARED).alias("stored"))
    differs = [F.max(F.col("stored").isNotNull() & ~F.col(f"fetched.{c}").eqNullSafe(F.col(f"stored.{c}"))).alias(f"_{c}")
               for c in COMPARED]
    names = F.concat_ws(",", *[F.when(F.col(f"_{c}"), F.lit(c)) for c in COMPARED])
    return (fetched.join(stored, KEY, "left").groupBy(*KEY).agg(F.count("stored").alias("table_rows"), *differs)
            .withColumn("differing_fields", F.nullif(names, F.lit("")))
            .filter("table_rows = 0 or differing_fields is not null")
            .select(*KEY, F.when(F.col("table_rows") == 0, "missing").otherwise("different").alias("status"),
                    "table_rows", "differing_fields"))


def poll_coverage(first_pages: DataFrame, batch: DataFrame, facts: DataFrame) -> DataFrame:
    """For each answered poll, how much was new, and whether older records may have been missed.

    ``first_pages`` are answered first pages, ``batch`` the load-projection rows of
    their elements.  A record is new if neither ``facts`` nor an earlier cycle's poll
    holds its key.  A full page on which every valid record is new may not have
    reached back to the last poll.
    """
    polled = batch.groupBy("cycle_at", *KEY).agg(F.lit(1).alias("one"))
    first = polled.groupBy(*KEY).agg(F.min("cycle_at").alias("first_cycle"))
    unknown = first.join(facts.select(*KEY), KEY, "left_anti")
    seen = (polled.join(unknown.withColumn("unknown", F.lit(True)), KEY, "left")
            .withColumn("new", F.coalesce(F.col("unknown") & (F.col("cycle_at") == F.col("first_cycle")), F.lit(False)))
            .groupBy("cycle_at", "observed_wallet")
            .agg(F.count_if("new").alias("n_new"), F.count_if(~F.col("new")).alias("n_known")))
    polls = first_pages.select("cycle_at", F.col("wallet").alias("observed_wallet"), "page_limit",
                               F.coalesce(F.array_size("elems"), F.lit(0)).cast("long").alias("n_records"))
    return (polls.join(seen, ["cycle_at", "observed_wallet"], "left")
            .select("cycle_at", "observed_wallet", "n_records", F.coalesce("n_new", F.lit(0)).alias("n_new"),
                    ((F.col("n_records") >= F.col("page_limit")) & (F.coalesce("n_known", F.lit(0)) == 0)).alias("may_have_missed")))
