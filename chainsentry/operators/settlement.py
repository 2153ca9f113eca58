"""What the explorer's raw objects say beyond the fact table: confirmation, and who received tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.jsonvals import as_text, jtype, path
from chainsentry.operators.merge import KEY, rebuild


def _string(value: Column) -> Column:
    """A JSON string's text; null for anything else."""
    return F.when(jtype(value) == "STRING", as_text(value))


def settlement_status(batch: DataFrame) -> DataFrame:
    """Per fetched transaction, whether and when it was seen confirmed, and its outcome.

    ``batch`` has load-projection rows of all polls.  Only the JSON value true confirms.
    The latest fetched version decides, so a transaction can lose its confirmation.
    """
    said = batch.withColumn("object", F.try_parse_json("raw"))
    flag = path(F.col("object"), "$.confirmed")
    yes = F.coalesce((jtype(flag) == "BOOLEAN") & F.try_variant_get(flag, "$", "boolean"), F.lit(False))
    said = said.select(*KEY, "fetched_at", "pos", yes.alias("confirmed"),
                       _string(path(F.col("object"), "$.contractRet")).alias("outcome"))
    return (said.groupBy(*KEY)
            .agg(F.max_by(F.struct("confirmed", "outcome"), F.struct("fetched_at", "pos")).alias("last"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.min(F.when(F.col("confirmed"), F.col("fetched_at"))).alias("first_confirmed_at"))
            .select(*KEY, "last.confirmed", "last.outcome", "first_fetched_at", "first_confirmed_at"))


def token_beneficiaries(batch: DataFrame) -> DataFrame:
    """Who received the tokens that wallets sent through token contracts.

    The fact table names the contract as recipient; its call's parameters name the
    beneficiary.  ``batch`` has load-projection rows, of which each key's latest counts.
    """
    sent = rebuild(batch).filter("from_address = observed_wallet").withColumn("object", F.try_parse_json("raw"))
    named = [F.nullif(_string(path(F.col("object"), f"$.trigger_info.parameter.{key}")), F.lit("")) for key in ("_to", "to")]
    return (sent.withColumn("beneficiary", F.coalesce(*named)).filter("beneficiary is not null")
            .groupBy("observed_wallet", "beneficiary", F.col("to_address").alias("contract"))
            .agg(F.count("*").alias("n_tx"), F.sum("amount").cast(schemas.AMOUNT).alias("amount"),
                 F.min("timestamp_utc").alias("first_at"), F.max("timestamp_utc").alias("last_at")))
