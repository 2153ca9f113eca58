"""Raw explorer transaction objects to typed transaction records.

The whole per-record parser is one ``select`` over VARIANT paths, so it runs
inside whole-stage code generation with no Python on the executors.  The
rules follow the monitoring loader:

* id: ``hash``, else ``transaction_id`` when ``hash`` is empty;
* time: epoch milliseconds to a UTC instant; empty gives NULL, and a
  non-numeric value is a parse failure (``bad_timestamp``);
* sender: ``ownerAddress``; recipient: ``toAddress``, else
  ``contractData.to_address``, else ``contractData.receiver_address``
  (token-contract transfers keep the contract, not ``parameter._to``);
* token: ``tokenInfo.tokenAbbr``, else ``tokenName``, else ``toAddressTag``;
  decimals: ``tokenInfo.tokenDecimal`` as an integer, 6 when absent;
* amount: base units from ``trigger_info.parameter._value`` when that key
  exists, else ``amount``, else ``contractData.amount``; scaled exactly by
  10^decimals and rounded half up to 8 places.  Unreadable units give 0;
  a result beyond DECIMAL(38,8) is an overflow.

"Empty" means absent, null, "", 0, false, {} or [] (see
:mod:`chainsentry.functions.jsonvals`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.functions.jsonvals import as_text, is_empty, jtype, path

DEFAULT_DECIMALS = 6

# Validation outcomes, in the order they are tested.
REJECT_REASONS = [
    "bad_timestamp", "null_contract_data", "bad_decimals", "null_contract_data",
    "missing_id", "missing_time", "missing_sender", "amount_overflow",
]

_DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?\s*$"
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

KEY = ["cycle_at", "observed_wallet", "pos"]


def _key(df: DataFrame) -> list[str]:
    """The element key columns present (archived polls have no ``cycle_at``)."""
    return [k for k in KEY if k in df.columns]


def _add_values(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Add variant columns, then their JSON types (``<name>_t``) and empty flags (``<name>_e``).

    Each stage refers to the previous one by column name, so expressions stay
    small and every JSON path is extracted once per row.
    """
    df = df.select("*", *[e.alias(n) for n, e in specs.items()])
    df = df.select("*", *[jtype(F.col(n)).alias(f"{n}_t") for n in specs])
    return df.select("*", *[is_empty(F.col(n), F.col(f"{n}_t")).alias(f"{n}_e") for n in specs])


def derive(polls: DataFrame) -> DataFrame:
    """All derived fields of each element, plus validation flags.

    Input: rows with ``raw`` (an element's JSON text).  Adds
    ``transaction_id, timestamp, time_ok, from_address, to_address,
    address_ok, token, decimals, decimals_ok, amount, overflow,
    amount_cd_failure, parse_failure, reject_reason``.
    """
    c = F.col
    base = [n for n in polls.columns if n != "elem"]
    # Elements fetched in this run arrive already parsed (``elem``); archived
    # or external rows are parsed from their text.
    parsed = c("elem") if "elem" in polls.columns else F.try_parse_json(c("raw"))
    df = polls.withColumn("_v", parsed)
    # Lookups below an empty tokenInfo, trigger_info or parameter find nothing,
    # exactly as lookups in an empty object would, so every path starts at the
    # element itself.
    df = _add_values(df, {
        "_h": path(c("_v"), "$.hash"), "_tid": path(c("_v"), "$.transaction_id"),
        "_ts": path(c("_v"), "$.timestamp"), "_own": path(c("_v"), "$.ownerAddress"),
        "_ta": path(c("_v"), "$.toAddress"), "_cd": path(c("_v"), "$.contractData"),
        "_tag": path(c("_v"), "$.toAddressTag"), "_amt": path(c("_v"), "$.amount"),
        "_cd_to": path(c("_v"), "$.contractData.to_address"),
        "_cd_recv": path(c("_v"), "$.contractData.receiver_address"),
        "_cd_amt": path(c("_v"), "$.contractData.amount"),
        "_abbr": path(c("_v"), "$.tokenInfo.tokenAbbr"),
        "_name": path(c("_v"), "$.tokenInfo.tokenName"),
        "_dec": path(c("_v"), "$.tokenInfo.tokenDecimal"),
        "_val": path(c("_v"), "$.trigger_info.parameter._value"),
    })

    has_cd = c("_cd").isNotNull()
    cd_bad = has_cd & (c("_cd_t") == "NULL")
    dec_text = as_text(c("_dec"))
    decimals = (F.when(c("_dec").isNull(), F.lit(DEFAULT_DECIMALS))
                .when(c("_dec_t") == "NUMBER",
                      F.try_variant_get(c("_dec"), "$", "decimal(38,6)").try_cast("int"))
                .when(c("_dec_t") == "STRING",
                      F.when(dec_text.rlike(_INTEGER_TEXT),
                             F.regexp_extract(dec_text, _INTEGER_TEXT, 1).try_cast("int")))
                .when(c("_dec_t") == "BOOLEAN",
                      F.when(F.try_variant_get(c("_dec"), "$", "boolean"), 1).otherwise(0)))
    has_value = c("_val").isNotNull()
    use_amount = ~c("_amt_e")
    millis = F.try_variant_get(c("_ts"), "$", "decimal(38,6)")
    df = df.select(
        *base, "_cd_t",
        F.when(~c("_h_e"), as_text(c("_h"))).otherwise(as_text(c("_tid"))).alias("transaction_id"),
        F.when(~c("_ts_e") & (c("_ts_t") == "NUMBER"),
               F.timestamp_micros((millis * 1000).cast("long"))).alias("timestamp"),
        (c("_ts_e") | (c("_ts_t") == "NUMBER")).alias("time_ok"),
        as_text(c("_own")).alias("from_address"),
        (F.when(~c("_ta_e"), as_text(c("_ta")))
         .when(has_cd & ~cd_bad, F.when(~c("_cd_to_e"), as_text(c("_cd_to")))
               .otherwise(as_text(c("_cd_recv"))))
         .when(cd_bad, F.lit(None).cast("string"))
         .otherwise(as_text(c("_ta")))).alias("to_address"),
        (~(c("_ta_e") & cd_bad)).alias("address_ok"),
        (F.when(~c("_abbr_e"), as_text(c("_abbr")))
         .when(~c("_name_e"), as_text(c("_name")))
         .otherwise(as_text(c("_tag")))).alias("token"),
        decimals.alias("decimals"),
        (F.when(has_value, c("_val")).when(use_amount, c("_amt"))
         .otherwise(c("_cd_amt"))).alias("_units"),
        (~has_value & ~use_amount & cd_bad).alias("amount_cd_failure"),
    )
    df = df.select("*", jtype(c("_units")).alias("_units_t"))
    df = df.select("*", F.when(c("_units_t").isin("STRING", "NUMBER"), as_text(c("_units")))
                   .alias("_utext"))
    df = df.select(
        "*",
        F.coalesce(c("_utext").rlike(_DECIMAL_TEXT), F.lit(False)).alias("_valid_units"),
        F.concat(F.regexp_extract(c("_utext"), _DECIMAL_TEXT, 1), F.lit("E"),
                 (F.coalesce(F.nullif(F.regexp_extract(c("_utext"), _DECIMAL_TEXT, 2), F.lit(""))
                             .try_cast("long"), F.lit(0))
                  - c("decimals").cast("long")).cast("string")).try_cast(schemas.AMOUNT)
        .alias("_scaled"))
    failed_amount = c("decimals").isNull() | c("amount_cd_failure")
    df = df.select(
        *base, "transaction_id", "timestamp", "time_ok", "from_address", "to_address",
        "address_ok", "token", "decimals",
        "amount_cd_failure",
        F.when(failed_amount, F.lit(None).cast(schemas.AMOUNT))
        .when(c("_valid_units"), c("_scaled"))
        .otherwise(F.lit(0).cast(schemas.AMOUNT)).alias("amount"),
        (~failed_amount & c("_valid_units") & c("_scaled").isNull()).alias("overflow"))
    df = df.withColumn("decimals_ok", c("decimals").isNotNull())
    parse_failure = (~c("time_ok") | ~c("address_ok") | ~c("decimals_ok")
                     | c("amount_cd_failure"))
    reason = (F.when(~c("time_ok"), "bad_timestamp")
              .when(~c("address_ok"), "null_contract_data")
              .when(~c("decimals_ok"), "bad_decimals")
              .when(c("amount_cd_failure"), "null_contract_data")
              .when(c("transaction_id").isNull(), "missing_id")
              .when(c("timestamp").isNull(), "missing_time")
              .when(c("from_address").isNull(), "missing_sender")
              .when(c("overflow"), "amount_overflow"))
    return (df.withColumn("parse_failure", parse_failure).withColumn("reject_reason", reason)
            .withColumn("_stage", F.spark_partition_id()))


def _where(derived: DataFrame, cond: Column) -> DataFrame:
    """Filter derived rows without letting the optimizer inline the parser.

    ``derive`` ends with a per-partition column; a filter that refers to it
    cannot be pushed below that projection, so Catalyst does not rewrite the
    condition into the (large) raw-JSON expressions the fields come from.
    """
    return derived.filter(cond & (F.col("_stage") >= 0))


def extract_id_and_time(polls: DataFrame) -> DataFrame:
    """Id and UTC event time of each element, with ``time_ok``."""
    return derive(polls).select(*_key(polls), "transaction_id", "timestamp", "time_ok")


def resolve_addresses(polls: DataFrame) -> DataFrame:
    """Sender and recipient of each element, with ``address_ok``."""
    return derive(polls).select(*_key(polls), "from_address", "to_address", "address_ok")


def resolve_token(polls: DataFrame) -> DataFrame:
    """Token label and decimal count of each element, with ``decimals_ok``."""
    return derive(polls).select(*_key(polls), "token", "decimals", "decimals_ok")


def scale_amount(polls: DataFrame) -> DataFrame:
    """Exact token-unit amount of each element, with ``overflow``."""
    return derive(polls).select(*_key(polls), "amount", "overflow")


def validate_transactions(polls: DataFrame) -> DataFrame:
    """Each element with its first reject reason (NULL when valid)."""
    return derive(polls).select(*_key(polls), "fetched_at", "reject_reason")


def _normalized(derived: DataFrame) -> DataFrame:
    fields = ["transaction_id", "timestamp", "from_address", "to_address", "token", "amount"]
    return derived.select(
        *[c for c in derived.columns if c not in fields],
        *[F.when(~F.col("parse_failure"), F.col(c)).alias(c) for c in fields])


def normalize_transactions(polls: DataFrame) -> DataFrame:
    """Typed records; rows that fail to parse have NULL in every derived field."""
    return _normalized(derive(polls)).select(
        *_key(polls), "fetched_at", "transaction_id", "timestamp", "from_address", "to_address",
        "token", "amount", "raw")


def valid_records(derived: DataFrame) -> DataFrame:
    """The valid rows of an already derived frame, as :func:`normalize_transactions` gives them."""
    return _where(_normalized(derived), F.col("reject_reason").isNull()).select(
        *_key(derived), "fetched_at", "transaction_id", "timestamp", "from_address", "to_address",
        "token", "amount", "raw")


#: What the quarantine keeps of a rejected element, besides the reason.
QUARANTINED = ["cycle_at", "observed_wallet", "pos", "fetched_at", "raw"]
QUARANTINE_SCHEMA = ("cycle_at timestamp, observed_wallet string, pos int, fetched_at timestamp, raw string, "
                     "reject_reason string")


def rejected_records(polls: DataFrame) -> DataFrame:
    """Quarantine rows: rejected elements with their reason and raw object."""
    return rejected_from(derive(polls), [n for n in polls.columns if n != "elem"])


def rejected_from(derived: DataFrame, columns: list[str]) -> DataFrame:
    """Quarantine rows of an already derived frame."""
    return (_where(derived, F.col("reject_reason").isNotNull())
            .select(*columns, "reject_reason"))


def load_projection(polls: DataFrame) -> DataFrame:
    """Valid records on fact-table columns: "" becomes NULL, a zero amount NULL."""
    return projection_from(derive(polls))


def projection_from(derived: DataFrame) -> DataFrame:
    """Load-projection rows of an already derived frame."""
    d = _where(_normalized(derived), F.col("reject_reason").isNull())
    return d.select(*_key(derived), "fetched_at",
                    F.col("transaction_id").alias("tx_id"),
                    F.col("timestamp").alias("timestamp_utc"),
                    F.nullif(F.col("from_address"), F.lit("")).alias("from_address"),
                    F.nullif(F.col("to_address"), F.lit("")).alias("to_address"),
                    F.nullif(F.col("token"), F.lit("")).alias("token"),
                    F.nullif(F.col("amount"), F.lit(0).cast(schemas.AMOUNT)).alias("amount"),
                    "raw")


def reject_counts(polls: DataFrame) -> DataFrame:
    """Rejected elements per cycle, wallet and reason (each occurrence counts)."""
    return (_where(derive(polls), F.col("reject_reason").isNotNull())
            .groupBy("cycle_at", "observed_wallet", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n_records")))
