"""Recorded block-explorer responses as a source of raw transaction objects.

The explorer's "transactions of an address" endpoint is polled once per
cycle for every watched wallet.  Each HTTP attempt is one row of the
responses table (``explorer_pages``): status, body and request time.  An
attempt succeeds when its status is 200 and its body parses as a JSON object;
a client retries at most three times, so a wallet whose three attempts failed
gets no data for that cycle.

Bodies are parsed once, on the executors, with ``try_parse_json`` into a
VARIANT value: absent keys, JSON nulls and empty values stay distinguishable,
which the normalisation rules need.  Choosing the first successful attempt is
a ``min_by`` aggregate per (cycle, wallet, page); re-collected copies of an
attempt are identical, so they need no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsentry.functions.jsonvals import jtype

MAX_ATTEMPTS = 3
PAGE_LIMIT = 50
MAX_PAGES = 5


def watched_wallets(watchlist: DataFrame) -> DataFrame:
    """Distinct watched wallets, trimmed of surrounding spaces.

    ``list_pos`` orders wallets by their first occurrence in the list (file,
    then row position), for jobs that walk the list in order; it is a
    comparable key, not a global rank, so no single task has to number the
    whole list.
    """
    order = F.struct(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.row_index").alias("row_index"))
    ordered = None
    if watchlist.inputFiles():
        try:
            ordered = watchlist.select(F.trim("wallet").alias("wallet"), order.alias("_o"))
        except Exception:
            ordered = None
    if ordered is None:
        fallback = F.struct(F.lit("").alias("file_path"),
                            F.monotonically_increasing_id().alias("row_index"))
        ordered = watchlist.select(F.trim("wallet").alias("wallet"), fallback.alias("_o"))
    return (ordered.filter(F.col("wallet").isNotNull())
            .groupBy("wallet").agg(F.min("_o").alias("list_pos")))


def page_outcomes(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per (cycle, wallet, page_start) requested for a watched wallet.

    Columns: ``cycle_at, wallet, page_start, page_limit``; ``ok`` (some
    attempt succeeded); ``fetched_at`` and ``elems`` (the body's ``data``
    array as ``array<variant>``, NULL when missing) of the lowest successful
    attempt; ``attempts`` (highest attempt number seen).  Each body is parsed
    once; the chosen page travels as VARIANT values, never as text again.
    """
    wallets = watched_wallets(watchlist).select("wallet")
    req = (pages.filter(F.col("attempt") <= MAX_ATTEMPTS)
           .withColumn("wallet", F.trim("wallet")).join(wallets, "wallet", "left_semi")
           .withColumn("_v", F.try_parse_json("body")))
    ok = (F.col("http_status") == 200) & F.coalesce(jtype(F.col("_v")) == "OBJECT", F.lit(False))
    ok_attempt = F.when(ok, F.col("attempt"))
    chosen = F.struct(F.col("requested_at").alias("fetched_at"),
                      F.try_variant_get("_v", "$.data", "array<variant>").alias("elems"),
                      "page_limit")
    return (req.groupBy("cycle_at", "wallet", "page_start")
            .agg(F.min(ok_attempt).alias("ok_attempt"),
                 F.min_by(chosen, F.coalesce(ok_attempt, F.lit(1 << 30))).alias("win"),
                 F.max("attempt").alias("attempts"))
            .select("cycle_at", "wallet", "page_start", "win.page_limit",
                    F.col("ok_attempt").isNotNull().alias("ok"),
                    F.when(F.col("ok_attempt").isNotNull(), F.col("win.fetched_at")).alias("fetched_at"),
                    F.when(F.col("ok_attempt").isNotNull(), F.col("win.elems")).alias("elems"),
                    "attempts"))


def first_pages(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The answered first pages: the rows of :func:`page_outcomes` with a successful attempt."""
    return page_outcomes(pages, watchlist).filter((F.col("page_start") == 0) & F.col("ok"))


def page_elements(first: DataFrame) -> DataFrame:
    """The elements of answered first pages, each as JSON text and as a VARIANT value."""
    return (first.select("cycle_at", F.col("wallet").alias("observed_wallet"), "fetched_at",
                         F.posexplode("elems").alias("pos", "elem"))
            .select("cycle_at", "observed_wallet", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.to_json("elem").alias("raw"), "elem"))


def first_page_elements(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """:func:`fetch_first_page` plus ``elem``, each element as a VARIANT value.

    Downstream parsing reads ``elem`` directly instead of re-parsing ``raw``.
    """
    return page_elements(first_pages(pages, watchlist))


def fetch_first_page(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per transaction object on the first page of each cycle and wallet.

    Columns ``cycle_at, observed_wallet, fetched_at, pos, raw``; ``raw`` is
    the element's JSON text.  Elements are kept as they are: no dedup and no
    validation.
    """
    return first_page_elements(pages, watchlist).drop("elem")


def failed_fetches(pages: DataFrame, watchlist: DataFrame, page_start: int = 0) -> DataFrame:
    """Watched wallets whose first page failed on every one of its three attempts."""
    out = page_outcomes(pages, watchlist)
    return (out.filter((F.col("page_start") == page_start) & ~F.col("ok")
                       & (F.col("attempts") >= MAX_ATTEMPTS))
            .select("cycle_at", F.col("wallet").alias("observed_wallet"), "attempts"))


def fetch_all_pages(pages: DataFrame, watchlist: DataFrame, max_pages: int = MAX_PAGES,
                    page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Concatenate pages 0, limit, 2*limit, ... per cycle and wallet.

    Reading stops before a page that was never requested or whose data array
    is empty or missing, and after ``max_pages`` pages.  If a page that is
    read has no successful attempt, the wallet yields nothing for the cycle.
    ``pos`` numbers elements across the concatenation; ``fetched_at`` is the
    time of page 0.  Each (cycle, wallet) group holds at most ``max_pages``
    page rows, so the windows below are bounded.
    """
    out = (page_outcomes(pages, watchlist)
           .filter((F.col("page_start") >= 0) & (F.col("page_start") % page_limit == 0)
                   & (F.col("page_start") < max_pages * page_limit))
           .withColumn("j", (F.col("page_start") / page_limit).cast("int"))
           .withColumn("n", F.coalesce(F.array_size("elems"), F.lit(0))))
    whole = Window.partitionBy("cycle_at", "wallet")
    by_page = whole.orderBy("j")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    marked = (out.withColumn("rn", F.row_number().over(by_page) - 1)
              .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("poll_at", F.max(F.when(F.col("j") == 0, F.col("fetched_at"))).over(whole))
              .withColumn("first_fail", F.min(F.when(~F.col("ok"), F.col("j"))).over(whole))
              # Reading ends at a gap, at an empty page, or after the last page.
              .withColumn("end", F.coalesce(
                  F.min(F.when((F.col("j") != F.col("rn")) | (F.col("ok") & (F.col("n") == 0)), F.col("rn")))
                  .over(whole), F.lit(max_pages))))
    offsets = marked.filter((F.col("rn") < F.col("end"))
                            & (F.col("first_fail").isNull() | (F.col("first_fail") >= F.col("end"))))
    return (offsets.select("cycle_at", F.col("wallet").alias("observed_wallet"),
                           F.col("poll_at").alias("fetched_at"), "page_start", "offset",
                           F.posexplode("elems").alias("i", "elem"))
            .select("cycle_at", "observed_wallet", "fetched_at", "page_start",
                    (F.col("offset") + F.col("i")).cast("int").alias("pos"),
                    F.to_json("elem").alias("raw")))
