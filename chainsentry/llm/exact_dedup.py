"""Exact duplicates of whole texts, combined without a hot group in one task.

Copies are merged in three steps: within each task, then within the salted
parts of a digest, then across a digest's parts.  Every step groups by the
content itself; the digest only says where rows meet.  Texts whose digest no
other row has need none of this and are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.store import Workspace

#: Parts into which each shared digest is dealt.
SALTS = 16


def normalised(text: Column) -> Column:
    """Runs of white space (space, tab to carriage return) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text) which row stands for its text.

    Texts are equal when they agree after white space runs became single
    spaces; a null text is an empty one.  The row with the smallest doc_id
    stays.  Returns doc_id, keep_id, group_size, kept and text_sha256 (hex
    digest of the normalised text).  Of repeated rows with the smallest doc_id
    exactly one is marked as kept; a null doc_id sorts before all others.
    """
    work = Workspace(spark, "exact-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
    rows = work.save(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("digest"),
                                  salt, F.monotonically_increasing_id().alias("row")), "digests")
    shared = rows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    dealt = texts.select("doc_id", "text", F.xxhash64("text").alias("digest"), salt)
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id")).alias("first")
    parts = (dealt.join(_in_all_salts(shared), ["digest", "salt"], "left_semi")
             .groupBy("digest", "salt", "text").agg(F.count("*").alias("n"), first))
    groups = work.save(parts.groupBy("digest", "text").agg(F.sum("n").alias("group_size"), F.min("first").alias("first"))
                       .select(F.sha2("text", 256).alias("text_sha256"), "group_size", F.col("first.doc_id").alias("keep_id")), "groups")
    alone = F.col("group_size").isNull()
    found = work.save(rows.join(_in_all_salts(groups), ["text_sha256", "salt"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256", "row"), "members")
    # Of repeated rows with the staying doc_id, the first one stays.
    stays = (found.filter("doc_id <=> keep_id").groupBy("text_sha256").agg(F.min("row").alias("row"))
             .select("row", F.lit(True).alias("kept")))
    return (found.join(stays, "row", "left")
            .select("doc_id", "keep_id", "group_size", F.coalesce("kept", F.lit(False)).alias("kept"), "text_sha256"))


def _in_all_salts(groups: DataFrame) -> DataFrame:
    """``groups`` once for each salt, so that the rows of a large one can meet it in several tasks."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Where several rows share both the staying doc_id and the text, one of them
    is taken.
    """
    found = exact_duplicates(spark, docs.select("doc_id", "text"))
    stays = (found.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("doc_id", "text_sha256").agg(F.count("*").alias("repeats")))
    key = F.sha2(normalised(docs["text"]), 256)
    kept = docs.join(stays, docs["doc_id"].cast("long").eqNullSafe(stays["doc_id"])
                     & (key == stays["text_sha256"]))
    columns = [docs[c] for c in docs.columns]
    once = kept.filter(stays["repeats"] == 1).select(*columns)
    again = (kept.filter(stays["repeats"] > 1).select(stays["doc_id"].alias("__id"), stays["text_sha256"].alias("__text"),
                                               F.struct(*columns).alias("__row"))
             .groupBy("__id", "__text").agg(F.first("__row").alias("__row")).select("__row.*"))
    return once.unionByName(again)
