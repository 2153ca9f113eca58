"""Runnable corpus jobs over a folder of tables.

Each takes a session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``conversations`` as ``<name>.parquet``, works on
every row of its table and returns the result as a DataFrame.  Intermediate
tables go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.decontaminate import find_leaks
from chainsentry.llm.exact_dedup import exact_duplicates
from chainsentry.llm.kd_shards import kd_shards
from chainsentry.llm.parity_join import similar_documents
from chainsentry.llm.pieces import encode_documents
from chainsentry.llm.pitman_yor import score_documents
from chainsentry.llm.ranked_search import ranked_documents
from chainsentry.llm.repeats import without_repeats
from chainsentry.llm.resample import quality_sample
from chainsentry.llm.secrets import find_secrets
from chainsentry.llm.url_filter import Rule, url_verdicts
from chainsentry.sources.tables import table_path

#: Sites and language sections that are known to be wanted or not.
URL_RULES = [
    Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False), Rule("net", "/fr/", False),
]
SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark, _table(spark, folder, "documents"), width=3, threshold="0.9")


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by their URL."""
    return url_verdicts(spark, _table(spark, folder, "pages"), URL_RULES)


def run_kd_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return kd_shards(spark, _table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in all documents."""
    return find_secrets(spark, _table(spark, folder, "documents"))


def run_encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of all documents with their places in the text; the model is found in TOKENIZER_DIR unless a path is given."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_documents(_table(spark, folder, "documents"), model_path, pieces=True)


def run_quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble those labelled as good."""
    return quality_sample(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of all documents under a language model of the corpus."""
    return score_documents(spark, _table(spark, folder, "documents"))


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents, and which of them stays."""
    return exact_duplicates(spark, _table(spark, folder, "documents"))


def run_ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages from before, and a digest of the rest."""
    return without_repeats(spark, _table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
