"""A training corpus from raw documents: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before has kept and ``sf_dir`` the folder of the other tables.  All but the last
return rows of ``docs`` with their columns; the last returns the encoded texts.
Stages set how many rows the session hands to Python functions at once, as theirs are whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chainsentry.llm.decontaminate import drop_leaks
from chainsentry.llm.exact_dedup import drop_exact_duplicates
from chainsentry.llm.jobs import PIECE_MODEL
from chainsentry.llm.parity_join import drop_similar_documents
from chainsentry.llm.pieces import encode_documents
from chainsentry.llm.resample import keep_quality_sample
from chainsentry.llm.store import BATCH_CONF, Workspace
from chainsentry.sources.tables import table_path

#: Documents that a Python function gets at once.
TEXTS_AT_ONCE = 1_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand at most TEXTS_AT_ONCE rows to Python at once, also when the result is written later."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_CONF)) <= TEXTS_AT_ONCE:
            spark.conf.set(BATCH_CONF, str(TEXTS_AT_ONCE))
        return stage(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what resembles the documents labelled as good."""
    return keep_quality_sample(spark, docs, spark.read.parquet(table_path(sf_dir, "labels")))


@in_small_batches
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return drop_exact_duplicates(spark, docs)


@in_small_batches
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    return drop_similar_documents(spark, docs)


@in_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining texts, each with the bytes it stands for."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), pieces=True)


STAGES = [("quality", quality), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup),
          ("decontaminate", decontaminate), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, writing each one's result before the next reads it."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
