"""Choose documents that resemble a target collection, by importance resampling.

Two bags of hashed word n-grams are learnt: one from the good labelled
documents, one from all documents.  The mean log ratio of the two over a
document's n-grams is its importance; Gumbel noise turns taking the k largest
into sampling without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.selection import RANK_BITS, crossings
from chainsentry.llm.store import Workspace
from chainsentry.llm.words import Words, mix, scan

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 16
#: Labelled documents the target model and the cut are fitted on, by default.
MAX_LABELS = 50_000
#: One good labelled document in this many is held back from the target model and
#: used to set the cut, as the model favours texts that it has learnt from.
HELD_BACK = 4
#: A document weighs as much as one of this many n-grams, however long it is:
#: the odds of a long text would otherwise drown the noise entirely.
EFFECTIVE_LENGTH = 200
#: The target model starts from this many n-grams that are distributed as in all documents.
PRIOR = BUCKETS
#: Noise-free cuts are tried at steps of this many units of log weight.
_STEP = 0.5


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, with their text numbers.

    A word that repeats the one before it counts as the same pair, whatever
    the word.
    """
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    first, second = words.hashes[:-1], words.hashes[1:]
    pairs = np.where(first == second, np.uint64(1), mix(second ^ mix(first)) if len(first) else first)
    same = owner[1:] == owner[:-1]
    hashes = np.concatenate([words.hashes, pairs[same]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][same]])


def _counts(good: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen = np.isin(batch.column(0).fill_null(-1).to_numpy(), good)
            for words in scan(batch.column(1)):
                bucket, owner = ngrams(words)
                raw += np.bincount(bucket, minlength=BUCKETS)
                target += np.bincount(bucket[chosen[words.first + owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         names=["bucket", "raw", "target"])
    return run


@dataclass
class Sampler:
    """A fitted selection; documents whose noisy log weight reaches ``least`` stay."""

    ratios: np.ndarray
    least: float = -np.inf

    def weights(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for words in scan(texts):
            bucket, owner = ngrams(words)
            size = len(words.counts)
            total = np.bincount(owner, self.ratios[bucket], minlength=size)
            out[words.first:words.first + size] = (
                EFFECTIVE_LENGTH * total / np.maximum(np.bincount(owner, minlength=size), 1))
        return out

    @staticmethod
    def noise(doc_ids: pa.Array) -> np.ndarray:
        """Standard Gumbel noise that depends on the doc_id only, so a retried task repeats it."""
        bits = mix(doc_ids.fill_null(-1).cast(pa.int64()).to_numpy().view(np.uint64)) if len(doc_ids) else np.zeros(0, np.uint64)
        even = ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52
        return -np.log(-np.log(even))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> tuple[Sampler, DataFrame]:
    """Fit on up to ``max_labels`` of ``labels`` (doc_id, quality 0 or 1); returns the sampler and every document's weights.

    The number k of documents to take is the number whose log weight passes a
    cut; the cut separates good from bad labelled documents best, both kinds
    counting alike.  With no bad examples everything stays, with no good ones
    all n-grams are equally likely and everything stays too.
    """
    work = Workspace(spark, "resample")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = (labels.filter("doc_id is not null and quality in (0, 1)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")))
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(max_labels).toPandas()
    held = mix(sample.doc_id.to_numpy(np.int64).view(np.uint64)) % np.uint64(HELD_BACK) == 0
    good = np.sort(sample.doc_id[(sample.quality == 1) & ~held].to_numpy(np.int64))
    sample = sample[(sample.quality == 0) | held]
    model = (docs.mapInArrow(_counts(good), "bucket long, raw long, target long")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[model.bucket] += model.raw
    target[model.bucket] += model.target
    share = raw / raw.sum()
    ratios = np.log((target + PRIOR * share) / (target.sum() + PRIOR) / share)
    sampler = Sampler(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = sampler.weights(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weight), pa.array(weight + sampler.noise(batch.column(0)))],
                names=["doc_id", "log_weight", "noisy_weight"])
    scored = work.save(docs.mapInArrow(run, "doc_id long, log_weight double, noisy_weight double"), "weights")

    known = spark.createDataFrame(sample.astype("int64")) if len(sample) else labels
    cut = _best_cut(scored.join(F.broadcast(known), "doc_id"))
    if cut is None:
        return sampler, scored
    drop = scored.filter(F.col("log_weight") < cut).count()
    if drop:
        scale = 1 << 30  # ranks cover log weights of 2**21 either way
        rank = ((F.col("noisy_weight") + (1 << 21)) * scale).cast("long")
        found = crossings(scored.select(F.lit(0).alias("node"), F.greatest(F.lit(0), F.least(
            rank, F.lit((1 << RANK_BITS) - 1))).alias("rank"), F.lit(1).alias("weight")), {0: drop})[0]
        sampler.least = found.rank / scale - (1 << 21)
    return sampler, scored


def _best_cut(labelled: DataFrame) -> float | None:
    """The log weight that best separates the two qualities."""
    step = F.greatest(F.lit(-20000), F.floor(F.col("log_weight") / _STEP)).alias("step")
    found = labelled.groupBy(step).agg(F.sum("quality").alias("good"), F.count("*").alias("n")).toPandas()
    found = found.astype("int64").sort_values("step")
    good, bad = found.good.to_numpy(), (found.n - found.good).to_numpy()
    if not good.sum() or not bad.sum():
        return None
    # Share of good documents lost plus share of bad ones kept, cutting below each step.
    lost = (np.cumsum(good) - good) / good.sum() + 1 - (np.cumsum(bad) - bad) / bad.sum()
    return float(found.step.to_numpy()[int(np.argmin(lost))] * _STEP)


def quality_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its log weight and whether the sample takes it.

    Returns doc_id, log_weight, noisy_weight and kept.  Texts that are null or
    hold no word weigh nothing either way (log weight 0).  Repeated rows share
    their noise and so their fate.
    """
    sampler, scored = fit(spark, docs, labels)
    return scored.withColumn("kept", F.col("noisy_weight") >= F.lit(float(sampler.least)))


def keep_quality_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_sample` takes, with all their columns."""
    sampler, _ = fit(spark, docs, labels)

    @F.arrow_udf("boolean")
    def taken(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            yield pa.array(sampler.weights(texts) + sampler.noise(ids) >= sampler.least)
    return docs.filter(taken(docs["doc_id"], docs["text"]))
