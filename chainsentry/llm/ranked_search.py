"""The documents that match a test item best, ranked by their shared terms.

One pass over the texts keeps how often each term of the items occurs in each
document.  The ranking then needs few exact scores: for an item, bitmaps of its
terms give every document a mask of those that it holds.  Documents with one mask
form a group, whose score is bounded by its terms' best shares.  Groups are
evaluated from the highest bound down, until no group left can reach the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsentry.llm.items import item_blocks
from chainsentry.llm.packing import pack, unpack
from chainsentry.llm.store import Workspace
from chainsentry.llm.words import Alphabet, scan

#: A term is a run of digits, letters and characters beyond ASCII.
TERMS = Alphabet.of(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Characters of items that are looked for in one pass.
BLOCK_CHARS = 5_000_000
#: Documents whose masks are grouped together.
GROUPED_DOCS = 1 << 16
#: Terms in one 64-bit mask; an item with more has several.
MASK_TERMS = 63
#: Parts into which an item's results are dealt before they are put together.
SALTS = 64

#: Sorts documents without an id after all others.
_NO_ID = np.iinfo(np.int64).max
_POSTINGS = "docs binary, lengths binary, doc binary, term binary, times binary"


def _postings(vocabulary: np.ndarray):
    """For slices of texts: ids and lengths of the documents with terms, and where terms of ``vocabulary`` occur."""
    likely = np.zeros(1 << 16, dtype=bool)
    likely[vocabulary & np.uint64(0xFFFF)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for words in scan(batch.column(1), alphabet=TERMS):
                full = words.counts > 0
                found = np.flatnonzero(likely[words.hashes & np.uint64(0xFFFF)])
                term = np.searchsorted(vocabulary, words.hashes[found])
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == words.hashes[found]
                owner = np.repeat(np.cumsum(full) - 1, words.counts)[found[known]]
                cells, times = np.unique(owner * len(vocabulary) + term[known], return_counts=True)
                columns = (ids[words.first:words.first + len(full)][full], words.counts[full],
                           np.diff(cells // len(vocabulary), prepend=0), cells % len(vocabulary), times)
                yield pa.RecordBatch.from_arrays([pa.array([pack(c.astype(np.int64))]) for c in columns],
                                                 names=["docs", "lengths", "doc", "term", "times"])
    return run


def _statistics(size: int):
    """(term, documents, terms): documents that hold each term; in the row of term -1, all documents and terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, docs, terms = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for lengths, term in zip(batch.column(0), batch.column(1)):
                lengths = unpack(lengths, np.int64)
                docs, terms = docs + len(lengths), terms + int(lengths.sum())
                holders += np.bincount(unpack(term, np.int64), minlength=size)
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, seen)), pa.array(np.append(docs, holders[seen])),
                                          pa.array(np.append(terms, 0 * seen))], names=["term", "documents", "terms"])
    return run


class Ranking:
    """The ``top`` best documents of every item among those seen so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, top: int):
        self.items, self.weights, self.total, self.terms, self.top = items, weights, docs, terms, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, docs: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Take in documents; ``doc``, ``term`` and ``times`` say how often each holds which term."""
        size, place = np.unique(lengths, return_inverse=True)
        # In Python's integers, as the product outgrows 64 bits in a large corpus.
        norm = np.array([50 + 50 * int(n) * self.total // self.terms for n in size], dtype=np.int64)[place]
        order = np.argsort(term, kind="stable")
        doc, term, times = doc[order], term[order], times[order]
        share = self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc]))
        edges = np.searchsorted(term, np.arange(len(self.weights) + 1))
        for number, terms in enumerate(self.items):
            held = [(doc[a:b], share[a:b]) for a, b in zip(edges[terms], edges[terms + 1]) if b > a]
            if held:
                self.best[number] = self._improved(self.best[number], docs, held)

    def _improved(self, best, docs, held):
        bound, groups = self._groups(len(docs), held)
        order = np.argsort(-bound, kind="stable")
        sizes = np.bincount(groups, minlength=len(bound))
        members, starts = np.argsort(groups, kind="stable"), np.cumsum(sizes) - sizes
        ids, scores = best
        at, step = 0, self.top
        while at < len(order):
            least = scores[-1] if len(scores) == self.top else 1
            if bound[order[at]] < least:
                break
            # Some groups at a time: as many as hold a few documents, and can still matter.
            end = at + 1 + int(np.searchsorted(np.cumsum(sizes[order[at:]]), step))
            chosen = order[at:end][bound[order[at:end]] >= least]
            rows = np.sort(np.concatenate([members[starts[g]:starts[g] + sizes[g]] for g in chosen]))
            found = np.zeros(len(rows), dtype=np.int64)
            for doc, share in held:
                place = np.minimum(np.searchsorted(doc, rows), len(doc) - 1)
                found += np.where(doc[place] == rows, share[place], 0)
            ids, scores = np.append(ids, docs[rows]), np.append(scores, found)
            keep = np.lexsort((ids, -scores))[:self.top]
            keep = keep[scores[keep] > 0]
            ids, scores = ids[keep], scores[keep]
            at, step = end, step * 2
        return ids, scores

    @staticmethod
    def _groups(docs: int, held) -> tuple[np.ndarray, np.ndarray]:
        """A bound for the score of each group, and the group of every document."""
        bound, groups = np.zeros(1, dtype=np.int64), np.zeros(docs, dtype=np.int64)
        for start in range(0, len(held), MASK_TERMS):
            part, mask = held[start:start + MASK_TERMS], np.zeros(docs, dtype=np.uint64)
            for bit, (doc, _) in enumerate(part):
                mask[doc] |= np.uint64(1 << bit)
            masks, number = np.unique(mask, return_inverse=True)
            most = np.zeros(len(masks), dtype=np.int64)
            for bit, (_, share) in enumerate(part):
                most += np.where(masks >> np.uint64(bit) & np.uint64(1), share.max(), 0)
            both, groups = np.unique(groups * len(masks) + number, return_inverse=True)
            bound = bound[both // len(masks)] + most[both % len(masks)]
        return bound, groups


def _ranked(items: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, waiting, count = Ranking(items, weights, docs, terms, top), [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                ids, lengths, doc, term, times = (unpack(value, np.int64) for value in row)
                waiting.append((ids, lengths, np.cumsum(doc) + count, term, times))
                count += len(ids)
                if count >= GROUPED_DOCS:
                    ranking.add(*map(np.concatenate, zip(*waiting)))
                    waiting, count = [], 0
        if waiting:
            ranking.add(*map(np.concatenate, zip(*waiting)))
        sizes = [len(ids) for ids, _ in ranking.best]
        ids, scores = (np.concatenate(c) for c in zip(*ranking.best))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(ids), pa.array(scores)],
                                         names=["item", "doc_id", "score"])
    return run


def _best(rows: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best matching documents of every item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term is a run of
    letters, digits and characters beyond ASCII, with A to Z in lower case.  It
    weighs the more, the fewer documents hold it, and counts the less often it is
    repeated and the longer the document is (the BM25 formula in whole numbers).
    Equal scores rank by doc_id.  Documents that share no term of weight are left out.

    Null texts have no terms.  Rows that share an item_id are one item with the
    terms of all.  Repeated documents rank each; those without a doc_id come
    after others of their score.  Items are taken in blocks of BLOCK_CHARS characters,
    with one pass over the documents for each.
    """
    work = Workspace(spark, "ranked-search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for block in item_blocks(items, BLOCK_CHARS):
        words = next(scan(pa.array([text for _, text in block]), 1 << 62, TERMS))
        found: dict[int | None, list[np.ndarray]] = {}
        for (item, _), start, end in zip(block, words.bounds, words.bounds[1:]):
            found.setdefault(item, []).append(words.hashes[start:end])
        vocabulary = np.unique(words.hashes)
        if not len(vocabulary):
            continue
        terms = [np.searchsorted(vocabulary, np.unique(np.concatenate(hashes))) for hashes in found.values()]
        postings = work.save(docs.mapInArrow(_postings(vocabulary), _POSTINGS), "postings")
        counted = (postings.select("lengths", "term").mapInArrow(_statistics(len(vocabulary)), "term long, documents long, terms long")
                   .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).toPandas())
        whole = counted[counted.term < 0]
        total, length = int(whole.documents.sum()), int(whole.terms.sum())
        holders = np.zeros(len(vocabulary))
        holders[counted.term[counted.term >= 0]] = counted.documents[counted.term >= 0]
        weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holders + 1))).astype(np.int64)
        rows = (postings.mapInArrow(_ranked(terms, weights, total, length, top), "item long, doc_id long, score long")
                .withColumn("salt", F.spark_partition_id() % SALTS))
        names = spark.createDataFrame(list(enumerate(found)), "item long, item_id long")
        ranked = (_best(_best(rows, ["item", "salt"], top), ["item"], top).join(F.broadcast(names), "item")
                  .select("item_id", "rank", F.when(F.col("doc_id") < F.lit(int(_NO_ID)), F.col("doc_id")).alias("doc_id"), "score"))
        out = ranked if out is None else out.union(ranked)
    return out if out is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
