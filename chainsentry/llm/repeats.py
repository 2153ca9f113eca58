"""Remove passages that occurred before, in the same or in another document.

Texts are rewritten in rounds: a run of equal symbols becomes one symbol, then
neighbouring symbols become a pair where the first one's name is odd and the
second's even.  Names are hashes of what they stand for, so all tasks name equal
runs and pairs alike.  What becomes of a symbol is settled by its neighbours: two
equal passages get equal symbols, except near their ends.

So two copies of a passage share the pairs inside it.  Spark first finds the pairs
that occur more than once.  Only windows around those, and the few that hold no pair,
are then compared, word by word through two hashes, to find which came first.
Texts stay in their blocks all the while; only names and places move.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.packing import pack, unpack
from chainsentry.llm.store import Workspace
from chainsentry.llm.words import WHITE_SPACE, Alphabet, mix, power_table, scan

#: Words count as they are written.
EXACT = Alphabet.of(WHITE_SPACE, fold=False)
#: Rounds of rewriting.  A pair of the second stands for 4 words on average and is
#: settled by 8, so nearly every window of 20 words holds one.
ROUNDS = 2
#: Text that is searched as one block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Text per task that compares names, and per bucket of blocks.
TASK_BYTES = 32 << 20
MAX_BUCKETS = 100_000

#: Stands for a missing doc_id, before all others.
_NO_ID = np.iinfo(np.int64).min


def rewritten(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end that settle each pair of the last round.

    Both arrays ascend.  Equal words from begin to end, wherever they stand, give
    the same pair.
    """
    low = np.arange(len(names))
    high = low + 1
    pair = np.zeros(len(names), dtype=bool)
    for number in range(rounds):
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        last = np.append(first[1:], len(names)) - 1
        size = (last - first + 1).astype(np.uint64)
        names = np.where(size > 1, mix(names[first] ^ mix(size)), names[first])
        # A run ends because its neighbours differ, so they are part of what settles it.
        low, high = low[np.maximum(first - 1, 0)], high[np.minimum(last + 1, len(high) - 1)]
        odd = names >> np.uint64(20 + number) & np.uint64(1) == 1
        pair = np.append(odd[:-1] & ~odd[1:], False)
        stays = ~np.append(False, pair[:-1])
        # An odd symbol looks for a partner after it, an even one before.
        low, high = np.where(odd, low, np.append(low[:1], low[:-1])), np.where(odd, np.append(high[1:], high[-1:]), high)
        names = np.where(pair, mix(mix(names) ^ np.append(names[1:], names[-1:])), names)
        names, low, high, pair = names[stays], low[stays], high[stays], pair[stays]
    return low[pair], high[pair]


class Block:
    """The words of a block of texts, with a separator before each text.

    A separator occurs nowhere else, so nothing that holds one repeats.  ``place`` numbers
    words and separators alike.
    """

    def __init__(self, texts: pa.Array, window: int):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for words in scan(texts, alphabet=EXACT):
            hashes.append(words.hashes)
            counts.append(words.counts)
        counts = np.concatenate(counts)
        edges = np.cumsum(counts) - counts
        self.starts = edges + np.arange(len(counts))  # of the separators
        self.names = np.insert(np.concatenate(hashes), edges, mix(np.arange(len(counts), dtype=np.uint64) ^ np.uint64(1 << 63)))
        self.window = window
        ahead = np.repeat(self.starts + counts, counts + 1) - np.arange(len(self.names))  # words after each place
        ahead[self.starts] = -1
        self.windows = np.flatnonzero(ahead >= window - 1)
        self._sums = {}

    def digests(self, begin: np.ndarray, end: np.ndarray, turned: bool = False) -> np.ndarray:
        """A hash of the words from ``begin`` to ``end``; ``turned`` gives an independent one."""
        powers, inverse = power_table(len(self.names) + 1)
        if turned not in self._sums:
            names = self.names << np.uint64(29) ^ self.names >> np.uint64(35) if turned else self.names
            self._sums[turned] = np.append(np.uint64(0), np.cumsum(names * powers[:len(names)], dtype=np.uint64))
        sums = self._sums[turned]
        return mix((sums[end] - sums[begin]) * inverse[begin] ^ (end - begin).astype(np.uint64))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the pairs inside windows, and for each window the number of its first one, or -1."""
        low, high = rewritten(self.names)
        found = np.minimum(np.searchsorted(low, self.windows), max(len(low) - 1, 0))
        if not len(low):
            return np.zeros(0, np.uint64), np.full(len(self.windows), -1)
        inside = (low[found] >= self.windows) & (high[found] <= self.windows + self.window)
        used, number = np.unique(found[inside], return_inverse=True)
        found = np.full(len(self.windows), -1)
        found[inside] = number
        return self.digests(low[used], high[used]), found


def _dealt(keys: np.ndarray, tasks: int) -> Iterator[tuple[int, int, int]]:
    """(task, start, end) of the sorted ``keys`` that each task compares."""
    limits = np.array([(1 << 64) * t // tasks for t in range(1, tasks)], dtype=np.uint64)
    edges = np.append(np.append(0, np.searchsorted(keys, limits)), len(keys))
    return ((t, a, b) for t, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def _cut(block_bytes: int):
    """Deal the rows of a task out to blocks of about ``block_bytes``, and number them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size, row = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            ends = size + np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64) + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first + ends // block_bytes), pa.array(row + np.arange(len(batch)))],
                names=["doc_id", "text", "block", "row"])
            size, row = int(ends[-1]) if len(ends) else size, row + len(batch)
    return run


def _ordered(table: pa.Table) -> pa.Table:
    return table.sort_by("row").combine_chunks()


def _texts(table: pa.Table) -> pa.Array:
    return table.column("text").cast(pa.large_string()).combine_chunks() if len(table) else pa.array([], pa.large_string())


def _send_pairs(window: int, tasks: int):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        names = np.unique(Block(_texts(_ordered(table)), window).pairs()[0])
        rows = [(t, block, pack(np.diff(names[a:b], prepend=np.uint64(0)))) for t, a, b in _dealt(names, tasks)]
        return pa.Table.from_pylist([dict(zip(("task", "block", "names"), r)) for r in rows], _PAIRS)
    return run


_PAIRS = pa.schema([("task", pa.int64()), ("block", pa.int64()), ("names", pa.binary())])


def _common(table: pa.Table) -> pa.Table:
    """Tell each block which of its pairs other blocks have too."""
    names = [np.cumsum(unpack(value, np.uint64), dtype=np.uint64) for value in table.column("names")]
    together = np.sort(np.concatenate(names))
    shared = np.unique(together[1:][together[1:] == together[:-1]])
    found = [own[np.isin(own, shared, assume_unique=True)] for own in names]
    return pa.table({"block": table.column("block"), "names": pa.array([pack(f) for f in found], pa.binary())})


def _send_windows(window: int, tasks: int):
    """Rows for the tasks that compare windows; without a task, the windows that repeat earlier ones of the block."""
    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        table = _ordered(table)
        block = Block(_texts(table), window)
        names, first = block.pairs()
        found = [unpack(value, np.uint64) for value in shared.column("names")]
        distinct, number, times = np.unique(names, return_inverse=True, return_counts=True)
        again = (times > 1) | np.isin(distinct, np.concatenate([*found, np.zeros(0, np.uint64)]))
        at = block.windows[(first < 0) | np.append(again[number], True)[first]]

        ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
        key, check = block.digests(at, at + window), block.digests(at, at + window, turned=True) >> np.uint64(32)
        doc = np.searchsorted(block.starts, at, side="right") - 1
        order, later = _repeats(key, check, ids[doc], at - block.starts[doc])
        number = table.column("block")[0].as_py()
        rows = [{"block": number, "places": pack(np.sort(at[order][later]))}]
        key, check, at, doc = (values[order][~later] for values in (key, check, at, doc))
        for task, a, b in _dealt(key, tasks):
            used = np.unique(doc[a:b])
            rows.append({"task": task, "block": number, "keys": pack(np.diff(key[a:b], prepend=np.uint64(0))),
                         "checks": pack(check[a:b].astype(np.uint32)), "places": pack(at[a:b]),
                         "docs": pack(ids[used]), "starts": pack(block.starts[used])})
        return pa.Table.from_pylist(rows, _WINDOWS)
    return run


_WINDOWS = pa.schema([("task", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("checks", pa.binary()),
                      ("places", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])
_WINDOW_COLUMNS = "task long, block long, keys binary, checks binary, places binary, docs binary, starts binary"


def _repeats(key: np.ndarray, check: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by words, then place; and which windows in it have an earlier one with the same words."""
    order = np.lexsort((start, doc, check, key))
    key, check, doc, start = key[order], check[order], doc[order], start[order]
    new = np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1]))[:len(key)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc != doc[first]) | (start != start[first])


def _later(table: pa.Table) -> pa.Table:
    """Tell each block which of its windows stand earlier in other blocks."""
    parts = []
    for row, (keys, checks, places, docs, starts) in enumerate(zip(*(table.column(c) for c in _WINDOWS.names[2:]))):
        places, starts = unpack(places, np.int64), unpack(starts, np.int64)
        doc = np.searchsorted(starts, places, side="right") - 1
        parts.append((np.cumsum(unpack(keys, np.uint64), dtype=np.uint64), unpack(checks, np.uint32),
                      unpack(docs, np.int64)[doc], places - starts[doc], places, np.full(len(places), row)))
    key, check, doc, start, places, rows = map(np.concatenate, zip(*parts))
    order, later = _repeats(key, check, doc, start)
    places, rows = places[order][later], rows[order][later]
    order = np.lexsort((places, rows))
    places, edges = places[order], np.searchsorted(rows[order], np.arange(len(table) + 1))
    return pa.table({"block": table.column("block"),
                     "places": pa.array([pack(places[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})


def _without(window: int):
    """Leave out the words of the windows at the given places."""
    def run(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = _ordered(table)
        words = [(text.as_py() or "").encode().split() for text in table.column("text")]
        counts = np.array([len(w) for w in words])
        covered = np.zeros(int(counts.sum()) + len(counts) + 1, dtype=np.int32)
        for value in repeats.column("places"):
            places = unpack(value, np.int64)
            covered[places] += 1
            covered[places + window] -= 1
        stays, at, kept = np.cumsum(covered) == 0, 1, []
        for own in words:
            mask = stays[at:at + len(own)]
            kept.append(b" ".join(own if mask.all() else compress(own, mask.tolist())))
            at += len(own) + 1
        removed = np.add.reduceat(~stays[:-1], np.cumsum(counts + 1) - counts - 1)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = 20,
                    block_bytes: int = BLOCK_BYTES, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus.

    ``docs`` has doc_id and text.  A word is a run of characters other than white
    space (space, tab to carriage return).  A word goes if it lies in ``window``
    consecutive words of its document that also begin earlier: in a document with a
    smaller doc_id, or further up in the same one.  All this is judged on the texts as
    they come.  Returns doc_id, n_words, n_removed and text, the words that stay,
    joined by single spaces.

    Null texts have no words.  Rows that share a doc_id count as one document: what stands at
    the same place in several of them is not earlier in any.  Rows without a
    doc_id come before all others.
    """
    work = Workspace(spark, "repeats")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = min(MAX_BUCKETS, size // task_bytes + 1)
    texts = work.save_bucketed(docs.mapInArrow(_cut(block_bytes), "doc_id long, text string, block long, row long"), "block", tasks, "texts")
    blocks = texts.groupBy("block")
    shared = (blocks.applyInArrow(_send_pairs(window, tasks), "task long, block long, names binary")
              .groupBy("task").applyInArrow(lambda table: _common(table), "block long, names binary"))
    windows = work.save(blocks.cogroup(shared.groupBy("block")).applyInArrow(_send_windows(window, tasks), _WINDOW_COLUMNS), "windows")
    repeats = (windows.filter("task is not null").groupBy("task").applyInArrow(lambda table: _later(table), "block long, places binary")
               .union(windows.filter("task is null").select("block", "places")))
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, text string")
