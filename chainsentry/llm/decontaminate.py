"""Find test items inside training documents, small edits included.

An item may differ from its copy by a share of its length.  Cut into more pieces
than that many edits can touch, at least two pieces of it survive unchanged and
in place.  One automaton finds all pieces of all items in a single pass over
each document; where two pieces of an item line up, Myers' bit-parallel
algorithm gives the edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsentry.llm.items import item_blocks

#: Characters of test items that one automaton holds; more items take more passes.
BLOCK_CHARS = 5_000_000


def normalised(text: str | None) -> str:
    """Lower case, with runs of white space as one space and none at the ends."""
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, text: str) -> int:
    """Smallest edit distance between ``pattern`` and any part of ``text`` (Myers 1999)."""
    size = len(pattern)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        places[char] |= 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = score
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class ItemFinder:
    """All items of a block, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float):
        self.items, pieces = {}, defaultdict(list)
        for number, (item_id, text) in enumerate(items):
            if not (text := normalised(text)):
                continue
            edits = int(len(text) * max_edit_share)
            self.items[number] = (item_id, text, edits)
            count = edits + 2 if edits else 1
            for k in range(count):
                start, end = k * len(text) // count, (k + 1) * len(text) // count
                if end > start:
                    pieces[text[start:end]].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        if pieces:
            self.automaton.make_automaton()

    def find(self, document: str | None) -> dict[int, int]:
        """item_id and edit distance of every item found in a document."""
        text = normalised(document)
        if not text or not self.items:
            return {}
        lines: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for end, (size, where) in self.automaton.iter(text):
            for number, start in where:
                lines[number].append((end - size + 1 - start, start))
        found: dict[int, int] = {}
        for number, hits in lines.items():
            item_id, item, edits = self.items[number]
            best = self._verify(text, item, edits, sorted(hits))
            if best is not None and best < found.get(item_id, best + 1):
                found[item_id] = best
        return found

    @staticmethod
    def _verify(text: str, item: str, edits: int, hits: list[tuple[int, int]]) -> int | None:
        if not edits:
            return 0
        best, first = None, 0
        for last in range(len(hits)):
            if last + 1 < len(hits) and hits[last + 1][0] - hits[last][0] <= 2 * edits:
                continue
            if last > first:
                # Any copy through these pieces starts within the budget of one of their lines.
                start, end = max(0, hits[first][0] - edits), hits[last][0] + len(item) + 2 * edits
                distance = edit_distance_within(item, text[start:end])
                if distance <= edits and (best is None or distance < best):
                    best = distance
            first = last + 1
        return best


def find_leaks(docs: DataFrame, items: DataFrame, max_edit_share: float = 0.1) -> DataFrame:
    """Every test item that occurs in a document: doc_id, item_id and edits.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Case and the
    amount of white space do not count; up to ``max_edit_share`` of an item's
    characters may be inserted, deleted or replaced.  Null and empty texts
    match nothing; of items that share an id the nearest counts; a repeated
    document row gives repeated results.  The items are sent to the tasks in blocks of
    BLOCK_CHARS characters, with one pass over the documents for each.
    """
    schema = "doc_id long, item_id long, edits long"
    out = None
    for block in item_blocks(items, BLOCK_CHARS):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, max_edit_share)
            for batch in batches:
                rows = [(doc.as_py(), item, edits) for doc, text in zip(*batch.columns)
                        for item, edits in finder.find(text.as_py()).items()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "edits"), r)) for r in rows],
                    pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "edits")]))
        found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, items: DataFrame, max_edit_share: float = 0.1) -> DataFrame:
    """``docs`` without the rows in which :func:`find_leaks` would find an item."""
    for block in item_blocks(items, BLOCK_CHARS):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, max_edit_share)
            for batch in batches:
                text = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([not finder.find(t.as_py()) for t in text], pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
