"""Repeated passages against comparing all windows of all texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chainsentry.llm.repeats import rewritten, without_repeats
from tests.llm.tables import ODD, documents, prose


def _plain(rows, window):
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    place = lambda doc, start: (doc is not None, doc or 0, start)
    first = {}
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, place(doc, i)), place(doc, i))
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < place(doc, i):
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def _rows():
    r, rows = random.Random(4), []
    passages = [prose(i, n) for i, n in enumerate((19, 20, 21, 25, 40, 90))]
    for i in range(120):
        parts = [prose(1000 + 10 * i + k, r.randrange(1, 30)) for k in range(3)]
        parts.insert(r.randrange(4), r.choice(passages))
        if i % 4 == 0:
            parts.insert(r.randrange(5), " ".join(["la"] * r.randrange(15, 60)))
        if i % 5 == 0:
            parts.insert(r.randrange(5), "one two\tthree " * r.randrange(5, 30))
        rows.append(((i * 37) % 120, " ".join(parts)))
    return rows + [(500 + i, rows[3][1]) for i in range(30)] + [(700, rows[5][1] + " " + rows[5][1]), (700, "Odd " + rows[5][1])]


@pytest.mark.parametrize("block_bytes", [2_000, 8 << 20])
def test_removed_words_match_comparing_all_windows(spark, block_bytes):
    rows = _rows() + [(d, t) for d, t in ODD if d != 904] + [(904, "word " * 3000), (None, prose(3, 40)), (None, None)]
    got = without_repeats(spark, documents(spark, rows), block_bytes=block_bytes, task_bytes=10 * block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == _plain(rows, 20)


def test_equal_passages_share_their_inner_pairs():
    r = np.random.default_rng(2)
    passage = r.integers(0, 1 << 63, 200, dtype=np.uint64)
    found = []
    for before in (5, 12):
        names = np.concatenate([r.integers(0, 1 << 63, before, dtype=np.uint64), passage, r.integers(0, 1 << 63, 9, dtype=np.uint64)])
        low, high = (edge - before for edge in rewritten(names))
        inside = (low >= 0) & (high <= len(passage))
        found.append(list(zip(low[inside], high[inside])))
    assert found[0] == found[1] and len(found[0]) > 20


def test_empty_tables(spark):
    assert without_repeats(spark, documents(spark, [])).count() == 0
    assert [r.text for r in without_repeats(spark, documents(spark, [(1, None), (2, " ")])).collect()] == ["", ""]
