"""The ranking against scores of all documents, computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from chainsentry.llm import ranked_search
from chainsentry.llm.ranked_search import ranked_documents
from tests.llm.tables import ODD, documents, edited, prose


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _plain(docs, items, top):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scores = []
        for doc, c in counts:
            norm = 100 - 50 + 50 * sum(c.values()) * total // length
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("top", [3, 50])
def test_ranking_matches_scoring_every_document(spark, top):
    rows = ODD + [(i, prose(i, 5 + i * 3 % 90)) for i in range(250)] + [(300 + i, prose(1, 60)) for i in range(5)]
    items = [(i, edited(prose(i * 9, 40), i, 5)) for i in range(12)]
    items += [(20, prose(7, 200)), (21, None), (22, "..."), (23, "漢字 X"), (23, "word"), (24, "river3 river3"), (24, "river3 river3"), (None, "ID")]
    got = ranked_documents(spark, documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, items, top)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 300)
    rows, items = [(i, prose(i, 30)) for i in range(40)], [(i, prose(i, 20)) for i in range(6)]
    got = ranked_documents(spark, documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, items, 5)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_documents(spark, documents(spark, []), items).count() == 0
    assert ranked_documents(spark, documents(spark), items.limit(0)).count() == 0
