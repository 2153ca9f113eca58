"""Exact and near duplicates against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from chainsentry.llm import parity_join
from chainsentry.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from chainsentry.llm.parity_join import drop_similar_documents, similar_documents
from chainsentry.llm.store import Workspace
from tests.llm.tables import ODD, documents, edited, prose


def _norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups_match_plain_grouping(spark):
    rows = ODD + [(i, f"text  {i % 7}" if i % 2 else f"text\t{i % 7}") for i in range(60)] + [(3, "text 3")]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[_norm(text)].append(doc)
    got = exact_duplicates(spark, documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert sum(r.kept for r in got) == len(groups)
    sizes = {(r.doc_id, r.keep_id, r.group_size) for r in got}
    least = lambda docs: None if None in docs else min(docs)
    assert sizes == {(d, least(docs), len(docs)) for docs in groups.values() for d in docs}


def test_one_row_of_each_text_stays_whole(spark):
    docs = documents(spark, ODD + [(1, "same"), (2, "same"), (1, "same")])
    kept = drop_exact_duplicates(spark, docs)
    assert kept.columns == docs.columns
    texts = [_norm(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({_norm(t) for _, t in ODD}) + 1


def test_columns_of_any_name_pass(spark):
    docs = documents(spark, [(1, "same"), (2, "same"), (1, "same"), (3, "other")]).selectExpr("*", "7 as repeats", "8 as salt", "9 as kept")
    assert sorted((r.doc_id, r.repeats) for r in drop_exact_duplicates(spark, docs).collect()) == [(1, 7), (3, 7)]


def _components(rows, width, percent):
    sets = []
    for doc, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append((doc, {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()))
    parent, links = list(range(len(sets))), [0] * len(sets)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
                links[i] += 1
                links[j] += 1
    names = defaultdict(list)
    for i, (doc, _) in enumerate(sets):
        names[root(i)].append(doc)
    return sorted((doc, len(s), min(names[root(i)]), links[i]) for i, (doc, s) in enumerate(sets))


def test_components_match_comparing_all_pairs(spark):
    rows = [(d, t) for d, t in ODD if d is not None]
    for base in range(25):  # chains of copies, of which many lie close to the limit
        text = prose(base, 12 + 17 * base)
        rows.append((base * 100, text))
        for copy in range(1, 9):
            rows.append((base * 100 + copy, edited(text, copy, max(1, (base * copy) // 16))))
            text = rows[-1][1] if copy % 3 == 0 else text
    for width, threshold, percent in ((3, "0.9", 90), (5, "0.8", 80), (2, "0.5", 50)):
        got = similar_documents(spark, documents(spark, rows), width, threshold).collect()
        assert sorted(map(tuple, got)) == _components(rows, width, percent)


@pytest.mark.parametrize("percent", [50, 70, 90])
def test_no_link_between_short_texts_is_lost(spark, percent):
    draw = random.Random(percent)
    rows = [(i, " ".join(draw.sample("abcdefghijklmnopqrstuvwxyz"[:26 - i % 9], 3 + i % 15))) for i in range(300)]
    for i in range(300, 420):
        words = rows[i - 300][1].split(" ")
        rows.append((i, " ".join(draw.choice([words[:-1], words[1:], [*words, "new"], [*words, "one", "two", "more"]]))))
    got = similar_documents(spark, documents(spark, rows), 1, f"0.{percent // 10}").collect()
    assert sorted(map(tuple, got)) == _components(rows, 1, percent)


def test_unrelated_sets_share_no_keys():
    draw, seen = np.random.default_rng(1), Counter()
    for _ in range(3000):
        members = np.unique(draw.integers(0, 2**63, 40).astype(np.uint64))
        seen.update(parity_join.partner_keys(members, Fraction("0.8"))[0].tolist())
    assert max(seen.values()) == 1


def test_links_within_a_group_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "LINK_ROWS", 4)  # so that the group is dealt out in blocks
    text = prose(3, 200)
    rows = [(i, edited(text, i, 1 + i % 4)) for i in range(14)] + [(20, text), (21, text), (22, prose(4, 200))]
    got = similar_documents(spark, documents(spark, rows), 3, "0.9").collect()
    assert sorted(map(tuple, got)) == _components(rows, 3, 90)


def test_copies_around_one_passage_stay_apart(spark):
    passage = prose(1, 60)
    rows = [(i, f"{prose(i + 10, 40)} {passage}") for i in range(150)]
    got = similar_documents(spark, documents(spark, rows), 3, "0.9").collect()
    assert all(r.component_id == r.doc_id for r in got)


def test_near_copies_leave_one_document(spark):
    text = prose(5, 300)
    docs = documents(spark, [(7, text), (3, edited(text, 1, 2)), (9, edited(text, 2, 2)), (20, prose(8, 300)), (None, "x y")])
    kept = drop_similar_documents(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 20, None}


def test_a_repeated_doc_id_does_not_take_another_text_along(spark):
    text, clean = prose(5, 300), prose(9, 300)
    rows = [(1, text), (2, edited(text, 1, 2)), (2, clean), (None, edited(text, 2, 2)), (None, prose(10, 200)), (4, prose(10, 200))]
    kept = drop_similar_documents(spark, documents(spark, rows))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (2, clean), (4, prose(10, 200))]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_duplicates(spark, none).count() == similar_documents(spark, none).count() == 0
    assert drop_exact_duplicates(spark, none).count() == drop_similar_documents(spark, none).count() == 0


def test_large_rows_reach_python_in_small_batches(spark):
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = spark.range(0, 100, 1, 1).mapInArrow(
        lambda batches: (b.slice(0, 1).set_column(0, "id", pa.array([len(b)])) for b in batches), "id long")
    saved = Workspace(spark, "batches").save(sizes, "sizes", 30)
    assert sorted(r.id for r in saved.collect()) == [10, 30, 30, 30]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
