"""Encoding, leaks, secrets, chats, URLs, shards, sampling and scoring on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from chainsentry.llm.chat import conversation_digests, format_conversations, read_turns
from chainsentry.llm.decontaminate import drop_leaks, edit_distance_within, find_leaks
from chainsentry.llm.jobs import run_encode_documents
from chainsentry.llm.kd_shards import kd_shards
from chainsentry.llm.pieces import PieceEncoder, encode_documents
from chainsentry.llm.pitman_yor import score_documents
from chainsentry.llm.resample import keep_quality_sample, quality_sample
from chainsentry.llm.secrets import find_secrets
from chainsentry.llm.url_filter import Rule, url_verdicts
from tests.llm.tables import ODD, documents, edited, prose

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _odd_texts(count):
    r, letters = random.Random(1), "ab cde  \n\t ▁éü漢字🙂​　ﬁ①\x00\x01</s><s>[INST]<0x41>ｶﾞ½"
    return ["", " ", "▁ a", *("".join(r.choice(letters) for _ in range(r.randrange(30))) for _ in range(count))]


@pytest.mark.parametrize("rules", ["none", "nmt_nfkc"])
def test_encoder_equals_the_library(rules):
    with open(MODEL, "rb") as f:
        model = f.read()
    if rules != "none":  # the same pieces behind a compiled character map
        form = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto
        spec = form.FromString(model)
        other = form.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
        model = spec.SerializeToString()
    ours, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in _odd_texts(3000):
        found, ids = ours.encode([text])[0], library.encode(text)
        assert found.tolist() == ids, text
        assert ours.in_decimal(found).decode() == ",".join(map(str, ids)), text
        assert ours.decode([found]) == [library.decode(ids)], text
        edges, data = ours.edges(text, found), text.encode()
        assert len(edges) == len(ids) + 1 and (np.diff(edges) >= 0).all()
        if rules == "none":
            assert (edges[0], edges[-1]) == (0, len(data))
            for i, a, b in zip(ids, edges, edges[1:]):
                piece = library.id_to_piece(i).replace("\u2581", " ")
                assert library.is_byte(i) or piece.strip(" ") == data[a:b].decode().replace("\u2581", " ").strip(" "), text
    together = _odd_texts(500)
    assert [i.tolist() for i in ours.encode(together)] == library.encode(together)


def test_encoded_documents(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = Counter()
    for doc, text in ODD:
        ids = library.encode(text or "")
        want[doc, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert Counter(map(tuple, encode_documents(documents(spark), MODEL).collect())) == want


def _check_pieces(rows, docs):
    """The rows hold the library's ids, and their spans make up the texts."""
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = dict(docs)
    assert Counter(r.doc_id for r in rows) == Counter(doc for doc, _ in docs)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert row.ids == library.encode(data.decode())
        assert b"".join(data[a:b] for a, b in zip(row.edges, row.edges[1:])) == data
        assert len(row.edges) == len(row.ids) + 1
        assert (row.n_tokens, row.ids_sha256) == (len(row.ids), sha(",".join(map(str, row.ids))))


def test_encoding_job_returns_ids_and_spans(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    _check_pieces(run_encode_documents(spark, str(tmp_path), MODEL).collect(), ODD)


def test_corpus_ends_in_ids_and_spans(spark):
    _check_pieces(corpus_pipeline.encode(spark, documents(spark), "").collect(), ODD)


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        row, last = [i], row
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    r = random.Random(2)
    for _ in range(400):
        pattern, text = ("".join(r.choice("abc") for _ in range(r.randrange(1, n))) for n in (12, 30))
        assert edit_distance_within(pattern, text) == _distance(pattern, text)


def test_leaks_with_edits_are_found(spark):
    items = [(i, prose(i, 30)) for i in range(6)] + [(6, None), (7, ""), (8, "tiny")]
    r, docs, want = random.Random(3), [], set()
    for doc in range(60):
        item, text = doc % 6, list(items[doc % 6][1])
        edits = r.choice([0, 1, len(text) // 12, len(text) // 4])
        for _ in range(edits):
            text[r.randrange(len(text))] = r.choice("§~")
        docs.append((doc, f"{prose(doc + 50, 40)}\n{''.join(text).upper()}  {prose(doc + 90, 40)}"))
        if _distance(items[item][1], " ".join(docs[-1][1].lower().split())) <= len(items[item][1]) // 10:
            want.add((doc, item))
    docs = documents(spark, docs + ODD)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in find_leaks(docs, table).collect()} == want
    left = drop_leaks(docs, table)
    assert left.columns == docs.columns and left.count() == docs.count() - len(want)
    assert find_leaks(docs, table.limit(0)).count() == 0 and drop_leaks(docs, table.limit(0)).count() == docs.count()


def test_leaks_cut_off_at_the_start_of_a_document_are_found(spark):
    item = prose(1, 30)
    docs = [(cut, item[cut:]) for cut in (1, 4, len(item) // 10)] + [(100, item[len(item) // 5:])]
    docs += [(200 + cut, f"{item[cut:]} {prose(7, 40)}") for cut in (2, 9)]
    found = find_leaks(documents(spark, docs), spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.edits) for r in found} == {(1, 1), (4, 4), (len(item) // 10,) * 2, (202, 2), (209, 9)}


def test_secrets_match_the_patterns(spark):
    hexes = [sha(str(i))[:40] for i in range(60)]  # made-up credentials
    rows = [(i, f'é {prose(i, 20)} token = "{h}" {prose(i, 5)} AKIA{h[:18].upper()} abcdefabcdef{h[:12]}')
            for i, h in enumerate(hexes)]
    rows += [(200, "secret:token:abcdef password=short api-key apikey: 'abc' Api_Key=abcdef1"), (201, "AKIASHORT"),
             (202, "internationalisation_of_long_identifier_names"), *ODD]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = Counter()
    for doc, text in rows:
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        counts = [len(found)]
        for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)), 1):
            more = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
            counts.append(len(more))
            found += more
        want[doc, *counts, sha(",".join(f[2] for f in sorted(found)))] += 1
    got = find_secrets(spark, documents(spark, rows)).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    assert not any("random" in r.spans for r in got if r.doc_id == 202)


def test_a_text_full_of_matches_takes_time_by_its_length(spark):
    part = "é token=abcdefgh1 x "  # a made-up credential
    rows = [(1, part * 40_000), (2, "z" * 300_000 + " " + "-" * 50_000)]
    got = {r.doc_id: r for r in find_secrets(spark, documents(spark, rows)).collect()}
    assert (got[1].n_assign, got[2].n_assign) == (40_000, 0)
    assert got[1].spans.split(",")[-1].startswith(f"assign:{len(part) * 39_999 + 2}:")


def test_conversations_can_be_read_back(spark):
    texts = ["</s>", "<\\/s>", "[INST] ok [/INST]", "a<s>b\\", "<<SYS>>x<</SYS>>", "", None, "\n<s>\\\\/s>", "<</s>"]  # made-up turns
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c * 3 + t) % len(texts)]) for c in range(12) for t in range(4)]
    rows += [(50, 0, "assistant", "first"), (51, 0, None, "who"), (52, None, "user", "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as turns")
    done = format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).collect()
    said = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0)):
        said.setdefault(c, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.read] for r in done} == said
    assert {r.conv_id for r in done if r.in_order} == set(range(12))
    for r in conversation_digests(turns).collect():
        learnt = "".join(text for role, text in said[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said[r.conv_id]), sha("".join(f"{a}\n{b}\n" for a, b in said[r.conv_id])))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


def test_url_rules_and_model(spark):
    rules = [Rule("good.org", "/", True), Rule("bad.org", "/", False), Rule("www.bad.org", "/ok/", True)]
    urls = ["https://GOOD.org/a?x", "http://notgood.org/", "http://www.bad.org/ok/1", "http://x.bad.org/ok/1", None, "bad.org/a",
            "http://good.org", "ftp://a.Good.org/x#y"]
    urls += [f"http://casino{i}.bad.org/win/{i}" for i in range(80)] + [f"http://library{i}.good.org/book/{i}" for i in range(80)]
    urls += [f"http://casino{i}.net/win/{i}" for i in range(20)] + [f"http://library{i}.net/book/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'h' as host", "1 as rule")
    got = {r.page_id: r for r in url_verdicts(spark, pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("good.org", "/a", "good.org/"), ("notgood.org", "/", None), ("www.bad.org", "/ok/1", "www.bad.org/ok/"),
        ("x.bad.org", "/ok/1", "bad.org/"), ("", "", None), ("", "", None), ("good.org", "", None), ("a.good.org", "/x", "good.org/")]
    unseen = [got[i].verdict for i in range(168, 208)]
    assert (unseen[:20].count("block"), unseen[20:].count("allow")) >= (18, 18)
    assert url_verdicts(spark, pages.limit(0), rules).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [(i, prose(i % 300, 5 + i % 90)) for i in range(1500)] + ODD[:4])
    got = kd_shards(spark, docs, 8).toPandas()
    assert len(got) == docs.count()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean()
    copies = [(i, prose(i // 6, 40), "abc"[i % 3]) for i in range(6000)]  # six copies of each text, in three languages
    copies = spark.createDataFrame([*copies, (None, None, None), (None, "x", "a")], "doc_id long, text string, lang string")
    apart = kd_shards(spark, copies, 8).groupBy("text_crc32").agg(F.countDistinct("shard").alias("n"))
    assert apart.filter("n > 1").count() == 0
    hot = kd_shards(spark, documents(spark, [(i, "the same text") for i in range(900)]), 3).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in hot) == pytest.approx([300] * 3, abs=40)
    assert kd_shards(spark, documents(spark, []), 8).count() == 0


def test_quality_on_unlabelled_documents(spark):
    junk = lambda i: " ".join(f"{w}###" for w in prose(i, 60).split(" "))
    rows = [(i, prose(i, 60) if i % 5 else junk(i)) for i in range(1000)]
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(500)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_sample(spark, docs, labels).collect() if r.kept}
    clean, bad = [i for i in range(500, 1000) if i % 5], [i for i in range(500, 1000) if not i % 5]
    assert len(kept & set(clean)) > 0.97 * len(clean) and len(kept & set(bad)) < 0.03 * len(bad)
    left = keep_quality_sample(spark, docs, labels)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept
    assert quality_sample(spark, docs, labels.limit(0)).filter("not kept").count() == 0
    assert quality_sample(spark, docs.limit(0), labels).count() == 0


def test_language_model_counts_and_beats_single_words(spark):
    from math import log10
    half = lambda i, k: " ".join(w for x in prose(i, 40).split(" ") for w in ("of" if k else "der", x[:4] + "ab"[k]))
    rows = [(i, half(i, i % 2)) for i in range(400)] + ODD
    train = Counter()
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    for doc, text in rows:
        if not held(doc):
            train.update(words(text))
    n, v = sum(train.values()), len(train)
    want = Counter((doc, held(doc), len(words(t)), sum(w in train for w in words(t)), n,
                    round(sum(log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words(t)), 4)) for doc, t in rows)
    got = score_documents(spark, documents(spark, rows)).collect()
    assert Counter((*tuple(r)[:5], round(r.base_score, 4)) for r in got) == want
    unseen = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_documents(spark, documents(spark, [])).count() == 0


def test_language_model_takes_every_whole_word_as_context(spark):
    from math import log10
    r, pairs, rows = random.Random(3), set(), []
    for doc in range(80):  # made-up texts in which no word follows another one twice
        text = [None]
        while len(text) < 40 or (text[-1], None) in pairs:
            word = f"expression{r.randrange(1500)}"
            if (text[-1], word) not in pairs:
                pairs.add((text[-1], word))
                text.append(word)
        pairs.add((text[-1], None))
        rows.append((doc, " ".join(text[1:])))
    follow = lambda text: list(zip([None, *text.split(" ")], [*text.split(" "), None]))
    train = [p for doc, text in rows if zlib.crc32(str(doc).encode()) % 5 != 1 for p in follow(text)]
    after, before = Counter(a for a, _ in train), Counter(b for _, b in train)

    def chance(a, b):  # each pair has one customer and so one table: nothing is left to chance
        root = (before[b] - 0.6 if b in before else 1 + 0.6 * len(before)) / (1 + len(train))
        return (0.2 * ((a, b) in known) + (20 + 0.8 * after[a]) * root) / (20 + after[a])
    known = set(train)
    for row in score_documents(spark, documents(spark, rows)).collect():
        assert abs(row.score - sum(log10(chance(*p)) for p in follow(rows[row.doc_id][1]))) < 1e-3
