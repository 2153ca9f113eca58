"""All stages of the corpus pipeline in a row, on a small corpus with known copies and leaks."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tests.llm.tables import edited, prose


def test_stages_in_a_row_leave_one_of_each_clean_text(spark, tmp_path):
    leak = prose(999, 40)
    good = [(i, prose(i, 120)) for i in range(60)]
    bad = [(100 + i, " ".join(["buy", "cheap", f"pills{i % 7}"] * 30)) for i in range(40)]
    copies = [(200, good[3][1]), (201, good[3][1].replace(" ", "  ")), (202, edited(good[4][1], 1, 2))]
    leaks = [(300, f"{prose(500, 60)} {leak} {prose(501, 60)}")]
    odd = [(400, good[5][1] + " " + good[6][1])]
    docs = spark.createDataFrame(good + bad + copies + leaks + odd, "doc_id long, text string").selectExpr(
        "*", "'en' as lang", "'web' as source", "length(text) as n_chars")
    labels = [(i, 1) for i in range(0, 60, 2)] + [(100 + i, 0) for i in range(0, 40, 2)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").selectExpr("*", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    sampled = left["quality"]  # a sample: some good texts may go, no bad one stays
    assert len(sampled & set(range(60))) > 50 and not sampled & set(range(100, 140))
    groups = [{3, 200, 201}, {4, 202}]
    want = sampled - {300} - set().union(*groups) | {min(g & sampled) for g in groups if g & sampled}
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == left["decontaminate"] == want
    assert all(r.n_tokens == len(r.ids) > 100 for r in result.values())


def test_stages_hand_whole_texts_to_python_in_small_batches(spark):
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)])], names=["n"]) for b in batches)
    stage = corpus_pipeline.in_small_batches(lambda _, docs, __: docs.mapInArrow(sizes, "n long"))
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
        later = stage(spark, spark.range(0, 2_500, 1, 1), "")
        assert sorted(r.n for r in later.collect()) == [500, 1_000, 1_000]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
