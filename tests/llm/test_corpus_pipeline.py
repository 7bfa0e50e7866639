"""The corpus pipeline over small made-up tables with repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_repeated_rows_stay_once(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(5)]
    rows = [(1, texts[0])] * 2 + [(None, texts[1])] * 3 + [(None, texts[2]), (4, texts[2]), (5, texts[3]), (5, texts[4]), (6, texts[3])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in (1, 4, 5, 6)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = " ".join(r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert [packed.count(t) for t in texts] == [1] * 5


def test_shared_passage_stays_once_and_own_columns_pass(spark):
    rng = random.Random(9)
    passage, *rest = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(4)]
    rows = [(n, f"{text}\n{passage}", 7, "own") for n, text in enumerate(rest)] + [(8, None, 7, "own"), (9, "", 7, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, factors string")
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.hide_personal_data):
        cut = stage(spark, docs, "")
        assert cut.schema == docs.schema
        kept = cut.orderBy("doc_id").collect()
        assert [(r.doc_id, r.n_words, r.factors) for r in kept] == [(i, 7, "own") for i in (0, 1, 2, 8, 9)]
        assert kept[3].text is None and kept[4].text == ""
        docs = cut
    assert " ".join(r.text or "" for r in kept).count(passage) == 1


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
