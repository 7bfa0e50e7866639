"""Chunking, vector search, rerank, keyword search and citations against brute-force versions."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake import queries as Q
from tickerlake.operators import news as N
from tickerlake.operators import retrieval as R
from tickerlake.sources.tables import read_table


@pytest.mark.parametrize("length,expected", [(0, []), (300, [300]), (301, [300, 51]), (500, [300, 250]),
                                             (501, [300, 251, 1]), (550, [300, 300, 50]), (700, [300, 300, 200])])
def test_chunk_lengths(spark, length, expected):
    text = "é" * length if length else ""
    docs = spark.createDataFrame([("a1", "T", text)], "article_id string, ticker string, full_text string")
    rows = sorted(N.chunk_text(docs).collect(), key=lambda r: r["chunk_index"])
    assert [len(r["chunk_text"]) for r in rows] == expected
    assert all(r["total_chunks"] == len(expected) for r in rows)
    assert all(text[r["chunk_index"] * 250:r["chunk_index"] * 250 + 300] == r["chunk_text"] for r in rows)


def test_chunk_overlap_must_be_below_size(spark):
    docs = spark.createDataFrame([("a", "T", "x")], "article_id string, ticker string, full_text string")
    with pytest.raises(ValueError):
        N.chunk_text(docs, size=50, overlap=50)


def brute_topk(spark, folder):
    req = read_table(spark, folder, "search_requests").toPandas()
    emb = read_table(spark, folder, "news_embeddings").toPandas()
    arts = set(read_table(spark, folder, "news_articles").toPandas()["article_id"])
    emb = emb[emb["article_id"].isin(arts)]
    out = {}
    e = np.stack(emb["embedding"].to_numpy()).astype("float64")
    en = np.linalg.norm(e, axis=1)
    for r in req.itertuples():
        k = 5 if r.top_k is None or np.isnan(r.top_k) else int(r.top_k)
        n = max(15, 3 * k)
        q = np.asarray(r.query_embedding, dtype="float64")
        qn = np.linalg.norm(q)
        mask = en > 0
        if r.ticker is not None and re.search(r"\S", r.ticker):
            mask &= (emb["ticker"] == r.ticker.upper()).to_numpy()
        if qn == 0:
            mask &= False
        sims = np.where(mask, (e @ q) / np.where(en > 0, en, 1) / (qn if qn else 1), np.nan)
        cand = sorted([(-s, i) for s, i in zip(sims, emb["embedding_id"]) if not np.isnan(s)])[:n]
        out[r.query_id] = [(i, -s) for s, i in cand]
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cosine_topk_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = brute_topk(spark, folder)
    got = {}
    for r in Q.cosine_topk(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["embedding_id"], r["similarity"]))
    assert set(got) == {k for k, v in expected.items() if v}
    for qid, rows in got.items():
        ids = [i for i, _ in rows]
        assert ids == [i for i, _ in expected[qid]]
        assert np.allclose([s for _, s in rows], [s for _, s in expected[qid]], atol=1e-9)


def test_cosine_topk_independent_of_block_sizes(spark, sf01):
    req, emb, art = (read_table(spark, sf01, t) for t in ("search_requests", "news_embeddings", "news_articles"))
    a = sorted(map(tuple, R.cosine_topk(req, emb, art).select("query_id", "rank", "embedding_id").collect()))
    b = sorted(map(tuple, R.cosine_topk(req, emb, art, chunk_block_rows=7, query_block_rows=3)
                   .select("query_id", "rank", "embedding_id").collect()))
    assert a == b


def test_ann_recall_and_true_similarities(spark, sf01):
    exact = {}
    for r in Q.cosine_topk(spark, sf01).collect():
        exact.setdefault(r["query_id"], {})[r["embedding_id"]] = r["similarity"]
    approx = {}
    for r in Q.ann_topk(spark, sf01).collect():
        approx.setdefault(r["query_id"], {})[r["embedding_id"]] = r["similarity"]
    recalls = [len(set(approx.get(q, {})) & set(ids)) / len(ids) for q, ids in exact.items()]
    assert np.mean(recalls) >= 0.9
    emb = read_table(spark, sf01, "news_embeddings").toPandas().set_index("embedding_id")
    req = read_table(spark, sf01, "search_requests").toPandas().set_index("query_id")
    for q, hits in approx.items():
        qv = np.asarray(req.loc[q, "query_embedding"], dtype="float64")
        for eid, sim in hits.items():
            ev = np.asarray(emb.loc[eid, "embedding"], dtype="float64")
            assert abs(sim - qv @ ev / np.linalg.norm(qv) / np.linalg.norm(ev)) < 1e-9


def test_rerank_example(spark):
    cands = spark.createDataFrame(
        [(1, 1, "e1", "art_1", 0.95), (1, 2, "e2", "art_1", 0.94), (1, 3, "e3", "art_2", 0.88)],
        "query_id bigint, rank int, embedding_id string, article_id string, similarity double")
    reqs = spark.createDataFrame([(1, "q", None, 2, [1.0])],
                                 "query_id bigint, query_text string, ticker string, top_k int, query_embedding array<float>")
    rows = R.diversity_rerank(cands, reqs).orderBy("rank").collect()
    assert [(r["article_id"], r["reranked_score"]) for r in rows] == [("art_1", 0.95), ("art_2", 0.88)]
    reqs3 = reqs.withColumn("top_k", F.lit(3))
    third = R.diversity_rerank(cands, reqs3).orderBy("rank").collect()[2]
    assert third["reranked_score"] == 0.8695


def test_rerank_raises_negative_scores(spark):
    cands = spark.createDataFrame([(1, 1, "e1", "a", -0.2), (1, 2, "e2", "a", -0.3)],
                                  "query_id bigint, rank int, embedding_id string, article_id string, similarity double")
    reqs = spark.createDataFrame([(1, "q", None, None, [1.0])],
                                 "query_id bigint, query_text string, ticker string, top_k int, query_embedding array<float>")
    rows = R.diversity_rerank(cands, reqs).orderBy("rank").collect()
    assert rows[1]["reranked_score"] == round(-0.3 * 0.925, 4)


def like_match(pattern_text: str, value: str | None) -> bool:
    if value is None:
        return False
    out, i = [], 0
    while i < len(pattern_text):
        ch = pattern_text[i]
        if ch == "\\":
            out.append(re.escape(pattern_text[i + 1] if i + 1 < len(pattern_text) else "\\"))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch(".*" + "".join(out) + ".*", value.lower(), flags=re.S) is not None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_keyword_search_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    req = read_table(spark, folder, "search_requests").toPandas()
    arts = read_table(spark, folder, "news_articles").toPandas().sort_values("article_id")
    expected = set()
    for r in req.itertuples():
        k = 5 if r.top_k is None or np.isnan(r.top_k) else int(r.top_k)
        hits = [a.article_id for a in arts.itertuples()
                if like_match(r.query_text.lower(), a.title) or like_match(r.query_text.lower(), a.description)]
        expected |= {(r.query_id, a) for a in hits[:k]}
    got = {(r["query_id"], r["article_id"]) for r in Q.keyword_search(spark, folder).collect()}
    assert got == expected


def test_keyword_search_wildcards_and_escapes(spark):
    # Articles and search texts made up for the test.
    arts = spark.createDataFrame(
        [("a1", "T", "Growth 50% higher", "x"), ("a2", "T", "AI wins", None), ("a3", "T", "b", "c_d")],
        "article_id string, ticker string, title string, description string")
    reqs = spark.createDataFrame(
        [(1, "50\\%", None, 5), (2, "ai", None, 5), (3, "%", None, 5), (4, "c\\_d", None, 5), (5, "___", None, 5)],
        "query_id bigint, query_text string, ticker string, top_k int")
    got = sorted((r["query_id"], r["article_id"]) for r in R.keyword_search(reqs, arts).collect())
    assert got == [(1, "a1"), (2, "a2"), (3, "a1"), (3, "a2"), (3, "a3"), (4, "a3"), (5, "a1"), (5, "a2"), (5, "a3")]


def test_keyword_search_scans_for_common_patterns(spark, sf01):
    requests, articles = read_table(spark, sf01, "search_requests"), read_table(spark, sf01, "news_articles")
    # Search texts made up for the test: common words, with and without wildcards.
    more = spark.createDataFrame([(-1, "e", 10), (-2, "e", 3), (-3, "t%e_", 7), (-4, "the", None), (-5, "\\%", 5), (-6, "e%q\\_z", 5)],
                                 "query_id bigint, query_text string, top_k int")
    requests = requests.select(*more.columns).unionByName(more)
    indexed = sorted(R.keyword_search(requests, articles).collect())
    assert {r["query_id"] for r in indexed} >= {-1, -2, -3}
    for common in (0, 20):
        assert sorted(R.keyword_search(requests, articles, common_articles=common, part_articles=60,
                                       block_patterns=9).collect()) == indexed


def test_citations_text(spark, sf01):
    rows = {r["query_id"]: r for r in Q.search_citations(spark, sf01).collect()}
    assert len(rows) == read_table(spark, sf01, "search_requests").count()
    for r in rows.values():
        if r["status"] == "SUCCESS":
            lines = r["citation"].split("\n")
            assert lines[0] == f"Found {r['hits']} relevant news articles:"
            assert len(lines) == 1 + 3 * r["hits"] and 1 <= r["hits"] <= 4
            assert lines[1].startswith("- [") and "(MMR Score: " in lines[1]
            assert lines[3].startswith("  Snippet: ") and lines[3].endswith("...")
        else:
            assert r["hits"] == 0 and r["citation"].startswith("No news articles found matching query '")


def test_l2_normalize_laws(spark, sf01):
    out = Q.l2_normalize(spark, sf01).toPandas()
    for v, n in zip(out["unit_embedding"], out["norm"]):
        v = np.asarray(v, dtype="float64")
        if n > 0:
            assert abs(np.linalg.norm(v) - 1) < 1e-5
        else:
            assert not v.any()


@pytest.mark.parametrize("which", ["odd", "sf1"])
def test_approximate_search_keeps_nine_in_ten(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(r["query_id"], r["embedding_id"]) for r in Q.cosine_topk(spark, folder).collect()}
    approx = {(r["query_id"], r["embedding_id"]) for r in Q.ann_topk(spark, folder).collect()}
    assert len(exact & approx) >= 0.9 * len(exact)


def test_long_patterns_are_looked_up_by_phrase(spark, monkeypatch):
    """Patterns of common words, in an order that few articles have, give few candidates."""
    words = ["rates", "orders", "freight", "wafer", "copper"]
    # Titles made up for the test: every one holds the same words.
    titles = [" ".join(words[n % 5:] + words[:n % 5]) for n in range(200)] + ["copper wafer freight orders rates"]
    articles = spark.createDataFrame([(f"a{n:03d}", "AAA", title, None) for n, title in enumerate(titles)],
                                     "article_id string, ticker string, title string, description string")
    requests = spark.createDataFrame([(1, "wafer Freight orders", 5), (2, "opper wafer freight", 5), (3, "rates copper wafer", 5)],
                                     "query_id long, query_text string, top_k int")
    monkeypatch.setattr(R, "_scan", lambda *args: pytest.fail("these patterns are rare"))
    assert [(r["query_id"], r["article_id"]) for r in R.keyword_search(requests, articles).orderBy("query_id").collect()] \
        == [(1, "a200"), (2, "a200")]


def test_a_block_of_vectors_is_compared_in_little_memory():
    # Vectors made up for the test: 15 MB of chunks.
    vectors = np.random.default_rng(1).normal(size=(10_000, 384)).astype("float32")
    chunks = pd.DataFrame({"embedding_id": [f"e{n:05d}" for n in range(10_000)], "embedding": list(vectors)})
    queries = pd.DataFrame({"query_id": range(500), "n": 3, "qvec": list(vectors[:500])})
    tracemalloc.start()
    found = R._score_block(chunks, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    best = found.sort_values("similarity").groupby("query_id").tail(1).set_index("query_id")["embedding_id"]
    assert len(found) == 1500 and best.to_dict() == {n: f"e{n:05d}" for n in range(500)}
    assert peak < 55 << 20
