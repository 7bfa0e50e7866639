"""Hybrid and varied search, and indicators kept up to date, against plain loops and full computation."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tickerlake import queries as Q
from tickerlake.operators import prices as P
from tickerlake.operators import ranking
from tickerlake.plans import indicators
from tickerlake.sources.tables import read_table

from .compare import assert_same_rows


def words(text: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_hybrid_search_equals_a_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    articles = {r.article_id: (r.ticker, Counter(words(f"{r.title or ''} {r.description or ''}")))
                for r in read_table(spark, folder, "news_articles").collect()}
    mean = sum(c.total() for _, c in articles.values()) / len(articles)
    held = Counter(w for _, c in articles.values() for w in c)
    near: dict[int, dict[str, int]] = {}
    for r in Q.cosine_topk(spark, folder).orderBy("query_id", "rank").collect():
        own = near.setdefault(r.query_id, {})
        own.setdefault(r.article_id, len(own) + 1)
    expected = set()
    for r in read_table(spark, folder, "search_requests").collect():
        k = 5 if r.top_k is None else r.top_k
        only = r.ticker.upper() if (r.ticker or "").strip() else None
        scores = []
        for article_id, (ticker, count) in articles.items():
            score = round(sum(math.log(1 + (len(articles) - held[w] + 0.5) / (held[w] + 0.5)) * count[w]
                              / (count[w] + 0.3 + 0.9 * count.total() / mean) for w in set(words(r.query_text)) if count[w]), 6)
            if score > 0 and only in (None, ticker):
                scores.append((-score, article_id))
        by_word = {a: n + 1 for n, (_, a) in enumerate(sorted(scores)[:max(15, 3 * k)])}
        by_vector = near.get(r.query_id, {})
        fused = sorted((-sum(1 / (60 + ranks[a]) for ranks in (by_word, by_vector) if a in ranks), a)
                       for a in by_word.keys() | by_vector.keys())
        expected |= {(r.query_id, n + 1, a, by_word.get(a), by_vector.get(a), round(-s, 9)) for n, (s, a) in enumerate(fused[:k])}
    found = {(*tuple(r)[:5], round(r.score, 9)) for r in Q.hybrid_search(spark, folder).collect()}
    assert found == expected and any(row[3] and row[4] for row in found)


def test_small_blocks_give_the_same_word_ranks(spark, sf01):
    asked, articles = Q.R.search_requests(read_table(spark, sf01, "search_requests")), read_table(spark, sf01, "news_articles")
    assert_same_rows(ranking.word_ranks(asked, articles, 7, 2).toPandas(), ranking.word_ranks(asked, articles).toPandas())


def test_varied_search_equals_a_greedy_loop(spark, sf01):
    vectors = {r.embedding_id: np.array(r.embedding, float) for r in read_table(spark, sf01, "news_embeddings").collect()}
    most = {r.query_id: 5 if r.top_k is None else r.top_k for r in read_table(spark, sf01, "search_requests").collect()}
    candidates: dict[int, list] = {}
    for r in Q.cosine_topk(spark, sf01).orderBy("query_id", "rank").collect():
        candidates.setdefault(r.query_id, []).append(r)
    expected = {}
    for query_id, rows in candidates.items():
        picked: list = []
        while rows and len(picked) < most[query_id]:
            def score(r):
                near = [vectors[r.embedding_id] @ vectors[p.embedding_id] / np.linalg.norm(vectors[r.embedding_id])
                        / np.linalg.norm(vectors[p.embedding_id]) for p in picked]
                return round(0.7 * r.similarity - 0.3 * max(near, default=0), 4)
            best = max(rows, key=lambda r: (score(r), -r.rank))
            expected[query_id, len(picked) + 1] = (best.embedding_id, score(best))
            rows.remove(best)
            picked.append(best)
    found = {(r.query_id, r["rank"]): (r.embedding_id, pytest.approx(r.mmr_score, abs=1e-9)) for r in Q.mmr_search(spark, sf01).collect()}
    assert expected == found


@pytest.mark.parametrize("split_rows", [500_000, 700])
def test_refreshed_indicators_equal_the_whole_history(spark, sf01, split_rows):
    """Quotes arrive in three runs, weeks late ones among them; with 700 rows a segment the largest tickers are cut."""
    out = tempfile.mkdtemp(prefix="indicators-")
    quotes = read_table(spark, sf01, "price_snapshots")
    quotes = quotes.where(F.col("ticker").isin([r[0] for r in quotes.groupBy("ticker").count().orderBy(F.desc("count")).limit(12).collect()]))
    run = F.when(F.col("snapshot_id") % 40 == 7, 1).when(F.col("snapshot_time") > "2025-11-01", 2).otherwise(0)
    quotes = quotes.withColumn("run", run).cache()
    stored = indicators.build_indicators(quotes.where("run = 0"), out + "/0", split_rows)
    for number in (2, 1):
        before = quotes.where("run = 0" if number == 2 else "run != 1")
        stored = indicators.refresh_indicators(before, quotes.where(F.col("run") == number), stored, f"{out}/{number}", split_rows)
        assert stored.changed.where("is_new").count() == quotes.where(F.col("run") == number).count()
        if number == 2:  # new quotes at the end of the history: a run reads little more than those
            assert spark.read.parquet(f"{out}/2/rows/*").count() < quotes.where("run = 2").count() + 12 * (P.STATE_EVERY + P.LOOK_BACK + 2)
    assert_same_rows(stored.table.toPandas(), P.technical_indicators(quotes).toPandas(), rel=1e-7)
    assert stored.states.count() == stored.states.select("ticker", "snapshot_id").distinct().count()
