"""Rare inputs that once gave wrong rows or stopped a whole job.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import market as M
from tickerlake.operators import news as N
from tickerlake.operators import prices as P
from tickerlake.operators import retrieval as R
from tickerlake.operators import watchlist as W
from tickerlake.sources import landed

START = dt.datetime(2024, 1, 1)


def quotes(spark, closes_by_ticker):
    rows = []
    for ticker, closes in closes_by_ticker.items():
        rows += [(len(rows) + k, ticker, START + dt.timedelta(days=k), float(c), float(c)) for k, c in enumerate(closes)]
    return spark.createDataFrame(rows, "snapshot_id long, ticker string, snapshot_time timestamp, open_price double, "
                                       "close_price double")


def test_flat_and_single_quotes_are_not_above_their_signal(spark):
    prices = quotes(spark, {f"T{n}": [17.3 + n / 7] * (1 + n % 30) for n in range(120)})
    rows = P.latest_indicator_alerts(prices).collect()
    assert len(rows) == 120
    assert all(r.macd == 0 and r.macd_signal == 0 and not r.macd_above_signal for r in rows)


def test_a_zero_close_leaves_out_one_return(spark):
    prices = quotes(spark, {"AAA": [10, 0, 5, 10]})
    watched = spark.createDataFrame([("w", "AAA")], "watchlist_id string, ticker string")
    curve = P.equity_curve(watched, prices).orderBy("day").collect()
    assert [(r.daily_return, r.equity) for r in curve] == [(-1.0, 0.0), (1.0, 0.0)]


def test_alerts_only_list_reached_targets(spark):
    watched = spark.createDataFrame([("w", "A", 5.0, 9.0), ("w", "B", 5.0, 9.0), ("w", "C", 0.0, 2.0)],
                                    "watchlist_id string, ticker string, target_buy_price double, target_sell_price double")
    found = W.target_alerts(watched, quotes(spark, {"A": [4], "B": [7], "C": [7]})).collect()
    assert {(r.ticker, r.alert) for r in found} == {("A", "BELOW_BUY"), ("C", "ABOVE_SELL")}


def test_sector_means_use_unrounded_changes(spark):
    now = spark.createDataFrame([("A", 300.0, 300.01), ("B", 300.0, 300.01)], "ticker string, open_price double, close_price double")
    none = spark.createDataFrame([], "ticker string, sector string, pe_ratio double, market_cap double, updated_at timestamp")
    assert M.sector_ratings(M.rate_tickers(now, none)).first().avg_change_pct == pytest.approx(0.01 / 3, abs=1e-9)



def test_oversized_volumes_do_not_stop_parsing(spark, sf01):
    from tickerlake.sources.tables import read_table
    stored = read_table(spark, sf01, "api_responses")
    first = stored.filter((stored.endpoint == landed.QUOTE_ENDPOINT) & (stored.http_status == 200)
                          & stored.body.contains('"results"')).limit(1)
    from pyspark.sql import functions as F
    big = first.withColumn("body", F.lit(json.dumps({"results": [{"c": 1.5, "v": 1e30}]})))
    row = landed.parse_quotes(big).first()
    assert row.close_price == 1.5 and row.volume == landed.QUOTE_DEFAULTS["volume"]


def test_page_chains_without_ansi_mode(spark, sf01):
    from tickerlake.sources.tables import read_table
    stored = read_table(spark, sf01, "api_responses")
    strict = landed.flatten_pages(stored).count()
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert landed.flatten_pages(stored).count() == strict
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("text", ["%", "rates", "___"])
def test_keyword_limits_above_ten(spark, text):
    articles = spark.createDataFrame([(f"a{n:02d}", "AAA", f"rates {n}", None) for n in range(40)],
                                     "article_id string, ticker string, title string, description string")
    requests = spark.createDataFrame([(1, text, 20), (2, text, 3)], "query_id long, query_text string, top_k int")
    found = R.keyword_search(requests, articles).collect()
    assert sorted(r.article_id for r in found if r.query_id == 1) == [f"a{n:02d}" for n in range(20)]
    assert sorted(r.article_id for r in found if r.query_id == 2) == ["a00", "a01", "a02"]


def test_equal_vectors_rank_by_id(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(0)
    vector = rng.normal(size=384)
    chunks = pd.DataFrame({"embedding_id": [f"e{n:03d}" for n in range(158)], "embedding": [vector] * 158})
    asked = pd.DataFrame({"query_id": range(40), "n": 15, "qvec": list(rng.normal(size=(40, 384)))})
    scores = R._score_block(chunks, asked)
    assert scores.groupby("query_id")["similarity"].nunique().eq(1).all()
    assert scores.groupby("query_id").size().eq(158).all()


def test_many_requests_are_scored_a_few_at_a_time():
    import tracemalloc

    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(0)
    chunks = pd.DataFrame({"embedding_id": [f"e{n:05d}" for n in range(20_000)], "embedding": list(rng.normal(size=(20_000, 4)))})
    asked = pd.DataFrame({"query_id": range(1_000), "n": 15, "qvec": list(rng.normal(size=(1_000, 4)))})
    tracemalloc.start()
    scores = R._score_block(chunks, asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.groupby("query_id").size().eq(15).all()
    assert peak < 80 << 20  # all similarities together take 160 MB


def test_blocks_are_dealt_to_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_ROWS", 10)
    items = spark.range(600).select(F.col("id").alias("item"), F.lit("AAA").alias("ticker"))
    asked = spark.range(30).select(F.col("id").alias("query_id"), F.lit(None).cast("string").alias("filter_ticker"))
    found, _ = R.in_blocks(items, "item", asked, 10, 10)
    rows = found.count().collect()
    assert sum(r["count"] for r in rows) == 600 * 3
    assert found._df.rdd.getNumPartitions() >= 180


def test_saving_search_hits_twice_adds_nothing(spark):
    notes = spark.createDataFrame([], "note_id string, user_id string, ticker string, title string, content string, "
                                      "tags array<string>, created_at timestamp")
    requests = spark.createDataFrame([(7, START)], "query_id long, requested_at timestamp")
    hits = spark.createDataFrame([(7, "emb_1", "AAA", "T" * 60, "c" * 500)],
                                 "query_id long, embedding_id string, ticker string, title string, chunk_text string")
    once = N.export_search_notes(notes, requests, hits)
    row = once.first()
    assert (row.note_id, row.title, row.content, row.tags) == ("note_7_emb_1", "RAG: " + "T" * 50, "c" * 400, ["RAG", "AI_Export"])
    assert N.export_search_notes(once, requests, hits).count() == 1


def test_targets_round_the_exact_product(spark):
    closes = [18.3, 0.3, 0.1, 2.5, 100.0, 0.0] + [n / 100 for n in range(1, 6000, 7)] + [n / 16 for n in range(1, 900)]
    rows = P.default_targets(spark.createDataFrame([("A", c) for c in closes], "ticker string, close_price double")).collect()
    for r in rows:
        want = (round(r.close_price * 0.95, 2), round(r.close_price * 1.15, 2)) if r.close_price else (100.0, 150.0)
        assert (r.target_buy, r.target_sell) == want


def test_one_copy_of_each_provider_article_stays(spark):
    day = dt.timedelta(days=1)
    rows = [("AAA_news_0_x", "AAA", START), ("AAA_news_5_x", "AAA", START + day), ("AAA_news_3_x", "AAA", START + day),
            ("BBB_news_0_x", "BBB", START), ("AAA_news_x", "AAA", START), ("AAA_news_1_", "AAA", START), ("BBB_news_1_y", "AAA", START)]
    articles = spark.createDataFrame(rows, "article_id string, ticker string, synced_at timestamp")
    chunks = spark.createDataFrame([("e1", "AAA_news_0_x"), ("e2", "AAA_news_3_x"), ("e3", "gone")], "embedding_id string, article_id string")
    kept, left = N.dedupe_articles(articles, chunks)
    assert {r.article_id for r in kept.collect()} == {r[0] for r in rows} - {"AAA_news_0_x", "AAA_news_5_x"}
    assert {r.embedding_id for r in left.collect()} == {"e2", "e3"}


def test_request_vectors_are_converted_a_few_at_a_time():
    import tracemalloc

    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(0)
    chunks = pd.DataFrame({"embedding_id": [f"e{n:05d}" for n in range(2_000)],
                           "embedding": list(rng.normal(size=(2_000, 384)).astype("float32"))})
    asked = pd.DataFrame({"query_id": range(20_000), "n": 5, "qvec": list(rng.normal(size=(20_000, 384)).astype("float32"))})
    tracemalloc.start()
    scores = R._score_block(chunks, asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.groupby("query_id").size().eq(5).all()
    assert peak < 80 << 20
