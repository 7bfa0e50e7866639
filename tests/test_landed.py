"""Landed-payload parsing, rejection, page chains and fallback quotes."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

from tickerlake import queries as Q
from tickerlake.sources import landed
from tickerlake.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
DDL = ("response_id bigint, ticker string, endpoint string, request_id string, page_no int, "
       "fetched_at timestamp, http_status int, body string")


def responses(spark, rows):
    """Landed responses built from the given fields; bodies and symbols are made up for the tests."""
    full = []
    for i, r in enumerate(rows):
        full.append((r.get("id", i + 1), r.get("ticker", "NVDA"), r.get("endpoint", "aggs_prev"),
                     r.get("request_id", f"rq{i}"), r.get("page_no", 1),
                     T0 + dt.timedelta(minutes=r.get("minute", i)), r.get("status", 200), r.get("body")))
    return spark.createDataFrame(full, DDL)


def test_quote_fields_and_defaults(spark):
    sample = {"ticker": "NVDA", "results": [{"T": "NVDA", "v": 8.94e7, "o": 124.5, "c": 128.9, "h": 130.2,
                                             "l": 123.8, "t": 1}]}
    df = responses(spark, [
        {"body": json.dumps(sample), "ticker": " nvda\t"},
        {"body": json.dumps({"results": [{"o": None, "c": 10.0}]}), "ticker": "AAA"},
        {"body": json.dumps({"status": "OK"}), "ticker": "BBB"},
        {"body": json.dumps({"results": []}), "ticker": "CCC"},
        {"body": '{"results": [{"o": 1', "ticker": "DDD"},
        {"body": "<html>busy</html>", "ticker": "EEE", "status": 429},
        {"body": None, "ticker": "FFF"},
        {"body": json.dumps(sample), "ticker": "  "},
        {"body": "[1, 2]", "ticker": "GGG"},
    ])
    q = {r["ticker"]: r for r in landed.parse_quotes(df).collect()}
    assert set(q) == {"NVDA", "AAA", "BBB", "CCC"}
    nv = q["NVDA"]
    assert (nv["open_price"], nv["high_price"], nv["low_price"], nv["close_price"], nv["volume"]) == \
        (124.5, 130.2, 123.8, 128.9, 89_400_000)
    assert nv["api_status"] == "200_OK_LIVE" and nv["timestamp"] == T0.replace(tzinfo=None)
    assert q["AAA"]["open_price"] == 148.5 and q["AAA"]["close_price"] == 10.0 and q["AAA"]["volume"] == 10_500_000
    assert q["BBB"]["close_price"] == 150.0 and q["CCC"]["high_price"] == 152.0
    reasons = {r["ticker"]: r["reason"] for r in landed.reject_responses(df).collect()}
    assert reasons == {"DDD": "malformed_json", "EEE": "http_status", "FFF": "null_body", "  ": "empty_symbol",
                       "GGG": "malformed_json"}


def test_news_rows_ids_and_defaults(spark):
    body = {"results": [
        {"id": "p1", "publisher": {"name": "Wire"}, "title": "T1", "published_utc": "2024-02-01T10:00:00Z",
         "insights": [{"sentiment": "Bearish"}]},
        {"title": None, "published_utc": "2024-02-02T10:00:00+00:00", "insights": []},
        "not an object",
    ]}
    df = responses(spark, [{"endpoint": "news", "ticker": "msft ", "body": json.dumps(body)},
                           {"endpoint": "news", "ticker": "X", "body": json.dumps({"status": "OK"})}])
    rows = sorted(landed.parse_news(df).collect(), key=lambda r: r["position"])
    assert [r["article_id"] for r in rows] == ["MSFT_news_0_p1", "MSFT_news_1_1", "MSFT_news_2_2"]
    assert rows[0]["sentiment"] == "Bearish" and rows[0]["publisher"] == "Wire"
    assert rows[1]["title"] == "Market Update" and rows[1]["sentiment"] == "bullish"
    assert rows[1]["published_utc"] == dt.datetime(2024, 2, 2, 10, 0)
    assert rows[2]["published_utc"] == T0.replace(tzinfo=None) and rows[2]["publisher"] == "MarketWatch"
    reasons = [r["reason"] for r in landed.reject_responses(df).collect()]
    assert reasons == ["no_results"]


def python_page_chains(pdf: pd.DataFrame) -> set[tuple]:
    pdf = pdf[(pdf.endpoint == "news") & (pdf.http_status == 200)].drop_duplicates("response_id")
    out = set()
    for req, g in pdf.groupby("request_id"):
        pages = {}
        for r in g.sort_values("response_id").itertuples():
            try:
                body = json.loads(r.body) if r.body is not None else None
            except ValueError:
                continue
            if not isinstance(body, dict):
                continue
            pages.setdefault(r.page_no, body)
        seq, page = 0, 1
        while page in pages:
            body = pages[page]
            results = body.get("results") if isinstance(body.get("results"), list) else []
            for pos, item in enumerate(results):
                pid = item.get("id") if isinstance(item, dict) else None
                out.add((req, page, pos, seq, None if pid is None else str(pid)))
                seq += 1
            cursor = body.get("next_cursor")
            if cursor is None or cursor == "":
                break
            page += 1
    return out


def test_flatten_pages_matches_python(spark, sf01, odd):
    for folder in (sf01, odd):
        expected = python_page_chains(read_table(spark, folder, "api_responses").toPandas())
        actual = {tuple(r) for r in Q.flatten_pages(spark, folder).collect()}
        assert actual == expected


def test_quote_fallback_marks_tickers_without_usable_response(spark):
    df = responses(spark, [
        {"ticker": "AAA", "body": json.dumps({"results": [{"c": 1.0}]}), "minute": 1},
        {"ticker": "aaa", "body": json.dumps({"results": [{"c": 2.0}]}), "minute": 5},
        {"ticker": "BBB", "body": "oops", "status": 500},
    ])
    rows = {r["ticker"]: r for r in landed.quote_fallback(df).collect()}
    assert rows["AAA"]["close_price"] == 2.0 and rows["AAA"]["api_status"] == "200_OK_LIVE"
    assert rows["BBB"]["api_status"] == "FALLBACK_SANDBOX" and rows["BBB"]["name"] == "BBB Corp"
    assert rows["BBB"]["volume"] == 15_000_000 and rows["BBB"]["fetched_at"] is None
