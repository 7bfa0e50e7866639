"""Watchlist command replay, assistant prompt rules and merges against sequential Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake import queries as Q
from tickerlake.operators import merge as G
from tickerlake.operators import watchlist as W
from tickerlake.sources.tables import read_table

from .compare import assert_same_rows

KNOWN = ["AAPL", "NVDA", "MSFT", "AMZN", "GOOGL", "TSLA", "META", "AMD", "INTC", "NFLX"]
STOP = {"ADD", "THE", "FOR", "BUY", "SELL", "HOLD", "SHOW", "NOTE", "RAG", "NEWS", "WITH", "THIS", "MY", "AND",
        "CAN", "GET"}
WORD = r"[^\W]"


def py_tickers(prompt: str) -> list[str]:
    known = [t for t in KNOWN if re.search(rf"(?<!{WORD}){t}(?!{WORD})", prompt, re.IGNORECASE)]
    if known:
        return known
    return [w for w in re.findall(rf"(?<!{WORD})([A-Z]{{2,5}})(?!{WORD})", prompt) if w not in STOP]


def py_route(prompt: str) -> tuple[str, str | None]:
    p = prompt.lower()
    ts = py_tickers(prompt)
    t = ts[0] if ts else None
    if "add" in p and ("watchlist" in p or "portfolio" in p or t):
        return "add", t or "NVDA"
    if "remove" in p and ("watchlist" in p or t):
        return "remove", t or "AAPL"
    if "show" in p and ("watchlist" in p or "portfolio" in p):
        return "show", t
    if "note" in p or ("save" in p and "research" in p):
        return "note", t or "NVDA"
    if "report" in p or "recommend" in p or "analyze" in p:
        return "report", t or "NVDA"
    if any(w in p for w in ("news", "search", "rag", "why", "explain", "about")):
        return "search", t
    return "overview", t or "NVDA"


def py_target(prompt: str):
    m = re.search(r"([0-9]+(?:\.[0-9]+)?)", prompt)
    return float(m.group(1)) if m else None


def py_statuses(current: pd.DataFrame, cmds: list[dict]) -> dict:
    present = {(r.watchlist_id, r.ticker) for r in current.itertuples()}
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        key = (c["watchlist_id"], c["ticker"])
        ok = c["action"] == "add" or key in present
        out[c["seq"]] = "SUCCESS" if ok else "NOT_FOUND"
        if c["action"] == "add":
            present.add(key)
        elif c["action"] == "remove":
            present.discard(key)
    return out


def py_replay(current: pd.DataFrame, cmds: list[dict]) -> dict:
    state = {(r.watchlist_id, r.ticker): dict(target_buy_price=r.target_buy_price,
                                              target_sell_price=r.target_sell_price, notes=r.notes,
                                              added_at=r.added_at) for r in current.itertuples()}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        key = (c["watchlist_id"], c["ticker"])
        if c["action"] == "add":
            row = state.get(key)
            vals = dict(target_buy_price=c["target_buy_price"], target_sell_price=c["target_sell_price"],
                        notes=c["notes"])
            if row is None:
                state[key] = dict(vals, added_at=c["at"])
            else:
                row.update(vals)
        elif c["action"] == "edit" and key in state:
            state[key].update(target_buy_price=0.0 if _na(c["target_buy_price"]) else c["target_buy_price"],
                              target_sell_price=0.0 if _na(c["target_sell_price"]) else c["target_sell_price"],
                              notes="" if _na(c["notes"]) else c["notes"])
        elif c["action"] == "remove":
            state.pop(key, None)
    return state


def _na(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def _state_frame(state: dict) -> pd.DataFrame:
    return pd.DataFrame([dict(watchlist_id=k[0], ticker=k[1], **v) for k, v in state.items()],
                        columns=W.WATCHLIST_COLS)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_apply_watchlist_changes_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    current = W.current_watchlist(read_table(spark, folder, "watchlist_history"))
    cmds = [r.asDict() for r in W.watchlist_commands(read_table(spark, folder, "watchlist_changes")).collect()]
    expected = _state_frame(py_replay(current.toPandas(), cmds))
    assert_same_rows(Q.apply_watchlist_changes(spark, folder).toPandas(), expected)
    got = {r["seq"]: r["status"] for r in W.command_statuses(current, W.watchlist_commands(
        read_table(spark, folder, "watchlist_changes"))).collect()}
    assert got == py_statuses(current.toPandas(), cmds)
    split = {r["seq"]: r["status"] for r in W.command_statuses(current, W.watchlist_commands(
        read_table(spark, folder, "watchlist_changes")), split_rows=1).collect()}
    assert split == got


def test_upsert_and_insert_are_idempotent(spark, sf01):
    current = W.current_watchlist(read_table(spark, sf01, "watchlist_history"))
    changes = read_table(spark, sf01, "watchlist_changes")
    once = W.upsert_watchlist(current, changes)
    twice = W.upsert_watchlist(once, changes)
    assert_same_rows(twice.toPandas(), once.toPandas())
    companies = read_table(spark, sf01, "companies")
    c1 = G.insert_if_absent(companies, changes)
    assert_same_rows(G.insert_if_absent(c1, changes).toPandas(), c1.toPandas())
    u1 = G.upsert_companies(companies, read_table(spark, sf01, "company_updates"))
    assert_same_rows(G.upsert_companies(u1, read_table(spark, sf01, "company_updates")).toPandas(), u1.toPandas())


def test_add_then_remove_then_add(spark):
    # Watchlist rows and edits made up for the test.
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    current = spark.createDataFrame([("w", "NVDA", 1.0, 2.0, "n", t[0])],
                                    "watchlist_id string, ticker string, target_buy_price double, "
                                    "target_sell_price double, notes string, added_at timestamp")
    changes = spark.createDataFrame(
        [(1, "w", " nvda", "add", 120.0, None, None, t[1]), (2, "w", "NVDA", "remove", None, None, None, t[2]),
         (3, "w", "NVDA", "add", 130.0, 150.0, "x", t[3]), (4, "w", "NVDA", "edit", None, None, None, t[4]),
         (5, "w", "AAPL", "remove", None, None, None, t[4])],
        "change_seq bigint, watchlist_id string, ticker string, action string, target_buy_price double, "
        "target_sell_price double, notes string, submitted_at timestamp")
    out = W.apply_watchlist_changes(current, changes).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["target_buy_price"], r["target_sell_price"], r["notes"], r["added_at"]) == (0.0, 0.0, "", t[3])
    statuses = {s["seq"]: s["status"] for s in W.command_statuses(current, W.watchlist_commands(changes)).collect()}
    assert statuses == {1: "SUCCESS", 2: "SUCCESS", 3: "SUCCESS", 4: "SUCCESS", 5: "NOT_FOUND"}


def py_upsert_news(stored: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    rows = {r.article_id: r._asdict() for r in stored.itertuples(index=False)}
    for r in batch.sort_values(["fetched_at", "response_id", "position"]).itertuples(index=False):
        if r.article_id not in rows:
            rows[r.article_id] = dict(article_id=r.article_id, ticker=r.ticker, title=r.title,
                                      description=r.description, article_url=r.article_url, publisher=r.publisher,
                                      author=None, published_utc=r.published_utc, sentiment=r.sentiment,
                                      sentiment_reasoning="Extracted via NLP pipeline.", synced_at=r.fetched_at)
        else:
            rows[r.article_id].update(title=r.title, description=r.description, sentiment=r.sentiment,
                                      synced_at=r.fetched_at)
    return pd.DataFrame(list(rows.values()), columns=list(stored.columns))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_upsert_news_matches_sequential_merge(spark, request, which):
    from tickerlake.sources import landed
    folder = request.getfixturevalue(which)
    stored = read_table(spark, folder, "news_articles").toPandas().drop_duplicates("article_id")
    batch = landed.parse_news(read_table(spark, folder, "api_responses")).toPandas()
    expected = py_upsert_news(stored, batch)
    actual = G.upsert_news(spark.createDataFrame(stored, read_table(spark, folder, "news_articles").schema),
                           spark.createDataFrame(batch)).toPandas()
    assert_same_rows(actual, expected)


def test_cascade_delete_removes_dependants_and_is_idempotent(spark, sf01):
    from tickerlake.operators.integrity import cascade_delete
    tables = Q.cascade_tables(spark, sf01)
    hot = (read_table(spark, sf01, "news_articles").groupBy("ticker").count()
           .orderBy(F.desc("count"), "ticker").limit(2).select("ticker"))
    nxt, report = cascade_delete(tables, hot)
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["news_articles"]["rows_removed"] > 0 and rows["news_embeddings"]["rows_removed"] >= 0
    for r in rows.values():
        assert r["rows_before"] - r["rows_removed"] == r["rows_after"] == nxt[r["table_name"]].count()
    names = [r["ticker"] for r in hot.collect()]
    _, again = cascade_delete(nxt, names)
    assert all(r["rows_removed"] == 0 for r in again.collect())
    kept_articles = nxt["news_articles"].select("article_id")
    orphan = nxt["news_embeddings"].join(
        read_table(spark, sf01, "news_articles").filter(F.col("ticker").isin(names)).select("article_id"),
        "article_id", "left_semi")
    assert orphan.count() == 0 and kept_articles.count() > 0
