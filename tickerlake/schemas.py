"""Declared schemas of the stored tables and of the landed JSON bodies.

Tables are always read with these schemas, so a file with an extra or
drifting column can never change a job's output types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_DDL = {
    "api_responses": (
        "response_id bigint, ticker string, endpoint string, request_id string, page_no int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "price_snapshots": (
        "snapshot_id bigint, ticker string, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, snapshot_time timestamp"
    ),
    "companies": (
        "ticker string, name string, sector string, industry string, description string, "
        "market_cap double, pe_ratio double, dividend_yield double, updated_at timestamp"
    ),
    "company_updates": (
        "update_seq bigint, ticker string, name string, sector string, industry string, description string, "
        "market_cap double, pe_ratio double, dividend_yield double, received_at timestamp"
    ),
    "news_articles": (
        "article_id string, ticker string, title string, description string, article_url string, "
        "publisher string, author string, published_utc timestamp, sentiment string, "
        "sentiment_reasoning string, synced_at timestamp"
    ),
    "news_embeddings": (
        "embedding_id string, article_id string, ticker string, chunk_index int, chunk_text string, "
        "embedding array<float>, model_name string, created_at timestamp"
    ),
    "search_requests": (
        "query_id bigint, query_text string, ticker string, top_k int, query_embedding array<float>, "
        "requested_at timestamp"
    ),
    "watchlist_history": (
        "version int, watchlist_id string, ticker string, target_buy_price double, target_sell_price double, "
        "notes string, added_at timestamp"
    ),
    "watchlist_changes": (
        "change_seq bigint, watchlist_id string, ticker string, action string, target_buy_price double, "
        "target_sell_price double, notes string, submitted_at timestamp"
    ),
    "agent_prompts": "prompt_seq bigint, user_id string, watchlist_id string, ts timestamp, prompt string",
    "agent_tool_calls": (
        "call_id string, user_id string, tool_name string, parameters string, result_summary string, "
        "status string, execution_time_ms double, created_at timestamp"
    ),
    "research_notes": (
        "note_id string, user_id string, ticker string, title string, content string, tags array<string>, "
        "created_at timestamp"
    ),
    "users": "user_id string, username string, email string, created_at timestamp",
    "watchlists": "watchlist_id string, user_id string, name string, description string, created_at timestamp",
    "delete_requests": "request_seq bigint, entity string, entity_key string, requested_at timestamp",
    "analysis_reports": (
        "report_id string, user_id string, ticker string, recommendation string, summary string, "
        "bull_case string, bear_case string, generated_by string, created_at timestamp"
    ),
}

#: Watchlist rows without the version column: the shape every watchlist merge returns.
WATCHLIST_DDL = (
    "watchlist_id string, ticker string, target_buy_price double, target_sell_price double, "
    "notes string, added_at timestamp"
)

# Quote endpoint body.  Volume is read as double because providers write it as
# 8.9e7 at times; it is truncated to bigint afterwards.
QUOTE_BODY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("T", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.DoubleType()),
    ]))),
])

NEWS_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("publisher", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("homepage_url", T.StringType()),
    ])),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("published_utc", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("insights", T.ArrayType(T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_reasoning", T.StringType()),
    ]))),
])

NEWS_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("results", T.ArrayType(NEWS_ITEM)),
])
