"""Stored-news operators: newest lists, sentiment, document text, chunks and display values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fmt_date, fmt_short_ts, or_dash, sentiment_label, utc_date
from .market import rank_within


def newest_first() -> list:
    """Article order of the news lists: publish time descending (null times first), then id."""
    return [F.col("published_utc").desc_nulls_first(), F.col("article_id").asc()]

CHUNK_SIZE = 300
CHUNK_OVERLAP = 50


def news_by_ticker(articles: DataFrame, limit: int = 15) -> DataFrame:
    """The ``limit`` newest articles of every ticker (null times first, then article_id)."""
    return (rank_within(articles, ["ticker"], newest_first(), limit)
            .select("ticker", F.col("rank").cast("int").alias("rank"), "article_id", "title", "publisher",
                    "sentiment", "published_utc"))


def news_global(articles: DataFrame, limit: int = 25) -> DataFrame:
    """The ``limit`` newest articles overall (a distributed top-k, then numbered)."""
    top = articles.orderBy(*newest_first()).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
            .select("rank", "article_id", "ticker", "title", "publisher", "published_utc"))


def sentiment_labels(articles: DataFrame) -> DataFrame:
    """Each article's free-form sentiment mapped to BULLISH, BEARISH or NEUTRAL."""
    return articles.select("article_id", "ticker", "sentiment", sentiment_label(F.col("sentiment")).alias("label"))


def ticker_sentiment_counts(articles: DataFrame) -> DataFrame:
    """Per ticker: bullish, bearish and neutral article counts (each article_id once)."""
    labelled = sentiment_labels(articles.dropDuplicates(["article_id"]))
    return labelled.groupBy("ticker").agg(
        F.count_if(F.col("label") == "BULLISH").alias("bullish"),
        F.count_if(F.col("label") == "BEARISH").alias("bearish"),
        F.count_if(F.col("label") == "NEUTRAL").alias("neutral"),
        F.count(F.lit(1)).alias("articles"),
    )


def compose_text(articles: DataFrame) -> DataFrame:
    """Labelled document text per article; null fields become empty strings."""
    def part(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    full = F.concat(F.lit("Ticker: "), part("ticker"), F.lit(" | Publisher: "), part("publisher"),
                    F.lit(" | Title: "), part("title"), F.lit(" | Analysis: "), part("description"),
                    F.lit(" "), part("sentiment_reasoning"))
    return (articles.select("article_id", "ticker", full.alias("full_text"))
            .withColumn("n_chars", F.char_length("full_text").cast("int")))


def chunk_text(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               text_col: str = "full_text") -> DataFrame:
    """Overlapping chunks of ``text_col`` (code points): one chunk at every multiple of the stride.

    An empty text gives none; a text of at most ``size`` gives itself.  Adds
    ``chunk_index``, ``chunk_text``, ``total_chunks`` and ``embedding_id``.
    """
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    stride = size - overlap
    n = F.char_length(F.col(text_col))
    total = (F.when(F.col(text_col).isNull() | (n == 0), F.lit(0))
             .when(n <= size, F.lit(1))
             .otherwise(F.ceil(n / F.lit(stride)))).cast("int")
    starts = F.when(F.col("_total") > 0, F.sequence(F.lit(0), F.col("_total") - 1)).otherwise(
        F.array().cast("array<int>"))
    exploded = (docs.withColumn("_total", total)
                .select("*", F.posexplode(starts).alias("chunk_index", "_k")))
    return exploded.select(
        "article_id",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.concat(F.lit("emb_"), F.col("article_id"), F.lit("_"), F.col("chunk_index").cast("string")).alias("embedding_id"),
        "ticker",
        F.expr(f"substring({text_col}, _k * {stride} + 1, {size})").alias("chunk_text"),
        F.col("_total").alias("total_chunks"),
    )


def article_chunks(articles: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Compose each article's document text and split it into chunks."""
    return chunk_text(compose_text(articles), size, overlap)


def clean_values(articles: DataFrame) -> DataFrame:
    """Null-safe display values: publish date, sync time, author and sentiment."""
    return articles.select(
        "article_id",
        fmt_date(F.col("published_utc")).alias("published_date"),
        fmt_short_ts(F.col("synced_at")).alias("synced_text"),
        or_dash(F.col("author")).alias("author_text"),
        or_dash(F.col("sentiment")).alias("sentiment_text"),
    )


def recent_records(notes: DataFrame, calls: DataFrame, note_limit: int = 6, call_limit: int = 10) -> DataFrame:
    """Per user, the newest research notes and tool calls (top-k per user, ties by id)."""
    n = rank_within(notes, ["user_id"], [F.col("created_at").desc(), F.col("note_id").asc()], note_limit)
    c = rank_within(calls, ["user_id"], [F.col("created_at").desc(), F.col("call_id").asc()], call_limit)
    return (n.select("user_id", F.lit("research_notes").alias("source"), F.col("rank").cast("int").alias("rank"),
                     F.col("note_id").alias("record_id"), "created_at", F.col("title").alias("label"))
            .unionByName(c.select("user_id", F.lit("agent_tool_calls").alias("source"),
                                  F.col("rank").cast("int").alias("rank"), F.col("call_id").alias("record_id"),
                                  "created_at", F.col("tool_name").alias("label"))))


def dedupe_articles(articles: DataFrame, embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one copy of each provider article per ticker; return the articles and the chunks that stay.

    An id ``{ticker}_news_{position}_{provider id}`` names the provider's article; of its copies the one synced last
    stays, ties going to the smallest id.  Articles with ids of another form all stay.
    """
    head = F.concat(F.col("ticker"), F.lit("_news_"))
    rest = F.when(F.startswith("article_id", head), F.substring("article_id", F.length(head) + 1, F.length("article_id")))
    provider = F.regexp_extract(rest, r"(?s)^[0-9]+_(.+)$", 1)
    copies = (articles.select("ticker", "article_id", "synced_at", provider.alias("provider"))
              .filter((F.col("provider") != "")))
    newest = copies.groupBy("ticker", "provider").agg(F.max("synced_at").alias("synced_at"))
    best = copies.join(newest, on=["ticker", "provider", "synced_at"], how="left_semi").groupBy("ticker", "provider") \
        .agg(F.min("article_id").alias("article_id"))
    dropped = copies.join(best, on="article_id", how="left_anti").select("article_id")
    return (articles.join(dropped, on="article_id", how="left_anti").select(articles.columns),
            embeddings.join(dropped, on="article_id", how="left_anti").select(embeddings.columns))


def recent_reports(reports: DataFrame, limit: int = 6) -> DataFrame:
    """Per user, the newest analysis reports, ties by id."""
    ranked = rank_within(reports, ["user_id"], [F.col("created_at").desc(), F.col("report_id").asc()], limit)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "report_id", "ticker", "recommendation",
                         "summary", "bull_case", "bear_case", "created_at")


def render_report_briefs(reports: DataFrame) -> DataFrame:
    """A downloadable Markdown document per analysis report, dated by UTC day; a missing case shows as a dash."""
    def section(title: str, body: Column) -> list[Column]:
        return [F.lit(f"\n## {title}\n"), body, F.lit("\n")]

    markdown = F.concat(
        F.lit("# Investment Analysis Report — "), "ticker",
        F.lit("\n**Recommendation**: "), "recommendation",
        F.lit("\n**Date**: "), utc_date(F.col("created_at")).cast("string"), F.lit("\n"),
        *section("Executive Summary", F.col("summary")),
        *section("Bull Case", F.coalesce("bull_case", F.lit("—"))),
        *section("Bear Case", F.coalesce("bear_case", F.lit("—"))))
    return reports.select("report_id", F.concat(F.lit("AI_Report_"), "ticker", F.lit(".md")).alias("file_name"),
                          markdown.alias("markdown"))


def export_search_notes(notes: DataFrame, requests: DataFrame, hits: DataFrame) -> DataFrame:
    """``notes`` plus one note per search hit; hits already saved are not added again."""
    new = hits.join(requests.select("query_id", "requested_at"), on="query_id", how="inner").select(
        F.concat_ws("_", F.lit("note"), F.col("query_id").cast("string"), "embedding_id").alias("note_id"),
        F.lit("default_user").alias("user_id"), "ticker",
        F.concat(F.lit("RAG: "), F.substring("title", 1, 50)).alias("title"),
        F.substring("chunk_text", 1, 400).alias("content"),
        F.array(F.lit("RAG"), F.lit("AI_Export")).alias("tags"),
        F.col("requested_at").alias("created_at"))
    new = new.join(notes.select("note_id"), on="note_id", how="left_anti")
    return notes.unionByName(new.select(notes.columns))


def render_briefs(notes: DataFrame) -> DataFrame:
    """A downloadable Markdown brief per research note, with its file name."""
    nl = F.lit("\n")
    ticker = or_dash(F.col("ticker"))
    md = F.concat(F.lit("# Research Brief — "), ticker, nl,
                  F.lit("**Title**: "), or_dash(F.col("title")), nl,
                  F.lit("**Date**: "), fmt_short_ts(F.col("created_at")), nl, nl,
                  F.lit("## Content"), nl, or_dash(F.col("content")), nl)
    return notes.select("note_id", F.concat(F.lit("Research_Brief_"), ticker, F.lit(".md")).alias("file_name"),
                        md.alias("markdown"))


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Per ticker and UTC publish day: bullish, bearish and neutral article counts (each article once)."""
    labelled = (articles.dropDuplicates(["article_id"]).filter(F.col("published_utc").isNotNull())
                .withColumn("day", utc_date(F.col("published_utc")))
                .withColumn("label", sentiment_label(F.col("sentiment"))))
    return labelled.groupBy("ticker", "day").agg(
        F.count_if(F.col("label") == "BULLISH").alias("bullish"),
        F.count_if(F.col("label") == "BEARISH").alias("bearish"),
        F.count_if(F.col("label") == "NEUTRAL").alias("neutral"),
    )
