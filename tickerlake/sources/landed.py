"""Parsers of landed REST responses (quote and news endpoints) into typed bronze rows.

A landed response is one row of ``api_responses``: the requested symbol, the
endpoint, the HTTP status and the raw JSON body.  Bodies are parsed once into
Spark's VARIANT type (``try_parse_json``), which tells a JSON object apart
from truncated text, HTML, arrays or scalars, and lets every field be read and
cast on its own, so one malformed field or article never discards the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_ticker as clean_symbol

QUOTE_ENDPOINT = "aggs_prev"
NEWS_ENDPOINT = "news"
LIVE_STATUS = "200_OK_LIVE"

# Values a live quote takes when the payload lacks a field.
QUOTE_DEFAULTS = {"close_price": 150.0, "open_price": 148.5, "high_price": 152.0,
                  "low_price": 147.8, "volume": 10_500_000}
# Generic quote for a ticker with no usable response at all.
FALLBACK_QUOTE = {"close_price": 150.0, "open_price": 148.0, "high_price": 152.0,
                  "low_price": 147.0, "volume": 15_000_000}
FALLBACK_STATUS = "FALLBACK_SANDBOX"
# Values a news article takes when the payload lacks a field.
NEWS_DEFAULTS = {"title": "Market Update",
                 "description": "Financial analysis and earnings announcement.",
                 "article_url": "https://example.com/finance",
                 "publisher": "MarketWatch",
                 "sentiment": "bullish"}


def vget(v: Column, path: str, type_ddl: str) -> Column:
    return F.try_variant_get(v, path, type_ddl)


def with_body(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body), ``_is_object`` and ``_symbol`` (cleaned requested ticker).

    Responses that carry a parsed body already pass through, so a job can parse once and store the result.
    """
    if "_v" in responses.columns:
        return responses
    v = F.try_parse_json("body")
    return (responses
            .withColumn("_v", v)
            .withColumn("_is_object", vget(F.col("_v"), "$", "map<string,variant>").isNotNull())
            .withColumn("_symbol", clean_symbol(F.col("ticker"))))


def _usable(df: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("_is_object") & (F.col("_symbol") != "")


def parse_quotes(responses: DataFrame) -> DataFrame:
    """One typed bronze quote per usable quote response (``response_id`` counted once).

    Prices come from the first element of ``results``; an absent or null key,
    or a missing/empty ``results``, takes the default value.  The body's own
    ticker and time are ignored: ``timestamp`` is the fetch time.
    """
    parsed = with_body(responses.filter(F.col("endpoint") == QUOTE_ENDPOINT))
    first = F.try_element_at(vget(F.col("_v"), "$.results", "array<variant>"), F.lit(1))
    field = {"close_price": "c", "open_price": "o", "high_price": "h", "low_price": "l"}
    cols = [F.coalesce(vget(first, f"$.{k}", "double"), F.lit(QUOTE_DEFAULTS[name])).alias(name)
            for name, k in field.items()]
    # A volume too large for the column takes the default, like an absent one.
    volume = F.coalesce(vget(first, "$.v", "double").try_cast("bigint"), F.lit(QUOTE_DEFAULTS["volume"]).cast("bigint"))
    return (parsed.filter(_usable(parsed))
            .select("response_id", F.col("_symbol").alias("ticker"), *cols, volume.alias("volume"),
                    F.col("fetched_at").alias("timestamp"), F.lit(LIVE_STATUS).alias("api_status"))
            .dropDuplicates(["response_id"]))


def parse_instant(col: Column) -> Column:
    """ISO 8601 text with ``Z`` or an offset, as an instant; null when unparsable."""
    return F.try_to_timestamp(col)


def parse_news(responses: DataFrame) -> DataFrame:
    """The articles of :func:`news_rows`, each response counted once."""
    return news_rows(responses).dropDuplicates(["response_id", "position"])


def news_rows(responses: DataFrame) -> DataFrame:
    """One bronze article per element of ``results`` of each usable news response, landed copies included.

    ``article_id`` is ``{ticker}_news_{position}_{provider id or position}``.
    Each field falls back to its default independently, and an element that
    is not an object still yields a row of defaults.
    """
    parsed = with_body(responses.filter(F.col("endpoint") == NEWS_ENDPOINT))
    results = vget(F.col("_v"), "$.results", "array<variant>")
    usable = (parsed.filter(_usable(parsed) & results.isNotNull())
              .select("response_id", "_symbol", "fetched_at",
                      F.posexplode(results).alias("position", "_e")))
    e = F.col("_e")

    def text(path: str, default: str | None = None) -> Column:
        value = vget(e, path, "string")
        return F.coalesce(value, F.lit(default)) if default is not None else value

    provider_id = text("$.id")
    sentiment = F.try_element_at(vget(e, "$.insights", "array<variant>"), F.lit(1))
    published = parse_instant(text("$.published_utc"))
    pos = F.col("position").cast("string")
    return (usable.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.concat(F.col("_symbol"), F.lit("_news_"), pos, F.lit("_"),
                 F.coalesce(provider_id, pos)).alias("article_id"),
        provider_id.alias("provider_id"),
        F.col("_symbol").alias("ticker"),
        text("$.title", NEWS_DEFAULTS["title"]).alias("title"),
        text("$.description", NEWS_DEFAULTS["description"]).alias("description"),
        text("$.article_url", NEWS_DEFAULTS["article_url"]).alias("article_url"),
        text("$.publisher.name", NEWS_DEFAULTS["publisher"]).alias("publisher"),
        F.coalesce(published, F.col("fetched_at")).alias("published_utc"),
        F.coalesce(vget(sentiment, "$.sentiment", "string"),
                   F.lit(NEWS_DEFAULTS["sentiment"])).alias("sentiment"),
        F.lit(LIVE_STATUS).alias("api_status"),
        "fetched_at",
    ))


def reject_responses(responses: DataFrame) -> DataFrame:
    """Every landed response the bronze job cannot use, with the first failing test.

    Tests in order: ``http_status`` (not 200), ``null_body``, ``malformed_json``
    (not a JSON object), ``empty_symbol``, and ``no_results`` for a news body
    without a ``results`` array.
    """
    parsed = with_body(responses)
    results = vget(F.col("_v"), "$.results", "array<variant>")
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(F.col("body").isNull(), "null_body")
              .when(~F.col("_is_object"), "malformed_json")
              .when(F.col("_symbol") == "", "empty_symbol")
              .when((F.col("endpoint") == NEWS_ENDPOINT) & results.isNull(), "no_results"))
    return (parsed.select("response_id", "endpoint", "ticker", "http_status", "fetched_at",
                          reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["response_id"]))


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Items of each paginated news request, following its pages from page 1.

    A chain stops after the first page whose ``next_cursor`` is absent, null or
    empty, and at the first missing page number.  When one page landed twice
    under different responses, the smaller ``response_id`` is used.  The page
    chain is resolved on a one-row-per-page table; items are then joined back.
    """
    parsed = with_body(responses.filter(
        (F.col("endpoint") == NEWS_ENDPOINT) & (F.col("http_status") == 200)))
    parsed = parsed.filter(F.col("_is_object"))
    results = vget(F.col("_v"), "$.results", "array<variant>")
    cursor = vget(F.col("_v"), "$.next_cursor", "string")
    pages = (parsed.select("response_id", "request_id", "page_no",
                           (cursor.isNull() | (cursor == "")).alias("last_page"),
                           F.when(results.isNull(), 0).otherwise(F.size(results)).alias("n_items")))
    # One response per (request, page): the smallest response_id.
    best = (pages.groupBy("request_id", "page_no")
            .agg(F.min(F.struct("response_id", "last_page", "n_items")).alias("p"))
            .select("request_id", "page_no", "p.*"))
    w = Window.partitionBy("request_id").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    chain = (best
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_ended_before", F.coalesce(
                 F.max(F.col("last_page").cast("int")).over(before), F.lit(0)))
             .withColumn("_offset", F.coalesce(F.sum("n_items").over(before), F.lit(0)))
             .filter((F.col("page_no") == F.col("_rn")) & (F.col("_ended_before") == 0))
             .select("response_id", "request_id", "page_no", "_offset"))
    items = parsed.select("response_id", F.posexplode(results).alias("position", "_e"))
    return (chain.join(items.dropDuplicates(["response_id", "position"]), on="response_id", how="inner")
            .select("request_id", "page_no", F.col("position").cast("int").alias("position"),
                    (F.col("_offset") + F.col("position")).cast("int").alias("item_seq"),
                    vget(F.col("_e"), "$.id", "string").alias("provider_id")))


def api_call_telemetry(responses: DataFrame) -> DataFrame:
    """Per endpoint: distinct calls, 200s, 429s, latest fetch time and the latest call's status."""
    calls = responses.select("response_id", "endpoint", "http_status", "fetched_at").dropDuplicates(["response_id"])
    return calls.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("http_status") == 200).alias("status_200"),
        F.count_if(F.col("http_status") == 429).alias("rate_limits_hit"),
        F.max(F.struct("fetched_at", "response_id", "http_status")).http_status.alias("last_status"),
        F.max("fetched_at").alias("last_call_at"),
    )


def quote_fallback(responses: DataFrame) -> DataFrame:
    """Current quote per requested ticker from its latest usable response, else the generic quote.

    Live rows carry ``api_status`` 200_OK_LIVE and their fetch time; fallback
    rows carry FALLBACK_SANDBOX, a null fetch time, ``{ticker} Corp`` and sector General.
    """
    quotes = responses.filter(F.col("endpoint") == QUOTE_ENDPOINT)
    requested = (quotes.select(clean_symbol(F.col("ticker")).alias("ticker"))
                 .filter(F.col("ticker") != "").distinct())
    live = (parse_quotes(responses)
            .groupBy("ticker")
            .agg(F.max(F.struct(F.col("timestamp").alias("fetched_at"), "response_id", "close_price",
                                "open_price", "high_price", "low_price", "volume")).alias("q")))
    j = requested.join(live, on="ticker", how="left")
    has = F.col("q").isNotNull()

    def pick(name: str, cast: str = "double") -> Column:
        return F.when(has, F.col(f"q.{name}")).otherwise(F.lit(FALLBACK_QUOTE[name]).cast(cast)).alias(name)

    return j.select(
        "ticker", pick("close_price"), pick("open_price"), pick("high_price"), pick("low_price"),
        pick("volume", "bigint"),
        F.when(has, F.lit(LIVE_STATUS)).otherwise(F.lit(FALLBACK_STATUS)).alias("api_status"),
        F.col("q.fetched_at").alias("fetched_at"),
        F.when(has, F.lit(None).cast("string")).otherwise(F.concat("ticker", F.lit(" Corp"))).alias("name"),
        F.when(has, F.lit(None).cast("string")).otherwise(F.lit("General")).alias("sector"),
    )
