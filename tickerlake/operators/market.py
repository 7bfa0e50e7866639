"""Market views over current quotes and company reference data.

Every operator handles all tickers at once; company rows are matched on the
exact ticker, with a match flag so that "no company row" and "a row with a
null value" stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import print_fixed
from .indexing import with_row_index

# Screener defaults for a ticker without a company row.
SCREENER_MISSING = {"pe_ratio": 25.0, "market_cap": 1e11, "sector": "Tech"}
# Tickers listed first in the selector, in this order.
DEFAULT_TICKERS = ["NVDA", "AAPL", "MSFT", "AMZN", "GOOGL", "TSLA"]
# Display names used when a selectable ticker has no stored name.
FALLBACK_NAMES = {
    "NVDA": "NVIDIA Corporation",
    "AAPL": "Apple Inc.",
    "MSFT": "Microsoft Corporation",
    "AMZN": "Amazon.com Inc.",
    "GOOGL": "Alphabet Inc.",
    "TSLA": "Tesla Inc.",
    "META": "Meta Platforms Inc.",
    "AMD": "Advanced Micro Devices",
    "NFLX": "Netflix Inc.",
    "QQQ": "Invesco QQQ Trust",
    "SPY": "SPDR S&P 500 ETF",
    "VXUS": "Vanguard Total International Stock ETF",
}


def one_company_per_ticker(companies: DataFrame) -> DataFrame:
    """Companies with a ``_has_company`` flag, one row per ticker (latest ``updated_at`` wins)."""
    cols = [c for c in companies.columns if c != "ticker"]
    best = F.max(F.struct(F.col("updated_at").alias("_u"), *[F.col(c) for c in cols])).alias("_c")
    return (companies.groupBy("ticker").agg(best)
            .select("ticker", *[F.col(f"_c.{c}").alias(c) for c in cols])
            .withColumn("_has_company", F.lit(True)))


def _with_company(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    joined = quotes.join(one_company_per_ticker(companies), on="ticker", how="left")
    return joined.withColumn("_has_company", F.coalesce(F.col("_has_company"), F.lit(False)))


def screener(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """BUY / HOLD / SELL per ticker from its day change and P/E, the change rounded for display."""
    return rate_tickers(quotes, companies).withColumn("change_pct", F.round("change_pct", 2))


def rate_tickers(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """The screener's rows with the exact day change.

    BUY when change > 0 and P/E < 45; else HOLD when change >= -1%; else SELL.
    A missing company means P/E 25, cap 1e11 and sector Tech; a stored null
    P/E or cap reads as 0.
    """
    j = _with_company(quotes, companies)
    has = F.col("_has_company")
    pe = F.when(has, F.coalesce(F.col("pe_ratio"), F.lit(0.0))).otherwise(F.lit(SCREENER_MISSING["pe_ratio"]))
    cap = F.when(has, F.coalesce(F.col("market_cap"), F.lit(0.0))).otherwise(F.lit(SCREENER_MISSING["market_cap"]))
    sector = F.when(has, F.col("sector")).otherwise(F.lit(SCREENER_MISSING["sector"]))
    close = F.coalesce(F.col("close_price"), F.lit(0.0))
    open_ = F.coalesce(F.col("open_price"), F.lit(0.0))
    chg = F.when(open_ == 0, F.lit(0.0)).otherwise((close - open_) / open_ * F.lit(100.0))
    rating = (F.when((chg > 0) & (pe < 45), "BUY").when(chg >= -1, "HOLD").otherwise("SELL"))
    return j.select("ticker", sector.alias("sector"), close.alias("close_price"),
                    chg.alias("change_pct"), pe.alias("pe_ratio"),
                    F.round(cap / F.lit(1e9), 1).alias("market_cap_b"), rating.alias("rating"))


def ticker_snapshot(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Current quote with the company name, sector and P/E the assistant reports."""
    j = _with_company(quotes, companies)
    has = F.col("_has_company")
    return j.select(
        "ticker",
        F.when(has, F.col("name")).otherwise(F.col("ticker")).alias("name"),
        F.when(has, F.col("sector")).otherwise(F.lit("N/A")).alias("sector"),
        F.col("pe_ratio"),
        has.alias("has_company"),
        "close_price", "open_price", "high_price", "low_price", "volume", "snapshot_time",
    )


def company_profile(companies: DataFrame, description_chars: int = 180) -> DataFrame:
    """Profile card text: market cap in T or B, P/E with an 'x', shortened description."""
    cap = F.coalesce(F.col("market_cap"), F.lit(0.0))
    pe = F.coalesce(F.col("pe_ratio"), F.lit(0.0))
    cap_text = (F.when(cap > 1e11, F.concat(F.lit("$"), print_fixed(cap / F.lit(1e12), 2), F.lit("T")))
                .when(cap > 0, F.concat(F.lit("$"), print_fixed(cap / F.lit(1e9), 1), F.lit("B")))
                .otherwise(F.lit("N/A")))
    pe_text = F.when(pe > 0, F.concat(print_fixed(pe, 1), F.lit("x"))).otherwise(F.lit("N/A"))
    desc = F.coalesce(F.col("description"), F.lit(""))
    short = F.when(F.char_length(desc) > description_chars,
                   F.concat(F.substring(desc, 1, description_chars), F.lit("..."))).otherwise(desc)
    return companies.select("ticker", "name", "sector", "industry", cap_text.alias("market_cap_text"),
                            pe_text.alias("pe_text"), short.alias("description_short"))


def ticker_universe(spark: SparkSession, companies: DataFrame) -> DataFrame:
    """Selectable tickers: the default six in order, then all other company tickers ascending.

    ``name`` is the stored name when non-empty, else a known fallback name,
    else ``{ticker} Corp``.  Positions of the sorted tail are assigned with a
    distributed consecutive index, never on one partition.
    """
    defaults = spark.createDataFrame([(i + 1, t) for i, t in enumerate(DEFAULT_TICKERS)],
                                     "position int, ticker string")
    names = (companies.groupBy("ticker")
             .agg(F.max(F.when(F.col("name") != "", F.col("name"))).alias("stored")))
    others = (names.select("ticker")
              .join(defaults.select("ticker"), on="ticker", how="left_anti"))
    others = with_row_index(others, ["ticker"], "position", start=len(DEFAULT_TICKERS) + 1)
    listed = defaults.unionByName(others.select(F.col("position").cast("int"), "ticker"))
    fallback = F.lit(None).cast("string")
    for sym, name in FALLBACK_NAMES.items():
        fallback = F.when(F.col("ticker") == sym, F.lit(name)).otherwise(fallback)
    name = F.coalesce(F.col("stored"), fallback, F.concat("ticker", F.lit(" Corp")))
    return (listed.join(names, on="ticker", how="left")
            .select("position", "ticker", name.alias("name"))
            .withColumn("label", F.concat("ticker", F.lit(" — "), "name")))


def rank_within(df: DataFrame, keys: list[str], order: list, limit: int, name: str = "rank") -> DataFrame:
    """Keep the first ``limit`` rows per ``keys`` in ``order``, numbered from 1.

    ``row_number() <= limit`` lets Spark insert a partial group limit before
    the shuffle, so a key with many rows is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)


def sector_ratings(rated: DataFrame) -> DataFrame:
    """Per sector of ``rate_tickers`` rows: ticker count, BUY/HOLD/SELL counts and mean day change."""
    return rated.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(F.col("rating") == "BUY").alias("buy"),
        F.count_if(F.col("rating") == "HOLD").alias("hold"),
        F.count_if(F.col("rating") == "SELL").alias("sell"),
        F.avg("change_pct").alias("avg_change_pct"),
    )
