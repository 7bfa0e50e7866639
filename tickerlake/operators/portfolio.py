"""Figures about whole watchlists, held as equally weighted portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .news import ticker_sentiment_counts
from .prices import daily_returns


def portfolio_health(watchlist: DataFrame, prices: DataFrame, articles: DataFrame,
                     start_value: float = 10_000.0) -> DataFrame:
    """Size, compounded value, volatility, beta and share of bullish news of every watchlist.

    A watchlist's daily return is the mean over its tickers, the market's the mean over all tickers with a return that
    day.  Volatility is the sample standard deviation of the daily returns; beta their covariance with the market's by
    the market's variance, both over the watchlist's own days.  Both are null below two days, beta also when the
    market did not vary.  Only sums of each series are kept, so no history is gathered in one place.
    """
    returns = daily_returns(prices)
    market = returns.groupBy("day").agg(F.avg("r").alias("m"))
    members = watchlist.select("watchlist_id", "ticker").dropDuplicates()
    daily = (members.join(returns, "ticker").groupBy("watchlist_id", "day").agg(F.avg("r").alias("r"))
             .join(market, "day"))
    spread = F.var_samp("m")
    figures = daily.groupBy("watchlist_id").agg(
        F.count("*").alias("return_days"), (F.lit(start_value) * F.product(1 + F.col("r"))).alias("final_equity"),
        F.when(F.count("*") > 1, F.stddev_samp("r")).alias("volatility"),
        F.when((F.count("*") > 1) & (spread > 0), F.covar_samp("r", "m") / spread).alias("beta"))
    news = ticker_sentiment_counts(articles).select("ticker", "bullish", "articles")
    held = members.join(news, "ticker", "left").groupBy("watchlist_id").agg(
        F.count("*").alias("assets"),
        F.when(F.sum("articles") > 0, 100 * F.sum("bullish") / F.sum("articles")).alias("bullish_pct"))
    return held.join(figures, "watchlist_id", "left").select(
        "watchlist_id", "assets", F.coalesce("return_days", F.lit(0).cast("bigint")).alias("return_days"),
        F.coalesce("final_equity", F.lit(start_value)).alias("final_equity"), "volatility", "beta", "bullish_pct")
