"""How prices moved across the publication of news."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import sentiment_label
from .series import DEFAULT_SPLIT_ROWS, carry_both_ways


def news_impact(articles: DataFrame, prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The quotes around each article's publication, and the change between them in percent.

    Quotes and articles of a ticker are sorted together once, so that each article sees the last quote at or before
    its ``published_utc`` and the first later one.  Articles that lack either, or a publish time, are left out.
    """
    quotes = prices.select("ticker", F.col("snapshot_time").alias("_at"), F.lit(0).alias("_kind"),
                           F.col("snapshot_id").cast("string").alias("_id"),
                           F.col("snapshot_id").alias("_number"),
                           F.struct(F.col("snapshot_time").alias("time"), F.col("close_price").alias("close")).alias("_quote"))
    news = articles.where("published_utc is not null").select(
        "ticker", F.col("published_utc").alias("_at"), F.lit(1).alias("_kind"), F.col("article_id").alias("_id"),
        F.lit(0).cast("bigint").alias("_number"), sentiment_label(F.col("sentiment")).alias("label"))
    both = carry_both_ways(quotes.unionByName(news, allowMissingColumns=True), "ticker",
                           ["_at", "_kind", "_number", "_id"], "_quote", "_before", "_after", split_rows)
    before, after = F.col("_before.close"), F.col("_after.close")
    return both.where("_kind = 1 and _before is not null and _after is not null").select(
        F.col("_id").alias("article_id"), "ticker", "label", F.col("_at").alias("published_utc"),
        F.col("_before.time").alias("time_before"), before.alias("close_before"),
        F.col("_after.time").alias("time_after"), after.alias("close_after"),
        F.when(before != 0, (after - before) / before * 100).alias("move_pct"))


def label_moves(impact: DataFrame) -> DataFrame:
    """Number of articles and mean move for each sentiment label."""
    return impact.groupBy("label").agg(F.count("*").alias("articles"), F.avg("move_pct").alias("mean_move_pct"))
