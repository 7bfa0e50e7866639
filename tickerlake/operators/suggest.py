"""Suggest the tickers that mistyped symbols may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_ticker

#: Most typing errors in a symbol that still gets suggestions.
ERRORS = 2


def shortened(symbol: Column) -> Column:
    """All texts left when up to ``ERRORS`` characters are deleted from a symbol, each once."""
    found = level = F.array(symbol)
    for _ in range(ERRORS):
        level = F.array_distinct(F.flatten(F.transform(level, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))))
        found = F.array_union(found, level)
    return found


def suggest_tickers(symbols: DataFrame, companies: DataFrame) -> DataFrame:
    """For every symbol no company has, the companies at its smallest edit distance, up to two edits.

    ``symbols`` has a column ``ticker`` with symbols as typed; white space around them and case don't matter.  Two
    texts within two edits of each other have a text in common once up to two characters are deleted from each, so a
    join on such texts finds all pairs without comparing every symbol with every company.
    """
    known = companies.select("ticker", "name")
    longest = known.agg(F.max(F.length("ticker"))).first()[0] or 0
    typed = symbols.select(clean_ticker(F.col("ticker")).alias("symbol")).where(
        (F.col("symbol") != "") & (F.length("symbol") <= longest + ERRORS)).distinct()
    unknown = typed.join(known.select(F.col("ticker").alias("symbol")), "symbol", "left_anti")
    pairs = (unknown.select("symbol", F.explode(shortened(F.col("symbol"))).alias("key"))
             .join(known.select("ticker", F.explode(shortened(F.col("ticker"))).alias("key")), "key")
             .select("symbol", "ticker").distinct().withColumn("distance", F.levenshtein("symbol", "ticker"))
             .where(F.col("distance") <= ERRORS))
    nearest = pairs.groupBy("symbol").agg(F.min("distance").alias("distance"))
    return pairs.join(nearest, ["symbol", "distance"]).join(known, "ticker").select(
        "symbol", F.col("ticker").alias("suggestion"), "distance", "name")
