"""Store integrity: row counts, declared-rule violations and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Primary keys of the stored tables.
PRIMARY_KEYS = {
    "companies": ["ticker"],
    "news_articles": ["article_id"],
    "news_embeddings": ["embedding_id"],
    "research_notes": ["note_id"],
    "agent_tool_calls": ["call_id"],
    "price_snapshots": ["snapshot_id"],
    "watchlist_history": ["version", "watchlist_id", "ticker"],
}
#: Columns that must not be null.
NOT_NULL = {
    "price_snapshots": ["close_price"],
    "news_articles": ["title"],
    "news_embeddings": ["chunk_text", "embedding"],
    "companies": ["name"],
}


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_text(cols: Sequence[str]):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _violation(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), F.col("value"), F.col("rows"))


def primary_key_violations(table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
           .withColumn("value", _key_text(keys)))
    return _violation(dup, table, "primary_key", ",".join(keys))


def not_null_violations(table: str, df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    bad = (df.filter(F.col(column).isNull()).withColumn("value", _key_text(keys))
           .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
    return _violation(bad, table, "not_null", column)


def foreign_key_violations(table: str, df: DataFrame, column: str, parent: DataFrame,
                           parent_column: str) -> DataFrame:
    """Child values missing from the parent; the child is reduced per value before the anti join."""
    per_value = (df.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    missing = per_value.join(keys, on=column, how="left_anti").withColumn("value", F.col(column))
    return _violation(missing, table, "foreign_key", column)


def check_constraints(tables: Mapping[str, DataFrame], current_watchlist: DataFrame) -> DataFrame:
    """Rows breaking the declared primary-key, not-null and reference rules, one row per offending value."""
    parts = [primary_key_violations(t, tables[t], keys) for t, keys in PRIMARY_KEYS.items()]
    for t, cols in NOT_NULL.items():
        parts += [not_null_violations(t, tables[t], c, PRIMARY_KEYS[t]) for c in cols]
    companies = tables["companies"]
    for t in ("price_snapshots", "news_articles", "research_notes"):
        parts.append(foreign_key_violations(t, tables[t], "ticker", companies, "ticker"))
    parts.append(foreign_key_violations("watchlist_history", current_watchlist, "ticker", companies, "ticker"))
    parts.append(foreign_key_violations("news_embeddings", tables["news_embeddings"], "article_id",
                                        tables["news_articles"], "article_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CASCADE_TABLES = ["companies", "price_snapshots", "news_articles", "news_embeddings", "watchlist",
                  "research_notes", "analysis_reports"]


def cascade_delete(tables: Mapping[str, DataFrame],
                   tickers: DataFrame | Sequence[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``tickers`` and every dependent row; return the next tables and a loss report.

    ``tables`` holds companies, price_snapshots, news_articles, news_embeddings,
    watchlist (current rows), research_notes and, if wanted, analysis_reports.  ``tickers`` is a DataFrame
    with a ``ticker`` column (matched exactly, joined like any table) or a
    short list.  Chunk vectors go with their removed article, whatever their
    own ticker column says.
    """
    if isinstance(tickers, DataFrame):
        gone = tickers.select("ticker").distinct().withColumn("_removed", F.lit(True))
    else:
        spark = tables["companies"].sparkSession
        gone = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)], "ticker string") \
            .withColumn("_removed", F.lit(True))
    flags: dict[str, DataFrame] = {}
    for t in tables.keys() - {"news_embeddings"}:
        flags[t] = (tables[t].join(gone, on="ticker", how="left")
                    .withColumn("_removed", F.coalesce(F.col("_removed"), F.lit(False))))
    removed_articles = (flags["news_articles"].filter("_removed").select("article_id").distinct()
                        .withColumn("_removed", F.lit(True)))
    flags["news_embeddings"] = (tables["news_embeddings"].join(removed_articles, on="article_id", how="left")
                                .withColumn("_removed", F.coalesce(F.col("_removed"), F.lit(False))))
    nxt: dict[str, DataFrame] = {}
    reports = []
    for t in [t for t in CASCADE_TABLES if t in tables]:
        f = flags[t]
        nxt[t] = f.filter(~F.col("_removed")).select(*tables[t].columns)
        reports.append(f.agg(F.count(F.lit(1)).alias("rows_before"),
                             F.count_if("_removed").alias("rows_removed"))
                       .select(F.lit(t).alias("table_name"), "rows_before", "rows_removed",
                               (F.col("rows_before") - F.col("rows_removed")).alias("rows_after")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return nxt, report


def delete_accounts(tables: Mapping[str, DataFrame], users: DataFrame, watchlists: DataFrame) -> dict[str, DataFrame]:
    """The next tables once the given ``users`` (user_id) and ``watchlists`` (watchlist_id) are gone.

    ``tables`` holds users, watchlists, watchlist_tickers (current rows), research_notes and analysis_reports.  A
    user's watchlists, notes and reports go along, and the tickers of every removed watchlist; keys without a row of
    their own remove nothing.
    """
    gone = tables["users"].join(users.select("user_id"), "user_id", "left_semi").select("user_id").distinct()
    lists = tables["watchlists"]
    removed = (lists.join(gone, "user_id", "left_semi").select("watchlist_id")
               .union(lists.join(watchlists.select("watchlist_id"), "watchlist_id", "left_semi").select("watchlist_id"))
               .distinct())
    keys = {"users": gone, "watchlists": removed, "watchlist_tickers": removed, "research_notes": gone, "analysis_reports": gone}
    return {name: tables[name].join(key, key.columns, "left_anti").select(tables[name].columns) for name, key in keys.items()}
