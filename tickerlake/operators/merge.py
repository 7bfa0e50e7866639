"""Keyed merges that return the next version of a table.

Parquet tables cannot be updated in place, so every merge is a pure function
``(current, batch) -> next``.  Repeated keys in one batch are resolved by a
sequence column: the last row per key supplies the updated columns, the first
row supplies insert-only columns.  Batches are reduced per key with
map-side partial aggregation before the one join against the current table,
and a null in the winning row overwrites (null is a value, not "unchanged").
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_ticker, is_letters

NEWS_REASONING_DEFAULT = "Extracted via NLP pipeline."


def keyed_upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], seq: str,
                 update_cols: Sequence[str], insert_cols: Sequence[str] = (),
                 insert_values: Mapping[str, Column] | None = None) -> DataFrame:
    """Merge ``batch`` into ``current`` on ``keys``.

    * ``update_cols``: taken from the batch row with the greatest ``seq`` for
      every key in the batch (inserted or matched).
    * ``insert_cols``: taken from the batch row with the smallest ``seq``, for
      new keys only; matched rows keep theirs.
    * ``insert_values``: column expressions for the remaining columns of new
      keys (default null); matched rows keep theirs.

    Keys absent from the batch keep their row unchanged.  The output has
    ``current``'s columns in its order.
    """
    insert_values = dict(insert_values or {})
    last = F.max(F.struct(F.col(seq).alias("_seq"), *[F.col(c) for c in update_cols])).alias("_last")
    aggs = [last]
    if insert_cols:
        aggs.append(F.min(F.struct(F.col(seq).alias("_seq"), *[F.col(c) for c in insert_cols])).alias("_first"))
    reduced = batch.groupBy(*keys).agg(*aggs).withColumn("_in_batch", F.lit(True))
    joined = (current.withColumn("_in_current", F.lit(True))
              .join(reduced, on=list(keys), how="full_outer"))
    in_cur = F.coalesce(F.col("_in_current"), F.lit(False))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for field in current.schema.fields:
        c = field.name
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_batch, F.col(f"_last.{c}")).otherwise(F.col(c)).cast(field.dataType).alias(c))
        elif c in insert_cols:
            out.append(F.when(in_cur, F.col(c)).otherwise(F.col(f"_first.{c}")).cast(field.dataType).alias(c))
        else:
            new = insert_values.get(c, F.lit(None))
            out.append(F.when(in_cur, F.col(c)).otherwise(new).cast(field.dataType).alias(c))
    return joined.select(*out)


def insert_missing(current: DataFrame, batch: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Add the first batch row of every key not in ``current``; existing rows are never touched."""
    cols = [c for c in current.columns if c not in keys]
    first = (batch.groupBy(*keys)
             .agg(F.min(F.struct(F.col(seq).alias("_seq"), *[F.col(c) for c in cols])).alias("_f"))
             .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in cols]))
    new = first.join(current.select(*keys), on=list(keys), how="left_anti")
    return current.unionByName(new.select(*[F.col(f.name).cast(f.dataType) for f in current.schema.fields]))


# ---------------------------------------------------------------------------
# Companies
# ---------------------------------------------------------------------------

COMPANY_ATTRS = ["name", "sector", "industry", "description", "market_cap", "pe_ratio", "dividend_yield"]


def company_update_batch(updates: DataFrame) -> DataFrame:
    """Landed company updates with ``key`` (trimmed, upper-cased ticker) and ``accepted``."""
    key = clean_ticker(F.col("ticker"))
    return (updates.withColumn("key", key)
            .withColumn("accepted", (F.col("key") != "") & F.col("name").isNotNull()))


def rejected_company_updates(updates: DataFrame) -> DataFrame:
    """Update rows that are ignored: empty key after cleaning, or a null name."""
    b = company_update_batch(updates)
    reason = F.when(F.col("key") == "", "empty_ticker").otherwise("null_name")
    return b.filter(~F.col("accepted")).select("update_seq", "ticker", reason.alias("reason"))


def upsert_companies(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new tickers and replace all seven attributes of updated ones (nulls included).

    The accepted update with the greatest ``update_seq`` wins per key;
    ``updated_at`` becomes its ``received_at``.
    """
    b = (company_update_batch(updates).filter("accepted")
         .select(F.col("key").alias("ticker"), "update_seq", *COMPANY_ATTRS,
                 F.col("received_at").alias("updated_at")))
    return keyed_upsert(companies, b, ["ticker"], "update_seq", COMPANY_ATTRS + ["updated_at"])


def stub_companies_from_adds(changes: DataFrame) -> DataFrame:
    """Stub company rows for tickers that watchlist adds refer to (first add per ticker)."""
    t = clean_ticker(F.col("ticker"))
    adds = changes.filter((F.col("action") == "add")).withColumn("ticker", t).filter(is_letters(F.col("ticker")))
    return adds.select(
        "ticker", "change_seq",
        F.concat(F.col("ticker"), F.lit(" Corp")).alias("name"),
        *[F.lit(None).cast("string").alias(c) for c in ["sector", "industry", "description"]],
        *[F.lit(None).cast("double").alias(c) for c in ["market_cap", "pe_ratio", "dividend_yield"]],
        F.col("submitted_at").alias("updated_at"),
    )


def insert_if_absent(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Companies plus a ``{ticker} Corp`` stub for every added ticker not yet present."""
    return insert_missing(companies, stub_companies_from_adds(changes), ["ticker"], "change_seq")


# ---------------------------------------------------------------------------
# News and chunk vectors
# ---------------------------------------------------------------------------

NEWS_UPDATE_COLS = ["title", "description", "sentiment", "synced_at"]
NEWS_INSERT_COLS = ["ticker", "article_url", "publisher", "published_utc"]


def upsert_news(articles: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge parsed articles: new ids are inserted, known ids update only title,
    description, sentiment and sync time.

    ``batch`` has the parsed columns plus ``fetched_at``, ``response_id`` and
    ``position``; its order is ``(fetched_at, response_id, position)`` and its
    fetch time is the sync time.
    """
    b = batch.select("article_id", *NEWS_INSERT_COLS, "title", "description", "sentiment",
                     F.col("fetched_at").alias("synced_at"),
                     F.struct("fetched_at", "response_id", "position").alias("_order"))
    return keyed_upsert(articles, b, ["article_id"], "_order", NEWS_UPDATE_COLS, NEWS_INSERT_COLS,
                        {"author": F.lit(None).cast("string"),
                         "sentiment_reasoning": F.lit(NEWS_REASONING_DEFAULT)})


EMBEDDING_UPDATE_COLS = ["chunk_text", "embedding", "created_at"]


def upsert_embeddings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge fresh chunk rows on ``embedding_id``: known ids get new text, vector and time.

    ``batch`` holds one row per id, so vectors pass through one join and no aggregate.
    """
    fresh = batch.select("embedding_id", F.struct(*[c for c in stored.columns if c != "embedding_id"]).alias("_new"))
    joined = stored.withColumn("_known", F.lit(True)).join(fresh, "embedding_id", "full_outer")

    def merged(field) -> Column:
        if field.name == "embedding_id":
            return F.col("embedding_id")
        takes_new = F.col("_new").isNotNull() if field.name in EMBEDDING_UPDATE_COLS else F.col("_known").isNull()
        return (F.when(takes_new, F.col(f"_new.{field.name}")).otherwise(F.col(field.name))
                .cast(field.dataType).alias(field.name))

    return joined.select(*[merged(f) for f in stored.schema.fields])
