"""Watchlist views and the commands that edit watchlists (add, edit, remove).

The stored history keeps every version of the watchlist table; the current
watchlist is the highest version.  Commands are applied per key
``(watchlist_id, ticker)`` in sequence order; their effect is computed with
per-key aggregates instead of a row-by-row replay, so a key edited many times
never needs its commands gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_ticker, is_letters
from .market import rank_within
from .news import newest_first
from .prices import latest_quote, quote_change
from .series import DEFAULT_SPLIT_ROWS, SEG, rank_by_key, with_segments

KEY = ["watchlist_id", "ticker"]
VALUES = ["target_buy_price", "target_sell_price", "notes"]
WATCHLIST_COLS = KEY + VALUES + ["added_at"]


def current_watchlist(history: DataFrame) -> DataFrame:
    """Rows of the highest version in the history, one per key (landed copies collapse)."""
    top = history.agg(F.max("version").alias("_v"))
    return (history.join(F.broadcast(top), history["version"] == F.col("_v"), "left_semi")
            .select(*WATCHLIST_COLS).dropDuplicates(KEY))


def _company_names(companies: DataFrame) -> DataFrame:
    best = F.max(F.struct("updated_at", "name", "sector")).alias("_c")
    return companies.groupBy("ticker").agg(best).select("ticker", F.col("_c.name").alias("_name"),
                                                         F.col("_c.sector").alias("_sector"))


def _position(df: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """1-based position within each watchlist, newest ``added_at`` first, ties by ticker.

    A very large watchlist is ranked in segments (see ``rank_by_key``).
    """
    return rank_by_key(df, "watchlist_id", [F.col("added_at").desc(), F.col("ticker").asc()], "position", split_rows)


def watchlist_view(watchlist: DataFrame, companies: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every current watchlist row with its company name (or the ticker) and list position."""
    ranked = _position(watchlist, split_rows).join(_company_names(companies), on="ticker", how="left")
    return ranked.select("watchlist_id", "ticker", F.coalesce("_name", "ticker").alias("name"),
                         F.col("_sector").alias("sector"), *VALUES, "added_at", "position")


def watchlist_membership(changes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each submitted edit, whether its (cleaned) ticker is already on that watchlist."""
    c = changes.select("change_seq", "watchlist_id", clean_ticker(F.col("ticker")).alias("ticker"))
    on = watchlist.select(*KEY).withColumn("_on", F.lit(True))
    return (c.join(on, on=KEY, how="left")
            .select("change_seq", "watchlist_id", "ticker", F.coalesce("_on", F.lit(False)).alias("in_watchlist")))


def _pct_vs(price: Column, target: Column) -> Column:
    return F.when(target == 0, F.lit(0.0)).otherwise((price - target) / target * F.lit(100.0))


def target_deviation(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distance of each watched ticker's current close from its targets, in percent."""
    j = watchlist.join(quotes.select("ticker", "close_price"), on="ticker", how="inner")
    buy = F.coalesce(F.col("target_buy_price"), F.lit(0.0))
    sell = F.coalesce(F.col("target_sell_price"), F.lit(0.0))
    price = F.col("close_price")
    return j.select("watchlist_id", "ticker", price.alias("current_price"), buy.alias("target_buy"),
                    sell.alias("target_sell"), F.round(_pct_vs(price, buy), 2).alias("pct_vs_buy"),
                    _pct_vs(price, sell).alias("pct_vs_sell"))


def news_for_watchlist(watchlist: DataFrame, articles: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest articles across each watchlist's tickers."""
    members = watchlist.select(*KEY).dropDuplicates()
    # A watchlist's newest `limit` articles are among each of its tickers' newest `limit`,
    # so articles are cut per ticker before the join (no ticker pairs all its articles
    # with all watchlists holding it).
    per_ticker = rank_within(articles.select("article_id", "ticker", "title", "publisher", "published_utc"),
                             ["ticker"], newest_first(), limit).drop("rank")
    j = members.join(per_ticker, on="ticker", how="inner")
    return (rank_within(j, ["watchlist_id"], newest_first(), limit)
            .select("watchlist_id", F.col("rank").cast("int").alias("rank"), "article_id", "ticker", "title",
                    "publisher", "published_utc"))


def watchlist_dashboard(watchlist: DataFrame, companies: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per watched ticker: name, current close, day change and distance to the buy target."""
    view = watchlist_view(watchlist, companies)
    q = quote_change(latest_quote(prices)).select("ticker", "close_price", "change_pct")
    j = view.join(q, on="ticker", how="left")
    buy = F.coalesce(F.col("target_buy_price"), F.lit(0.0))
    pct = F.when(F.col("close_price").isNull(), F.lit(None).cast("double")).otherwise(
        F.round(_pct_vs(F.col("close_price"), buy), 2))
    return j.select("watchlist_id", "ticker", "name", "close_price", "change_pct", "target_buy_price",
                    pct.alias("pct_vs_buy"), "position")


# ---------------------------------------------------------------------------
# Commands
# ---------------------------------------------------------------------------

def watchlist_commands(changes: DataFrame) -> DataFrame:
    """Submitted edits as commands: cleaned ticker, valid symbols and known actions only.

    Columns: watchlist_id, ticker, action, seq, at, target_buy_price,
    target_sell_price, notes.
    """
    return (changes.withColumn("ticker", clean_ticker(F.col("ticker")))
            .filter(is_letters(F.col("ticker")) & F.col("action").isin("add", "edit", "remove"))
            .select("watchlist_id", "ticker", "action", F.col("change_seq").alias("seq"),
                    F.col("submitted_at").alias("at"), *VALUES))


def _edit_values() -> list[Column]:
    return [F.coalesce(F.col("target_buy_price"), F.lit(0.0)).alias("target_buy_price"),
            F.coalesce(F.col("target_sell_price"), F.lit(0.0)).alias("target_sell_price"),
            F.coalesce(F.col("notes"), F.lit("")).alias("notes")]


def replay_commands(watchlist: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply add / edit / remove commands per key in ``seq`` order; return the final watchlist.

    add: insert with ``added_at = at`` when absent, else overwrite targets and
    notes (nulls included) keeping ``added_at``.  edit: when present, set
    targets (null as 0.0) and notes (null as ''); else nothing.  remove: delete
    when present.  Per key, with R the last remove: the key is present at the
    end when an add follows R (or, with no remove, when it was present or
    any add exists); its values come from the last add/edit after R; its
    ``added_at`` from the first add after R, or the stored row when it was
    never removed.
    """
    cmds = commands.select(
        *KEY, "action", "seq", "at",
        F.when(F.col("action") == "edit", F.coalesce("target_buy_price", F.lit(0.0)))
         .otherwise(F.col("target_buy_price")).alias("target_buy_price"),
        F.when(F.col("action") == "edit", F.coalesce("target_sell_price", F.lit(0.0)))
         .otherwise(F.col("target_sell_price")).alias("target_sell_price"),
        F.when(F.col("action") == "edit", F.coalesce("notes", F.lit("")))
         .otherwise(F.col("notes")).alias("notes"))
    last_remove = (cmds.filter(F.col("action") == "remove").groupBy(*KEY)
                   .agg(F.max("seq").alias("_r")))
    after = cmds.join(last_remove, on=KEY, how="left").filter(
        F.col("_r").isNull() | (F.col("seq") > F.col("_r")))
    per_key = after.groupBy(*KEY).agg(
        F.min(F.when(F.col("action") == "add", F.struct("seq", "at"))).alias("_first_add"),
        F.max(F.when(F.col("action").isin("add", "edit"), F.struct("seq", *VALUES))).alias("_last_set"),
    )
    touched = (cmds.select(*KEY).distinct()
               .join(last_remove, on=KEY, how="left")
               .join(per_key, on=KEY, how="left"))
    state = (watchlist.withColumn("_stored", F.lit(True))
             .join(touched.withColumn("_touched", F.lit(True)), on=KEY, how="full_outer"))
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    removed = F.col("_r").isNotNull()
    added = F.col("_first_add").isNotNull()
    untouched = ~F.coalesce(F.col("_touched"), F.lit(False))
    present = untouched | F.when(removed, added).otherwise(stored | added)
    keep_stored_row = ~removed & stored
    values = [F.when(untouched, F.col(c)).when(F.col("_last_set").isNotNull(), F.col(f"_last_set.{c}"))
              .when(keep_stored_row, F.col(c)).alias(c) for c in VALUES]
    added_at = F.when(untouched | keep_stored_row, F.col("added_at")).otherwise(F.col("_first_add.at"))
    return state.filter(present).select(*KEY, *values, added_at.alias("added_at"))


def present_before(watchlist: DataFrame, commands: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``seq``, key and action of every command, and whether its key is ``present`` just before it.

    The latest earlier add/remove of the key decides, or the stored watchlist
    when there is none.  Keys with very many commands are
    cut into ``seq`` segments: the latest add/remove is found within each
    segment and carried over from earlier segments through a small
    per-segment table.
    """
    cmds = commands.withColumn("_key", F.concat_ws("\u0001", *KEY))
    seg = with_segments(cmds, "_key", ["seq"], split_rows)
    presence = F.when(F.col("action").isin("add", "remove"), F.col("action"))
    w = Window.partitionBy("_key", SEG).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = seg.withColumn("_prev_in_seg", F.last(presence, ignorenulls=True).over(w))
    seg_last = (seg.groupBy("_key", SEG)
                .agg(F.max(F.when(presence.isNotNull(), F.struct("seq", "action"))).alias("_l"))
                .select("_key", SEG, F.col("_l.action").alias("_seg_last")))
    before_seg = Window.partitionBy("_key").orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_last.withColumn("_carry", F.last("_seg_last", ignorenulls=True).over(before_seg)).drop("_seg_last")
    on = watchlist.select(*KEY).withColumn("_stored", F.lit(True))
    j = rows.join(carry, on=["_key", SEG], how="inner").join(on, on=KEY, how="left")
    prev = F.coalesce(F.col("_prev_in_seg"), F.col("_carry"))
    present = F.when(prev.isNull(), F.coalesce(F.col("_stored"), F.lit(False))).otherwise(prev == "add")
    return j.select("seq", *KEY, "action", present.alias("present"))


def command_statuses(watchlist: DataFrame, commands: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Status per command in replay order: SUCCESS when it applies, NOT_FOUND otherwise.

    An add always applies; an edit or a remove applies when its key is present before it.
    """
    status = F.when((F.col("action") == "add") | F.col("present"), "SUCCESS").otherwise("NOT_FOUND")
    return present_before(watchlist, commands, split_rows).select("seq", *KEY, "action", status.alias("status"))


def upsert_watchlist(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply every 'add': insert new keys, overwrite targets and notes of present ones (nulls too)."""
    cmds = watchlist_commands(changes).filter(F.col("action") == "add")
    return replay_commands(watchlist, cmds)


def update_watchlist(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply 'edit' commands to present keys only: null targets saved as 0.0, null notes as ''."""
    edits = (changes.filter(F.col("action") == "edit")
             .withColumn("ticker", clean_ticker(F.col("ticker"))))
    last = (edits.groupBy(*KEY)
            .agg(F.max(F.struct("change_seq", *_edit_values())).alias("_e")))
    j = watchlist.join(last, on=KEY, how="left")
    hit = F.col("_e").isNotNull()
    return j.select(*KEY, *[F.when(hit, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES],
                    "added_at")


def delete_statuses(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Per 'remove' command: SUCCESS for the first remove of a present key, else NOT_FOUND."""
    removes = (changes.filter(F.col("action") == "remove")
               .select("change_seq", "watchlist_id", clean_ticker(F.col("ticker")).alias("ticker")))
    first = removes.groupBy(*KEY).agg(F.min("change_seq").alias("_first"))
    on = watchlist.select(*KEY).withColumn("_on", F.lit(True))
    j = removes.join(first, on=KEY, how="left").join(on, on=KEY, how="left")
    ok = F.coalesce(F.col("_on"), F.lit(False)) & (F.col("change_seq") == F.col("_first"))
    return j.select("change_seq", "watchlist_id", "ticker",
                    F.when(ok, "SUCCESS").otherwise("NOT_FOUND").alias("status"))


def delete_watchlist(watchlist: DataFrame, statuses: DataFrame) -> DataFrame:
    """The watchlist without every key whose remove succeeded."""
    gone = statuses.filter(F.col("status") == "SUCCESS").select(*KEY)
    return watchlist.join(gone, on=KEY, how="left_anti")


def apply_watchlist_changes(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay the whole ordered batch of add, edit and remove commands."""
    return replay_commands(watchlist, watchlist_commands(changes))


def target_alerts(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """Watched tickers whose current close has reached a target.

    ``alert`` is BELOW_BUY when the close is at or under a positive buy
    target, and ABOVE_SELL when it is at or over a positive sell target.
    Tickers that reached neither, or have no stored quote, are omitted.
    """
    j = watchlist.join(quotes.select("ticker", "close_price", "snapshot_time"), on="ticker", how="inner")
    buy, sell, close = F.col("target_buy_price"), F.col("target_sell_price"), F.col("close_price")
    alert = (F.when((buy > 0) & (close <= buy), "BELOW_BUY")
             .when((sell > 0) & (close >= sell), "ABOVE_SELL"))
    return j.select("watchlist_id", "ticker", "close_price", "snapshot_time", "target_buy_price",
                    "target_sell_price", alert.alias("alert")).filter(F.col("alert").isNotNull())
