"""Price history operators: current quote, silver/gold metrics, indicators, targets, audits.

All operators accept a ``price_snapshots``-shaped DataFrame and handle every
ticker at once.  Ordering within a ticker is ``(snapshot_time, snapshot_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import round_exactly, utc_date
from .series import (DEFAULT_SPLIT_ROWS, SEG, STATE, by_segment, ema_sums, from_first, macd_by_key, macd_by_segment,
                     macd_last, numbered, rolling_by_key, rolling_by_segment, split_heavy)

ORDER = ["snapshot_time", "snapshot_id"]
SERIES_COLS = ["snapshot_id", "ticker", "snapshot_time", "close_price"]
QUOTE_COLS = ["ticker", "snapshot_id", "open_price", "high_price", "low_price", "close_price",
              "volume", "snapshot_time"]


def cast_prices(quotes: DataFrame) -> DataFrame:
    """Typed prices: the four prices as double and volume as bigint (null when not a number).

    Volume is read as a double first and truncated, so '8.9e7' becomes 89000000.
    """
    out = quotes
    for c in ("open_price", "high_price", "low_price", "close_price"):
        out = out.withColumn(c, F.col(c).try_cast("double"))
    return out.withColumn("volume", F.col("volume").try_cast("double").try_cast("bigint"))


def latest_quote(prices: DataFrame) -> DataFrame:
    """Newest stored snapshot per ticker: greatest ``snapshot_time``, then ``snapshot_id``.

    The newest time per ticker is a plain hash aggregate over two columns; whole rows are only compared where they
    carry that time, so the history is never sorted.
    """
    newest = prices.groupBy(F.col("ticker").alias("_ticker")).agg(F.max("snapshot_time").alias("_time"))
    last = prices.join(newest, F.col("ticker").eqNullSafe(F.col("_ticker"))
                       & F.col("snapshot_time").eqNullSafe(F.col("_time")), "left_semi")
    row = F.max(F.struct("snapshot_time", "snapshot_id", "open_price", "high_price", "low_price", "close_price",
                         "volume")).alias("q")
    return last.groupBy("ticker").agg(row).select("ticker", *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLS[1:]])


def _pct_change(close, open_):
    return F.when(open_.isNull() | (open_ == 0), F.lit(None).cast("double")).otherwise(
        (close - open_) / open_ * F.lit(100.0))


def price_features(prices: DataFrame) -> DataFrame:
    """Add ``daily_spread`` (high - low) and ``price_change_pct`` ((close - open) / open * 100).

    The change is null when the open is null or zero.
    """
    return (prices
            .withColumn("daily_spread", F.col("high_price") - F.col("low_price"))
            .withColumn("price_change_pct", _pct_change(F.col("close_price"), F.col("open_price"))))


def silver_price_metrics(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every stored quote with spread, open-to-close change and 5-row moving average of the close.

    Repeated quotes are kept (no deduplication).  ``sma_5`` averages the row and
    up to four rows before it of the same ticker.
    """
    def add(frame: DataFrame, w) -> DataFrame:
        return frame.withColumn("sma_5", F.avg("close_price").over(w.rowsBetween(-4, 0)))

    rolled = rolling_by_key(prices, "ticker", ORDER, 4, add, ["close_price"], split_rows)
    return price_features(rolled).select(
        "snapshot_id", "ticker", "snapshot_time", "open_price", "high_price", "low_price",
        "close_price", "volume", "daily_spread", "price_change_pct", "sma_5")


def gold_summary(silver: DataFrame) -> DataFrame:
    """One row per ticker over its whole history (silver rows, or raw snapshots).

    ``avg_daily_return_pct`` is the mean of the non-null ``price_change_pct``.
    """
    if "price_change_pct" not in silver.columns:
        silver = price_features(silver)
    return silver.groupBy("ticker").agg(
        F.avg("close_price").alias("avg_close"),
        F.max("high_price").alias("max_high"),
        F.min("low_price").alias("min_low"),
        F.sum("volume").alias("total_volume"),
        F.avg("price_change_pct").alias("avg_daily_return_pct"),
        F.count(F.lit(1)).alias("snapshot_count"),
    )


INDICATOR_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("ma20", T.DoubleType()),
    T.StructField("std20", T.DoubleType()),
    T.StructField("upper_band", T.DoubleType()),
    T.StructField("lower_band", T.DoubleType()),
    T.StructField("rsi14", T.DoubleType()),
    T.StructField("macd", T.DoubleType()),
    T.StructField("macd_signal", T.DoubleType()),
    T.StructField("macd_hist", T.DoubleType()),
])


def _rsi(gain: Column, loss: Column) -> Column:
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / (loss + F.lit(1e-6)))


def _rolling_indicators(frame: DataFrame, w) -> DataFrame:
    close = F.col("close_price")
    d = close - F.lag(close, 1).over(w)
    frame = (frame
             .withColumn("ma20", F.avg(close).over(w.rowsBetween(-19, 0)))
             .withColumn("std20", F.coalesce(F.stddev_samp(close).over(w.rowsBetween(-19, 0)),
                                             F.lit(0.0)))
             .withColumn("_d", F.coalesce(d, F.lit(0.0))))
    gain = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(w.rowsBetween(-13, 0))
    loss = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(w.rowsBetween(-13, 0))
    return (frame
            .withColumn("rsi14", _rsi(gain, loss))
            .withColumn("upper_band", F.col("ma20") + F.lit(2.0) * F.col("std20"))
            .withColumn("lower_band", F.col("ma20") - F.lit(2.0) * F.col("std20"))
            .drop("_d"))


def technical_indicators(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Bollinger bands (20 rows, sample deviation), simple-mean RSI(14) and MACD(12, 26, 9).

    Windows count rows and accept partial windows.  The rolling columns are
    built-in window functions; the recursive EMAs run as one vectorised pass
    per ticker segment (see :mod:`tickerlake.operators.series`).
    """
    ordinary, heavy = split_heavy(prices.select(SERIES_COLS), "ticker", ORDER, split_rows)
    rolled = _rolling_indicators(ordinary, Window.partitionBy("ticker").orderBy(*ORDER))
    out = macd_by_key(rolled, "ticker", ORDER, "close_price", INDICATOR_SCHEMA)
    if heavy is None:
        return out
    heavy, parts = by_segment(heavy, "ticker")
    rolled = rolling_by_segment(heavy, "ticker", ORDER, 19, _rolling_indicators, ["close_price"])
    return out.unionByName(macd_by_segment(rolled, "ticker", ORDER, "close_price", INDICATOR_SCHEMA, parts))


#: Rows of a ticker from one stored state to the next, and rows that the rolling figures look back over.
STATE_EVERY, LOOK_BACK = 250, 20
STATEFUL_SCHEMA = T.StructType(INDICATOR_SCHEMA.fields + [
    T.StructField(name, kind) for name, kind in (("ema12", T.DoubleType()), ("ema26", T.DoubleType()), ("is_new", T.BooleanType()),
                               ("place", T.LongType()))])


def replay_indicators(rows: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Indicators with both EMAs for rows that go on from the state in ``STATE`` columns, null for a ticker's start.

    The rolling figures of the first ``LOOK_BACK`` rows after a state lack the rows before it.  ``place`` numbers the
    rows of a ticker.
    """
    rows = rows.where("ticker is not null").select(*SERIES_COLS, "is_new", *STATE)
    ordinary, heavy = split_heavy(rows, "ticker", ORDER, split_rows)
    rolled = _rolling_indicators(ordinary, Window.partitionBy("ticker").orderBy(*ORDER))
    out = macd_by_key(rolled, "ticker", ORDER, "close_price", STATEFUL_SCHEMA)
    if heavy is None:
        return out
    heavy, parts = by_segment(heavy, "ticker")
    rolled = rolling_by_segment(heavy, "ticker", ORDER, 19, _rolling_indicators, ["close_price"])
    return out.unionByName(macd_by_segment(rolled, "ticker", ORDER, "close_price", STATEFUL_SCHEMA, parts))


def indicator_states(indicators: DataFrame) -> DataFrame:
    """Every ``STATE_EVERY``-th state of each ticker, with the row from which on a series started there is right."""
    states = indicators.where(F.col("place") % STATE_EVERY == 0).withColumn("_ready", F.col("place") + LOOK_BACK)
    ready = indicators.where(F.col("place") % STATE_EVERY == LOOK_BACK).select(
        "ticker", F.col("place").alias("_ready"), F.col("snapshot_time").alias("ready_time"), F.col("snapshot_id").alias("ready_id"))
    return states.join(ready, ["ticker", "_ready"]).select(
        "ticker", "snapshot_time", "snapshot_id", "ready_time", "ready_id", F.col("ema12").alias(STATE[0]),
        F.col("ema26").alias(STATE[1]), F.col("macd_signal").alias(STATE[2]))


def refresh_indicators(prices: DataFrame, new: DataFrame, states: DataFrame,
                       split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Indicators (with both EMAs and ``is_new``) of the tickers with new quotes, from the last usable state on.

    ``states`` are those of :func:`indicator_states`.  ``is_changed`` marks the rows to add or replace: each ticker's
    first new quote and all after it.  The few before it only lead there from the state.
    """
    place = F.struct("snapshot_time", "snapshot_id")
    first = new.groupBy("ticker").agg(F.min(place).alias("_first"))
    start = (states.join(first, "ticker").where(F.struct("ready_time", "ready_id") < F.col("_first"))
             .groupBy("ticker").agg(F.max(F.struct("snapshot_time", "snapshot_id", *STATE)).alias("_s")))
    start = first.join(start, "ticker", "left").select(
        "ticker", F.when(F.col("_s").isNotNull(), F.struct("_s.snapshot_time", "_s.snapshot_id")).alias("_from"),
        *[F.col(f"_s.{c}").alias(c) for c in STATE])
    # One row per ticker: broadcast, so that the history is not shuffled for them.
    first, start = F.broadcast(first), F.broadcast(start)
    rows = (prices.select(*SERIES_COLS, F.lit(False).alias("is_new"))
            .unionByName(new.select(*SERIES_COLS, F.lit(True).alias("is_new"))).join(start, "ticker")
            .where(F.col("_from").isNull() | (place > F.col("_from"))))
    return (replay_indicators(rows, split_rows).join(first, "ticker")
            .withColumn("is_changed", place >= F.col("_first")).drop("_first"))


def _series_view(prices: DataFrame, halo: int, add, columns: list[str], split_rows: int) -> DataFrame:
    rolled = rolling_by_key(prices.select(SERIES_COLS), "ticker", ORDER, halo, add, ["close_price"], split_rows)
    return rolled.select(*SERIES_COLS, *columns)


def sma(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Five-row simple moving average of the close per ticker."""
    def add(frame, w):
        return frame.withColumn("sma_5", F.avg("close_price").over(w.rowsBetween(-4, 0)))
    return _series_view(prices, 4, add, ["sma_5"], split_rows)


def bollinger(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """20-row mean, sample deviation (0 on one row) and the bands two deviations away."""
    return _series_view(prices, 19, _rolling_indicators, ["ma20", "std20", "upper_band", "lower_band"],
                        split_rows)


def rsi(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """14-row simple-mean RSI of the close per ticker (0 on a ticker's first row)."""
    return _series_view(prices, 19, _rolling_indicators, ["rsi14"], split_rows)


EMA_SCHEMA = T.StructType([INDICATOR_SCHEMA[c] for c in ("snapshot_id", "ticker", "snapshot_time", "close_price")]
                          + [T.StructField("ema12", T.DoubleType()), T.StructField("ema26", T.DoubleType())])
MACD_SCHEMA = T.StructType([INDICATOR_SCHEMA[c] for c in ("snapshot_id", "ticker", "snapshot_time", "close_price",
                                                          "macd", "macd_signal", "macd_hist")])


def _recursive_view(prices: DataFrame, schema: T.StructType, split_rows: int) -> DataFrame:
    ordinary, heavy = split_heavy(prices.select(SERIES_COLS), "ticker", ORDER, split_rows)
    out = macd_by_key(ordinary, "ticker", ORDER, "close_price", schema)
    if heavy is None:
        return out
    heavy, parts = by_segment(heavy, "ticker")
    return out.unionByName(macd_by_segment(numbered(heavy, ["ticker", SEG], ORDER), "ticker", ORDER, "close_price", schema, parts))


def ema(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """12- and 26-row exponential moving averages of the close (first value = first close)."""
    return _recursive_view(prices, EMA_SCHEMA, split_rows)


def macd(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """MACD (EMA12 - EMA26), its 9-row signal and their difference."""
    return _recursive_view(prices, MACD_SCHEMA, split_rows)


def _alert_columns(latest: DataFrame) -> DataFrame:
    return (latest
            .withColumn("rsi_zone", F.when(F.col("rsi14") > 70, "overbought")
                        .when(F.col("rsi14") < 30, "oversold").otherwise("neutral"))
            .withColumn("macd_above_signal", F.col("macd") > F.col("macd_signal")))


def indicator_alerts(indicators: DataFrame) -> DataFrame:
    """Latest indicator row per ticker with its RSI zone and MACD-over-signal flag."""
    last = F.max(F.struct("snapshot_time", "snapshot_id", "close_price", "rsi14", "macd",
                          "macd_signal")).alias("q")
    return _alert_columns(indicators.groupBy("ticker").agg(last)
                          .select("ticker", "q.snapshot_time", "q.close_price", "q.rsi14", "q.macd",
                                  "q.macd_signal"))


def latest_indicator_alerts(prices: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The same rows as ``indicator_alerts(technical_indicators(prices))``, computed more cheaply.

    One aggregate per ticker: RSI from its last 14 steps, MACD and signal from closed-form sums.  Heavy tickers take
    the segmented way.
    """
    ordinary, heavy = split_heavy(prices.select(SERIES_COLS), "ticker", ORDER, split_rows)
    step = F.col("close_price") - F.lag("close_price").over(Window.partitionBy("ticker").orderBy(*ORDER))
    rows = from_first(numbered(ordinary.withColumn("_step", F.coalesce(step, F.lit(0.0))), ["ticker"], ORDER),
                      ["ticker"], "close_price")
    after = F.col("_cnt") - F.col("_rn")
    recent = F.when(after < 14, F.col("_step"))
    out = _alert_columns(
        rows.groupBy("ticker")
        .agg(F.max(F.when(after == 0, F.struct("snapshot_time", "close_price"))).alias("q"),
             F.avg(F.greatest(recent, F.when(after < 14, 0.0))).alias("gain"),
             F.avg(F.greatest(-recent, F.when(after < 14, 0.0))).alias("loss"), *ema_sums("close_price"))
        .select("ticker", "q.snapshot_time", "q.close_price", _rsi(F.col("gain"), F.col("loss")).alias("rsi14"),
                (F.col("l_f") - F.col("l_s")).alias("macd"), F.col("l_g").alias("macd_signal")))
    if heavy is None:
        return out
    rolled = rolling_by_segment(heavy, "ticker", ORDER, 19, _rolling_indicators, ["close_price"])
    last = (rolled.groupBy("ticker")
            .agg(F.max(F.struct("snapshot_time", "snapshot_id", "close_price", "rsi14")).alias("q"))
            .select("ticker", "q.snapshot_time", "q.close_price", "q.rsi14"))
    return out.unionByName(_alert_columns(last.join(macd_last(rolled, "ticker", "close_price"), on="ticker", how="inner")))


def quote_change(quotes: DataFrame) -> DataFrame:
    """Day change of each current quote with nulls read as zero (dashboard figures)."""
    close = F.coalesce(F.col("close_price"), F.lit(0.0))
    open_ = F.coalesce(F.col("open_price"), F.lit(0.0))
    change = close - open_
    return quotes.select(
        "ticker",
        close.alias("close_price"),
        open_.alias("open_price"),
        change.alias("change"),
        F.when(open_ == 0, F.lit(0.0)).otherwise(change / open_ * F.lit(100.0)).alias("change_pct"),
        (close >= open_).alias("is_up"),
        (F.coalesce(F.col("volume"), F.lit(0)).cast("double") / F.lit(1_000_000.0)).alias("volume_m"),
    )


def default_targets(quotes: DataFrame, buy_factor: float = 0.95, sell_factor: float = 1.15,
                    buy_default: float = 100.0, sell_default: float = 150.0) -> DataFrame:
    """Suggested buy/sell targets from the current close (defaults when it is 0 or null)."""
    close = F.col("close_price")
    missing = close.isNull() | (close == 0)
    return quotes.select(
        "ticker", "close_price",
        F.when(missing, F.lit(buy_default)).otherwise(round_exactly(close * F.lit(buy_factor), 100)).alias("target_buy"),
        F.when(missing, F.lit(sell_default)).otherwise(round_exactly(close * F.lit(sell_factor), 100)).alias("target_sell"),
    )


COPY_COLS = ["ticker", "snapshot_time", "open_price", "high_price", "low_price", "close_price", "volume"]


def duplicate_snapshot_ids(prices: DataFrame) -> DataFrame:
    """Long form of the copy audit: one row per stored copy that a dedupe would drop.

    Columns: ``kept_id`` (smallest id of its group of identical quotes) and
    ``dropped_id``.  Fully distributed: no group is ever gathered into one row.
    """
    keyed = prices.select(*COPY_COLS, "snapshot_id")
    w = Window.partitionBy(*COPY_COLS)
    return (keyed.withColumn("kept_id", F.min("snapshot_id").over(w))
            .filter(F.col("snapshot_id") != F.col("kept_id"))
            .select("kept_id", F.col("snapshot_id").alias("dropped_id")))


def duplicate_snapshots(prices: DataFrame) -> DataFrame:
    """One row per group of identical stored quotes (nulls equal), with its ids.

    Groups are found with a partially aggregated count, and only groups with
    copies are joined back for their id lists.
    """
    groups = (prices.groupBy(*COPY_COLS)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("snapshot_id").alias("kept_id"))
              .filter(F.col("copies") >= 2))
    ids = (prices.select(*COPY_COLS, "snapshot_id")
           .join(groups.select(*COPY_COLS, "kept_id"), on=[
               prices[c].eqNullSafe(groups[c]) for c in COPY_COLS], how="left_semi"))
    dropped = (ids.groupBy(*COPY_COLS)
               .agg(F.array_sort(F.collect_list("snapshot_id")).alias("_ids")))
    return (groups.join(dropped, on=[groups[c].eqNullSafe(dropped[c]) for c in COPY_COLS], how="inner")
            .select(*[groups[c] for c in COPY_COLS], "copies", "kept_id",
                    F.expr("slice(_ids, 2, size(_ids) - 1)").alias("dropped_ids")))


def daily_closes(prices: DataFrame) -> DataFrame:
    """Close per (ticker, UTC day): the latest snapshot of the day."""
    last = F.max(F.struct("snapshot_time", "snapshot_id", "close_price")).alias("q")
    return (prices.withColumn("day", utc_date(F.col("snapshot_time")))
            .groupBy("ticker", "day").agg(last)
            .select("ticker", "day", F.col("q.close_price").alias("close")))


def daily_returns(prices: DataFrame) -> DataFrame:
    """``r``: close(d) / close(previous day) - 1 per ticker and UTC day, left out after a close of zero.

    The window runs over days per ticker, whose number grows with the time span only.
    """
    w = Window.partitionBy("ticker").orderBy("day")
    return (daily_closes(prices).withColumn("prev", F.lag("close").over(w)).filter(F.col("prev") != 0)
            .select("ticker", "day", (F.col("close") / F.col("prev") - F.lit(1.0)).alias("r")))


def equity_curve(watchlist: DataFrame, prices: DataFrame, start_value: float = 10_000.0) -> DataFrame:
    """Equal-weight compounded value of each watchlist from stored daily closes.

    Per ticker a daily return close(d) / close(previous day) - 1; per watchlist
    the mean of its tickers' returns on each day (a return from a close of zero is left out); equity compounds from
    ``start_value``.  Windows run over days per ticker and per watchlist, whose
    size grows with the time span only.
    """
    returns = daily_returns(prices)
    members = watchlist.select("watchlist_id", "ticker").dropDuplicates()
    per_day = (members.join(returns, on="ticker", how="inner")
               .groupBy("watchlist_id", "day").agg(F.avg("r").alias("daily_return")))
    wq = Window.partitionBy("watchlist_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn(
        "equity", F.lit(start_value) * F.product(F.lit(1.0) + F.col("daily_return")).over(wq)
    ).select("watchlist_id", "day", "daily_return", "equity")
