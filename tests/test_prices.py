"""Price operators against straightforward pandas versions of the same definitions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake import queries as Q
from tickerlake.operators import prices as P
from tickerlake.sources.tables import read_table

from .compare import assert_same_rows


def indicators_by_loop(prices: pd.DataFrame) -> pd.DataFrame:
    """Bands, RSI and MACD of every quote, one close after the other."""
    rows = []
    history: dict[str, list[float]] = {}
    averages: dict[str, tuple[float, float, float]] = {}
    for quote in prices.sort_values(["snapshot_time", "snapshot_id"]).itertuples():
        closes = history.setdefault(quote.ticker, [])
        closes.append(float(quote.close_price))
        recent = closes[-20:]
        mean = sum(recent) / len(recent)
        spread = (sum((x - mean) ** 2 for x in recent) / (len(recent) - 1)) ** 0.5 if len(recent) > 1 else 0.0
        steps = [b - a for a, b in zip(closes[-15:], closes[-14:])] if len(closes) > 14 else \
            [0.0] + [b - a for a, b in zip(closes, closes[1:])]
        up, down = sum(s for s in steps if s > 0) / len(steps), -sum(s for s in steps if s < 0) / len(steps)
        fast, slow, signal = averages.get(quote.ticker, (closes[0], closes[0], 0.0))
        fast, slow = fast + (closes[-1] - fast) * 2 / 13, slow + (closes[-1] - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        averages[quote.ticker] = fast, slow, signal
        rows.append((quote.snapshot_id, quote.ticker, quote.snapshot_time, closes[-1], mean, spread, mean + 2 * spread,
                     mean - 2 * spread, 100 - 100 / (1 + up / (down + 1e-6)), fast - slow, signal, fast - slow - signal))
    return pd.DataFrame(rows, columns=["snapshot_id", "ticker", "snapshot_time", "close_price", "ma20", "std20",
                                       "upper_band", "lower_band", "rsi14", "macd", "macd_signal", "macd_hist"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_indicators_match_a_plain_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    prices = read_table(spark, folder, "price_snapshots")
    expected = indicators_by_loop(prices.toPandas())
    actual = Q.technical_indicators(spark, folder).toPandas()
    assert_same_rows(actual, expected, rel=1e-7)


def test_split_segments_give_the_same_indicators(spark, sf01):
    prices = read_table(spark, sf01, "price_snapshots")
    whole = P.technical_indicators(prices).toPandas()
    split = P.technical_indicators(prices, split_rows=150).toPandas()
    assert_same_rows(split, whole, rel=1e-9)
    s_whole = P.silver_price_metrics(prices).toPandas()
    s_split = P.silver_price_metrics(prices, split_rows=40).toPandas()
    assert_same_rows(s_split, s_whole, rel=1e-12)


def test_only_heavy_tickers_are_written_and_bursts_are_cut(spark, sf01, monkeypatch):
    from tickerlake.operators.series import split_heavy
    written = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: written.append(1) or checkpoint(df, *a, **k))
    prices = read_table(spark, sf01, "price_snapshots")
    P.technical_indicators(prices).count()
    assert not written
    # Made up for the test: 900 of 1,000 quotes fall into one second.
    burst = spark.range(1000).select(F.col("id").alias("snapshot_id"), F.lit("HOT").alias("ticker"), F.timestamp_seconds(
        F.when(F.col("id") < 900, 0).otherwise(F.col("id") * 86400)).alias("snapshot_time"),
        (F.col("id") % 17 + 1.0).alias("close_price"))
    _, heavy = split_heavy(burst, "ticker", P.ORDER, 100)
    assert written and heavy.groupBy("_seg").count().agg(F.max("count")).first()[0] < 300
    assert_same_rows(P.technical_indicators(burst, split_rows=100).toPandas(), P.technical_indicators(burst).toPandas(),
                     rel=1e-9)


def _bars(spark, closes, ticker="TEST"):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, ticker, c, c, c, c, 100, start + dt.timedelta(days=i)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "snapshot_id bigint, ticker string, open_price double, high_price double, "
                                       "low_price double, close_price double, volume bigint, snapshot_time timestamp")


def test_indicator_worked_example(spark):
    closes = [10.0, 11.0, 10.5, 12.0, 11.5, 13.0]
    out = P.technical_indicators(_bars(spark, closes)).orderBy("snapshot_id").toPandas()
    assert np.allclose(out["ma20"], [10.0, 10.5, 10.5, 10.875, 11.0, 11.333333], atol=1e-6)
    assert np.allclose(out["std20"], [0.0, 0.707107, 0.5, 0.853913, 0.790569, 1.080123], atol=1e-6)
    assert np.allclose(out["rsi14"], [0.0, 99.999800, 66.666533, 83.333222, 71.428469, 79.999904], atol=1e-5)
    assert np.allclose(out["macd"], [0.0, 0.079772, 0.101476, 0.236983, 0.300562, 0.466608], atol=1e-6)
    assert np.allclose(out["macd_signal"], [0.0, 0.015954, 0.033059, 0.073844, 0.119187, 0.188672], atol=1e-6)
    silver = P.silver_price_metrics(_bars(spark, closes)).orderBy("snapshot_id").toPandas()
    assert np.allclose(silver["sma_5"], [10.0, 10.5, 10.5, 10.875, 11.0, 11.6])


def test_flat_series_has_zero_rsi_and_single_row_is_oversold(spark):
    out = P.technical_indicators(_bars(spark, [5.0] * 30)).toPandas()
    assert (out["rsi14"] == 0).all()
    alerts = P.indicator_alerts(P.technical_indicators(_bars(spark, [7.0], "ONE"))).collect()
    assert alerts[0]["rsi14"] == 0 and alerts[0]["rsi_zone"] == "oversold"


def test_zero_and_null_opens(spark):
    rows = [(1, "Z", 0.0, 1.0, 1.0, 1.0, None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
            (2, "N", None, None, None, 2.0, 5, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "snapshot_id bigint, ticker string, open_price double, high_price double, "
                                     "low_price double, close_price double, volume bigint, snapshot_time timestamp")
    silver = {r["ticker"]: r for r in P.silver_price_metrics(df).collect()}
    assert silver["Z"]["price_change_pct"] is None and silver["N"]["price_change_pct"] is None
    assert silver["N"]["daily_spread"] is None
    qc = {r["ticker"]: r for r in P.quote_change(P.latest_quote(df)).collect()}
    assert qc["Z"]["change_pct"] == 0.0 and qc["N"]["change_pct"] == 0.0 and qc["N"]["is_up"]
    assert qc["Z"]["volume_m"] == 0.0


def test_latest_quote_tie_breaks_on_id(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "T", 1.0, 1.0, 1.0, 1.0, 1, t), (2, "T", 2.0, 2.0, 2.0, 2.0, 2, t)]
    df = spark.createDataFrame(rows, "snapshot_id bigint, ticker string, open_price double, high_price double, "
                                     "low_price double, close_price double, volume bigint, snapshot_time timestamp")
    assert P.latest_quote(df).collect()[0]["snapshot_id"] == 2


def test_duplicate_ids_long_form_matches_groups(spark, sf01):
    prices = read_table(spark, sf01, "price_snapshots")
    groups = P.duplicate_snapshots(prices).select("kept_id", F.explode("dropped_ids").alias("dropped_id"))
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, P.duplicate_snapshot_ids(prices).collect()))


def test_indicator_views_match_full_indicators(spark, sf01):
    prices = read_table(spark, sf01, "price_snapshots")
    full = P.technical_indicators(prices).toPandas().set_index("snapshot_id").sort_index()
    expected = indicators_by_loop(prices.toPandas()).set_index("snapshot_id").sort_index()
    for view, cols in ((P.bollinger, ["ma20", "std20", "upper_band", "lower_band"]), (P.rsi, ["rsi14"]),
                       (P.macd, ["macd", "macd_signal", "macd_hist"])):
        got = view(prices).toPandas().set_index("snapshot_id").sort_index()
        assert np.allclose(got[cols].to_numpy(), full[cols].to_numpy(), rtol=1e-9, atol=1e-9)
    got = P.ema(prices, split_rows=100).toPandas().set_index("snapshot_id").sort_index()
    e12 = prices.toPandas().sort_values(["ticker", "snapshot_time", "snapshot_id"]).groupby("ticker")["close_price"] \
        .transform(lambda c: c.ewm(span=12, adjust=False).mean())
    e12.index = prices.toPandas().sort_values(["ticker", "snapshot_time", "snapshot_id"])["snapshot_id"]
    assert np.allclose(got["ema12"].to_numpy(), e12.sort_index().to_numpy(), rtol=1e-9)
    sm = P.sma(prices).toPandas().set_index("snapshot_id").sort_index()
    silver = P.silver_price_metrics(prices).toPandas().set_index("snapshot_id").sort_index()
    assert np.allclose(sm["sma_5"], silver["sma_5"])
    assert len(expected) == len(got)


def test_cast_prices_reads_text_numbers(spark):
    df = spark.createDataFrame([("1.5", "2", "x", None, "8.9e7")],
                               "open_price string, high_price string, low_price string, close_price string, volume string")
    r = P.cast_prices(df).collect()[0]
    assert (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["volume"]) == (1.5, 2.0, None, None, 89_000_000)


def test_utc_days_and_formats_ignore_session_time_zone(spark):
    from tickerlake.functions.text import fmt_date, fmt_short_ts, utc_date
    t = dt.datetime(2024, 3, 5, 23, 7, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(utc_date(F.col("ts")).alias("d"), fmt_date(F.col("ts")).alias("f"),
                          fmt_short_ts(F.col("ts")).alias("s")).collect()[0]
            assert (r["d"], r["f"], r["s"]) == (dt.date(2024, 3, 5), "2024-03-05", "Mar 05, 23:07"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latest_alerts_equal_alerts_of_full_indicators(spark, sf01):
    prices = read_table(spark, sf01, "price_snapshots")
    full = P.indicator_alerts(P.technical_indicators(prices)).toPandas()
    assert_same_rows(P.latest_indicator_alerts(prices).toPandas(), full, rel=1e-9)
    split = P.latest_indicator_alerts(prices, split_rows=150).toPandas()
    assert_same_rows(split, full, rel=1e-9)


def test_tasks_grow_with_the_rows_of_ordinary_series(spark):
    from tickerlake.operators.series import split_heavy
    rows = spark.range(4000).select((F.col("id") % 200).cast("string").alias("ticker"), "id")
    ordinary, heavy = split_heavy(rows, "ticker", ["id"], 50)
    assert heavy is None and ordinary.rdd.getNumPartitions() >= 80


@pytest.mark.parametrize("split_rows", [20, 1000])
def test_replayed_rows_are_numbered(spark, split_rows):
    rows = (spark.range(150).select(
        F.col("id").alias("snapshot_id"), F.when(F.col("id") % 10 == 0, "BBB").otherwise("AAA").alias("ticker"),
        F.timestamp_seconds(F.col("id") * 60).alias("snapshot_time"), F.sqrt("id").alias("close_price"), F.lit(False).alias("is_new"),
        *[F.lit(None).cast("double").alias(c) for c in P.STATE]))
    found = P.replay_indicators(rows, split_rows).orderBy("snapshot_id").collect()
    assert [r.place for r in found if r.ticker == "AAA"] == list(range(1, 136))
    assert [r.place for r in found if r.ticker == "BBB"] == list(range(1, 16))
