"""Keep the stored technical indicators up to date without computing the whole history again."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import prices as P
from ..operators.series import DEFAULT_SPLIT_ROWS, STATE
from ..sources.tables import write_table

COLUMNS = P.INDICATOR_SCHEMA.names


class Indicators(NamedTuple):
    """The indicator table, the states that the next refresh goes on from, and the rows that this run changed."""

    table: DataFrame
    states: DataFrame
    changed: DataFrame | None = None


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def build_indicators(prices: DataFrame, out_dir: str, split_rows: int = DEFAULT_SPLIT_ROWS) -> Indicators:
    """Write the indicators of all stored quotes, and the states to go on from."""
    start = prices.select(*P.SERIES_COLS, F.lit(False).alias("is_new"),
                          *[F.lit(None).cast("double").alias(c) for c in STATE])
    rows = _stored(P.replay_indicators(start, split_rows), os.path.join(out_dir, "rows"))
    return Indicators(rows.select(COLUMNS), _stored(P.indicator_states(rows), os.path.join(out_dir, "states")))


def refresh_indicators(prices: DataFrame, new: DataFrame, stored: Indicators, out_dir: str,
                       split_rows: int = DEFAULT_SPLIT_ROWS) -> Indicators:
    """Write the next indicator table and states after ``new`` quotes joined the stored ``prices``.

    A ticker is read from the last state before its first new quote, however late that came; tickers without new quotes
    are not read at all, and their indicators are copied.
    """
    rows = _stored(P.refresh_indicators(prices, new, stored.states, split_rows), os.path.join(out_dir, "rows"))
    changed = rows.where("is_changed").select(*COLUMNS[:3], "is_new", *COLUMNS[3:])
    place = F.struct("snapshot_time", "snapshot_id")
    # One row per ticker with new quotes: broadcast, so that the stored indicators are not shuffled.
    first = F.broadcast(changed.groupBy("ticker").agg(F.min(place).alias("_first")))
    kept = (stored.table.join(first, "ticker", "left").where(F.col("_first").isNull() | (place < F.col("_first")))
            .select(COLUMNS))
    table = _stored(kept.unionByName(changed.select(COLUMNS)), os.path.join(out_dir, "indicators"))
    read_from = rows.groupBy("ticker").agg(F.min(place).alias("_from"))
    older = (stored.states.join(read_from, "ticker", "left").where(F.col("_from").isNull() | (place < F.col("_from")))
             .drop("_from"))
    states = older.unionByName(P.indicator_states(rows))
    return Indicators(table, _stored(states, os.path.join(out_dir, "states")), changed)
