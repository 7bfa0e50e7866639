"""Per-key ordered series that stay parallel when one key holds a large share of rows.

A window ``partitionBy(ticker).orderBy(time)`` puts every row of a ticker into one task.  That is right for ordinary
tickers, and they take this plain path.  When one ticker holds a third of a table, that task becomes the whole job, so
rows of heavy keys go another way:

* :func:`split_heavy` finds the keys with more than ``split_rows`` rows.  Only their rows are written, once, in ranges
  of ``(key, order)`` with about equal row counts; the number of a range is the segment, ``_seg``.  Without heavy keys
  nothing is written.
* :func:`rolling_by_segment` evaluates row-frame window columns per ``(key, _seg)``.  The first ``halo`` rows of a
  segment see rows of earlier ones; those few are recomputed with the rows before the segment, and swapped in.
* :func:`macd_by_segment` evaluates the recursive EMA/MACD recurrences per segment.  The state entering each segment is
  derived from closed-form per-segment aggregates and a scan over the (small) segment table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

SEG = "_seg"
#: Fast EMA, slow EMA and signal that a series goes on from.
STATE = ["_in_f", "_in_s", "_in_g"]

#: Keys with more rows than this are cut into segments of about this size.
DEFAULT_SPLIT_ROWS = 500_000


def split_heavy(df: DataFrame, key: str, order: Sequence[str | Column],
                split_rows: int = DEFAULT_SPLIT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """Rows of ordinary keys, and rows of keys with more than ``split_rows`` rows (None if there are none).

    The second table carries ``_seg``, which rises with ``order`` within a key.  Segments are row quantiles, so a
    burst of rows in a short time is cut as well; rows equal in ``order`` share one.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    is_heavy = (F.col("_n") > split_rows) & F.col(key).isNotNull()
    total, rows = sizes.agg(F.sum(F.when(is_heavy, F.col("_n"))), F.sum("_n")).first()
    # Rows of a series compress well, so tasks sized by bytes would hold millions of them.
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(((rows or 0) - (total or 0)) / split_rows))
    if total is None:
        return df.repartition(parts, key), None
    heavy = sizes.filter(is_heavy)
    checkpoint_root(df.sparkSession)
    names = heavy.select(key)
    cut = (df.join(names, key, "left_semi")
           .repartitionByRange(math.ceil(total / split_rows) + 1, F.col(key), *order)
           .withColumn(SEG, F.spark_partition_id().cast("bigint")))
    return df.join(F.broadcast(names), key, "left_anti").repartition(parts, key), cut.checkpoint()


def by_segment(heavy: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The second table of :func:`split_heavy` with about one segment in each task, and the number of tasks."""
    parts = heavy.rdd.getNumPartitions()
    return heavy.repartition(parts, key, SEG), parts


def with_segments(df: DataFrame, key: str, order: Sequence[str | Column],
                  split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``df`` with ``_seg``: 0 for all rows of an ordinary key, a row quantile for those of a heavy one."""
    ordinary, heavy = split_heavy(df, key, order, split_rows)
    ordinary = ordinary.withColumn(SEG, F.lit(0).cast("bigint"))
    return ordinary if heavy is None else ordinary.unionByName(heavy)


def segment_window(key: str, order_cols: Sequence[str]):
    return Window.partitionBy(key, SEG).orderBy(*[F.col(c) for c in order_cols])


def numbered(df: DataFrame, partition: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Add ``_rn`` and ``_cnt``: place of a row in its partition, and the partition's size."""
    return (df.withColumn("_rn", F.row_number().over(Window.partitionBy(*partition).orderBy(*order_cols)))
            .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*partition))))


def fixed_heads(main: DataFrame, key: str, order_cols: Sequence[str], halo: int,
                add_columns: Callable[[DataFrame, Window], DataFrame], carry_cols: Sequence[str],
                added: Sequence[str]) -> DataFrame:
    """Exact window columns of segment-head rows, recomputed with the ``halo`` rows before them.

    Returns ``key``, ``_seg``, ``_rn`` and ``added`` for head rows only (a few rows per segment).
    """
    w = segment_window(key, order_cols)
    row_fields = list(dict.fromkeys(list(order_cols) + list(carry_cols)))
    # The last `halo` rows of every segment, gathered per segment.
    tails = (main.filter(F.col("_cnt") - F.col("_rn") < halo)
             .groupBy(key, SEG)
             .agg(F.sort_array(F.collect_list(F.struct(*row_fields))).alias("_tail")))
    # Rows preceding each segment: the tails of the `halo` segments before it
    # (each non-empty segment has at least one row), keeping the last `halo`.
    prev = F.flatten(F.collect_list("_tail").over(
        Window.partitionBy(key).orderBy(SEG).rowsBetween(-halo, -1)))
    halo_rows = (tails.withColumn("_prev", prev)
                 .select(key, SEG, F.explode(F.expr(
                     f"slice(_prev, greatest(size(_prev) - {halo} + 1, 1), {halo})")).alias("_r"))
                 .select(key, SEG, *[F.col("_r")[c].alias(c) for c in row_fields])
                 .withColumn("_is_halo", F.lit(True)))
    heads = (main.filter(F.col("_rn") <= halo).select(key, SEG, *row_fields, "_rn", "_cnt")
             .withColumn("_is_halo", F.lit(False)))
    fixed = (add_columns(heads.unionByName(halo_rows, allowMissingColumns=True), w)
             .filter(~F.col("_is_halo")))
    return fixed.select(key, SEG, "_rn", *added)


def rolling_by_segment(df: DataFrame, key: str, order_cols: Sequence[str], halo: int,
                       add_columns: Callable[[DataFrame, Window], DataFrame],
                       carry_cols: Sequence[str]) -> DataFrame:
    """Apply ``add_columns(frame, w)`` with ``w`` ordered per key, exactly as if unsplit.

    ``add_columns`` may only use frames reaching at most ``halo`` rows back
    (``rowsBetween(-halo, 0)``, ``lag(.., <= halo)``).  ``carry_cols`` are the
    input columns those expressions read.  ``df`` must carry ``_seg``.
    Keeps ``_rn`` and ``_cnt`` (position and size within the segment).
    """
    main = add_columns(numbered(df, [key, SEG], order_cols), segment_window(key, order_cols))
    added = [c for c in main.columns if c not in df.columns and c not in ("_rn", "_cnt")]
    fixed = fixed_heads(main, key, order_cols, halo, add_columns, carry_cols, added)
    heads = main.filter(F.col("_rn") <= halo).drop(*added).join(fixed, on=[key, SEG, "_rn"], how="inner")
    return main.filter(F.col("_rn") > halo).unionByName(heads.select(*main.columns))


def rolling_by_key(df: DataFrame, key: str, order_cols: Sequence[str], halo: int,
                   add_columns: Callable[[DataFrame, Window], DataFrame], carry_cols: Sequence[str],
                   split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``add_columns`` over a plain window for ordinary keys, by segments for heavy ones."""
    ordinary, heavy = split_heavy(df, key, order_cols, split_rows)
    out = add_columns(ordinary, Window.partitionBy(key).orderBy(*order_cols))
    if heavy is None:
        return out
    return out.unionByName(rolling_by_segment(heavy, key, order_cols, halo, add_columns, carry_cols).select(out.columns))


# ---------------------------------------------------------------------------
# EMA / MACD
# ---------------------------------------------------------------------------

def _geo(r_a: float, r_b: float, m: Column) -> Column:
    """sum_{j=0..m} r_a^(m-j) r_b^j, for r_a != r_b."""
    return (F.pow(F.lit(r_a), m + 1) - F.pow(F.lit(r_b), m + 1)) / F.lit(r_a - r_b)


def _scaled_geo(scale: float, r_a: float, r_b: float, n: Column) -> Column:
    """scale * (r_a^n - r_b^n) / (r_a - r_b)."""
    return F.lit(scale) * (F.pow(F.lit(r_a), n) - F.pow(F.lit(r_b), n)) / F.lit(r_a - r_b)


def from_first(df: DataFrame, partition: Sequence[str], value: str) -> DataFrame:
    """Add ``_x0``, the first value of each partition.

    The sums below take values relative to it: flat series then give exactly 0, without rounding noise.
    """
    return df.withColumn("_x0", F.first(value).over(Window.partitionBy(*partition).orderBy("_rn")))


def ema_sums(value: str, fast: int = 12, slow: int = 26, signal: int = 9) -> list[Column]:
    """Fast EMA, slow EMA and signal at the end of a partition, less ``_x0``, as plain sums over its rows.

    With m rows after row i, and r = 1 - a for each smoothing factor a:
      l_f, l_s = a sum_i r^m x_i
      l_g      = a_g sum_k r_g^(n-k) (fast(k) - slow(k)), with the inner sums written out per x_i
    """
    a_f, a_s, a_g = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    r_f, r_s, r_g = 1 - a_f, 1 - a_s, 1 - a_g
    m = (F.col("_cnt") - F.col("_rn")).cast("double")
    x = F.col(value) - F.col("_x0")
    return [F.sum(x * F.lit(a_f) * F.pow(F.lit(r_f), m)).alias("l_f"),
            F.sum(x * F.lit(a_s) * F.pow(F.lit(r_s), m)).alias("l_s"),
            F.sum(x * (F.lit(a_g * a_f) * _geo(r_g, r_f, m) - F.lit(a_g * a_s) * _geo(r_g, r_s, m))).alias("l_g")]


def ema_carries(df: DataFrame, key: str, value: str, fast: int = 12, slow: int = 26,
                signal: int = 9) -> DataFrame:
    """EMA/MACD states entering and leaving every segment, per ``(key, _seg)``.

    ``df`` carries ``_seg``, ``_rn`` and ``_cnt``.  Each segment is summarised
    by closed-form sums (one aggregation, no ordering needed), then the states
    are chained over the segments of each key in a small vectorised scan.
    Columns: key, ``_seg``, ``_in_f``, ``_in_s``, ``_in_g`` (fast EMA, slow EMA
    and signal before the segment), ``_out_f``, ``_out_s``, ``_out_g`` (after
    its last row) and ``_before``, the number of the key's rows before it.  A series that goes on from an earlier state has it
    in columns of ``df`` with the names in ``STATE``.
    """
    a_f, a_s, a_g = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    r_f, r_s, r_g = 1 - a_f, 1 - a_s, 1 - a_g
    # What a state before the segment adds to the signal at its end: a_g r (r_g^n - r^n) / (r_g - r).
    summary = (
        from_first(df, [key, SEG], value).groupBy(key, SEG)
        .agg(F.max("_cnt").alias("n"), F.first("_x0").alias("x_first"), *ema_sums(value, fast, slow, signal),
             *[F.first(c).alias(c) for c in STATE if c in df.columns])
        .withColumn("g_f", _scaled_geo(a_g * r_f, r_g, r_f, F.col("n").cast("double")))
        .withColumn("g_s", _scaled_geo(a_g * r_s, r_g, r_s, F.col("n").cast("double")))
    )

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SEG)
        e_f = e_s = float(pdf["x_first"].iloc[0])
        sig = 0.0
        if STATE[0] in pdf and pdf[STATE[0]].notna().iloc[0]:
            e_f, e_s, sig = (float(x) for x in pdf[STATE].iloc[0])
        states = []
        for row in pdf.itertuples(index=False):
            before = (e_f, e_s, sig)
            nn = float(row.n)
            off_f, off_s = e_f - row.x_first, e_s - row.x_first
            new_f = row.x_first + row.l_f + r_f ** nn * off_f
            new_s = row.x_first + row.l_s + r_s ** nn * off_s
            sig = row.l_g + off_f * row.g_f - off_s * row.g_s + r_g ** nn * sig
            e_f, e_s = new_f, new_s
            states.append(before + (e_f, e_s, sig))
        arr = np.array(states, dtype="float64").reshape(-1, 6)
        cols = ["_in_f", "_in_s", "_in_g", "_out_f", "_out_s", "_out_g"]
        out = {key: pdf[key].values, SEG: pdf[SEG].values}
        out.update({c: arr[:, i] for i, c in enumerate(cols)})
        out["_before"] = pdf["n"].cumsum() - pdf["n"]
        return pd.DataFrame(out)

    return summary.groupBy(key).applyInPandas(
        scan, f"{key} string, {SEG} bigint, _in_f double, _in_s double, _in_g double, "
              f"_out_f double, _out_s double, _out_g double, _before bigint")


def macd_last(df: DataFrame, key: str, value: str, fast: int = 12, slow: int = 26,
              signal: int = 9) -> DataFrame:
    """MACD and signal at the last row of every key, from the segment states alone (no per-row pass)."""
    carries = ema_carries(df, key, value, fast, slow, signal)
    last = carries.groupBy(key).agg(F.max(F.struct(SEG, "_out_f", "_out_s", "_out_g")).alias("_l"))
    return last.select(key, (F.col("_l._out_f") - F.col("_l._out_s")).alias("macd"),
                       F.col("_l._out_g").alias("macd_signal"))


def _macd_rows(order_cols: Sequence[str], value: str, columns: list[str], fast: int = 12, slow: int = 26,
               signal: int = 9):
    """MACD of one run of rows, from the state in ``_in_f``, ``_in_s``, ``_in_g`` or, without it, from the start.

    ``place`` numbers the rows of a key from 1.

    ema(span): e = x on the first row, then e = (1 - a) e_prev + a x, a = 2 / (span + 1).
    macd = ema(fast) - ema(slow); signal = ema(signal) of macd; hist = macd - signal.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order_cols), kind="mergesort")
        xs = pdf[value].to_numpy(dtype="float64")
        before = pdf[STATE].iloc[0] if "_in_f" in pdf and pdf["_in_f"].notna().iloc[0] else (xs[0], xs[0], 0.0)
        place = np.arange(1, len(pdf) + 1) + (pdf["_before"].iloc[0] if "_before" in pdf else 0)
        e_f, e_s = (_ema_from(xs, 2.0 / (span + 1), float(e)) for span, e in zip((fast, slow), before))
        macd = e_f - e_s
        sig = _ema_from(macd, 2.0 / (signal + 1), float(list(before)[2]))
        return pdf.assign(**{"macd": macd, "macd_signal": sig, "macd_hist": macd - sig,
                             f"ema{fast}": e_f, f"ema{slow}": e_s, "place": place})[columns]
    return run


def macd_by_key(df: DataFrame, key: str, order_cols: Sequence[str], value: str, out_schema: T.StructType) -> DataFrame:
    """MACD of ``value`` per key in ``order_cols`` order, each key in one piece.

    ``out_schema`` lists the columns to return: any of ``macd``, ``macd_signal``, ``macd_hist``, ``ema12``, ``ema26``
    and ``place``, and any input column (passed through).
    """
    return df.groupBy(key).applyInPandas(_macd_rows(order_cols, value, out_schema.names), out_schema)


def macd_by_segment(df: DataFrame, key: str, order_cols: Sequence[str], value: str,
                    out_schema: T.StructType, parts: int) -> DataFrame:
    """The same as :func:`macd_by_key` for keys cut into segments; ``df`` carries ``_seg``, ``_rn`` and ``_cnt``.

    ``parts`` is the number of tasks, from :func:`by_segment`.
    """
    carries = F.broadcast(ema_carries(df, key, value))  # one row per segment
    with_in = df.drop(*STATE).join(carries, on=[key, SEG], how="inner").repartition(parts, key, SEG)
    return with_in.groupBy(key, SEG).applyInPandas(_macd_rows(order_cols, value, out_schema.names), out_schema)


def _ema_from(xs: np.ndarray, alpha: float, start: float) -> np.ndarray:
    """e_k = (1 - alpha) e_{k-1} + alpha x_k with e_0 = ``start``, for k = 1..len(xs)."""
    if len(xs) == 0:
        return xs
    series = pd.Series(np.concatenate([[start], xs]))
    return series.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def rank_by_key(df: DataFrame, key: str, order: Sequence[Column], name: str,
                split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """1-based ``row_number`` per ``key`` in ``order``.

    Rows of a heavy key are numbered within their segment, and each segment adds the row count of those before it
    (one row per segment, so the offsets are small).
    """
    ordinary, heavy = split_heavy(df, key, order, split_rows)
    out = ordinary.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    if heavy is None:
        return out
    local = heavy.withColumn("_local", F.row_number().over(Window.partitionBy(key, SEG).orderBy(*order)))
    before = Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (heavy.groupBy(key, SEG).agg(F.count(F.lit(1)).alias("_size"))
               .select(key, SEG, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    ranked = local.join(offsets, on=[key, SEG], how="inner").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("int"))
    return out.unionByName(ranked.select(out.columns))


def running_sum(df: DataFrame, key: str, order: Sequence[str | Column], value: str, name: str,
                split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of a key up to each row in ``order``.

    Segments of a heavy key are summed by themselves, and each adds the total of those before it.
    """
    ordinary, heavy = split_heavy(df, key, order, split_rows)
    so_far = F.sum(value).over(Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    out = ordinary.withColumn(name, so_far)
    if heavy is None:
        return out
    inside = Window.partitionBy(key, SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (heavy.groupBy(key, SEG).agg(F.sum(value).alias("_all"))
               .select(key, SEG, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_offset")))
    summed = heavy.join(offsets, [key, SEG]).withColumn(name, F.sum(value).over(inside) + F.col("_offset"))
    return out.unionByName(summed.select(out.columns))


def carry_both_ways(df: DataFrame, key: str, order: Sequence[str], value: str, before: str, after: str,
                    split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``df`` with the nearest non-null ``value`` of its key at or before each row in ``order``, and after it.

    Within a heavy key each segment looks at its own rows; where it finds none, the nearest value of the segments
    before or after it is taken from a table with one row per segment.
    """
    ordinary, heavy = split_heavy(df, key, order, split_rows)

    def carried(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        forward = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        back = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(
            Window.unboundedPreceding, -1)
        return (rows.withColumn(before, F.last(value, ignorenulls=True).over(forward))
                .withColumn(after, F.last(value, ignorenulls=True).over(back)))

    out = carried(ordinary, [key])
    if heavy is None:
        return out
    ends = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))
    edges = heavy.groupBy(key, SEG).agg(F.min(ends).alias("_first"), F.max(ends).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(key, SEG, F.last("_last._v", ignorenulls=True).over(earlier).alias("_from_earlier"),
                         F.last("_first._v", ignorenulls=True).over(later).alias("_from_later"))
    split = carried(heavy, [key, SEG]).join(edges, [key, SEG])
    split = (split.withColumn(before, F.coalesce(before, "_from_earlier")).withColumn(after, F.coalesce(after, "_from_later")))
    return out.unionByName(split.select(out.columns))
