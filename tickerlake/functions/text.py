"""Text column expressions: ticker cleaning, sentiment labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # em dash placeholder for missing display values


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode spaces, tabs and newlines included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def clean_ticker(col: Column) -> Column:
    """Raw symbol as a ticker: white space trimmed, upper-cased (Unicode case mapping)."""
    return F.upper(strip_ws(col))


def is_letters(col: Column) -> Column:
    """True when the text is non-empty and every character is a letter in any script."""
    return F.coalesce(col.rlike(r"^\p{L}+$"), F.lit(False))


def sentiment_label(col: Column) -> Column:
    """BULLISH if the lower-cased text contains 'bull', else BEARISH if 'bear', else NEUTRAL."""
    low = F.lower(col)
    return (F.when(low.contains("bull"), "BULLISH")
            .when(low.contains("bear"), "BEARISH")
            .otherwise("NEUTRAL"))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_date(col: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def fmt_date(col: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd' in UTC, or an em dash when null."""
    return F.coalesce(F.date_format(utc_date(col), "yyyy-MM-dd"), F.lit(DASH))


def fmt_short_ts(col: Column, missing: str = DASH) -> Column:
    """Timestamp in UTC as 'MMM dd, HH:mm' (e.g. 'Mar 05, 14:07'), or ``missing`` when null."""
    minutes = F.floor(F.pmod(F.unix_micros(col), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    hh = F.lpad(F.floor(minutes / 60).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0")
    return F.coalesce(F.concat(F.date_format(utc_date(col), "MMM dd"), F.lit(", "), hh, F.lit(":"), mm),
                      F.lit(missing))


def or_dash(col: Column) -> Column:
    """The stored text, or an em dash when null (empty text stays empty)."""
    return F.coalesce(col, F.lit(DASH))


def py_str(col: Column) -> Column:
    """Text as Python's str() would print it: null becomes 'None'."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def round_exactly(x: Column, parts: int) -> Column:
    """The exact value of a double rounded to the nearest of ``parts`` (10 or 100) steps; halves go to the even one.

    ``round`` and ``format_string`` work on the shortest text of a double, which can print as a half that the value
    does not reach.  Here the fraction is compared with the half in two pieces, so that no product loses a bit.
    """
    whole = F.floor(x)
    fraction = x - whole
    upper = F.floor(fraction * (1 << 26)) / F.lit(float(1 << 26))
    steps = F.floor(fraction * parts)
    over = (upper * (parts / 4) - (steps * 2 + 1) / F.lit(8.0)) + (fraction - upper) * (parts / 4)
    up = F.when((over > 0) | ((over == 0) & (steps % 2 == 1)), 1).otherwise(0)
    return (whole * parts + steps + up) / F.lit(float(parts))


def print_fixed(x: Column, digits: int) -> Column:
    """A number with one or two decimals, rounded by its exact value: 12.35, stored just below the half, is 12.3."""
    return F.format_string(f"%.{digits}f", round_exactly(x, 10 ** digits))
