"""Column expressions for cleaning raw market data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
WHITE_SPACE = " \t\n\v\f\r"


def clean_symbol(col: str | Column) -> Column:
    """Ticker with surrounding white space removed and letters upper-cased."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE)))


def symbol_ok(cleaned: Column) -> Column:
    """True when a cleaned ticker is present and not empty."""
    return cleaned.isNotNull() & (cleaned != F.lit(""))


def parse_trading_day(text: str | Column) -> Column:
    """Parse a raw trading-day text; NULL unless it names a real calendar day.

    Accepted forms: ``YYYY-MM-DD``, ``YYYY-MM-DD 00:00:00``, ``MM/DD/YYYY`` and
    ``YYYYMMDD``.  The shape is checked with a pattern first, so the strict
    date parser only ever sees text of the right length; impossible days such
    as February 30 come back NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} 00:00:00$"),
              F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)


def finite(col: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(arr: str | Column) -> Column:
    """True when an array is present and every entry is finite."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return a.isNotNull() & F.forall(a, lambda x: finite(x))
