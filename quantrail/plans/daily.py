"""Jobs over the daily bar dump: feature table, quarantine and series tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions.clean import clean_symbol
from quantrail.operators import scans
from quantrail.session import new_version, root_tag
from quantrail.sources import daily, databases
from quantrail.sources.daily import SERIES_COLUMNS


def daily_series(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned, numbered daily feature series (not stored), with columns to ``keep``."""
    return daily.daily_series(daily.read_daily_bars(spark, root), keep=keep)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Validate, deduplicate and number the daily bars; store the series.

    Rejected rows go to the ``daily_quarantine`` table with their reason; the
    series is a new version of the ``daily_series`` table, sorted by symbol and idx.
    """
    raw = daily.read_daily_bars(spark, root)
    daily.quarantine(raw).write.mode("overwrite").parquet(new_version(spark, "daily_quarantine", root_tag(root)))
    out = new_version(spark, "daily_series", root_tag(root))
    daily.write_sorted(daily.daily_series(raw), out, ["symbol", "idx"])
    return spark.read.parquet(out).select(*SERIES_COLUMNS)


def quarantine_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected daily bar with the first rule it fails."""
    return daily.quarantine(daily.read_daily_bars(spark, root))


def read_bars_by_position(spark: SparkSession, root: str, symbols: Sequence[str] = ("QVXT",)) -> DataFrame:
    """Raw bars of the chosen tickers, columns named by position."""
    return daily.read_bars_for_symbols(spark, root, symbols)


def prefix_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative daily price change per symbol."""
    s = daily_series(spark, root)
    return scans.prefix_sums(s, ["symbol"], "idx", {"cum_change": "close_open"}).select(
        "symbol", "idx", "cum_change"
    )


def decayed_sum(spark: SparkSession, root: str, decay: float = 0.8, seed: float = 0.0) -> DataFrame:
    """Exponentially decayed running sum of the daily price change."""
    s = daily_series(spark, root)
    return scans.decayed_sum(s, "symbol", "idx", "close_open", decay, seed)


def pairwise_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's series halved into pairs of consecutive days."""
    return scans.pairwise_rollup(daily_series(spark, root), "symbol", "idx", "close_open")


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's days ranked newest first (rank 1 is the latest day)."""
    s = daily_series(spark, root)
    n = s.groupBy("symbol").agg(F.max("idx").alias("n"))
    return s.join(n, "symbol").select("symbol", "bar_date", (F.col("n") - F.col("idx") + 1).alias("rank_desc"))


def series_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` days of every symbol (a filter on the dense index)."""
    return daily_series(spark, root).where(F.col("idx") <= F.lit(int(n))).select(*SERIES_COLUMNS)


def filter_symbol(spark: SparkSession, root: str, symbols: Sequence[str] = ("QVXT",)) -> DataFrame:
    """The daily series of the chosen tickers (trimmed, case-insensitive)."""
    wanted = daily.wanted_tickers(symbols)
    raw = daily.read_daily_bars(spark, root).where(clean_symbol("symbol").isin(wanted))
    return daily.daily_series(raw).select(*SERIES_COLUMNS)


def _weekdays_before(day: F.Column) -> F.Column:
    """Weekdays from Monday 1970-01-05 up to, not including, ``day``."""
    days = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def series_length(spark: SparkSession, root: str) -> DataFrame:
    """Length, date coverage, missing weekdays and index check per symbol."""
    s = daily_series(spark, root)
    weekday = ~F.dayofweek("bar_date").isin(1, 7)
    stats = s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.min("idx").alias("_lo"),
        F.max("idx").alias("_hi"),
        F.count_distinct("idx").alias("_nd"),
        F.count(F.when(weekday, True)).alias("_wk"),
    )
    between = _weekdays_before(F.col("last_date")) - _weekdays_before(F.date_add("first_date", 1))
    # weekday rows strictly inside the span = weekday rows minus the two ends when they are weekdays
    ends = (
        F.when(~F.dayofweek("first_date").isin(1, 7), 1).otherwise(0)
        + F.when((F.col("last_date") > F.col("first_date")) & ~F.dayofweek("last_date").isin(1, 7), 1).otherwise(0)
    )
    inside = F.col("_wk") - ends
    return stats.select(
        "symbol", "n", "first_date", "last_date",
        F.greatest(between - inside, F.lit(0)).cast("long").alias("missing_weekdays"),
        ((F.col("_lo") == 1) & (F.col("_hi") == F.col("n")) & (F.col("_nd") == F.col("n"))).alias("index_ok"),
    )


def import_bar_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of SQLite bar databases into a table of daily bars.

    Each import is a complete new version, so repeating it never adds rows.
    """
    out = new_version(spark, "imported_bars", root_tag(folder))
    databases.read_bar_databases(spark, folder).write.parquet(out)
    return spark.read.parquet(out)
