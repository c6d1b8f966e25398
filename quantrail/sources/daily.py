"""Daily bars: read a raw bar dump, validate it and build the feature series.

Validation rules, in the order a rejected row reports them:

* ``symbol``  -- ticker NULL or blank after trimming;
* ``date``    -- trading day NULL or not one of the accepted forms of a real day;
* ``price``   -- open, close, low or high NULL;
* ``volume``  -- volume NULL.

Tickers are trimmed and upper-cased.  Rows with the same ``id`` are copies and
count once.  Among valid rows for the same symbol and day the latest
``scraped_at`` wins, ties going to the larger ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions.clean import clean_symbol, parse_trading_day, symbol_ok
from quantrail.operators.indexing import dense_index
from quantrail.sources.schemas import DAILY_BARS, table

SERIES_COLUMNS = ["symbol", "idx", "bar_date", "close_open", "low", "high", "volume"]
POSITIONAL_NAMES = ["row_id", "symbol", "date_text", "open", "close", "low", "high", "volume", "scraped_at"]


def read_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The raw ``daily_bars`` table, read with its declared schema."""
    return spark.read.schema(DAILY_BARS).parquet(table(root, "daily_bars"))


def wanted_tickers(symbols: Sequence[str]) -> list[str]:
    """The chosen tickers in clean form, each once."""
    return sorted({s.strip().upper() for s in symbols if s is not None and s.strip()})


def read_bars_for_symbols(spark: SparkSession, root: str, symbols: Sequence[str]) -> DataFrame:
    """Rows of the bar dump for the given tickers, columns named by position.

    The ticker test runs inside the scan stage: Catalyst places it directly on
    the Parquet scan (fused into the same generated code), pushes the
    ``symbol IS NOT NULL`` part into the reader, and reads only the needed
    columns, so non-matching rows never leave the scan operator.  Matching is
    on the trimmed, upper-cased ticker, so dirty spellings (``" qvxt"``) match.
    """
    wanted = wanted_tickers(symbols)
    raw = read_daily_bars(spark, root)
    if not wanted:
        return raw.limit(0).toDF(*POSITIONAL_NAMES)
    cleaned = clean_symbol("symbol")
    matched = raw.where(F.col("symbol").isNotNull() & cleaned.isin(wanted))
    return matched.toDF(*POSITIONAL_NAMES)


def with_validation(raw: DataFrame) -> DataFrame:
    """Add ``sym`` (clean ticker), ``bar_date`` and ``reason`` (NULL when valid)."""
    sym = clean_symbol("symbol")
    bar_date = parse_trading_day("date")
    prices_missing = (
        F.col("open").isNull() | F.col("close").isNull() | F.col("low").isNull() | F.col("high").isNull()
    )
    reason = (
        F.when(~symbol_ok(sym), F.lit("symbol"))
        .when(bar_date.isNull(), F.lit("date"))
        .when(prices_missing, F.lit("price"))
        .when(F.col("volume").isNull(), F.lit("volume"))
    )
    return raw.withColumns({"sym": sym, "bar_date": bar_date, "reason": reason})


def quarantine(raw: DataFrame) -> DataFrame:
    """Every distinct invalid row with the first rule it fails."""
    checked = with_validation(raw).where(F.col("reason").isNotNull())
    return checked.select("id", "symbol", "date", "scraped_at", "reason").dropDuplicates(["id"])


def valid_bars(raw: DataFrame) -> DataFrame:
    """Valid rows, one per ``id``, with the cleaned ticker and parsed day."""
    checked = with_validation(raw).where(F.col("reason").isNull())
    return checked.select(
        F.col("id"), F.col("sym").alias("symbol"), "bar_date", "open", "close", "low", "high",
        "volume", "scraped_at",
    )


def latest_per_day(valid: DataFrame) -> DataFrame:
    """One bar per (symbol, day): the latest scrape, ties to the larger id.

    ``max_by`` aggregates partially before the shuffle, so repeated rows of a
    hot symbol and day are folded on the map side.
    """
    payload = F.struct("open", "close", "low", "high", "volume", "scraped_at", "id")
    return (
        valid.groupBy("symbol", "bar_date")
        .agg(F.max_by(payload, F.struct("scraped_at", "id")).alias("w"))
        .select("symbol", "bar_date", "w.*")
    )


def feature_series(bars: DataFrame, num_partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Number each symbol's days 1..N and derive ``[close-open, low, high, volume]``.

    Columns of ``bars`` named in ``keep`` stay beside the features.
    """
    indexed = dense_index(bars, ["symbol"], ["bar_date"], num_partitions=num_partitions)
    return indexed.select(
        "symbol",
        "idx",
        "bar_date",
        (F.col("close") - F.col("open")).alias("close_open"),
        "low",
        "high",
        F.col("volume").cast("double").alias("volume"),
        *keep,
    )


def daily_series(raw: DataFrame, num_partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The daily feature series built from a raw bar dump."""
    return feature_series(latest_per_day(valid_bars(raw)), num_partitions, keep)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace the table at ``path`` with ``df`` range-sorted on ``keys``.

    Sorted files keep each symbol's rows in few row groups, so later reads
    that filter on a symbol skip most of the data.
    """
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )
