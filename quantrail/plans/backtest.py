"""Backtests: how policies retrained year by year would have traded unseen bars."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantrail.functions.clean import finite
from quantrail.operators import epoch, training
from quantrail.operators.blocks import DEFAULT_BLOCK_SIZE, FEATURES, BlockedSeries, to_blocks
from quantrail.plans.daily import daily_series
from quantrail.session import materialize, new_version, path_exists, root_tag
from quantrail.sources import params

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRADE_COLUMNS = ["symbol", "bar_date", "version", "f_prev", "f", "r"]
STATE = ["theta", "f", "a", "b", "d"]


def walk_forward(series: DataFrame, run: params.RunSettings, store: str) -> DataFrame:
    """Trade each calendar year with the policy stored before it, then retrain on it.

    Each year adds two tables to ``store``, which are never written again: ``trades``
    (a row per bar) and ``versions`` (a state per symbol that has bars in the year,
    counted from 1).  A run that was stopped goes on after the last finished year.
    Once a symbol's state has diverged, its later positions and rewards are NULL.
    """
    spark = series.sparkSession
    yearly = series.withColumn("year", F.year("bar_date"))
    first = yearly.groupBy("symbol", "year").agg(F.min("idx").alias("_first"))
    numbered = yearly.join(first, ["symbol", "year"]).withColumn("idx", F.col("idx") - F.col("_first") + 1).drop("_first")
    folder = f"{store}/bars"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        numbered.write.mode("overwrite").partitionBy("year").parquet(folder)
    bars = spark.read.parquet(folder)
    years = [r["year"] for r in first.select("year").distinct().orderBy("year").collect()]  # bounded by the calendar
    done: list[str] = []
    for year in years:
        trades, versions = f"{store}/trades/{year}", f"{store}/versions/{year}"
        if not path_exists(spark, f"{versions}/_SUCCESS"):
            rows = bars.where(F.col("year") == F.lit(year))
            state = materialize(states_before(rows, run, [spark.read.parquet(v) for v in done]), "states")
            ready = state.where(~F.col("diverged"))
            # A year of days always fits in one block.
            blocks = BlockedSeries(to_blocks(rows), 1, DEFAULT_BLOCK_SIZE, len(FEATURES))
            traced = epoch.trace(blocks, ready, ["f_prev", "f", "r"]).drop("run_id")
            rows.join(state.select("symbol", "version"), "symbol").join(traced, ["symbol", "idx"], "left").select(
                *TRADE_COLUMNS
            ).write.mode("overwrite").parquet(trades)
            trained = training.with_divergence(training.train(blocks, ready)).select("symbol", *STATE, "diverged")
            unchanged = state.where("diverged").select("symbol", *STATE, "diverged")
            trained.unionByName(unchanged).join(state.select("symbol", (F.col("version") + 1).alias("version")), "symbol").write.mode(
                "overwrite"
            ).parquet(versions)
        done.append(versions)
    if not years:
        return bars.selectExpr("symbol", "bar_date", "0L AS version", "low AS f_prev", "low AS f", "low AS r")
    return spark.read.parquet(*[f"{store}/trades/{year}" for year in years])


def states_before(rows: DataFrame, run: params.RunSettings, versions: list[DataFrame]) -> DataFrame:
    """The newest stored state of each symbol of ``rows``, or the run's start as version 0."""
    start = epoch.state_for_runs(rows, [run]).withColumns({"version": F.lit(0).cast("long"), "diverged": F.lit(False)})
    if not versions:
        return start
    stored = versions[0]
    for more in versions[1:]:
        stored = stored.unionByName(more)
    newest = stored.groupBy("symbol").agg(F.max_by(F.struct(*STATE, "version", "diverged"), "version").alias("_new"))
    pick = lambda c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
    replaced = [*STATE, "version", "diverged"]
    return start.join(newest, "symbol", "left").select(*[pick(c) if c in replaced else c for c in start.columns])


def walk_forward_backtest(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Positions and rewards of each year's bars under the policy trained before it."""
    run = params.load_runs(spark, root, [run_id])[0]
    store = new_version(spark, "walk_forward", root_tag(root), f"run={run_id}")
    return walk_forward(materialize(daily_series(spark, root), "series"), run, store).select(*TRADE_COLUMNS)


def advice_backtest(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Day by day, what holding the advised stocks earned against holding all."""
    run = params.load_runs(spark, root, [run_id])[0]
    series = materialize(daily_series(spark, root, keep=["open"]), "series")
    trades = walk_forward(series, run, new_version(spark, "walk_forward", root_tag(root), f"run={run_id}"))
    priced = series.where(finite("open") & finite("close_open") & (F.col("open") > 0))
    rows = trades.join(priced.select("symbol", "bar_date", (F.col("close_open") / F.col("open")).alias("gain")), ["symbol", "bar_date"])
    held = (F.col("version") >= 1) & F.col("f_prev").isNotNull() & ~F.isnan("f_prev") & (F.col("f_prev") > 0)
    days = rows.groupBy("bar_date").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.count(F.when(held, True)).alias("n_held"),
        F.coalesce(F.avg(F.when(held, F.col("gain"))), F.lit(0.0)).alias("day_return"), F.avg("gain").alias("market_return"),
    )
    # One row per day of the calendar is left, whatever the number of stocks.
    so_far = Window.orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("growth", F.product(1 + F.col("day_return")).over(so_far))


def shift_test(symbol: pd.DataFrame) -> pd.DataFrame:
    """Compare a symbol's profit with that of its positions shifted in time.

    All circular shifts come from one Fourier transform.
    """
    ordered = symbol.sort_values("bar_date")
    held, change = ordered["f_prev"].to_numpy(), ordered["close_open"].to_numpy()
    n, profit = len(held), float(held @ change)
    shifted = np.fft.irfft(np.conj(np.fft.rfft(held)) * np.fft.rfft(change), n)[1:]
    margin = 1e-9 * np.abs(held).sum() * np.abs(change).max()
    as_good = int((shifted >= profit - margin).sum())
    return pd.DataFrame({"symbol": [symbol["symbol"].iloc[0]], "n": [n], "profit": [profit], "n_as_good": [as_good], "p_value": [(1 + as_good) / n]})


def with_q_values(tests: DataFrame) -> DataFrame:
    """``tests`` with the false discovery rate at which each would count as found.

    There is one row per symbol, a list that one task can sort.
    """
    ranked = tests.select("*", F.count(F.lit(1)).over(Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0)).alias("_k"))
    m = F.count(F.lit(1)).over(Window.partitionBy())
    rates = ranked.withColumn("_rate", m * F.col("p_value") / F.col("_k"))
    above = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, 0)
    return rates.withColumn("q_value", F.min("_rate").over(above)).drop("_k", "_rate")


def advice_luck_test(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Which symbols' backtested positions foresaw price changes better than luck."""
    run = params.load_runs(spark, root, [run_id])[0]
    series = materialize(daily_series(spark, root), "series")
    trades = walk_forward(series, run, new_version(spark, "walk_forward", root_tag(root), f"run={run_id}"))
    rows = trades.where("version >= 1").join(series.select("symbol", "bar_date", "close_open"), ["symbol", "bar_date"])
    rows = rows.where(finite("f_prev") & finite("close_open")).select("symbol", "bar_date", "f_prev", "close_open")
    # A group is one symbol's trading days, which the calendar bounds.
    tests = rows.groupBy("symbol").applyInPandas(shift_test, "symbol string, n long, profit double, n_as_good long, p_value double")
    return with_q_values(materialize(tests, "tests"))
