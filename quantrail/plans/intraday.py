"""Jobs over the intraday bar feed: cleaning, reports, traces and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions.clean import clean_symbol, seconds_between, symbol_ok, utc_date
from quantrail.operators import epoch, scans, training
from quantrail.operators.blocks import blocked
from quantrail.plans.training import RECOMMEND_OUT, recommend, train_series
from quantrail.session import materialize, new_version, root_tag, table_path
from quantrail.sources import daily, intraday, params


def intraday_series(spark: SparkSession, root: str) -> DataFrame:
    return intraday.intraday_series(intraday.read_price_bars(spark, root))


def ingest_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed, store invalid bars and the clean bars table (partitioned by symbol)."""
    raw = intraday.read_price_bars(spark, root)
    tag = root_tag(root)
    intraday.quarantine(raw).write.mode("overwrite").parquet(table_path(spark, "intraday_quarantine", tag))
    out = table_path(spark, "intraday_series", tag)
    intraday.intraday_series(raw).write.mode("overwrite").partitionBy("symbol").parquet(out)
    return spark.read.parquet(out).select(*intraday.SERIES_COLUMNS)


def quarantine_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    return intraday.quarantine(intraday.read_price_bars(spark, root))


def prefix_sum_long_series(spark: SparkSession, root: str) -> DataFrame:
    """Running traded volume and price change along every intraday series."""
    s = intraday_series(spark, root)
    return scans.prefix_sums(s, ["symbol"], "idx", {"cum_volume": "volume", "cum_change": "close_open"}).select(
        "symbol", "idx", "cum_volume", "cum_change"
    )


def intraday_epoch_trace(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """One epoch's positions, rewards and moments along every intraday series."""
    features = intraday.as_features(intraday_series(spark, root))
    runs = params.load_runs(spark, root, [run_id])
    blocks = blocked(features)
    columns = ["f_prime", "f", "f_prev", "r", "a", "b", "du_dr"]
    return epoch.trace(blocks, epoch.state_for_runs(blocks.blocks, runs), columns).drop("run_id")


def recommend_intraday(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Train on intraday bars and publish per-symbol recommendations."""
    features = intraday.as_features(intraday_series(spark, root))
    runs = params.load_runs(spark, root, [run_id])
    state_dir = table_path(spark, "intraday_train_state", root_tag(root), f"run={run_id}")
    rec = recommend(train_series(features, runs, state_dir), features).select(*RECOMMEND_OUT)
    out = new_version(spark, "intraday_recommendations", root_tag(root), f"run={run_id}")
    rec.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def intraday_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """First epoch with a non-finite state, per run setting and intraday series."""
    features = materialize(intraday.as_features(intraday_series(spark, root)), "features")
    blocks = blocked(features)
    state = epoch.state_for_runs(features, params.load_runs(spark, root))
    trained = training.train(blocks, state, until_bad=True)
    n = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    return trained.join(n, "symbol").select("run_id", "symbol", "n_bars", "first_bad_epoch")


def with_missing_days(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored daily bars, and days they lack resampled from intraday ``bars``."""
    prices = ("open", "high", "low", "close", "volume")
    days = bars.groupBy("symbol", utc_date("bar_ts").alias("bar_date")).agg(
        F.min_by("open", "bar_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_intraday"),
    )
    kept = stored.select("symbol", "bar_date", F.struct(*prices).alias("_stored"))
    built = days.select("symbol", "bar_date", F.struct(*prices).alias("_built"), "n_intraday")
    both = kept.join(built, ["symbol", "bar_date"], "full").withColumn("_bar", F.coalesce("_stored", "_built"))
    return both.select(
        "symbol", "bar_date", "_bar.*", F.when(F.col("_stored").isNotNull(), "daily").otherwise("intraday").alias("origin"),
        F.coalesce("n_intraday", F.lit(0)).cast("long").alias("n_intraday"),
    )


def fill_bars_from_intraday(spark: SparkSession, root: str) -> DataFrame:
    """Complete the daily bars with days found only in the intraday feed, and store them."""
    stored = daily.latest_per_day(daily.valid_bars(daily.read_daily_bars(spark, root)))
    out = new_version(spark, "completed_bars", root_tag(root))
    filled = with_missing_days(stored, intraday.clean_bars(intraday.read_price_bars(spark, root)))
    daily.write_sorted(filled, out, ["symbol", "bar_date"])
    return spark.read.parquet(out)


def _distinct_named(spark: SparkSession, root: str) -> DataFrame:
    bars = intraday.distinct_bars(intraday.read_price_bars(spark, root))
    sym = clean_symbol("symbol")
    return bars.where(symbol_ok(sym)).withColumn("symbol", sym)


def late_bar_report(spark: SparkSession, root: str, threshold_s: float = 60.0) -> DataFrame:
    """Per symbol and UTC day: bars, late bars and the worst delivery delay."""
    bars = _distinct_named(spark, root)
    delay = seconds_between("received_at", "bar_ts")
    return bars.groupBy("symbol", utc_date("bar_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(delay > F.lit(float(threshold_s)), True)).alias("n_late"),
        F.max(delay).alias("max_delay_s"),
    )


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered under several ids: the first and the winning version."""
    bars = _distinct_named(spark, root)
    payload = F.struct("bar_id", "close")
    grouped = bars.groupBy("symbol", "bar_ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(payload, F.struct("received_at", (-F.col("bar_id")).alias("neg_id"))).alias("first"),
        F.max_by(payload, F.struct("received_at", "bar_id")).alias("last"),
    )
    return grouped.where(F.col("n_versions") >= 2).select(
        "symbol", "bar_ts", "n_versions",
        F.col("first.bar_id").alias("first_bar_id"), F.col("last.bar_id").alias("last_bar_id"),
        F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close"),
    )
