"""Cross-source reports: data quality and the symbol universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions.clean import utc_date
from quantrail.sources import daily, intraday, params, quotes


def _measures(source: str, raw: DataFrame, key: str, valid: DataFrame, kept: DataFrame, rejected: DataFrame):
    raw_stats = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct"))
    rows = raw_stats.select(F.lit("rows").alias("measure"), F.col("rows").alias("count"))
    repeats = raw_stats.select(F.lit("repeats").alias("measure"), (F.col("rows") - F.col("distinct")).alias("count"))
    n_valid = valid.agg(F.count_distinct(key).alias("v"))
    n_kept = kept.agg(F.count(F.lit(1)).alias("k"))
    # valid distinct rows minus kept rows, as one signed sum
    superseded = (
        n_valid.select(F.col("v").alias("c"))
        .unionByName(n_kept.select((-F.col("k")).alias("c")))
        .agg(F.sum("c").alias("count"))
        .select(F.lit("superseded").alias("measure"), "count")
    )
    kept_m = n_kept.select(F.lit("kept").alias("measure"), F.col("k").alias("count"))
    rej = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("count")).select(
        F.concat(F.lit("rejected:"), F.col("reason")).alias("measure"), "count"
    )
    out = rows.unionByName(repeats).unionByName(superseded).unionByName(kept_m).unionByName(rej)
    return out.select(F.lit(source).alias("source"), "measure", F.col("count").cast("long").alias("count"))


def bar_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, repeats, superseded versions, kept rows and rejections by reason."""
    d_raw = daily.read_daily_bars(spark, root)
    d = _measures("daily", d_raw, "id", daily.valid_bars(d_raw), daily.latest_per_day(daily.valid_bars(d_raw)),
                  daily.quarantine(d_raw))
    i_raw = intraday.read_price_bars(spark, root)
    i = _measures("intraday", i_raw, "bar_id", intraday.valid_bars(i_raw), intraday.clean_bars(i_raw),
                  intraday.quarantine(i_raw))
    return d.unionByName(i)


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker seen in any source, with counts per source and date coverage.

    Each source is aggregated per symbol first; only those small summaries are
    combined.
    """
    d = daily.latest_per_day(daily.valid_bars(daily.read_daily_bars(spark, root))).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_daily"), F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi")
    )
    i = intraday.clean_bars(intraday.read_price_bars(spark, root)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_intraday"), F.min(utc_date("bar_ts")).alias("lo"), F.max(utc_date("bar_ts")).alias("hi")
    )
    q = quotes.accepted_quotes(quotes.read_quote_feed(spark, root)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.min("quote_date").alias("lo"), F.max("quote_date").alias("hi")
    )
    p = params.latest_policies(params.read_policy_params(spark, root)).select("symbol").withColumn("has_params", F.lit(True))
    zero = F.lit(0).cast("long")
    parts = [
        d.select("symbol", "n_daily", zero.alias("n_intraday"), zero.alias("n_quotes"), F.lit(False).alias("has_params"), "lo", "hi"),
        i.select("symbol", zero.alias("n_daily"), "n_intraday", zero.alias("n_quotes"), F.lit(False).alias("has_params"), "lo", "hi"),
        q.select("symbol", zero.alias("n_daily"), zero.alias("n_intraday"), "n_quotes", F.lit(False).alias("has_params"), "lo", "hi"),
        p.select("symbol", zero.alias("n_daily"), zero.alias("n_intraday"), zero.alias("n_quotes"), "has_params",
                 F.lit(None).cast("date").alias("lo"), F.lit(None).cast("date").alias("hi")),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return allp.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).groupBy("symbol").agg(
        F.sum("n_daily").cast("long").alias("n_daily"), F.sum("n_intraday").cast("long").alias("n_intraday"),
        F.sum("n_quotes").cast("long").alias("n_quotes"), F.max("has_params").alias("has_params"),
        F.min("lo").alias("first_day"), F.max("hi").alias("last_day"),
    )
