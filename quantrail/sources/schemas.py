"""Declared schemas of the input tables.

Reading with a declared schema avoids a schema-inference pass over the data
and fails fast when a file does not have the expected columns.
"""

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
])

PRICE_BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

QUOTE_FEED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

POLICY_PARAMS = T.StructType([
    T.StructField("param_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("f0", T.DoubleType()),
    T.StructField("d0", T.ArrayType(T.DoubleType())),
    T.StructField("a0", T.DoubleType()),
    T.StructField("b0", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("delta", T.DoubleType()),
    T.StructField("eta", T.DoubleType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("tie", T.StringType()),
    T.StructField("f0", T.DoubleType()),
    T.StructField("a0", T.DoubleType()),
    T.StructField("b0", T.DoubleType()),
    T.StructField("d0", T.ArrayType(T.DoubleType())),
    T.StructField("theta0", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.StringType()),
])

# The feature series every model operator consumes: one row per symbol and
# step, numbered 1..N in time order.
SERIES_FEATURES = ["close_open", "low", "high", "volume"]


def table(root: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
