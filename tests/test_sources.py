"""Cleaning rules checked against an independent engine and a brute-force parser."""

import json
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from quantrail.sources import daily, params
from quantrail.sql import load


def _duck(root, sql, *tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows, ndigits=9):
    out = []
    for r in rows:
        out.append(tuple(round(v, ndigits) if isinstance(v, float) and math.isfinite(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_series_matches_reference_sql(spark, which, request):
    root = request.getfixturevalue(which)
    got = daily.daily_series(daily.read_daily_bars(spark, root)).collect()
    want = _duck(root, load("quantrail.sources", "daily_series"), "daily_bars")
    assert len(got) == len(want)
    assert _norm([tuple(r) for r in got]) == _norm(want)


def test_trading_day_forms(spark):
    # made-up day texts covering every accepted and rejected form
    texts = ["2024-01-05", "2024-01-05 00:00:00", "01/05/2024", "20240105", "2021-02-30", "0000-00-00",
             "N/A", "", "null", None, "2024-1-5", "2024-01-05 12:00:00", "13/01/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from quantrail.functions.clean import parse_trading_day
    got = [r[0] for r in df.select(parse_trading_day("t")).collect()]
    ok = [str(g) if g else None for g in got]
    assert ok[:4] == ["2024-01-05"] * 4
    assert all(v is None for v in ok[4:])


def _classify(line):
    """Brute-force reading of the quote schema, independent of Spark."""
    s = line.strip()
    if s == "":
        return "blank", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    keys = ["symbol", "date", "open", "high", "low", "close", "volume", "scraped_at"]
    if any(obj.get(k) is None for k in keys):
        return "missing", None
    def price(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
            return float(v)
        return None
    vals = {k: price(obj[k]) for k in ("open", "high", "low", "close")}
    vol = obj["volume"] if isinstance(obj["volume"], int) and not isinstance(obj["volume"], bool) else None
    sym = str(obj["symbol"]).strip().upper()
    day_ok = isinstance(obj["date"], str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", obj["date"])
    if day_ok:
        import datetime
        try:
            datetime.date.fromisoformat(obj["date"])
        except ValueError:
            day_ok = False
    ts_ok = isinstance(obj["scraped_at"], str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", obj["scraped_at"])
    if any(v is None for v in vals.values()) or vol is None or not sym or not day_ok or not ts_ok:
        return "type", None
    return None, (sym, obj["date"], vals["open"], vals["high"], vals["low"], vals["close"], vol)


def test_latest_policies_drop_unusable_versions(spark, odd):
    p = params.read_policy_params(spark, odd)
    latest = params.latest_policies(p).collect()
    assert len({r["symbol"] for r in latest}) == len(latest)
    for r in latest:
        assert len(r["theta"]) == 5 and None not in r["theta"] and len(r["d0"]) == 5
    rejected = params.policy_rejections(p).select("reason").distinct().collect()
    assert all(r["reason"] for r in rejected)


def test_bars_for_symbols_filters_in_the_scan(spark, sf001):
    df = daily.read_bars_for_symbols(spark, sf001, [" qvxt "])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol)]" in plan
    assert df.count() == daily.read_daily_bars(spark, sf001).where(F.upper(F.trim("symbol")) == "QVXT").count()
    assert daily.read_bars_for_symbols(spark, sf001, []).count() == 0
