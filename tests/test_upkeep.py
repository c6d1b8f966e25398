"""Jobs that keep stored bars and policies up to date, on small and given tables."""

import sqlite3

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantrail.operators import epoch
from quantrail.plans import backtest, daily, intraday
from quantrail.plans import training as plans
from quantrail.sources import databases, params
from quantrail.sources.params import RunSettings


def test_missing_days_come_from_intraday_bars_once(spark):
    stored = spark.sql("SELECT 'AAAA' AS symbol, DATE'2025-07-01' AS bar_date, 1D AS open, 3D AS high, 0.5D AS low, 2D AS close, 10L AS volume")
    bars = spark.sql("""SELECT * FROM VALUES
        ('AAAA', TIMESTAMP'2025-07-01 15:00:00', 9D, 9D, 9D, 9D, 9L), ('AAAA', TIMESTAMP'2025-07-02 15:30:00', 2D, 8D, 2D, 5D, 4L),
        ('AAAA', TIMESTAMP'2025-07-02 15:00:00', 4D, 6D, 1D, 2D, 3L), ('BBBB', TIMESTAMP'2025-07-01 23:59:59', 1D, 1D, 1D, 1D, 0L)
        AS t(symbol, bar_ts, open, high, low, close, volume)""")
    filled = intraday.with_missing_days(stored, bars)
    got = sorted((r["symbol"], str(r["bar_date"]), *r[2:]) for r in filled.collect())
    assert got == [
        ("AAAA", "2025-07-01", 1, 3, 0.5, 2, 10, "daily", 1), ("AAAA", "2025-07-02", 4, 8, 1, 5, 7, "intraday", 2),
        ("BBBB", "2025-07-01", 1, 1, 1, 1, 0, "intraday", 1),
    ]
    again = intraday.with_missing_days(filled, bars)
    assert sorted(map(str, again.drop("origin").collect())) == sorted(map(str, filled.drop("origin").collect()))


def test_nightly_upkeep_trains_only_what_is_new(spark, sf001):
    first = {r["symbol"]: r for r in plans.retrain_stale_policies(spark, sf001).collect()}
    warm = {r["symbol"]: r for r in plans.warm_start_train(spark, sf001).collect()}
    fresh = {r["symbol"]: r for r in plans.train_policy(spark, sf001).collect()}
    assert "continued" in {r["action"] for r in first.values()}
    for symbol, r in first.items():
        if r["action"] in ("continued", "started"):
            want = (warm if r["action"] == "continued" else fresh)[symbol]
            assert np.allclose(r["theta"], want["theta"], rtol=1e-9) and r["f0"] == pytest.approx(want["f"], rel=1e-9)
    table = plans.policy_store(spark, sf001, "nightly_policies")
    before = table.record()
    second = {r["symbol"]: r for r in plans.retrain_stale_policies(spark, sf001).collect()}
    assert table.record() == before
    assert all(r["action"] == ("failed" if first[s]["action"] == "failed" else "kept") and r["theta"] == first[s]["theta"] for s, r in second.items())


def test_a_failed_publish_adds_no_versions(spark, odd, monkeypatch):
    old = {r["symbol"]: r for r in params.latest_policies(params.read_policy_params(spark, odd)).collect()}
    with monkeypatch.context() as m:
        fail = F.udf(lambda x: 1 / 0, "double")
        good = plans.warm_start_train
        m.setattr(plans, "warm_start_train", lambda *a: good(*a).withColumn("f", fail("f")))
        with pytest.raises(Exception, match="division"):
            plans.publish_policy_params(spark, odd)
    table = plans.policy_store(spark, odd, "policy_versions")
    assert {r["symbol"]: r for r in params.latest_policies(table.read()).collect()} == old
    new = {r["symbol"]: r for r in plans.publish_policy_params(spark, odd).collect()}
    assert new.keys() == old.keys() and any(new[s]["updated_at"] > old[s]["updated_at"] for s in old)
    assert table.read().groupBy("param_id").count().where("count > 1").count() == 0


def test_contributions_add_up_to_the_position(spark, odd):
    parts = plans.explain_advice(spark, odd).groupBy("symbol").agg(F.sum("contribution").alias("f"), F.max(F.abs("contribution")).alias("size"), F.count("*").alias("n"))
    whole = {r["symbol"]: r["f"] for r in plans.recommend_daily(spark, odd).where("NOT diverged").collect()}
    got = parts.collect()
    assert {r["symbol"] for r in got} == whole.keys()
    assert all(r["n"] == 5 and abs(r["f"] - whole[r["symbol"]]) <= 1e-9 * r["size"] for r in got)


def test_replayed_advice_of_the_last_year_is_todays(spark, odd):
    rows = plans.replay_advice(spark, odd).collect()
    last = max(r["cutoff"] for r in rows)
    today = {r["symbol"]: (r["f"], r["decision"]) for r in plans.recommend_daily(spark, odd).collect()}
    assert {r["symbol"]: (r["now_f"], r["now_decision"]) for r in rows if r["cutoff"] == last} == today
    for r in rows:
        if r["n_late"] == r["n_restated"] == 0:
            assert (r["then_f"], r["then_decision"]) == (r["now_f"], r["now_decision"])


def test_databases_come_back_row_by_row(spark, tmp_path):
    columns = "id INTEGER, Symbol TEXT, Date TEXT, Open REAL, Close REAL, Low REAL, High REAL, Volume INTEGER, scraped_at TEXT"
    rows = [(1, " aa ", "x", 1.5, None, 2.0, 3.0, 4, "2025-01-02T03:04:05.000006+00:00"), (1, None, None, None, None, None, None, None, None)]
    for name, content in (("a.db", rows), ("none.db", [])):
        with sqlite3.connect(tmp_path / name) as db:
            db.execute(f"CREATE TABLE StockData ({columns})")
            db.executemany("INSERT INTO StockData VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", content)
    for _ in range(2):
        got = daily.import_bar_databases(spark, str(tmp_path)).select("*", F.unix_micros("scraped_at").alias("t")).collect()
        assert sorted((tuple(r[:9]), r["t"]) for r in got if r["t"]) == [(("a.db", *rows[0][:8]), 1735787045000006)] and len(got) == 2
    with sqlite3.connect(tmp_path / "b.db") as db:
        db.execute("CREATE TABLE Other (id INTEGER)")
    with pytest.raises(Exception, match="b.db has no table StockData"):
        databases.read_bar_databases(spark, str(tmp_path)).count()


def test_luck_of_positions_by_all_shifts(spark):
    rng = np.random.default_rng(2)
    tests = []
    for n in (1, 2, 30, 31):
        held, change = rng.normal(size=n), rng.normal(size=n)
        got = backtest.shift_test(pd.DataFrame({"symbol": f"S{n}", "bar_date": range(n), "f_prev": held, "close_open": change})).iloc[0]
        sums = [held @ np.roll(change, -s) for s in range(1, n)]
        assert got.n_as_good == sum(s >= held @ change for s in sums) and got.p_value == (1 + got.n_as_good) / n
        tests.append((got.symbol, float(got.p_value)))
    tests += [("tie", tests[-1][1])]
    p = dict(tests)
    for r in backtest.with_q_values(spark.createDataFrame(tests, "symbol string, p_value double")).collect():
        assert r["q_value"] == pytest.approx(min(len(p) * x / sum(y <= x for y in p.values()) for x in p.values() if x >= p[r["symbol"]]))


def test_one_ticker_equals_its_row_of_all(spark, odd):
    all_rows = {r["symbol"]: r for r in plans.recommend_daily(spark, odd).collect()}
    symbol = sorted(all_rows)[0]
    one = plans.recommend_one_symbol(spark, odd, f" {symbol.lower()}\t").collect()
    assert [r["f"] for r in one] == [all_rows[symbol]["f"]] and f"{all_rows[symbol]['decision']} with" in one[0]["message"]
    assert plans.recommend_one_symbol(spark, odd, "NONE").count() == 0
