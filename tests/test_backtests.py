"""Feature lists, shared policies and backtests against plain loops on small series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantrail.operators import epoch
from quantrail.plans import backtest
from quantrail.plans import training as plans
from quantrail.sources.params import RunSettings

RUN = RunSettings(7, 0.1, 0.2, 1e-4, 3, "zero", 0.0, 0.0, 1.0, (1.0, 2.0, 1.0, 0.0, 1.0), (0.5, -0.2, 0.1, -0.15, 0.5))


def one_pass(c, x, theta, f, a, b, d, run):
    """One epoch over a series: the values per step, the gradient and the last state."""
    steps, g, d = [], np.zeros(len(theta)), np.array(d, float)
    for ci, xi in zip(c, x):
        new = sum(t * v for t, v in zip(theta, xi)) + theta[-1] * f
        r, v = f * ci - run.delta * abs(new - f), b - a * a
        steps.append((f, new, r))
        di, s = np.array([*xi, f]), float(np.sign(f - new))
        if v > 0 and math.isfinite((b - a * r) / v**1.5):
            g += (b - a * r) / v**1.5 * (s * di + (ci - s) * d)
        a, b = (1 - run.eta) * a + run.eta * r, (1 - run.eta) * b + run.eta * r * r
        f, d = new, di
    return steps, g, (f, a, b, d)


def trained(c, x, run, theta, state):
    for _ in range(run.epochs):
        _, g, state = one_pass(c, x, theta, *state, run)
        theta = theta + run.rho * g
    return theta, state


def made_series(spark, lengths):
    rng = np.random.default_rng(4)
    rows = []
    for symbol, n in lengths.items():
        for i, (o, c) in enumerate(rng.uniform(0.2, 1, (n, 2)).tolist()):
            day = dt.date(2020, 10, 1) + dt.timedelta(days=4 * i)
            rows.append((symbol, i + 1, day, o, c, c - o, min(o, c) - 0.1, max(o, c) + 0.1, float(rng.uniform(0, 1))))
    return spark.createDataFrame(rows, "symbol string, idx long, bar_date date, open double, close double, close_open double, low double, high double, volume double")


def test_feature_sets_of_given_bars(spark, odd):
    got = plans.compare_feature_sets(spark, odd).cache()
    sizes = {r["feature_set"]: (r["n"], r["k"]) for r in got.groupBy("feature_set").agg(F.count("*").alias("n"), F.max(F.size("theta")).alias("k")).collect()}
    assert {k: v[1] for k, v in sizes.items()} == {"base": 5, "no_volume": 4, "all": 7} and len({v[0] for v in sizes.values()}) == 1
    with pytest.raises(ValueError, match="unknown features"):
        plans.compare_feature_sets(spark, odd, feature_sets={"mine": ["colour"]})


def test_walk_forward_equals_the_plain_loop_and_resumes(spark, tmp_path):
    series = made_series(spark, {"AAAA": 200, "BBBB": 10})
    until = lambda year: series.where(F.year("bar_date") <= year)
    short = {(r["symbol"], r["bar_date"]): r for r in backtest.walk_forward(until(2021), RUN, f"{tmp_path}/short").collect()}
    got = {(r["symbol"], r["bar_date"]): r for r in backtest.walk_forward(series, RUN, f"{tmp_path}/all").collect()}
    assert len(got) == 210 and all(got[k] == r for k, r in short.items())  # later years change nothing
    for symbol, part in series.toPandas().sort_values("idx").groupby("symbol"):
        theta, state = np.array(RUN.theta0), (0.0, 0.0, 1.0, RUN.d0)
        for version, (_, year) in enumerate(part.groupby([d.year for d in part.bar_date])):
            c, x = year.close_open, year[["close_open", "low", "high", "volume"]].to_numpy()
            for day, want in zip(year.bar_date, one_pass(c, x, theta, *state, RUN)[0]):
                r = got[symbol, day]
                assert r["version"] == version and np.allclose([r["f_prev"], r["f"], r["r"]], want, rtol=1e-9)
            theta, state = trained(c, x, RUN, theta, state)
    # A run stopped before its last year's state was stored repeats that year only.
    stored = tmp_path / "all" / "versions"
    last = sorted(stored.iterdir())[-1]
    before = {p: p.stat().st_mtime_ns for p in stored.rglob("*.parquet")}
    (last / "_SUCCESS").unlink()
    again = backtest.walk_forward(series, RUN, f"{tmp_path}/all").collect()
    assert {(r["symbol"], r["bar_date"]): r for r in again} == got
    kept = [p for p in before if last not in p.parents]
    assert kept and all(p.stat().st_mtime_ns == before[p] for p in kept)


def test_advice_backtest_of_given_bars(spark, sf001):
    days = backtest.advice_backtest(spark, sf001).orderBy("bar_date").collect()
    growth = 1.0
    for r in days:
        growth *= 1 + r["day_return"]
        assert r["growth"] == pytest.approx(growth) and 0 <= r["n_held"] <= r["n_stocks"]
    assert days[0]["n_held"] == 0 and any(r["n_held"] for r in days)
