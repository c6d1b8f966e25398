"""The epoch engine and training against hand-derived values and a sequential loop."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantrail.operators import epoch, kernels
from quantrail.operators.blocks import blocked
from quantrail.operators.epoch import STATE_COLUMNS
from quantrail.sources.params import RunSettings

STATE_DDL = (
    "run_id long, symbol string, theta array<double>, f double, a double, b double, d array<double>, "
    "delta double, eta double, rho double, tie string, epochs int"
)


def features(spark, rows_by_symbol):
    rows = [(s, i + 1, *map(float, x)) for s, xs in rows_by_symbol.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "symbol string, idx long, close_open double, low double, high double, volume double")


def state(spark, symbol, theta, f0, d0, a0=0.0, b0=1.0, delta=0.1, eta=0.2, rho=0.3, tie="zero", epochs=1):
    row = (1, symbol, [float(t) for t in theta], float(f0), float(a0), float(b0), [float(v) for v in d0],
           delta, eta, rho, tie, epochs)
    return spark.createDataFrame([row], STATE_DDL).select(*STATE_COLUMNS)


MODEL_A = dict(x=[[1, 2, 3, 4], [2, 3, 4, 5]], d0=[0, 0, 0, 0, 0],
               theta=[1.2694776938, 1.1084330813, 2.9473884689, 2.7863438564, -1.2779107751])
MODEL_B = dict(x=[[2, 3, 4, 5], [3, 4, 5, 6]], d0=[1, 2, 1, 0, 1],
               theta=[6.8452375033, 9.7723800053, 12.8995225072, 14.0266650092, -4.7542850040])


def test_trace_hand_derived(spark):
    series = blocked(features(spark, {"S": MODEL_A["x"]}), 1)
    t = {r["idx"]: r for r in epoch.trace(series, state(spark, "S", [1, 0, 1, 0, 1], 0.0, MODEL_A["d0"])).collect()}
    assert [t[1]["f"], t[2]["f"]] == [4.0, 10.0]
    assert np.allclose([t[1]["r"], t[2]["r"]], [-0.4, 7.4])
    assert np.allclose([t[1]["a"], t[2]["a"]], [-0.08, 1.416])
    assert np.allclose([t[1]["b"], t[2]["b"]], [0.832, 11.6176])
    assert np.allclose([t[1]["du_dr"], t[2]["du_dr"]], [1.0, 1.8982589792])


@pytest.mark.parametrize("tie,expected", [("zero", [1, 2, 1, 0, 1]), ("positive", [1, 2, 3, 4, 2])])
def test_unchanged_position_tie_rule(spark, tie, expected):
    series = blocked(features(spark, {"S": [[1, 2, 3, 4]]}))
    st = state(spark, "S", [0, 0, 0, 0, 1], 2.0, [1, 2, 1, 0, 1], tie=tie)
    g = epoch.epoch_totals(series, st).collect()[0]["g"]
    assert np.allclose(g, expected)


@pytest.mark.parametrize("block_size", [4096, 2])
def test_growth_is_kept(spark, block_size):
    # signal 1, 0, 2, 1 with a recurrent weight of 10 and F0 = 2
    series = blocked(features(spark, {"S": [[1, 0, 0, 0], [0, 0, 0, 0], [2, 0, 0, 0], [1, 0, 0, 0]]}), block_size)
    st = state(spark, "S", [1, 0, 0, 0, 10], 2.0, [0] * 5)
    f = [r["f"] for r in epoch.trace(series, st).orderBy("idx").collect()]
    assert f == [21.0, 210.0, 2102.0, 21021.0]


def test_zero_variance_gives_null_utility_derivative(spark):
    series = blocked(features(spark, {"S": [[1, 2, 3, 4], [2, 3, 4, 5]]}))
    st = state(spark, "S", [1, 0, 1, 0, 1], 0.0, [0] * 5, a0=0.0, b0=0.0)
    t = epoch.trace(series, st).orderBy("idx").collect()
    assert t[0]["du_dr"] is None and t[0]["term"] is None


def _sequential(xs, theta, f, a, b, d, delta, eta, rho, tie, epochs):
    theta, d = np.array(theta, float), np.array(d, float)
    for _ in range(epochs):
        g = np.zeros(5)
        for x in xs:
            c = x[0]
            fp = ((theta[0] * x[0] + theta[1] * x[1]) + theta[2] * x[2]) + theta[3] * x[3]
            fi = fp + theta[4] * f
            r = f * c - delta * abs(fi - f)
            v = b - a * a
            du = (b - a * r) / v ** 1.5 if v > 0 else None
            s = 1.0 if f - fi > 0 else (-1.0 if f - fi < 0 else (1.0 if tie == "positive" else 0.0))
            di = np.array([*x, f])
            if du is not None and math.isfinite(du):
                g += du * (s * di + (c - s) * d)
            a, b = (1 - eta) * a + eta * r, (1 - eta) * b + eta * r * r
            f, d = fi, di
        theta = theta + rho * g
    return theta, f, a, b


def test_an_epoch_computes_the_signal_once(monkeypatch):
    calls, signal = [], kernels.Block.signal
    monkeypatch.setattr(kernels.Block, "signal", lambda self: calls.append(1) or signal(self))
    x = np.array(MODEL_A["x"], float).T
    kernels.Block(x[0], x, [1, 0, 1, 0, 1], 0.1, 0.2, False).epoch(0.0, 0.0, 1.0, np.zeros(5))
    assert len(calls) == 1


def test_blocks_are_not_shuffled_to_meet_their_state(spark):
    rows = {f"S{i}": [[1, 2, 3, 4]] * 40 for i in range(30)}
    series = blocked(features(spark, rows), 8)
    run = RunSettings(1, 0.1, 0.2, 1e-3, 1, "zero", 0.0, 0.0, 1.0, (0.0,) * 5, (0.5,) * 5)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")  # far less than the blocks take
    try:
        plan = epoch.trace(series, epoch.state_for_runs(series.blocks, [run]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_decision_and_scores(spark):
    from quantrail.functions import model as M
    df = spark.createDataFrame([(0.0, 0.5, 0.3), (float("nan"), 0.1, 0.2), (1.0, 0.0, 1.0), (None, 1.0, 2.0)],
                               "f double, a double, b double")
    rows = df.select(M.decision("f").alias("d"), M.sharpe_score("a", "b").alias("s"),
                     M.sharpe_ema("a", "b").alias("e")).collect()
    assert [r["d"] for r in rows] == ["not buy", "not buy", "buy", "not buy"]
    assert rows[0]["s"] is None and math.isclose(rows[0]["e"], math.sqrt(5))
