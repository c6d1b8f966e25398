"""Scans, recurrences and numbering against brute force, with forced blocking."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quantrail.operators import affine, scans
from quantrail.operators.indexing import dense_index
from quantrail.operators.recurrence import entering_sums, entering_values


def test_pairwise_rollup_of_one_to_seven(spark):
    df = spark.createDataFrame([("S", i, float(i)) for i in range(1, 8)], "symbol string, idx long, v double")
    got = sorted((r["m"], r["total"], list(r["sums"])) for r in scans.pairwise_rollup(df, "symbol", "idx", "v").collect())
    assert got == [(1, 3.0, [1.0, 3.0]), (2, 7.0, [3.0, 7.0]), (3, 11.0, [5.0, 11.0]), (4, 7.0, [7.0])]


def test_prefix_sums_across_blocks(spark):
    rng = random.Random(3)
    rows = [(s, i, rng.uniform(-5, 5), rng.randint(0, 1000)) for s in "ABC" for i in range(1, 1 + rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "symbol string, idx long, v double, n long")
    got = scans.prefix_sums(df, ["symbol"], "idx", {"cv": "v", "cn": "n"}, block_size=3).collect()
    by = {(r["symbol"], r["idx"]): r for r in got}
    assert len(got) == len(rows)
    for s in "ABC":
        mine = sorted((i, v, n) for (sym, i, v, n) in rows if sym == s)
        cv = np.cumsum([v for _, v, _ in mine])
        cn = np.cumsum([n for _, _, n in mine])
        for (i, _, _), x, y in zip(mine, cv, cn):
            assert abs(by[(s, i)]["cv"] - x) < 1e-9 and by[(s, i)]["cn"] == y


@pytest.mark.parametrize("decay,seed,values,expected", [
    (-0.5, 2.0, [1, 1, 1], [0.0, 1.0, 0.5]),
    (0.0, 5.0, [1, 2, 3], [1.0, 2.0, 3.0]),
    (1.0, 0.0, [1, 2, 3], [1.0, 3.0, 6.0]),
])
def test_decayed_sum_small_cases(spark, decay, seed, values, expected):
    df = spark.createDataFrame([("S", i + 1, float(v)) for i, v in enumerate(values)], "symbol string, idx long, v double")
    got = [r["y"] for r in scans.decayed_sum(df, "symbol", "idx", "v", decay, seed, block_size=2).orderBy("idx").collect()]
    assert np.allclose(got, expected)


def test_decayed_sum_long_series_stays_finite(spark):
    df = spark.range(1, 5001).select(F.lit("S").alias("symbol"), F.col("id").alias("idx"), F.lit(1.0).alias("v"))
    got = scans.decayed_sum(df, "symbol", "idx", "v", 0.8, 0.0, block_size=64).orderBy("idx").collect()
    ys = np.array([r["y"] for r in got])
    want = (1 - 0.8 ** np.arange(1, 5001)) / 0.2
    assert np.all(np.isfinite(ys)) and np.allclose(ys, want)


def test_entering_values_nests_beyond_fanout(spark):
    rng = random.Random(5)
    steps = [(rng.uniform(0.5, 1.5), rng.uniform(-1, 1)) for p in range(37)]
    rows = [("K", p, affine.block_map(m, 1, [affine.scaled(x)]).tolist(), m, x) for p, (m, x) in enumerate(steps)]
    df = spark.createDataFrame(rows, "k string, p long, map array<double>, m double, x double")
    seeds = spark.createDataFrame([("K", [0.7])], "k string, values array<double>")
    got = {r["p"]: r["values"][0] for r in entering_values(df.select("k", "p", "map"), ["k"], "p", seeds, 37, fanout=2).collect()}
    y = 0.7
    for _, p, _, m, x in rows:
        assert abs(got[p] - y) < 1e-9
        y = m * y + x


def test_dense_index_matches_row_number(spark):
    rng = random.Random(9)
    # one hot key and several small ones, rows in no particular order
    rows = [("HOT", t) for t in rng.sample(range(100000), 3000)] + [
        (k, t) for k in "abcde" for t in rng.sample(range(1000), rng.randint(1, 30))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r["k"], r["t"]): r["idx"] for r in dense_index(df, ["k"], ["t"], num_partitions=7).collect()}
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t"))).collect()
    assert len(got) == len(want)
    assert all(got[(r["k"], r["t"])] == r["rn"] for r in want)


def test_growing_sum_over_several_blocks_equals_the_plain_loop(spark):
    df = spark.range(1, 5001).select(
        F.lit("S").alias("symbol"), F.col("id").alias("idx"), F.when(F.col("id") > 4900, 1.0).otherwise(0.0).alias("v")
    )
    got = [r["y"] for r in scans.decayed_sum(df, "symbol", "idx", "v", 1.5, 0.0).orderBy("idx").collect()]
    y, want = 0.0, []
    for i in range(1, 5001):
        y = 1.5 * y + (i > 4900)
        want.append(y)
    assert np.allclose(got, want, rtol=1e-9)


@pytest.mark.parametrize("decay,seed", [(1.19, 1e-10), (-1.19, 1e-10), (1e-3, 1e300), (7.0, -1e-300)])
def test_sums_are_infinite_only_where_the_plain_loop_is(spark, decay, seed):
    df = spark.range(1, 4301).select(F.lit("S").alias("symbol"), F.col("id").alias("idx"), F.lit(0.0).alias("v"))
    got = [r["y"] for r in scans.decayed_sum(df, "symbol", "idx", "v", decay, seed, block_size=900).orderBy("idx").collect()]
    y, want = seed, []
    for _ in range(4300):
        y = decay * y + 0.0
        want.append(y)
    assert np.allclose(got, want, rtol=1e-9, atol=0)
    assert np.isfinite(got).tolist() == np.isfinite(want).tolist()


def test_maps_of_blocks_compose_beyond_the_range_of_a_double():
    values = np.r_[np.full(3000, 3.0), np.zeros(3000)]
    first, then = (affine.block_map(1.3, 3000, [affine.last_value(1.3, v)]).tolist() for v in np.split(values, 2))
    start = -3.0 / 0.3 * (1 + 1e-15)  # close to the value that such steps leave unchanged
    stepwise = affine.apply(then, affine.apply(first, [start]))
    assert affine.apply(affine.compose(first, then), [start]) == stepwise
    assert affine.plain(affine.power(0.5, 3000)) == 0.0 and affine.power(0.5, 3000)[0] > 0
    assert affine.plain(affine.times(affine.power(0.5, 3000), affine.power(2.0, 3001))) == 2.0


def test_running_totals_nest_beyond_fanout(spark):
    rng = random.Random(6)
    totals = {k: [rng.randrange(100) for _ in range(n)] for k, n in (("A", 37), ("B", 1), ("C", 8))}
    rows = [(k, p, v) for k, vs in totals.items() for p, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, p long, v long")
    got = {(r["k"], r["p"]): r["before"] for r in entering_sums(df, ["k"], "p", {"before": "v"}, 37, fanout=2).collect()}
    assert got == {(k, p): sum(vs[:p]) for k, vs in totals.items() for p in range(len(vs))}
