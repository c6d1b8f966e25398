"""One-epoch model queries on the daily series: traces, gradients, scores.

All of them run the same epoch plan (:mod:`quantrail.operators.epoch`) under
one run setting (``run_id``, default 1) or under stored per-symbol weights,
and select what they report.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions import model as M
from quantrail.functions.clean import finite
from quantrail.operators import epoch, scans
from quantrail.operators.blocks import FEATURES, BlockedSeries, blocked
from quantrail.plans.daily import daily_series
from quantrail.session import materialize
from quantrail.sources import params
from quantrail.sources.params import RunSettings

# Settings used when only positions are needed (stored weights, no training):
# they do not influence the signal or the position.
SCORING_ONLY = RunSettings(
    run_id=0, delta=0.0, eta=0.0, rho=0.0, epochs=0, tie="zero", f0=0.0, a0=0.0, b0=0.0,
    d0=(0.0,) * 5, theta0=(0.0,) * 5,
)


def run_epoch_inputs(spark: SparkSession, root: str, run_ids: list[int]) -> tuple[BlockedSeries, DataFrame]:
    """Blocked daily series and the starting state of the given runs."""
    series = daily_series(spark, root)
    runs = params.load_runs(spark, root, run_ids)
    blocks = blocked(series)
    return blocks, epoch.state_for_runs(blocks.blocks, runs)


def stored_policies(spark: SparkSession, root: str) -> DataFrame:
    return params.latest_policies(params.read_policy_params(spark, root))


def run_trace(spark: SparkSession, root: str, run_id: int, *columns: str) -> DataFrame:
    """The chosen quantities of one epoch, per symbol and bar."""
    blocks, state = run_epoch_inputs(spark, root, [run_id])
    return epoch.trace(blocks, state, columns).select("symbol", "idx", *columns)


def epoch_trace(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Signal, position, reward, moments and reward derivatives of every bar."""
    return run_trace(
        spark, root, run_id, "f_prime", "f", "f_prev", "r", "a", "b", "a_prev", "b_prev", "du_dr", "dr_df", "dr_df_prev"
    )


def reward(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "f", "f_prev", "r")


def reward_moments(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "r", "a", "b", "a_prev", "b_prev")


def utility_derivative(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "v", "du_dr")


def differential_sharpe(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "ds")


def reward_partials(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "dr_df", "dr_df_prev")


def position_jacobian(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "d")


def gradient_terms(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    return run_trace(spark, root, run_id, "term")


def cumulative_utility(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Running sum of the differential Sharpe ratio, NULLs skipped (0.0 before any)."""
    trace = run_trace(spark, root, run_id, "ds").select("symbol", "idx", F.coalesce("ds", F.lit(0.0)).alias("ds0"))
    ds = materialize(trace, "utility")
    return scans.prefix_sums(ds, ["symbol"], "idx", {"u_cum": "ds0"}).select("symbol", "idx", "u_cum")


def align_series(spark: SparkSession, root: str, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """Positions and rewards of two runs side by side, bar by bar."""
    blocks, state = run_epoch_inputs(spark, root, sorted({run_a, run_b}))
    t = epoch.trace(blocks, state, ["f", "r"])

    def pick(col: str, run: int):
        return F.first(F.when(F.col("run_id") == F.lit(run), F.col(col)), ignorenulls=True)

    return t.groupBy("symbol", "idx").agg(
        pick("f", run_a).alias("f_a"), pick("f", run_b).alias("f_b"),
        pick("r", run_a).alias("r_a"), pick("r", run_b).alias("r_b"),
        F.count_distinct("run_id").alias("_runs"),
    ).where(F.col("_runs") == F.lit(len({run_a, run_b}))).drop("_runs")


def _totals(spark: SparkSession, root: str, run_id: int) -> tuple[DataFrame, DataFrame]:
    blocks, state = run_epoch_inputs(spark, root, [run_id])
    return state, epoch.epoch_totals(blocks, state)


def gradient_sum(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """The epoch's five-entry utility gradient per symbol (a sum over bars)."""
    _, totals = _totals(spark, root, run_id)
    return totals.select("symbol", "g", "n_used")


def theta_update(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """One gradient-ascent step from the run's starting weights."""
    state, totals = _totals(spark, root, run_id)
    nxt = epoch.next_state(state, totals)
    return nxt.join(state.select("run_id", "symbol", F.col("theta").alias("theta_old")), ["run_id", "symbol"]).select(
        "symbol", "theta_old", F.col("theta").alias("theta_new")
    )


def train_epoch(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """The state after one epoch: updated weights and the last bar's seeds."""
    state, totals = _totals(spark, root, run_id)
    return epoch.next_state(state, totals).select("symbol", "theta", "f", "d", "a", "b")


def _last_moments(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    _, totals = _totals(spark, root, run_id)
    return totals.select(
        "symbol", F.col("last.f_last").alias("f"), F.col("last.a_last").alias("a"),
        F.col("last.b_last").alias("b"),
    )


def sharpe_score(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    m = _last_moments(spark, root, run_id)
    return m.select("symbol", "a", "b", M.sharpe_score("a", "b").alias("sharpe_score"))


def sharpe_ema(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    m = _last_moments(spark, root, run_id)
    return m.select("symbol", "a", "b", M.sharpe_ema("a", "b").alias("sharpe_ema"))


def trade_decision(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    m = _last_moments(spark, root, run_id)
    return m.select("symbol", "f", M.decision("f").alias("decision"))


def sharpe_ratio(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Mean reward over its population standard deviation, per symbol."""
    t = run_trace(spark, root, run_id, "r")
    stats = t.groupBy("symbol").agg(
        F.count("r").alias("n"), F.avg("r").alias("mean_r"), F.stddev_pop("r").alias("sd_r")
    )
    ratio = F.try_divide(F.col("mean_r"), F.col("sd_r"))
    ok = finite("sd_r") & (F.col("sd_r") != F.lit(0.0)) & finite(ratio)
    return stats.select("symbol", "n", "mean_r", "sd_r", F.when(ok, ratio).alias("sharpe"))


def linear_signal(spark: SparkSession, root: str) -> DataFrame:
    """The linear signal of every bar under each symbol's stored weights."""
    terms = [F.col("theta")[j] * F.col(c) for j, c in enumerate(FEATURES)]
    scored = daily_series(spark, root).join(stored_policies(spark, root).select("symbol", "theta"), "symbol")
    return scored.select("symbol", "idx", reduce(add, terms).alias("f_prime"))


def position(spark: SparkSession, root: str) -> DataFrame:
    """Positions under each symbol's stored weights, seeded with its stored f0."""
    state = epoch.state_from_policies(stored_policies(spark, root), SCORING_ONLY)
    return epoch.trace(blocked(daily_series(spark, root)), state, ["f", "f_prev"]).select("symbol", "idx", "f", "f_prev")


def score_given_weights(spark: SparkSession, root: str) -> DataFrame:
    """Latest position and decision per symbol under its stored weights."""
    series = materialize(daily_series(spark, root), "series")
    totals = epoch.epoch_totals(blocked(series), epoch.state_from_policies(stored_policies(spark, root), SCORING_ONLY))
    last = series.groupBy("symbol").agg(F.max_by(F.struct("idx", "bar_date"), "idx").alias("l"))
    return totals.join(last, "symbol").select(
        "symbol", F.col("l.idx").alias("idx"), F.col("l.bar_date").alias("bar_date"),
        F.col("last.f_last").alias("f"), M.decision(F.col("last.f_last")).alias("decision"),
    )


def latest_policy_params(spark: SparkSession, root: str) -> DataFrame:
    """The newest usable stored weights and seeds per symbol."""
    return params.latest_policies(params.read_policy_params(spark, root))
