"""Training jobs: fit each symbol's policy and report recommendations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions import model as M
from quantrail.functions.clean import MICROS_PER_DAY, clean_symbol, finite
from quantrail.operators import epoch, training
from quantrail.operators.blocks import FEATURES, blocked
from quantrail.plans.daily import build_feature_table, daily_series
from quantrail.session import materialize, new_version, root_tag, table_path
from quantrail.sources import daily, params
from quantrail.sources.params import POLICY_COLUMNS
from quantrail.store import CommittedTable

STATE_OUT = ["symbol", "theta", "f", "d", "a", "b", "diverged"]
RECOMMEND_OUT = [
    "symbol", "n_bars", "theta", "f", "a", "b", "sharpe_score", "sharpe_ema", "decision", "diverged",
]


def train_series(
    series: DataFrame, runs: list[params.RunSettings], state_dir: str | None = None, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Train every symbol of a feature series under each run; one row per (run_id, symbol)."""
    blocks = blocked(series, features=features)
    state = epoch.state_for_runs(blocks.blocks, runs)
    return training.with_divergence(training.train(blocks, state, state_dir))


def recommend(trained: DataFrame, series: DataFrame) -> DataFrame:
    """Scores and decision from trained states, with each symbol's series length."""
    n = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    return trained.join(n, "symbol").select(
        "run_id", "symbol", "n_bars", "theta", "f", "a", "b",
        M.sharpe_score("a", "b").alias("sharpe_score"),
        M.sharpe_ema("a", "b").alias("sharpe_ema"),
        M.decision("f").alias("decision"),
        "diverged",
    )


def train_policy(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Train every symbol's policy over its whole daily series; store the final state."""
    runs = params.load_runs(spark, root, [run_id])
    trained = train_series(daily_series(spark, root), runs, table_path(spark, "train_state", root_tag(root), f"run={run_id}"))
    out = new_version(spark, "policy_state", root_tag(root), f"run={run_id}")
    trained.select(*STATE_OUT).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recommend_daily(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """From raw daily bars: clean and store the series, train, and publish recommendations."""
    runs = params.load_runs(spark, root, [run_id])
    series = build_feature_table(spark, root)
    rec = recommend(train_series(series, runs), series).select(*RECOMMEND_OUT)
    out = new_version(spark, "recommendations", root_tag(root), f"run={run_id}")
    rec.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def param_grid_train(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol trained under every stored run setting, in one job and one table."""
    runs = params.load_runs(spark, root)
    series = daily_series(spark, root)
    rec = recommend(train_series(series, runs), series).drop("n_bars")
    out = new_version(spark, "param_grid", root_tag(root))
    rec.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def best_run_per_symbol(spark: SparkSession, root: str, tolerance: float = 1e-12) -> DataFrame:
    """The run with the highest final running Sharpe ratio per symbol.

    Ratios within ``tolerance`` (relative) of the best count as ties and go
    to the smaller run id.
    """
    runs = params.load_runs(spark, root)
    series = daily_series(spark, root)
    grid = materialize(recommend(train_series(series, runs), series), "grid")
    ok = grid.where(~F.col("diverged") & F.col("sharpe_ema").isNotNull())
    best = ok.groupBy("symbol").agg(F.max("sharpe_ema").alias("_best"), F.count(F.lit(1)).alias("n_runs"))
    near = ok.join(best, "symbol").where(
        F.col("sharpe_ema") >= F.col("_best") - F.lit(tolerance) * F.greatest(F.abs("_best"), F.lit(1.0))
    )
    return near.groupBy("symbol").agg(
        F.min_by(F.struct("run_id", "sharpe_ema", "decision"), "run_id").alias("w"), F.first("n_runs").alias("n_runs")
    ).select("symbol", "w.run_id", "w.sharpe_ema", "w.decision", "n_runs")


def score_later_bars(
    series: DataFrame, run: params.RunSettings, fraction: float = 0.8, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Train on the earlier part of each series; score the later part without updates.

    Series of fewer than ten bars are left out.  One row per symbol: the trained
    ``theta``, both lengths and the rewards' sum, deviation and Sharpe ratio in the
    later part, all NULL but the lengths when training diverged.
    """
    n = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 10)
    cuts = n.select("symbol", "_n", F.floor(F.lit(float(fraction)) * F.col("_n")).cast("long").alias("_cut"))
    tagged = series.join(cuts, "symbol")
    train_part = tagged.where(F.col("idx") <= F.col("_cut"))
    test_part = tagged.where(F.col("idx") > F.col("_cut")).withColumn("idx", F.col("idx") - F.col("_cut"))
    trained = materialize(train_series(train_part, [run], features=features), "trained")
    test_state = trained.where(~F.col("diverged")).select(
        "run_id", "symbol", "theta", "f", "a", "b", "d",
        F.lit(run.delta).alias("delta"), F.lit(run.eta).alias("eta"), F.lit(run.rho).alias("rho"),
        F.lit(run.tie).alias("tie"), F.lit(0).alias("epochs"),
    )
    stats = epoch.trace(blocked(test_part, features=features), test_state, ["r"]).groupBy("symbol").agg(
        F.sum("r").alias("test_sum_r"), F.stddev_pop("r").alias("test_sd_r"), F.avg("r").alias("_mean")
    )
    sharpe = F.try_divide(F.col("_mean"), F.col("test_sd_r"))
    return cuts.join(trained.select("symbol", "theta", "diverged"), "symbol").join(stats, "symbol", "left").select(
        "symbol", "theta", F.col("_cut").alias("n_train"), (F.col("_n") - F.col("_cut")).alias("n_test"),
        "test_sum_r", "test_sd_r", F.when(F.col("test_sd_r") != 0, sharpe).alias("test_sharpe"), "diverged",
    )


def holdout_evaluation(spark: SparkSession, root: str, run_id: int = 2, fraction: float = 0.8) -> DataFrame:
    """Rewards on the later, unseen part of each daily series."""
    run = params.load_runs(spark, root, [run_id])[0]
    return score_later_bars(materialize(daily_series(spark, root), "series"), run, fraction).drop("theta")


FEATURE_SETS = {
    "base": ["close_open", "low", "high", "volume"],
    "no_volume": ["close_open", "low", "high"],
    "all": ["close_open", "open", "close", "low", "high", "volume"],
}
FEATURE_NAMES = ["open", "close", "close_open", "low", "high", "volume"]


def scaled_by_earlier_bars(series: DataFrame, columns: Sequence[str], fraction: float) -> DataFrame:
    """``series`` with columns divided by their largest size in the earlier part.

    A column that is 0 throughout that part stays as it is.
    """
    n = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    counted = series.join(n, "symbol")
    early = counted.where(F.col("idx") <= F.floor(F.lit(float(fraction)) * F.col("_n")))
    sizes = early.groupBy("symbol").agg(*[F.max(F.abs(c)).alias(f"_{c}") for c in columns])
    divided = {c: F.when(F.col(f"_{c}") == 0, F.col(c)).otherwise(F.col(c) / F.col(f"_{c}")) for c in columns}
    return counted.join(sizes, "symbol").withColumns(divided).select(*series.columns)


def compare_feature_sets(
    spark: SparkSession, root: str, run_id: int = 5, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    fraction: float = 0.8,
) -> DataFrame:
    """Train every symbol on each list of features and compare the unseen rewards.

    Features are scaled to order one first, so that settings suit all symbols alike.
    """
    for name, features in feature_sets.items():
        unknown = [f for f in features if f not in FEATURE_NAMES]
        if unknown or not features or len(set(features)) < len(features):
            problem = f"unknown features {unknown}" if unknown else "no or repeated features"
            raise ValueError(f"feature set {name!r} has {problem}; choose from {FEATURE_NAMES}")
    run = params.load_runs(spark, root, [run_id])[0]
    series = daily_series(spark, root, keep=["open", "close"])
    scaled = materialize(scaled_by_earlier_bars(materialize(series, "series"), FEATURE_NAMES, fraction), "scaled")
    found = [
        score_later_bars(scaled, run.with_features(features, FEATURES), fraction, features).select(
            F.lit(name).alias("feature_set"), "symbol", "theta", "n_test", "test_sum_r", "test_sharpe", "diverged"
        )
        for name, features in feature_sets.items()
    ]
    return reduce(DataFrame.unionByName, found)


def train_shared_policy(spark: SparkSession, root: str, run_id: int = 5) -> DataFrame:
    """One common policy for all symbols, each counting the same in every update."""
    run = params.load_runs(spark, root, [run_id])[0]
    series = materialize(daily_series(spark, root), "series")
    usable = series.groupBy("symbol").agg(F.bool_and(reduce(and_, [finite(c) for c in FEATURES])).alias("ok")).where("ok")
    scaled = scaled_by_earlier_bars(series.join(usable.select("symbol"), "symbol"), FEATURES, 1.0)
    blocks = blocked(scaled)
    state = training.train_shared(blocks, epoch.state_for_runs(blocks.blocks, [run]), run)
    return state.select(
        "symbol", "theta", "f", "a", "b", M.sharpe_ema("a", "b").alias("sharpe_ema"), M.decision("f").alias("decision")
    )


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """First epoch with a non-finite state, per run and symbol, and the largest finite |theta_r|."""
    runs = params.load_runs(spark, root)
    series = daily_series(spark, root)
    blocks = blocked(series)
    state = epoch.state_for_runs(blocks.blocks, runs)
    trained = training.train(blocks, state)
    return trained.select("run_id", "symbol", "first_bad_epoch", "max_abs_theta_r")


def warm_start_train(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Continue training from each symbol's stored weights and seeds."""
    run = params.load_runs(spark, root, [run_id])[0]
    blocks = blocked(daily_series(spark, root))
    policies = params.latest_policies(params.read_policy_params(spark, root))
    state = epoch.state_from_policies(policies, run).join(blocks.blocks.select("symbol").distinct(), "symbol")
    return training.with_divergence(training.train(blocks, state)).select(*STATE_OUT)


def policy_store(spark: SparkSession, root: str, name: str) -> CommittedTable:
    """Versions of stored policies; a new store starts with the input's versions."""
    table = CommittedTable(spark, table_path(spark, name, root_tag(root)), params.POLICY_DDL)
    if table.record()["number"] < 0:
        table.append(params.read_policy_params(spark, root))
    return table


def add_versions(table: CommittedTable, trained: DataFrame, after: datetime | None = None) -> None:
    """Append trained states as one complete set of new versions.

    Their ids are larger than all stored ones; their time is now, but later than
    every stored version and than ``after``.
    """
    top = table.read().agg(F.max("param_id").alias("id"), F.max("updated_at").alias("at")).first()
    known = [t if t.tzinfo else t.replace(tzinfo=timezone.utc) for t in (top["at"], after) if t is not None]
    now = max([datetime.now(timezone.utc), *[t + timedelta(seconds=1) for t in known]])
    table.append(trained.select(
        (F.lit(int(top["id"] or 0) + 1) + F.monotonically_increasing_id()).alias("param_id"),
        "symbol", "theta", F.col("f").alias("f0"), F.col("d").alias("d0"), F.col("a").alias("a0"),
        F.col("b").alias("b0"), F.lit(now).cast("timestamp").alias("updated_at"),
    ))


def publish_policy_params(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Append warm-started states as new policy versions; return the latest version per symbol.

    Old versions are never overwritten, and a run that fails adds none.
    """
    table = policy_store(spark, root, "policy_versions")
    add_versions(table, warm_start_train(spark, root, run_id).where(~F.col("diverged")))
    return params.latest_policies(table.read()).select(*POLICY_COLUMNS)


def retrain_stale_policies(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """Nightly upkeep: train symbols with bars newer than their policy, and store the results.

    A symbol goes on from its stored version, or starts afresh without one.  The next
    run starts from the versions that this one stores; without new bars it adds none.
    """
    run = params.load_runs(spark, root, [run_id])[0]
    table = policy_store(spark, root, "nightly_policies")
    stored = materialize(params.latest_policies(table.read()), "policies")
    series = materialize(daily_series(spark, root, keep=["scraped_at"]), "series")
    is_new = F.col("updated_at").isNull() | (F.col("scraped_at") > F.col("updated_at"))
    bars = series.join(stored.select("symbol", "updated_at"), "symbol", "left").groupBy("symbol").agg(F.count(F.when(is_new, True)).alias("n_new"))
    news = materialize(bars, "news")
    stale = news.where(F.col("n_new") > 0).select("symbol")
    blocks = blocked(series.join(stale, "symbol"))
    continued = epoch.state_from_policies(stored.join(stale, "symbol"), run)
    started = epoch.state_for_runs(stale.join(stored, "symbol", "left_anti"), [run])
    trained = materialize(training.with_divergence(training.train(blocks, continued.unionByName(started))), "trained")
    usable = trained.where(~F.col("diverged"))
    if not usable.isEmpty():
        add_versions(table, usable, series.agg(F.max("scraped_at")).first()[0])
    action = (
        F.when(F.coalesce("n_new", F.lit(0)) == 0, "kept").when(F.col("diverged"), "failed")
        .when(F.col("had"), "continued").otherwise("started")
    )
    every = news.join(stored.select("symbol", F.lit(True).alias("had")), "symbol", "full")
    latest = params.latest_policies(table.read()).select("symbol", "theta", "f0", "d0", "a0", "b0")
    return every.join(trained.select("symbol", "diverged"), "symbol", "left").join(latest, "symbol", "left").select(
        "symbol", action.alias("action"), F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), "theta", "f0", "d0", "a0", "b0"
    )


def policy_drift(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """How far each symbol's stored weights lie from freshly trained ones."""
    stored = params.latest_policies(params.read_policy_params(spark, root)).select("symbol", "param_id", F.col("theta").alias("stored_theta"))
    fresh = train_policy(spark, root, run_id).select("symbol", F.col("theta").alias("fresh_theta"), "diverged")
    squares = F.zip_with("stored_theta", "fresh_theta", lambda s, t: (s - t) * (s - t))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return fresh.join(stored, "symbol", "left").select("symbol", "param_id", "stored_theta", "fresh_theta", distance.alias("distance"), "diverged")


def explain_advice(spark: SparkSession, root: str, run_id: int = 2) -> DataFrame:
    """What each feature and the starting position contributed to a symbol's final position.

    A position is a linear recurrence, so it is the sum of the same recurrence run for
    one part at a time, with the weights that the last epoch starts from.
    """
    run = params.load_runs(spark, root, [run_id])[0]
    blocks = blocked(materialize(daily_series(spark, root), "series"))
    state = epoch.state_for_runs(blocks.blocks, [run])
    before = materialize(training.train(blocks, state.withColumn("epochs", F.col("epochs") - 1)), "before")
    last = before.join(state.select("symbol", "delta", "eta", "rho", "tie", F.lit(1).alias("epochs")), "symbol").select(*epoch.STATE_COLUMNS)
    final = training.with_divergence(training.train(blocks, last)).where(~F.col("diverged")).select("symbol", M.decision("f").alias("decision"))
    parts = [*FEATURES, "start"]
    one = F.explode(F.sequence(F.lit(0), F.lit(len(FEATURES)))).alias("run_part")
    alone = last.select(*[c for c in last.columns if c != "run_id"], one).select(
        F.col("run_part").cast("long").alias("run_id"), "symbol",
        F.transform("theta", lambda t, j: F.when((j == F.col("run_part")) | (j == len(FEATURES)), t).otherwise(0.0)).alias("theta"),
        F.when(F.col("run_part") == len(FEATURES), F.col("f")).otherwise(0.0).alias("f"),
        *[c for c in epoch.STATE_COLUMNS if c not in ("run_id", "symbol", "theta", "f")],
    )
    ends = materialize(epoch.epoch_totals(blocks, alone).select("run_id", "symbol", F.col("last.f_last").alias("y")), "parts")
    largest = ends.groupBy("symbol").agg(F.max(F.abs("y")).alias("_largest"))
    small = F.abs("y") < 1e-12 * F.col("_largest")
    return ends.join(largest, "symbol").join(final, "symbol").select(
        "symbol", F.element_at(F.array(*map(F.lit, parts)), (F.col("run_id") + 1).cast("int")).alias("part"),
        F.when(small, 0.0).otherwise(F.col("y")).alias("contribution"), "decision",
    )


def replay_advice(spark: SparkSession, root: str, run_id: int = 2, cutoffs: Sequence[date] | None = None) -> DataFrame:
    """The advice at past dates from the bars known then, beside that from today's bars.

    By default the dates are the last days of the years in the series.  All dates are
    trained in one job, each symbol's series once per date and state of knowledge.
    """
    run = params.load_runs(spark, root, [run_id])[0]
    valid = materialize(daily.valid_bars(daily.read_daily_bars(spark, root)), "valid")
    if cutoffs is None:
        years = valid.select(F.year("bar_date").alias("y")).distinct().orderBy("y").collect()  # bounded by the calendar
        cutoffs = [date(r["y"], 12, 31) for r in years]
    dates = F.array(*[F.lit(c) for c in sorted(set(cutoffs))]).cast("array<date>")
    known = F.unix_micros("scraped_at") < (F.unix_date("cutoff") + 1).cast("long") * MICROS_PER_DAY
    seen = valid.select("*", F.explode(dates).alias("cutoff")).where(F.col("bar_date") <= F.col("cutoff"))
    views = seen.select("*", F.explode(F.when(known, F.array(F.lit("then"), F.lit("now"))).otherwise(F.array(F.lit("now")))).alias("view"))
    named = views.withColumn("symbol", F.concat_ws("|", "view", "cutoff", "symbol"))
    bars = materialize(daily.latest_per_day(named), "replayed")
    trained = train_series(materialize(daily.feature_series(bars), "series"), [run])
    split = lambda i: F.split("symbol", r"\|", 3)[i]
    key = [split(1).cast("date").alias("cutoff"), split(2).alias("ticker"), split(0).alias("view")]
    view = lambda name, value: F.first(F.when(F.col("view") == name, value), ignorenulls=True)
    days = bars.select(*key, "bar_date", "id").groupBy("cutoff", "ticker", "bar_date").agg(view("then", F.col("id")).alias("old"), view("now", F.col("id")).alias("new"))
    counts = days.groupBy("cutoff", "ticker").agg(F.count(F.when(F.col("old").isNull(), True)).alias("n_late"), F.count(F.when(F.col("old") != F.col("new"), True)).alias("n_restated"))
    advice = trained.select(*key, "f", M.decision("f").alias("decision")).groupBy("cutoff", "ticker").agg(
        *[view(v, F.col(c)).alias(f"{v}_{c}") for c in ("f", "decision") for v in ("then", "now")]
    )
    return counts.join(advice, ["cutoff", "ticker"]).select(
        "cutoff", F.col("ticker").alias("symbol"), "n_late", "n_restated", "then_f", "now_f", "then_decision", "now_decision"
    )


def recommend_one_symbol(spark: SparkSession, root: str, symbol: str = "QVXT", run_id: int = 2) -> DataFrame:
    """Train and recommend for one ticker's daily history, reading only its rows."""
    wanted = symbol.strip().upper()
    runs = params.load_runs(spark, root, [run_id])
    raw = daily.read_daily_bars(spark, root).where(clean_symbol("symbol") == F.lit(wanted))
    series = materialize(daily.daily_series(raw), "series")
    rec = recommend(train_series(series, runs), series)
    msg = F.format_string("You should %s with F=%s and Sharpe_score=%s", F.col("decision"),
                          F.col("f").cast("string"), F.coalesce(F.col("sharpe_score").cast("string"), F.lit("NULL")))
    return rec.select(
        "symbol", "n_bars", "theta", "f", "a", "b", "sharpe_score", "decision", "diverged", msg.alias("message")
    )
