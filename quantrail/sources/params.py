"""Model parameters: stored per-symbol policies and training run settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.functions.clean import clean_symbol, symbol_ok
from quantrail.sources.schemas import POLICY_PARAMS, RUN_PARAMS, table

N_WEIGHTS = 5  # four feature weights and the recurrent weight on the previous position
POLICY_DDL = (
    "param_id long, symbol string, theta array<double>, f0 double, d0 array<double>, a0 double, b0 double, updated_at timestamp"
)
POLICY_COLUMNS = ["symbol", "param_id", "theta", "f0", "d0", "a0", "b0", "updated_at"]


def read_policy_params(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(POLICY_PARAMS).parquet(table(root, "policy_params"))


def read_run_params(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RUN_PARAMS).parquet(table(root, "run_params"))


def _complete(arr: str):
    c = F.col(arr)
    return c.isNotNull() & (F.size(c) == F.lit(N_WEIGHTS)) & F.forall(c, lambda x: x.isNotNull())


def policy_rejections(params: DataFrame) -> DataFrame:
    """Stored versions that cannot be used, with the reason."""
    sym = clean_symbol("symbol")
    reason = (
        F.when(~symbol_ok(sym), F.lit("symbol"))
        .when(~_complete("theta"), F.lit("theta must have 5 non-null entries"))
        .when(~_complete("d0"), F.lit("d0 must have 5 non-null entries"))
    )
    return params.withColumn("reason", reason).where(F.col("reason").isNotNull())


def latest_policies(params: DataFrame) -> DataFrame:
    """The newest usable version per symbol (ties to the larger ``param_id``).

    One row per symbol; the table is small (one row per symbol), so it can be
    joined onto series and broadcast when its measured size allows.
    """
    sym = clean_symbol("symbol")
    usable = params.where(symbol_ok(sym) & _complete("theta") & _complete("d0")).withColumn("symbol", sym)
    payload = F.struct("param_id", "theta", "f0", "d0", "a0", "b0", "updated_at")
    return (
        usable.groupBy("symbol")
        .agg(F.max_by(payload, F.struct("updated_at", "param_id")).alias("w"))
        .select("symbol", "w.*")
        .select(*POLICY_COLUMNS)
    )


MAX_RUNS = 10_000  # run settings are configuration; a table larger than this is an input error


@dataclass(frozen=True)
class RunSettings:
    """Settings of one training run: step sizes, tie rule, epochs and seeds."""

    run_id: int
    delta: float
    eta: float
    rho: float
    epochs: int
    tie: str
    f0: float
    a0: float
    b0: float
    d0: tuple[float, ...]
    theta0: tuple[float, ...]

    def __post_init__(self):
        if len(self.theta0) != len(self.d0) or not self.theta0:
            raise ValueError(f"run {self.run_id}: theta0 and d0 must have one entry per feature and one more")
        if any(v is None for v in (*self.theta0, *self.d0)):
            raise ValueError(f"run {self.run_id}: theta0 and d0 must not hold NULL entries")
        if self.tie not in ("zero", "positive"):
            raise ValueError(f"run {self.run_id}: tie must be 'zero' or 'positive'")

    def with_features(self, features: Sequence[str], known: Sequence[str]) -> RunSettings:
        """The same settings for other features; those not ``known`` start at 0."""

        def pick(values: tuple[float, ...]) -> tuple[float, ...]:
            by_name = dict(zip(known, values))
            return (*(by_name.get(f, 0.0) for f in features), values[-1])

        return replace(self, theta0=pick(self.theta0), d0=pick(self.d0))

    def literal(self):
        """The settings as one struct column of literals."""
        return F.struct(
            F.lit(self.run_id).cast("long").alias("run_id"),
            F.lit(self.delta).cast("double").alias("delta"),
            F.lit(self.eta).cast("double").alias("eta"),
            F.lit(self.rho).cast("double").alias("rho"),
            F.lit(self.epochs).cast("int").alias("epochs"),
            F.lit(self.tie).alias("tie"),
            F.lit(self.f0).cast("double").alias("f0"),
            F.lit(self.a0).cast("double").alias("a0"),
            F.lit(self.b0).cast("double").alias("b0"),
            F.array(*[F.lit(float(v)) for v in self.d0]).alias("d0"),
            F.array(*[F.lit(float(v)) for v in self.theta0]).alias("theta0"),
        )


def load_runs(spark: SparkSession, root: str, run_ids: list[int] | None = None) -> list[RunSettings]:
    """Read run settings (a small configuration table) for the given run ids."""
    runs = read_run_params(spark, root)
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin([int(r) for r in run_ids]))
    rows = runs.orderBy("run_id").limit(MAX_RUNS + 1).collect()
    if len(rows) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} run settings; split the grid into several jobs")
    out = [
        RunSettings(
            run_id=int(r["run_id"]), delta=float(r["delta"]), eta=float(r["eta"]), rho=float(r["rho"]),
            epochs=int(r["epochs"]), tie=str(r["tie"]), f0=float(r["f0"]), a0=float(r["a0"]),
            b0=float(r["b0"]), d0=tuple(r["d0"] or ()), theta0=tuple(r["theta0"] or ()),
        )
        for r in rows
    ]
    for r in out:
        if len(r.theta0) != N_WEIGHTS:
            raise ValueError(f"run {r.run_id}: theta0 and d0 must have {N_WEIGHTS} entries")
    if run_ids is not None and len(out) != len(set(run_ids)):
        raise ValueError(f"run settings not found for run ids {sorted(set(run_ids))}")
    return out
