"""One training epoch over blocked series, as Spark plans.

A *state* table has one row per ``(run_id, symbol)``: weights ``theta``, the
seeds ``f, a, b, d`` and the run settings ``delta, eta, rho, tie, epochs``.
An epoch joins the state onto every block of its symbol and runs the model
kernels per block.  When a symbol spans several blocks, three passes carry
values across block boundaries:

1. each block summarises its position recurrence as an affine map;
2. the entering positions follow from the seeds and those maps; each block
   then summarises both reward moments and its last derivative vector, which
   are stored;
3. with all entering values known, each block yields its gradient terms and
   its last step, and a per-symbol aggregate finishes the epoch.

Only per-block summaries are shuffled between passes; the block table itself
is only read.  When every symbol fits in one block the seeds are the entering
values and the epoch is a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantrail.operators import kernels
from quantrail.operators.blocks import BlockedSeries
from quantrail.operators.recurrence import entering_values
from quantrail.session import materialize
from quantrail.sources.params import RunSettings

RUN_KEYS = ["run_id", "symbol"]
BLOCK_KEYS = ["run_id", "symbol", "block"]
STATE_COLUMNS = ["run_id", "symbol", "theta", "f", "a", "b", "d", "delta", "eta", "rho", "tie", "epochs"]


def state_for_runs(symbols: DataFrame, runs: list[RunSettings]) -> DataFrame:
    """Starting state for every symbol under each run: the run's theta0 and seeds.

    Run settings are configuration (a handful of values per run), so they
    enter the plan as literal columns; each symbol row is expanded once per
    run.
    """
    if not runs:
        raise ValueError("at least one run setting is needed")
    settings = F.array(*[r.literal() for r in runs])
    return symbols.select("symbol").distinct().select("symbol", F.explode(settings).alias("r")).select(
        "r.run_id", "symbol", F.col("r.theta0").alias("theta"), F.col("r.f0").alias("f"),
        F.col("r.a0").alias("a"), F.col("r.b0").alias("b"), F.col("r.d0").alias("d"),
        "r.delta", "r.eta", "r.rho", "r.tie", "r.epochs",
    )


def state_from_policies(policies: DataFrame, run: RunSettings) -> DataFrame:
    """Starting state from stored per-symbol weights and seeds, with a run's step settings."""
    r = run.literal()
    return policies.select(
        r["run_id"].alias("run_id"), "symbol", "theta", F.col("f0").alias("f"), F.col("a0").alias("a"),
        F.col("b0").alias("b"), F.col("d0").alias("d"),
        r["delta"].alias("delta"), r["eta"].alias("eta"), r["rho"].alias("rho"), r["tie"].alias("tie"),
        r["epochs"].alias("epochs"),
    )


def _joined(series: BlockedSeries, state: DataFrame) -> DataFrame:
    return series.blocks.join(state.select(*STATE_COLUMNS), "symbol")


def carried_values(series: BlockedSeries, state: DataFrame, joined: DataFrame) -> DataFrame | None:
    """``f_in, a_in, b_in, d_in`` entering every block; None for one-block series."""
    if series.max_blocks <= 1:
        return None
    maps = joined.mapInArrow(kernels.position_maps, kernels.MAP_SCHEMA)
    f_in = _cut(_entering(maps, state, ["f"], series.max_blocks))
    moments = _cut(joined.join(f_in, BLOCK_KEYS).mapInArrow(kernels.moment_maps, kernels.MOMENT_MAP_SCHEMA))
    ab_in = _entering(moments.select(*BLOCK_KEYS, "map"), state, ["a", "b"], series.max_blocks)
    # The derivative vector entering block k is the last one of block k-1.
    d_shift = moments.select(*RUN_KEYS, (F.col("block") + 1).alias("block"), F.col("d_last").alias("d_in"))
    carried = (
        f_in.join(ab_in, BLOCK_KEYS)
        .join(d_shift, BLOCK_KEYS, "left")
        .join(state.select(*RUN_KEYS, F.col("d").alias("_d0")), RUN_KEYS)
        .select(*BLOCK_KEYS, "f_in", "a_in", "b_in", F.coalesce("d_in", "_d0").alias("d_in"))
    )
    return _cut(carried)


def _entering(maps: DataFrame, state: DataFrame, names: list[str], max_blocks: int) -> DataFrame:
    """``<name>_in`` entering every block, from the state's seeds and the blocks' maps."""
    seeds = state.select(*RUN_KEYS, F.array(*names).alias("values"))
    found = entering_values(maps, RUN_KEYS, "block", seeds, max_blocks)
    return found.select(*BLOCK_KEYS, *[F.col("values")[j].alias(f"{name}_in") for j, name in enumerate(names)])


def _cut(df: DataFrame) -> DataFrame:
    """Store a small per-block table (one row per block) in the work folder.

    Later passes read it instead of re-planning the passes before them.
    """
    return materialize(df, "carries")


def _with_entering(series: BlockedSeries, state: DataFrame) -> DataFrame:
    joined = _joined(series, state)
    carried = carried_values(series, state, joined)
    return joined if carried is None else joined.join(carried, BLOCK_KEYS)


def trace(series: BlockedSeries, state: DataFrame, columns: Sequence[str] = tuple(kernels.TRACE_COLUMNS)) -> DataFrame:
    """The chosen per-step quantities of one epoch, one row per (run_id, symbol, idx)."""
    if series.max_blocks > 1:
        # Stored, the state has a known, small size: it goes to the blocks, which stay where they are.
        state = materialize(state.select(*STATE_COLUMNS), "state")
    types = "".join(f", {c} {kernels.TRACE_COLUMNS[c]}" for c in columns)
    kernel = kernels.block_traces(list(columns))
    return _with_entering(series, state).mapInArrow(kernel, f"run_id long, symbol string, idx long{types}")


def epoch_totals(series: BlockedSeries, state: DataFrame) -> DataFrame:
    """Per (run_id, symbol): gradient ``g``, rows used and the last step's state."""
    results = _with_entering(series, state).mapInArrow(kernels.block_results, kernels.BLOCK_RESULT_SCHEMA)
    last = F.struct("f_last", "a_last", "b_last", "d_last")
    return results.groupBy(*RUN_KEYS).agg(
        F.array(*[F.sum(F.col("g")[j]) for j in range(series.n_features + 1)]).alias("g"),
        F.sum("n_used").alias("n_used"),
        F.max_by(last, "block").alias("last"),
    )


def next_state(state: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply one gradient-ascent step and carry the last step's values as seeds.

    ``theta`` moves by ``rho * g``; ``f, a, b, d`` of the last step were
    computed with the weights before this step.
    """
    joined = state.join(totals, RUN_KEYS)
    return joined.select(
        "run_id", "symbol",
        F.zip_with("theta", "g", lambda t, g: t + F.col("rho") * g).alias("theta"),
        F.col("last.f_last").alias("f"), F.col("last.a_last").alias("a"), F.col("last.b_last").alias("b"),
        F.col("last.d_last").alias("d"),
        "delta", "eta", "rho", "tie", "epochs",
    )
