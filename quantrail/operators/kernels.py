"""Per-block numeric kernels of the trading model, for ``mapInArrow``.

Spark partitions and shuffles the work: every input row is one block of at
most ``block_size`` consecutive steps of one series (arrays of features)
joined with its policy state and the values carried in from the blocks
before it.  A kernel walks the block once with NumPy and returns either small
summaries (used to compute the carries of later blocks) or per-step traces.

The recurrences are evaluated sequentially, exactly as defined:

* signal      ``f'_i = t_1*x_i1 + ... + t_k*x_ik`` over the k features
* position    ``f_i = f'_i + t_(k+1)*f_(i-1)``
* reward      ``r_i = f_(i-1)*c_i - delta*|f_i - f_(i-1)|``
* moments     ``a_i = (1-eta)*a_(i-1) + eta*r_i``, ``b_i = (1-eta)*b_(i-1) + eta*r_i^2``
* utility     ``du_dr_i = (b_(i-1) - a_(i-1)*r_i) / v_i^1.5`` with ``v_i = b_(i-1) - a_(i-1)^2``,
  NULL unless ``v_i > 0`` and the result is finite
* partials    ``dr_df_i = sign(f_(i-1) - f_i)`` (``+1`` on a tie under the
  ``positive`` rule) and ``dr_df_prev_i = c_i - dr_df_i``
* gradient    ``term_i = du_dr_i * (dr_df_i*d_i + dr_df_prev_i*d_(i-1))`` with
  ``d_i = [x_i1, ..., x_ik, f_(i-1)]``

``c_i`` is the price change, whether or not it is a feature.  Nothing is clipped or
rescaled: values follow IEEE double arithmetic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from quantrail.operators import affine

# Ship this module's functions to the Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAP_SCHEMA = "run_id long, symbol string, block long, map array<double>"
MOMENT_MAP_SCHEMA = MAP_SCHEMA + ", d_last array<double>"
BLOCK_RESULT_SCHEMA = (
    "run_id long, symbol string, block long, g array<double>, n_used long, "
    "f_last double, a_last double, b_last double, d_last array<double>"
)
#: Per-step quantities a trace can hold, and their types.
TRACE_COLUMNS = {
    **dict.fromkeys(
        ("f_prime", "f", "f_prev", "r", "a", "b", "a_prev", "b_prev", "v", "du_dr", "ds", "dr_df", "dr_df_prev"), "double"
    ),
    "d": "array<double>", "term": "array<double>",
}
TRAINED_SCHEMA = (
    "run_id long, symbol string, theta array<double>, f double, d array<double>, a double, b double, "
    "first_bad_epoch int, max_abs_theta_r double"
)


# ---------------------------------------------------------------------------
# Arrow helpers


def _lists(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
    """Per-row float64 arrays of a list<double> column."""
    col = batch.column(name)
    offs = col.offsets.to_numpy()
    vals = col.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return [vals[offs[i]:offs[i + 1]] for i in range(len(col))]


def _col(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(name).to_pylist()


def _has(batch: pa.RecordBatch, name: str) -> bool:
    return batch.schema.get_field_index(name) >= 0


def _list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offs = np.zeros(len(rows) + 1, dtype=np.int32)
    offs[1:] = np.cumsum([len(r) for r in rows])
    vals = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offs, pa.int32()), pa.array(vals, pa.float64()))


def _matrix_lists(rows: np.ndarray, valid: np.ndarray | None = None) -> pa.ListArray:
    """One list per row of a matrix; rows that are not ``valid`` are NULL."""
    offs = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    mask = None if valid is None else pa.array(~valid)
    return pa.ListArray.from_arrays(offs, pa.array(np.ascontiguousarray(rows).ravel(), pa.float64()), mask=mask)


def _nullable(x: np.ndarray, valid: np.ndarray) -> pa.Array:
    return pa.array(x, pa.float64(), mask=~valid)


# ---------------------------------------------------------------------------
# The model on one block


class Block:
    """Features of one block and the policy applied to it."""

    __slots__ = ("c", "x", "theta", "delta", "eta", "tie_positive")

    def __init__(self, c, x, theta, delta, eta, tie_positive):
        self.c, self.x = c, x.reshape(-1, len(c))
        self.theta = [float(t) for t in theta]
        if len(self.theta) != len(self.x) + 1:
            raise ValueError(f"{len(self.x)} features need {len(self.x) + 1} weights, not {len(self.theta)}")
        self.delta, self.eta, self.tie_positive = float(delta), float(eta), bool(tie_positive)

    def signal(self) -> np.ndarray:
        total = self.theta[0] * self.x[0] if len(self.x) else np.zeros(len(self.c))
        for weight, feature in zip(self.theta[1:-1], self.x[1:]):
            total = total + weight * feature
        return total

    def positions(self, f_in: float) -> tuple[np.ndarray, np.ndarray]:
        """``f`` and ``f_prev`` along the block, entering with ``f_in``."""
        tr = self.theta[-1]
        f = np.empty(len(self.c))
        y = f_in
        for p, v in enumerate(self.signal().tolist()):
            y = v + tr * y
            f[p] = y
        f_prev = np.empty_like(f)
        f_prev[:1] = f_in
        f_prev[1:] = f[:-1]
        return f, f_prev

    def rewards(self, f: np.ndarray, f_prev: np.ndarray) -> np.ndarray:
        return f_prev * self.c - self.delta * np.abs(f - f_prev)

    def moments(self, r: np.ndarray, a_in: float, b_in: float) -> tuple[np.ndarray, np.ndarray]:
        keep, eta = 1.0 - self.eta, self.eta
        a = np.empty(len(r))
        b = np.empty(len(r))
        ya, yb = a_in, b_in
        for p, rv in enumerate(r.tolist()):
            ya = keep * ya + eta * rv
            yb = keep * yb + eta * (rv * rv)
            a[p] = ya
            b[p] = yb
        return a, b

    def features(self, f_prev: np.ndarray) -> np.ndarray:
        return np.vstack([self.x, f_prev]).T

    def steps(self, f_in: float, a_in: float, b_in: float, d_in: np.ndarray) -> dict[str, np.ndarray]:
        """The per-step quantities that training needs."""
        f, f_prev = self.positions(f_in)
        r = self.rewards(f, f_prev)
        a, b = self.moments(r, a_in, b_in)
        a_prev = np.concatenate([[a_in], a[:-1]])
        b_prev = np.concatenate([[b_in], b[:-1]])
        v = b_prev - a_prev * a_prev
        with np.errstate(all="ignore"):
            du = (b_prev - a_prev * r) / v ** 1.5
        du_ok = (v > 0) & np.isfinite(du)
        diff = f_prev - f
        tie = 1.0 if self.tie_positive else 0.0
        dr_df = np.where(diff > 0, 1.0, np.where(diff < 0, -1.0, np.where(diff == 0, tie, np.nan)))
        dr_df_prev = self.c - dr_df
        d = self.features(f_prev)
        d_prev = np.vstack([np.asarray(d_in, dtype=np.float64).reshape(1, -1), d[:-1]])
        with np.errstate(all="ignore"):
            term = du[:, None] * (dr_df[:, None] * d + dr_df_prev[:, None] * d_prev)
        return {
            "f": f, "f_prev": f_prev, "r": r, "a": a, "b": b,
            "a_prev": a_prev, "b_prev": b_prev, "v": v, "du_dr": du, "du_ok": du_ok,
            "dr_df": dr_df, "dr_df_prev": dr_df_prev, "d": d, "term": term,
        }

    def trace(self, f_in: float, a_in: float, b_in: float, d_in: np.ndarray) -> dict[str, np.ndarray]:
        """Every per-step quantity of one epoch over the block."""
        t = self.steps(f_in, a_in, b_in, d_in)
        r, a_prev, b_prev, v = t["r"], t["a_prev"], t["b_prev"], t["v"]
        with np.errstate(all="ignore"):
            ds = (b_prev * (r - a_prev) - 0.5 * a_prev * (r * r - b_prev)) / v ** 1.5
        return {**t, "f_prime": self.signal(), "ds": ds, "ds_ok": (v > 0) & np.isfinite(ds)}

    def epoch(self, f_in, a_in, b_in, d_in):
        """Gradient contribution and last-step state of one epoch over the block."""
        t = self.steps(f_in, a_in, b_in, d_in)
        used = t["du_ok"]
        g = t["term"][used].sum(axis=0) if used.any() else np.zeros(len(self.theta))
        return g, int(used.sum()), float(t["f"][-1]), float(t["a"][-1]), float(t["b"][-1]), t["d"][-1].copy()


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    c, x = _lists(batch, "c"), _lists(batch, "x")
    theta = _lists(batch, "theta")
    delta, eta, tie = _col(batch, "delta"), _col(batch, "eta"), _col(batch, "tie")
    for i in range(batch.num_rows):
        yield i, Block(c[i], x[i], theta[i], delta[i], eta[i], tie[i] == "positive")


def _keys(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {"run_id": batch.column("run_id"), "symbol": batch.column("symbol"), "block": batch.column("block")}


# ---------------------------------------------------------------------------
# Kernels (each maps an iterator of joined block batches to result batches)


def position_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: the map from the position entering it to the one leaving it."""
    for batch in batches:
        maps = []
        for _, blk in _blocks(batch):
            signal = blk.signal()
            maps.append(affine.block_map(blk.theta[-1], len(signal), [affine.last_value(blk.theta[-1], signal)]))
        yield pa.RecordBatch.from_pydict({**_keys(batch), "map": _list_array(maps)})


def moment_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, given its entering position: the map of both moments and the last
    step's derivative vector (the next block's ``d_(i-1)``)."""
    for batch in batches:
        f_in = _col(batch, "f_in")
        maps, d_last = [], []
        for i, blk in _blocks(batch):
            f, f_prev = blk.positions(f_in[i])
            with np.errstate(all="ignore"):
                r = blk.rewards(f, f_prev)
                values = [affine.last_value(1.0 - blk.eta, v) for v in (blk.eta * r, blk.eta * (r * r))]
            maps.append(affine.block_map(1.0 - blk.eta, len(f), values))
            d_last.append(np.append(blk.x[:, -1], f_prev[-1]))
        yield pa.RecordBatch.from_pydict({**_keys(batch), "map": _list_array(maps), "d_last": _list_array(d_last)})


def _entering(batch: pa.RecordBatch):
    """Values entering each block: carried in when present, else the seeds."""
    if _has(batch, "f_in"):
        return _col(batch, "f_in"), _col(batch, "a_in"), _col(batch, "b_in"), _lists(batch, "d_in")
    return _col(batch, "f"), _col(batch, "a"), _col(batch, "b"), _lists(batch, "d")


def block_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: summed gradient terms, rows used and the last step's state."""
    for batch in batches:
        f_in, a_in, b_in, d_in = _entering(batch)
        g, n_used, f_last, a_last, b_last, d_last = [], [], [], [], [], []
        for i, blk in _blocks(batch):
            out = blk.epoch(f_in[i], a_in[i], b_in[i], d_in[i])
            g.append(out[0])
            n_used.append(out[1])
            f_last.append(out[2])
            a_last.append(out[3])
            b_last.append(out[4])
            d_last.append(out[5])
        yield pa.RecordBatch.from_pydict({
            **_keys(batch), "g": _list_array(g), "n_used": pa.array(n_used, pa.int64()),
            "f_last": pa.array(f_last, pa.float64()), "a_last": pa.array(a_last, pa.float64()),
            "b_last": pa.array(b_last, pa.float64()), "d_last": _list_array(d_last),
        })


def block_traces(columns: Sequence[str]):
    """A kernel giving one row per step with the chosen quantities of the epoch."""
    valid = {"du_dr": "du_ok", "ds": "ds_ok", "term": "du_ok"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f_in, a_in, b_in, d_in = _entering(batch)
            idx0 = _col(batch, "idx0")
            run_ids, symbols = _col(batch, "run_id"), _col(batch, "symbol")
            for i, blk in _blocks(batch):
                t = blk.trace(f_in[i], a_in[i], b_in[i], d_in[i])
                n = len(t["f"])
                out = {
                    "run_id": pa.array(np.full(n, run_ids[i], np.int64)),
                    "symbol": pa.array([symbols[i]], pa.string()).take(pa.array(np.zeros(n, np.int32))),
                    "idx": pa.array(np.arange(idx0[i], idx0[i] + n, dtype=np.int64)),
                }
                for c in columns:
                    ok = t[valid[c]] if c in valid else None
                    if t[c].ndim == 2:
                        out[c] = _matrix_lists(t[c], ok)
                    else:
                        out[c] = pa.array(t[c], pa.float64()) if ok is None else _nullable(t[c], ok)
                yield pa.RecordBatch.from_pydict(out)

    return run


def _finite_state(theta, f, d, a, b) -> bool:
    vals = np.concatenate([np.asarray(theta, dtype=np.float64), np.asarray(d, dtype=np.float64), [f, a, b]])
    return bool(np.all(np.isfinite(vals)))


def _train(blk: Block, f: float, a: float, b: float, d: np.ndarray, rho: float, epochs: int, until_bad: bool = False) -> dict:
    """All epochs over a whole series, carrying ``theta`` and the last step's values."""
    theta, d = np.asarray(blk.theta, dtype=np.float64), np.asarray(d, dtype=np.float64)
    first_bad = None
    max_tr = abs(theta[-1]) if _finite_state(theta, f, d, a, b) else None
    for e in range(epochs):
        blk.theta = theta.tolist()
        with np.errstate(all="ignore"):
            g, _, f, a, b, d = blk.epoch(f, a, b, d)
            theta = theta + rho * g
        if _finite_state(theta, f, d, a, b):
            max_tr = abs(theta[-1]) if max_tr is None else max(max_tr, abs(theta[-1]))
        elif first_bad is None:
            first_bad = e + 1
            if until_bad:
                break
    return {"theta": theta, "f": f, "d": d, "a": a, "b": b, "first_bad_epoch": first_bad, "max_abs_theta_r": max_tr}


def _trained(run_id: pa.Array, symbol: pa.Array, rows: list[dict]) -> dict[str, pa.Array]:
    col = lambda name, kind: pa.array([r[name] for r in rows], kind)
    return {
        "run_id": run_id, "symbol": symbol,
        "theta": _list_array([r["theta"] for r in rows]), "f": col("f", pa.float64()),
        "d": _list_array([r["d"] for r in rows]), "a": col("a", pa.float64()), "b": col("b", pa.float64()),
        "first_bad_epoch": col("first_bad_epoch", pa.int32()), "max_abs_theta_r": col("max_abs_theta_r", pa.float64()),
    }


def train_whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All epochs of training for series that fit in one block.

    Each row holds a whole series (at most one block) with its starting
    state; the epochs run back to back inside the task.
    """
    for batch in batches:
        f, a, b, d = _col(batch, "f"), _col(batch, "a"), _col(batch, "b"), _lists(batch, "d")
        rho, epochs = _col(batch, "rho"), _col(batch, "epochs")
        rows = [_train(blk, float(f[i]), float(a[i]), float(b[i]), d[i], float(rho[i]), int(epochs[i])) for i, blk in _blocks(batch)]
        yield pa.RecordBatch.from_pydict(_trained(batch.column("run_id"), batch.column("symbol"), rows))


def train_joined_blocks(until_bad: bool):
    """A kernel training one symbol from all its blocks, under each of its states."""

    def run(blocks: pa.Table, states: pa.Table) -> pa.Table:
        rows = []
        if blocks.num_rows:
            whole = blocks.combine_chunks().to_batches()[0]
            changes, features = _lists(whole, "c"), _lists(whole, "x")
            order = np.argsort(whole.column("block").to_numpy())
            c = np.concatenate([changes[i] for i in order])
            x = np.concatenate([features[i].reshape(-1, len(changes[i])) for i in order], axis=1)
            for s in states.to_pylist():
                blk = Block(c, x, s["theta"], s["delta"], s["eta"], s["tie"] == "positive")
                rows.append(_train(blk, s["f"], s["a"], s["b"], s["d"], s["rho"], s["epochs"], until_bad))
        keys = [states.column(k).combine_chunks().slice(0, len(rows)) for k in ("run_id", "symbol")]
        keys = [k.cast(t) for k, t in zip(keys, (pa.int64(), pa.string()))]
        return pa.Table.from_pydict(_trained(*keys, rows))

    return run
