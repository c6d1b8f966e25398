"""Ordered scans over numbered series, split into blocks.

A window ``sum(...) OVER (PARTITION BY symbol ORDER BY idx)`` sorts a whole
symbol inside one task.  These operators instead cut every series into
blocks of ``block_size`` steps: the running values inside a block come from a
window partitioned by ``(symbol, block)`` (bounded size), and the value
entering each block comes from the per-block totals through
:func:`quantrail.operators.recurrence.entering_sums`, which never holds more
than a bounded number of totals in one row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantrail.operators import affine
from quantrail.operators.recurrence import entering_sums, entering_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SCAN_BLOCK = 4096


def _blocks_of(df: DataFrame, idx: str, block_size: int) -> DataFrame:
    return df.withColumn("_blk", F.expr(f"({idx} - 1) div {int(block_size)}"))


def _max_blocks(df: DataFrame) -> int:
    top = df.agg(F.max("_blk")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    idx: str,
    values: dict[str, str],
    block_size: int = DEFAULT_SCAN_BLOCK,
) -> DataFrame:
    """Running totals ``{out: sum(value) over idx <= this idx}`` per key.

    ``idx`` must number each key's rows 1..N.  Integer columns are summed as
    integers, so totals are exact.
    """
    keys = list(keys)
    blk = _blocks_of(df, idx, block_size)
    within = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    local = blk.withColumns({f"_loc_{o}": F.sum(v).over(within) for o, v in values.items()})
    totals = blk.groupBy(*keys, "_blk").agg(*[F.sum(v).alias(f"_tot_{o}") for o, v in values.items()])
    offsets = entering_sums(totals, [*keys], "_blk", {f"_off_{o}": f"_tot_{o}" for o in values}, _max_blocks(totals))
    out = local.join(offsets, [*keys, "_blk"])
    return out.withColumns({o: F.col(f"_off_{o}") + F.col(f"_loc_{o}") for o in values}).drop(
        "_blk", *[f"_loc_{o}" for o in values], *[f"_off_{o}" for o in values]
    )


# ---------------------------------------------------------------------------
# Decayed sums y_i = decay * y_(i-1) + v_i


def _decay_maps(decay: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [v.values.to_numpy(zero_copy_only=False) for v in batch.column("_v")]
            maps = [affine.block_map(decay, len(v), [affine.last_value(decay, v)]).tolist() for v in blocks]
            yield pa.RecordBatch.from_pydict({
                "_key": batch.column("_key"), "_blk": batch.column("_blk"), "map": pa.array(maps, pa.list_(pa.float64())),
            })
    return run


def _decay_emit(decay: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vals = batch.column("_v")
            offs = vals.offsets.to_numpy()
            flat = vals.values.to_numpy(zero_copy_only=False)
            idx0 = batch.column("_idx0").to_pylist()
            start = batch.column("_in").to_pylist()
            keys = batch.column("_key").to_pylist()
            for i in range(len(vals)):
                seg = flat[offs[i]:offs[i + 1]].tolist()
                out = np.empty(len(seg))
                y = start[i]
                for p, v in enumerate(seg):
                    y = decay * y + v
                    out[p] = y
                yield pa.RecordBatch.from_pydict({
                    "_key": pa.array([keys[i]] * len(seg), pa.string()),
                    "_idx": pa.array(np.arange(idx0[i], idx0[i] + len(seg), dtype=np.int64)),
                    "_y": pa.array(out, pa.float64()),
                })
    return run


def decayed_sum(
    df: DataFrame,
    key: str,
    idx: str,
    value: str,
    decay: float,
    seed: float = 0.0,
    out: str = "y",
    block_size: int = DEFAULT_SCAN_BLOCK,
) -> DataFrame:
    """``y_1 = decay*seed + v_1`` and ``y_i = decay*y_(i-1) + v_i`` per key.

    Any decay is allowed (0, negative, 1, above 1).  Values inside a block
    follow the recurrence step by step; the value entering a block comes from
    the blocks before it, so no power of the decay is ever inverted.
    """
    blk = _blocks_of(df.select(F.col(key).alias("_key"), F.col(idx).alias("_i"), F.col(value).alias("_x")),
                     "_i", block_size)
    arrays = blk.groupBy("_key", "_blk").agg(
        F.min("_i").alias("_idx0"),
        F.transform(F.sort_array(F.collect_list(F.struct("_i", "_x"))), lambda r: r["_x"]).alias("_v"),
    )
    maps = arrays.mapInArrow(_decay_maps(float(decay)), "_key string, _blk long, map array<double>")
    seeds = arrays.select("_key").distinct().withColumn("values", F.array(F.lit(float(seed))))
    entering = entering_values(maps, ["_key"], "_blk", seeds, _max_blocks(arrays)).select(
        "_key", "_blk", F.col("values")[0].alias("_in")
    )
    emitted = arrays.join(entering, ["_key", "_blk"]).mapInArrow(
        _decay_emit(float(decay)), "_key string, _idx long, _y double"
    )
    return emitted.select(F.col("_key").alias(key), F.col("_idx").alias(idx), F.col("_y").alias(out))


def pairwise_rollup(df: DataFrame, key: str, idx: str, value: str) -> DataFrame:
    """Merge steps ``2m-1`` and ``2m`` into row ``m`` with their total and running sums.

    An odd last step stands alone: its total is its value and its sums hold
    one entry.
    """
    first = F.first(F.when(F.col(idx) % 2 == 1, F.col(value)), ignorenulls=True)
    second = F.first(F.when(F.col(idx) % 2 == 0, F.col(value)), ignorenulls=True)
    pairs = df.groupBy(key, F.expr(f"({idx} + 1) div 2").alias("m")).agg(
        first.alias("_a"), second.alias("_b"), F.max(F.col(idx) % 2 == 0).alias("_has_b")
    )
    return pairs.select(
        key, "m",
        F.when(F.col("_has_b"), F.col("_a") + F.col("_b")).otherwise(F.col("_a")).alias("total"),
        F.when(F.col("_has_b"), F.array("_a", F.col("_a") + F.col("_b"))).otherwise(F.array("_a")).alias("sums"),
    )
