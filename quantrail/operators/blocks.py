"""Blocked layout of feature series.

Each row of the block table holds up to ``block_size`` consecutive steps of
one symbol as arrays.  Blocks are the unit of parallel work for every
sequential operator: a symbol with a billion steps becomes millions of
independent rows that spread over the whole cluster, while the arrays keep
each row bounded in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("close_open", "low", "high", "volume")  # the model's standard features, in order
DEFAULT_BLOCK_SIZE = 4096  # steps per block; a daily series of 10+ years fits in one


@dataclass
class BlockedSeries:
    """A block table and the largest number of blocks any symbol has."""

    blocks: DataFrame
    max_blocks: int
    block_size: int
    n_features: int

    def unpersist(self) -> None:
        self.blocks.unpersist()


def to_blocks(
    series: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, features: Sequence[str] = FEATURES, change: str = "close_open"
) -> DataFrame:
    """Group ``symbol, idx`` rows with feature columns into blocks.

    Block ``k`` of a symbol holds ``idx`` in ``[k*K + 1, (k+1)*K]``; ``idx0`` is the
    first step of the block.  ``c`` holds the price changes and ``x`` the features,
    each feature's values in ``idx`` order, one feature after the other.
    """
    names = [f"x{j}" for j in range(len(features))]
    rows = series.select(
        "symbol", "idx", F.col(change).alias("c"), *[F.col(f).alias(n) for f, n in zip(features, names)],
        F.expr(f"(idx - 1) div {int(block_size)}").alias("block"),
    )
    grouped = rows.groupBy("symbol", "block").agg(
        F.min("idx").alias("idx0"), F.sort_array(F.collect_list(F.struct("idx", "c", *names))).alias("_r")
    )
    return grouped.select("symbol", "block", "idx0", F.col("_r.c").alias("c"), F.concat(*[f"_r.{n}" for n in names]).alias("x"))


def blocked(
    series: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, persist: bool = True, features: Sequence[str] = FEATURES
) -> BlockedSeries:
    """Build and persist the block table and measure its widest symbol.

    The measurement is one small aggregate; it decides whether values must be
    carried between blocks at all.  A persisted partition lost with its
    executor is rebuilt from lineage (the block table is deterministic).
    """
    blocks = to_blocks(series, block_size, features)
    if persist:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    top = blocks.agg(F.max("block").alias("m")).collect()[0]["m"]
    return BlockedSeries(blocks, 0 if top is None else int(top) + 1, block_size, len(features))
