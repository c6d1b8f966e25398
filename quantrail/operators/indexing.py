"""Dense 1..N numbering of ordered rows per key, without one task per key.

A ``row_number()`` window partitioned by symbol sorts each symbol's whole
history inside one task; a symbol holding a third of the data would then sit
in a single task.  Instead the rows are range-partitioned on ``(key, order)``
so that every partition holds a contiguous, similarly sized slice of the
global order (a hot key simply spans many partitions).  Each row's position
inside its partition comes from ``monotonically_increasing_id``; a small table
of per-(key, partition) counts turns those positions into global numbers.

The range bounds come from sampling the input, and the order in which a
shuffle delivers rows is not fixed, so two evaluations of the same plan may
choose different bounds.  The partitioned rows are therefore written once to
the shared work folder, and both the positions and the per-slice counts are
read from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantrail.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def in_ranges(df: DataFrame, columns: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Deal rows to partitions that follow each other in the order of ``columns``."""
    return df.repartitionByRange(num_partitions or default_partitions(df), *columns)


def dense_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` numbering each key's rows 1..N along ``order``.

    ``order`` must be unique within a key (add a tie-breaker column), so that
    the numbering is deterministic and a recomputed partition gets the same
    numbers.  The result is range-partitioned on ``keys + order``.
    """
    return number_ranges(in_ranges(df, [*keys, *order], num_partitions), keys, order, out)


def number_ranges(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "idx") -> DataFrame:
    """:func:`dense_index` for rows that :func:`in_ranges` has dealt out by ``keys + order``.

    Steps in between may drop or merge rows inside a partition, but not move them.
    """
    keys, order = list(keys), list(order)
    stored = materialize(
        ranged.sortWithinPartitions(*keys, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_mid"),
        "dense-index",
    )
    # One row per (key, partition) slice: at most partitions + keys rows.
    slices = stored.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(1)
    # Stored, so that its real size is known and the rows need no shuffle to meet it.
    shifts = materialize(slices.select(*keys, "_part", (first - F.col("_p0")).alias("_shift")), "dense-index-shifts")
    return (
        stored.join(shifts, [*keys, "_part"])
        .withColumn(out, (F.col("_pos") + F.col("_shift")).cast("long"))
        .drop("_part", "_pos", "_shift")
    )
