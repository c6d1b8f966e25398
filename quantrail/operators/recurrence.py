"""Values carried from block to block along long series.

A long series is cut into blocks, and each block is summarised by what it does to the
values entering it: it adds a total (running sums), or applies an affine map
(first-order linear recurrences, see :mod:`quantrail.operators.affine`).  This module
computes the values entering every block from the per-key seeds and the summaries of
the blocks before it.  Summaries compose associatively, so the work nests: when a key
has more than ``fanout`` blocks, blocks are grouped, each group is composed into one
summary, the groups' entering values are computed recursively, and the values are then
expanded inside each group.  No step ever collects more than ``fanout`` summaries into
one row, however long a series is.

Only summaries move here, one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.operators import affine

DEFAULT_FANOUT = 512


def entering_sums(
    steps: DataFrame,
    keys: Sequence[str],
    pos: str,
    totals: dict[str, str],
    max_steps: int,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """``keys, pos`` and per ``{out: total}`` the sum of the totals before ``pos``.

    ``pos`` is dense from 0 and below ``max_steps``.  Sums keep the columns' types, so
    integer totals are exact.
    """
    keys, outs, cols = list(keys), list(totals), list(totals.values())
    types = [t for _, t in steps.select(*cols).dtypes]
    if max_steps <= fanout:
        listed = F.sort_array(F.collect_list(F.struct(F.col(pos).alias("p"), *[F.col(c).alias(f"x{j}") for j, c in enumerate(cols)])))
        out_type = "array<struct<p:long," + ",".join(f"o{j}:{t}" for j, t in enumerate(types)) + ">>"
        start = F.struct(*[F.lit(0).cast(t).alias(f"y{j}") for j, t in enumerate(types)], F.array().cast(out_type).alias("out"))

        def step(acc: Column, r: Column) -> Column:
            entering = F.struct(r["p"].cast("long").alias("p"), *[acc[f"y{j}"].alias(f"o{j}") for j in range(len(cols))])
            sums = [(acc[f"y{j}"] + r[f"x{j}"]).cast(t).alias(f"y{j}") for j, t in enumerate(types)]
            return F.struct(*sums, F.array_append(acc["out"], entering).alias("out"))

        grouped = steps.groupBy(*keys).agg(listed.alias("_steps"))
        emitted = grouped.select(*keys, F.inline(F.aggregate("_steps", start, step)["out"]))
        return emitted.select(*keys, F.col("p").alias(pos), *[F.col(f"o{j}").alias(o) for j, o in enumerate(outs)])

    grp = f"{pos}_grp"  # a new name per nesting level
    tagged = steps.withColumn(grp, F.expr(f"{pos} div {fanout}"))
    sums = tagged.groupBy(*keys, grp).agg(*[F.sum(c).cast(t).alias(f"_t{j}") for j, (c, t) in enumerate(zip(cols, types))])
    before = entering_sums(sums, keys, grp, {f"{grp}_in{j}": f"_t{j}" for j in range(len(cols))}, max_steps // fanout + 1, fanout)
    inside = entering_sums(tagged.withColumn(pos, F.expr(f"{pos} % {fanout}")), [*keys, grp], pos, totals, fanout, fanout)
    return inside.join(before, [*keys, grp]).select(
        *keys, F.expr(f"{grp} * {fanout} + {pos}").alias(pos), *[(F.col(o) + F.col(f"{grp}_in{j}")).alias(o) for j, o in enumerate(outs)]
    )


def entering_values(
    steps: DataFrame, keys: Sequence[str], pos: str, seeds: DataFrame, max_steps: int, fanout: int = DEFAULT_FANOUT
) -> DataFrame:
    """``keys, pos, values``: what enters every step of affine recurrences.

    ``steps`` holds ``keys, pos, map`` with ``pos`` dense from 0 and below
    ``max_steps``; ``seeds`` holds ``keys, values``, those entering step 0.
    """
    keys = list(keys)
    key_types = ", ".join(f"{k} {steps.schema[k].dataType.simpleString()}" for k in keys)
    grp = f"{pos}_grp"  # a new name per nesting level
    nested = max_steps > fanout
    group = F.expr(f"{pos} div {fanout}") if nested else F.lit(0).cast("long")
    listed = F.sort_array(F.collect_list(F.struct(F.col(pos).cast("long").alias("p"), "map"))).alias("steps")
    grouped = steps.withColumn(grp, group).groupBy(*keys, grp).agg(listed)
    if nested:
        composed = grouped.mapInArrow(affine.compose_steps([*keys, grp]), f"{key_types}, {grp} long, map array<double>")
        entering = entering_values(composed, keys, grp, seeds, max_steps // fanout + 1, fanout)
        started = grouped.join(entering, [*keys, grp])
    else:
        started = grouped.join(seeds.select(*keys, "values"), keys)
    return started.mapInArrow(affine.expand_steps(keys, pos), f"{key_types}, {pos} long, values array<double>")
