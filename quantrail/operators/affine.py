"""Affine maps of whole blocks, exact where powers leave the range of a double.

A block of ``n`` steps of ``y_i = decay*y_(i-1) + v_i`` turns the value entering it into
``decay**n * y + z``, where ``z`` is the last value of the same steps started from zero.
A growing recurrence can be finite although ``decay**n`` or ``z`` alone is not, for
example when it starts from a tiny value.  Every number of a map is therefore kept as
``mantissa * 2**exponent``; only the values entering blocks are plain doubles, which
become infinite where the step-by-step recurrence does.

A map is a flat list ``[m, e, z_1, e_1, z_2, e_2, ...]``: the shared multiplier, then one
addend per recurrence.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scaled = tuple[float, int]  # mantissa and exponent of two

#: A value is scaled down by this power of two each time it grows beyond it.
STEP = 512


def scaled(x: float) -> Scaled:
    return math.frexp(x)


def times(a: Scaled, b: Scaled) -> Scaled:
    m, e = math.frexp(a[0] * b[0])
    return m, e + int(a[1]) + int(b[1])


def plus(a: Scaled, b: Scaled) -> Scaled:
    if a[0] == 0 or (b[0] != 0 and a[1] < b[1]):
        a, b = b, a
    m, e = math.frexp(a[0] + math.ldexp(b[0], max(int(b[1] - a[1]), -2000) if b[0] else 0))
    return m, e + int(a[1])


def plain(a: Scaled) -> float:
    """The double nearest to a scaled number, infinite beyond the range."""
    try:
        return math.ldexp(a[0], int(a[1]))
    except OverflowError:
        return math.copysign(math.inf, a[0])


def power(base: float, n: int) -> Scaled:
    """``base**n`` for ``n >= 0``."""
    if n == 0:
        return scaled(1.0)
    with np.errstate(all="ignore"):
        direct = float(np.float64(base) ** n)
    if base == 0 or not math.isfinite(base) or (math.isfinite(direct) and abs(direct) > 1e-290):
        return scaled(direct)
    half = power(base, n // 2)
    return times(times(half, half), scaled(base if n % 2 else 1.0))


def last_value(decay: float, values: np.ndarray) -> Scaled:
    """The last ``y_i = decay*y_(i-1) + v_i``, started from zero."""
    y = 0.0
    for v in values.tolist():
        y = decay * y + v
    if math.isfinite(y) or abs(decay) <= 1 or not np.isfinite(values).all():
        return scaled(y)
    # A growing recurrence that leaves the range: go on with a common factor.
    y, e = 0.0, 0
    for v in values.tolist():
        y = decay * y + math.ldexp(v, -e)
        if abs(y) > 2.0**STEP:
            y, e = math.ldexp(y, -STEP), e + STEP
    m, k = scaled(y)
    return m, k + e


def block_map(decay: float, n: int, addends: Sequence[Scaled]) -> np.ndarray:
    """The map of a block of ``n`` steps, given where each recurrence ends from zero."""
    return np.array([x for part in (power(decay, n), *addends) for x in part], np.float64)


def pairs(flat: Sequence[float]) -> list[Scaled]:
    return list(zip(flat[::2], flat[1::2]))


def apply(flat: Sequence[float], values: list[float]) -> list[float]:
    """The values leaving a block that ``values`` enter."""
    multiplier, *addends = pairs(flat)
    return [plain(plus(times(multiplier, scaled(y)), z)) for y, z in zip(values, addends)]


def compose(first: Sequence[float], then: Sequence[float]) -> list[float]:
    """One map for two that follow each other."""
    m, *addends = pairs(then)
    m0, *addends0 = pairs(first)
    parts = [times(m, m0), *(plus(times(m, z0), z) for z0, z in zip(addends0, addends))]
    return [float(x) for part in parts for x in part]


def compose_steps(keys: Sequence[str]):
    """A kernel composing each row's sorted ``steps`` into one ``map``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for steps in batch.column("steps").to_pylist():
                whole = steps[0]["map"]
                for step in steps[1:]:
                    whole = compose(whole, step["map"])
                maps.append(whole)
            yield pa.RecordBatch.from_pydict({**{k: batch.column(k) for k in keys}, "map": pa.array(maps, pa.list_(pa.float64()))})

    return run


def expand_steps(keys: Sequence[str], pos: str):
    """A kernel giving the ``values`` entering each of a row's sorted ``steps``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, places, entering = [], [], []
            for i, (steps, values) in enumerate(zip(batch.column("steps").to_pylist(), batch.column("values").to_pylist())):
                for step in steps:
                    owner.append(i)
                    places.append(step["p"])
                    entering.append(values)
                    values = apply(step["map"], values)
            rows = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_pydict({
                **{k: batch.column(k).take(rows) for k in keys}, pos: pa.array(places, pa.int64()),
                "values": pa.array(entering, pa.list_(pa.float64())),
            })

    return run
