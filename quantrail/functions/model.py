"""Column expressions for scores and decisions of a trained policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantrail.functions.clean import finite


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def guarded_ratio(num: Column, den_sq: Column) -> Column:
    """``num / sqrt(den_sq)`` when ``den_sq > 0`` and the result is finite, else NULL."""
    value = F.try_divide(num, F.sqrt(den_sq))
    return F.when((den_sq > F.lit(0.0)) & finite(value), value)


def sharpe_score(a: str | Column, b: str | Column) -> Column:
    """The reported score ``a / sqrt(b - a)``; it divides by ``b - a`` as specified,
    not by the variance, and is NULL where ``b - a`` is not positive."""
    return guarded_ratio(_c(a), _c(b) - _c(a))


def sharpe_ema(a: str | Column, b: str | Column) -> Column:
    """Running mean over running standard deviation: ``a / sqrt(b - a^2)``."""
    return guarded_ratio(_c(a), _c(b) - _c(a) * _c(a))


def decision(f: str | Column) -> Column:
    """``buy`` for a positive position; zero, negative, NaN or NULL is ``not buy``."""
    pos = _c(f)
    return F.when(pos.isNotNull() & ~F.isnan(pos) & (pos > F.lit(0.0)), F.lit("buy")).otherwise(F.lit("not buy"))
