"""Rounding, safe division and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals: scale, round to the nearest even integer,
    unscale. Adding 0.0 turns a negative zero into zero."""
    scale = float(10**digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def fraction_pct(num: Column | str, den: Column | str, digits: int | None = None) -> Column:
    """100 x num / den, optionally rounded half to even."""
    pct = F.lit(100.0) * safe_divide(num, den)
    return round_half_even(pct, digits) if digits is not None else pct


def exact_quantiles(col: Column | str, probs: Sequence[float]) -> Column:
    """Exact, linearly interpolated quantiles of the non-NULL values as an array<double>.

    Spark's ``percentile`` keeps a value -> count map per group and merges partial maps,
    so pre-aggregation happens map-side and its memory grows with the number of distinct
    values, not rows.
    """
    return F.percentile(_c(col).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
