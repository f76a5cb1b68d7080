"""Numeric helpers for ratings, predictions and errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.abs(value) < float("inf")


def is_whole(value: Column) -> Column:
    """Check whether a finite number has no fractional part."""
    return value == F.rint(value)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to the given bounds, preserving nulls (``least`` alone would replace them with the bound)."""
    clamped = value if high is None else F.least(value, F.lit(float(high)))
    clamped = clamped if low is None else F.greatest(clamped, F.lit(float(low)))
    return F.when(value.isNotNull(), clamped)


def zero_if_missing(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.zeroifnull(value)


def round_to_step(value: Column, step: float = 0.5) -> Column:
    """Round to the nearest multiple of ``step`` using half-even rounding. Never returns negative zero."""
    return F.rint(value / step) * step + 0.0


def round_for_ranking(value: Column, decimals: int = 9) -> Column:
    """Round away floating-point noise caused by summation order so that equal values tie when ranked.

    Uses floating-point arithmetic, which is much cheaper per row than the decimal arithmetic in ``round``.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double like Spark's ``round``, falling back to its slow decimal arithmetic only near ties."""
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    return F.when(use_fast_path, round_for_ranking(value, decimals)).otherwise(
        F.round(value, decimals)
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns of doubles, or null if either is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into an RMSE. Return null if any error is null, so missing values cannot improve the score."""
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))
