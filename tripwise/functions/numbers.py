"""Null handling, ratios and rounding."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, nanvl, try_divide, when

_GUARD_DIGITS = 9
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-5


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above all other values, but here it means missing data."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def is_close(value: Column | str, expected: Column | str) -> Column:
    """Check whether two numbers are equal within floating-point tolerance. Returns false if either is null."""
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(expected)
    return coalesce(
        F.abs(_to_column(value) - _to_column(expected)) <= tolerance, lit(False)
    )


def total(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(_to_column, columns))


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round half to even (banker's rounding).

    Rounding to a higher precision first removes floating-point error from a computed double, which
    would otherwise determine the direction in which a tie is rounded.
    """
    return bround(F.round(value, digits + _GUARD_DIGITS), digits)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(
    numerator: Column | str, denominator: Column | str, digits: int = 2
) -> Column:
    """Return the ratio as a rounded percentage, or null if the denominator is zero or either input is null."""
    return round_half_even(
        try_divide(_to_column(numerator) * 100.0, denominator), digits
    )


def sum_counts(counts: Column | str, condition: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by a condition. Like ``count``, this never returns null."""
    filtered_counts = (
        counts if condition is None else when(condition, _to_column(counts))
    )
    return coalesce(F.sum(filtered_counts), lit(0))
