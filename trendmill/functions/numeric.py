"""Numeric expressions that return null for undefined results, regardless of ANSI mode."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(
        F.abs(value) < math.inf, col(value) if isinstance(value, str) else value
    )


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return ``value / previous - 1``. Equivalent forms round differently at the label threshold."""
    return try_divide(value, previous) - 1


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or an input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles. Avoids ``F.lit``, which makes one JVM call per element."""
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
