"""Column expressions for numeric values that may be null, malformed or non-finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, returning null for null, NaN, infinite or non-numeric values."""
    number = as_column(value).try_cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < math.inf, number)


def finite_or_default(value: ColumnOrName, default: Column | float | None) -> Column:
    """Return the value if it is finite, otherwise `default`."""
    return F.coalesce(finite_or_null(value), F.lit(default))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high]."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `value` as a percentage of `total`, or 0 if the result is undefined."""
    return safe_divide(100.0 * as_column(value), total)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_one(value: ColumnOrName) -> Column:
    """Return whether a label or prediction equals 1, using a null-safe comparison."""
    return as_column(value).eqNullSafe(1)


def is_labelled() -> Column:
    """Return whether the row has a known fraud label (0 or 1)."""
    return F.col("is_fraud").isin(0, 1)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
