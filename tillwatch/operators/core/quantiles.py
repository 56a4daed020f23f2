"""Exact distributed quantiles that never collect a whole column or group in one task.

Spark's built-in `median` and `percentile` keep all distinct values of a group in a single task.
A quantile here is the value at the zero-based position `probability * (n - 1)` in ascending order,
with linear interpolation. Nulls are ignored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName, as_column
from tillwatch.operators.core.frames import partition_for_sketching
from tillwatch.operators.core.ordering import order_within

SKETCH_ERROR = 0.001


def rank_values(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return one row per group and distinct `value`, to aggregate with `quantile` or `value_at`.

    `copies` is the value's frequency and `up_to` its inclusive cumulative frequency. `total` is
    the group's count of non-null values and `value_sum` is their sum.
    """
    values = df.select(*keys, as_column(value).alias("value")).where(
        F.col("value").isNotNull()
    )
    return rank_value_counts(
        values.groupBy(*keys, "value").agg(F.count("*").alias("copies")), keys
    )


def rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank like `rank_values`, given one row per distinct `value` with its count in `copies`."""
    totals = {"total": "copies", "value_sum": F.col("value") * F.col("copies")}
    return (
        order_within(counts, keys, ["value"])
        .with_sums({"up_to": "copies"}, totals)
        .rows()
    )


def mean() -> Column:
    """Aggregate `rank_values` output to the group's mean."""
    return F.max(F.col("value_sum") / F.col("total"))


def value_at(position: Column, up_to: str = "up_to") -> Column:
    """Aggregate `rank_values` output to the interpolated value at a zero-based position."""
    lower = F.min(F.when(F.col(up_to) > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col(up_to) > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to the group's quantile."""
    return value_at(probability * (F.col("total") - 1))


def quartiles() -> list[Column]:
    """Aggregate `rank_values` output to `q1`, `median` and `q3`."""
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def compute_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the median of each given double column per key, omitting keys with only nulls."""
    values = df.unpivot(key, list(columns), "column", "value")
    ranked = rank_values(values, [key, "column"], "value")
    medians = ranked.groupBy(key, "column").agg(quantile(0.5).alias("median"))
    return medians.groupBy(key).agg(
        *[
            F.max(F.when(F.col("column") == name, F.col("median"))).alias(name)
            for name in columns
        ]
    )


def compute_column_quantiles(
    df: DataFrame, probability: float
) -> dict[str, float | None]:
    """Compute each column's quantile in a DataFrame of doubles; None for columns without values.

    Uses two scans and no full sort: an approximate sketch bounds the quantile, then only the
    values within those bounds are ranked.
    """
    margin = 2 * SKETCH_ERROR
    probabilities = [max(0.0, probability - margin), min(1.0, probability + margin)]
    estimates = partition_for_sketching(df).approxQuantile(
        df.columns, probabilities, SKETCH_ERROR
    )
    bounds = {
        name: interval
        for name, interval in zip(df.columns, estimates, strict=True)
        if interval
    }
    defaults = dict.fromkeys(df.columns)
    if not bounds:
        return defaults
    ranked = rank_value_counts(_count_clamped_values(df, bounds), ["column"])
    return defaults | dict(
        ranked.groupBy("column").agg(quantile(probability)).collect()
    )


def compute_column_medians(df: DataFrame) -> dict[str, float | None]:
    """Compute each column's median in a DataFrame of doubles; None for columns without values."""
    return compute_column_quantiles(df, 0.5)


def _count_clamped_values(df: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Count values per column, collapsing each out-of-bounds tail into its innermost value."""
    binned_values = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(name).alias("value"),
            F.when(F.col(name) < low, -math.inf)
            .when(F.col(name) > high, math.inf)
            .otherwise(F.col(name))
            .alias("cell"),
        )
        for name, (low, high) in bounds.items()
    ]
    clamped_value = F.when(F.col("cell") == math.inf, F.min("value")).otherwise(
        F.max("value")
    )
    return (
        df.select(F.inline(F.array(*binned_values)))
        .where(F.col("value").isNotNull())
        .groupBy("column", "cell")
        .agg(clamped_value.alias("value"), F.count("*").alias("copies"))
        .drop("cell")
    )
