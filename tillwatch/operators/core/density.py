"""Gaussian kernel density estimation for a few series, using Scott's rule for the bandwidth."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import fill_missing_counts
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.session import checkpoint_dataframe

_CELLS_PER_BANDWIDTH = 4096
_TRUNCATION_TOLERANCE = 1e-9


def estimate_density_curves(df: DataFrame, num_points: int) -> DataFrame:
    """Estimate the `density` of each `series` at evenly spaced `x`, omitting constant series.

    Values are pre-aggregated into narrow bins, and each bin contributes only to points within the
    kernel's truncation radius. The combined approximation error is about 1e-8 of the peak density.
    """
    df = df.dropna(subset="value")
    value = F.col("value")
    value_count = F.col("value_count")
    low = F.col("low")
    bandwidth = F.col("bandwidth")
    stats = df.groupBy("series").agg(
        F.count("*").alias("value_count"),
        F.min(value).alias("low"),
        (F.max(value) - F.min(value)).alias("span"),
        (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    stats = checkpoint_dataframe(stats.where("span > 0 AND bandwidth > 0"))
    binned = (
        join_with_size_check(df, stats, ["series"])
        .groupBy(
            *stats.columns, F.floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)
        )
        .agg(F.avg(value).alias("value"), F.count("*").alias("copies"))
    )

    radius = bandwidth * F.sqrt(2 * F.log(value_count / _TRUNCATION_TOLERANCE))
    step = F.col("span") / (num_points - 1)
    first_point = F.greatest(F.floor((value - radius - low) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((value + radius - low) / step), F.lit(num_points - 1)
    ).cast("int")
    x = low + F.col("point") * F.col("span") / (num_points - 1)
    kernel = F.exp(-0.5 * F.pow((x - value) / bandwidth, 2)) / (
        bandwidth * math.sqrt(math.tau)
    )
    contributions = binned.withColumn(
        "point", F.explode(F.sequence(first_point, last_point))
    ).select(
        "series", "point", (kernel * F.col("copies") / value_count).alias("density")
    )
    grid_points = F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))).alias("point")
    curves = fill_missing_counts(
        contributions, stats.select("series", grid_points)
    ).join(stats, "series")
    return curves.select("series", "point", x.alias("x"), "density", "value_count")
