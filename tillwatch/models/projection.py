"""Median imputation, standardization and principal component analysis (PCA).

Spark aggregates the means and the covariance matrix, whose size depends on the number of
features alone; only that matrix is decomposed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.functions.numeric import finite_or_null, finite_or_default, indicator
from tillwatch.operators.core.frames import named
from tillwatch.operators.core.quantiles import compute_column_medians

PROJECTION_FIELDS = (
    "means array<double>, deviations array<double>, "
    "components array<array<double>>, variance_ratios array<double>"
)

_MAGNITUDE_TOLERANCE = 1e-10


class Moments(NamedTuple):
    """First and second moments of the median-centred features.

    The median is within one standard deviation of the mean, so centring on it keeps plain sums
    numerically stable and makes them exactly 0 for a constant feature. `second` holds the lower
    triangle in row-major order.
    """

    rows: int
    medians: Sequence[float]
    first: Sequence[float]
    second: Sequence[float]

    @classmethod
    def of_table(cls, df: DataFrame, medians: Mapping[str, float]) -> "Moments":
        """Compute the moments of a DataFrame's features, imputing missing values with medians."""
        centred_df = df.select(*named(centred_features(medians)))
        stats = centred_df.agg(
            F.count("*"), *moment_aggregates(centred_df.columns)
        ).first()
        return cls(stats[0], list(medians.values()), *stats[1:])

    @classmethod
    def of_array(
        cls, feature_matrix: np.ndarray, medians: Sequence[float]
    ) -> "Moments":
        """Compute the moments of an in-memory feature matrix with no missing values."""
        centred = feature_matrix - medians
        mean_products = centred.T @ centred / len(feature_matrix)
        second_moments = mean_products[np.tril_indices(len(medians))]
        return cls(len(feature_matrix), medians, centred.mean(axis=0), second_moments)


class Projection(NamedTuple):
    """Standardization followed by PCA. A constant feature has zero variance and is scaled to 0."""

    means: list[float]
    deviations: list[float]
    components: list[list[float]]
    variance_ratios: list[float]

    @classmethod
    def from_moments(cls, moments: Moments, max_components: int) -> "Projection":
        """Fit min(feature count, row count, `max_components`) principal components.

        Components are ordered by descending variance, and signed so that their first entry of
        greatest magnitude is positive.
        """
        mean_offset = np.array(moments.first)
        num_components = min(max_components, moments.rows)
        covariance = np.zeros((len(mean_offset), len(mean_offset)))
        covariance[np.tril_indices(len(mean_offset))] = moments.second
        covariance -= np.outer(mean_offset, mean_offset)
        stddevs = np.sqrt(np.diag(covariance))
        scale = _safe_reciprocal(stddevs)
        variances, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
        variances = np.maximum(variances[::-1], 0)
        eigenvectors = eigenvectors.T[::-1]
        magnitude = np.abs(eigenvectors)
        max_indices = np.argmax(
            magnitude > magnitude.max(axis=1)[:, None] - _MAGNITUDE_TOLERANCE, axis=1
        )
        eigenvectors = (
            eigenvectors
            * np.sign(eigenvectors[np.arange(len(eigenvectors)), max_indices])[:, None]
        )
        variance_ratios = variances / (variances.sum() or 1.0)
        params = (
            mean_offset + moments.medians,
            stddevs,
            eigenvectors[:num_components],
            variance_ratios[:num_components],
        )
        return cls(*(param.tolist() for param in params))

    def standardized(self, columns: Sequence[Column]) -> list[Column]:
        """Scale the features to zero mean and unit variance."""
        return standardized(columns, self.means, self.deviations)

    def rotated(self, scaled: Sequence[Column]) -> list[Column]:
        """Project standardized features onto each principal component."""
        return [
            sum(
                loading * value
                for loading, value in zip(component, scaled, strict=True)
            )
            for component in self.components
        ]

    def apply(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Standardize a feature matrix and project it onto the principal components.

        Avoids matrix multiplication, whose rounding can depend on a row's position in the batch.
        """
        scaled = (feature_matrix - self.means) * _safe_reciprocal(
            np.array(self.deviations)
        )
        loadings = np.transpose(self.components)
        return sum(
            column[:, None] * row
            for column, row in zip(scaled.T, loadings, strict=True)
        )


def compute_feature_medians(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact median of each feature's finite values, or None if it has none."""
    return compute_column_medians(
        df.select(*named({name: finite_or_null(name) for name in features}))
    )


def require_feature_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Like `compute_feature_medians`, but raise `InputError` if a feature has no finite values."""
    medians = compute_feature_medians(df, features)
    if empty_features := [name for name, median in medians.items() if median is None]:
        raise InputError(f"no finite value in feature(s) {', '.join(empty_features)}")
    return medians


def imputed_features(medians: Mapping[str, Column | float | None]) -> dict[str, Column]:
    """Build expressions that replace each feature's null or non-finite values with its median."""
    return {name: finite_or_default(name, median) for name, median in medians.items()}


def impute(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute features with their medians and count each row's imputed values in `filled_count`."""
    missing_count = sum(indicator(finite_or_null(name).isNull()) for name in medians)
    return df.withColumn("filled_count", missing_count).withColumns(
        imputed_features(medians)
    )


def standardized(
    columns: Sequence[Column], means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    """Return the z-score of each column, or 0 if its standard deviation is 0."""
    return [
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, mean, stddev in zip(columns, means, stddevs, strict=True)
    ]


def centred_features(medians: Mapping[str, Column | float]) -> dict[str, Column]:
    """Centre each feature on its median, mapping null and non-finite values to 0."""
    return {
        name: F.zeroifnull(finite_or_null(name) - median)
        for name, median in medians.items()
    }


def moment_aggregates(features: Sequence[str]) -> list[Column]:
    """Build the aggregates for `Moments.first` and `Moments.second` over centred features."""
    pairs = zip(*np.tril_indices(len(features)), strict=True)
    products = [F.col(features[i]) * F.col(features[j]) for i, j in pairs]
    return [
        F.array(*map(F.avg, features)).alias("first"),
        F.array(*map(F.avg, products)).alias("second"),
    ]


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros(len(values)), where=values > 0)
