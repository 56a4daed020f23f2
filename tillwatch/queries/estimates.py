"""Approximate queries based on sketches or random samples."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.numeric import finite_or_null
from tillwatch.operators import sketches
from tillwatch.operators.core.sampling import sample_rows, sample_with_replacement
from tillwatch.queries import inputs


def sample_transactions(
    spark: SparkSession, data_dir: str, size: int = 75, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly `size` transactions for spot checks."""
    transactions = inputs.transactions(spark, data_dir).select(
        "trans_num",
        "account_id",
        "merchant",
        "category",
        finite_or_null("amt").alias("amt"),
        "is_fraud",
    )
    return sample_rows(transactions, size, seed)


def resample_with_replacement(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample exactly `size` transactions with replacement (default: twice the row count)."""
    transactions = inputs.transactions(spark, data_dir).select(
        "trans_num", "account_id", finite_or_null("amt").alias("amt"), "is_fraud"
    )
    return sample_with_replacement(
        transactions, 2 * transactions.count() if size is None else size, seed
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the model features."""
    return sketches.estimate_quartiles(inputs.transactions(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchant and account counts per day, per month and overall."""
    return sketches.estimate_distinct_counts(inputs.transactions(spark, data_dir))


def approx_top_flagged_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants account for at least 1% of all flags."""
    return sketches.estimate_frequent_merchants(inputs.flags(spark, data_dir))


def approx_auprc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under the precision-recall curve (AUPRC) for each model."""
    return sketches.estimate_auprc_per_model(*inputs.scores(spark, data_dir))
