"""Loaders for the standard input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.company_list import tidy_companies
from tillwatch.sources.tables import load_table

# Maps each job input role to its table name.
TABLE_NAMES = {
    "transactions": "card_transactions",
    "deliveries": "new_transactions",
    "accounts": "accounts",
    "companies": "legit_companies",
    "flags": "past_flags",
    "anomaly_scores": "past_anomaly_scores",
    "classifier_scores": "past_classifier_scores",
}
PAST_RESULT_ROLES = ("flags", "anomaly_scores", "classifier_scores")


def paths(data_dir: str, *roles: str) -> dict[str, str]:
    """Return the Parquet path for each of the given input roles."""
    return {role: f"{data_dir}/{TABLE_NAMES[role]}.parquet" for role in roles}


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the named Parquet table from the data directory."""
    return load_table(spark, f"{data_dir}/{table_name}.parquet")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled card transaction history."""
    return table(spark, data_dir, "card_transactions")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled feed of new, late-arriving and corrected transactions."""
    return table(spark, data_dir, "new_transactions")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts table, which has one record per account."""
    return table(spark, data_dir, "accounts")


def history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the transaction history and the accounts table."""
    return transactions(spark, data_dir), accounts(spark, data_dir)


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the list of known companies."""
    return tidy_companies(table(spark, data_dir, "legit_companies"))


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rule flags from past runs."""
    return table(spark, data_dir, "past_flags")


def scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the anomaly scores and classifier scores from past runs."""
    return (
        table(spark, data_dir, "past_anomaly_scores"),
        table(spark, data_dir, "past_classifier_scores"),
    )


def results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the rule flags, anomaly scores and classifier scores from past runs."""
    return flags(spark, data_dir), *scores(spark, data_dir)
