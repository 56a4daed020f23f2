"""Enrich transactions with account attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import (
    parse_creation_time,
    is_unparseable,
    parse_transaction_time,
    whole_days_between,
)
from tillwatch.operators.core.frames import (
    collect_if_within,
    has_columns,
    require_columns,
)
from tillwatch.operators.geodesy import ACCOUNT_HOME, MERCHANT, ROW_HOME, with_distance
from tillwatch.session import enable_skew_join_optimization
from tillwatch.settings import RuleSettings


def select_account_attributes(accounts: DataFrame) -> DataFrame:
    """Select the account attributes used by rules and models. Missing optional columns are null."""
    require_columns(accounts, ["account_id"], "accounts")
    enable_skew_join_optimization(accounts.sparkSession)
    lat, long, creation_date = (
        F.col(name) if name in accounts.columns else F.lit(None)
        for name in ("lat", "long", "account_creation_date")
    )
    return accounts.select(
        "account_id",
        lat.try_cast("double").alias("home_lat"),
        long.try_cast("double").alias("home_long"),
        parse_creation_time(creation_date).alias("created_at"),
        is_unparseable(creation_date, parse_creation_time(creation_date)).alias(
            "bad_creation_date"
        ),
    )


def with_default_account_id(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `account_id` if the column is missing and there is exactly one account to default to."""
    if has_columns(transactions, "account_id"):
        return transactions
    account_rows = collect_if_within(
        select_account_attributes(accounts).select("account_id"), 1
    )
    return (
        transactions.withColumn("account_id", F.lit(account_rows[0][0]))
        if account_rows
        else transactions
    )


def with_home_distance(
    transactions: DataFrame, accounts: DataFrame, output_col: str
) -> DataFrame:
    """Add the distance in km from the account's home to the merchant, null if either is unknown."""
    home_locations = select_account_attributes(accounts).select(
        "account_id", *ACCOUNT_HOME
    )
    joined_df = transactions.join(home_locations, "account_id", "left")
    return with_distance(joined_df, output_col, ACCOUNT_HOME, MERCHANT).select(
        *transactions.columns, output_col
    )


def compute_home_distances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the merchant's distance from the home location on the account and on the transaction."""
    distances = with_home_distance(transactions, accounts, "account_km")
    distances = with_distance(distances, "row_km", ROW_HOME, MERCHANT)
    return distances.select("trans_num", "account_km", "row_km")


def enrich_with_account(
    transactions: DataFrame,
    accounts: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Enrich each transaction with its account's contact details and age at transaction time."""
    enable_skew_join_optimization(accounts.sparkSession)
    account_details = accounts.select(
        "account_id",
        F.lit(True).alias("found"),
        "street",
        "email",
        parse_creation_time().alias("created_at"),
    )
    age_days = whole_days_between("created_at", "trans_ts")
    return (
        transactions.select(
            "trans_num", "account_id", parse_transaction_time().alias("trans_ts")
        )
        .join(account_details, "account_id", "left")
        .select(
            "trans_num",
            "account_id",
            F.col("found").isNotNull().alias("account_found"),
            "street",
            "email",
            "created_at",
            age_days.alias("age_days"),
            (age_days <= settings.recent_account_days).alias("is_recent"),
        )
    )
