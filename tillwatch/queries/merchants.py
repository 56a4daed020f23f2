"""Queries that validate, match and cluster merchant names."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import merchants, spellings
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.sources.company_list import require_companies

NAMED_TRANSACTIONS_SQL = f"""(
SELECT *, {sql.normalize_name("merchant")} AS merchant_name FROM card_transactions
WHERE merchant_name <> '')"""
KNOWN_COMPANIES_SQL = f"""(
SELECT DISTINCT {sql.normalize_name("company")} AS company_name FROM legit_companies
WHERE company_name <> '')"""


def _load_transactions_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.transactions(spark, data_dir), inputs.companies(spark, data_dir)


def merchant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each merchant name against the known companies by exact, prefix and fuzzy match."""
    transactions, companies = _load_transactions_and_companies(spark, data_dir)
    return merchants.judge_merchants(transactions, require_companies(companies))


def merchant_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three merchants randomly sampled from all transactions."""
    transactions, companies = _load_transactions_and_companies(spark, data_dir)
    return merchants.spot_check(transactions, require_companies(companies))


def merchant_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar known company for each merchant name."""
    return merchants.best_matches(*_load_transactions_and_companies(spark, data_dir))


def merchant_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most similar known companies for each unmatched merchant name."""
    return merchants.suggest_companies(
        *_load_transactions_and_companies(spark, data_dir)
    )


def merchant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending and fraud per merchant, classified by exact and prefix match only."""
    return merchants.measure_exposure(
        *_load_transactions_and_companies(spark, data_dir)
    )


MERCHANT_EXPOSURE_SQL = f"""
SELECT merchant_name,
    CASE WHEN merchant_name IN {KNOWN_COMPANIES_SQL} THEN 'listed'
        WHEN starts_with(merchant_name, 'fraud_') THEN 'prefix' ELSE 'unlisted' END AS verdict,
    count(*) AS transactions, count(DISTINCT account_id) AS accounts,
    coalesce(sum({sql.AMOUNT}), 0) AS total_amt, count(*) FILTER (is_fraud = 1) AS fraud_rows
FROM {NAMED_TRANSACTIONS_SQL} GROUP BY merchant_name"""


def merchant_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant names within a small edit distance of a known company, excluding exact matches."""
    return spellings.find_fuzzy_matches(
        *_load_transactions_and_companies(spark, data_dir)
    )


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchant name variants and aggregate transactions and fraud per cluster."""
    return spellings.cluster_spellings(inputs.transactions(spark, data_dir))
