"""Queries for the fraud rules and the account data they depend on."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.numeric import finite_or_null
from tillwatch.operators.accounts import enrich_with_account, compute_home_distances
from tillwatch.operators.quality import profile_defects
from tillwatch.operators.rules import (
    RESULT_COLUMNS,
    find_changed_flags,
    check_rules,
    sweep_thresholds,
    summarize_triggers,
)
from tillwatch.plans.account_store import preview_account_upserts
from tillwatch.plans.detection import run_rule_check
from tillwatch.plans.flag_store import FlagStore
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.queries.ingestion import MERGED_ACCOUNTS_SQL
from tillwatch.session import new_work_dir


def _rule_facts_sql(transactions: str, accounts: str) -> str:
    joined_sql = f"""(
SELECT purchase.*, {sql.parse_purchase_time()} AS trans_ts, home.lat AS home_lat, home.long AS home_long,
    account_creation_date, {sql.parse_creation_time()} AS created_at
FROM {transactions} AS purchase LEFT JOIN {accounts} AS home USING (account_id))"""
    return f"""(
SELECT *, {sql.TRAILING_DAY_COUNT} AS trans_24h, trans_ts < created_at + INTERVAL 31 DAYS AS young,
    CASE WHEN home_lat IS NOT NULL AND home_long IS NOT NULL
        THEN coalesce(km, 'infinity'::DOUBLE) END AS rule_km
FROM {sql.with_distance(joined_sql, "km", "home_lat", "home_long")})"""


def rule_flags_sql(
    transactions: str = "card_transactions", accounts: str = "accounts"
) -> str:
    """Build a subquery that adds flag_names, rule_flags and rule_triggered to the transactions."""
    return f"""(
SELECT * EXCLUDE (texts), [regexp_replace(split_part(text, ' ', 1), '^RULE_VIOLATION:', '')
        FOR text IN texts] AS flag_names,
    coalesce(array_to_string(texts, '; '), '') AS rule_flags,
    contains(rule_flags, 'RULE_VIOLATION:')::INT AS rule_triggered
FROM (SELECT *, [text FOR text IN [
    if(trans_date_trans_time <> '' AND trans_ts IS NULL, 'INVALID_TIMESTAMP', NULL),
    if(account_creation_date <> '' AND created_at IS NULL, 'INVALID_ACCOUNT_DATE_FORMAT', NULL),
    if(trans_ts < created_at, 'RULE_VIOLATION:TRANSACTION_BEFORE_ACCOUNT_CREATION ('
        || trans_ts::DATE || ' vs ' || created_at::DATE || ')', NULL),
    if(rule_km > 500,
        printf('RULE_VIOLATION:LOCATION_FAR_FROM_HOME (%.0fkm > 500km)', rule_km), NULL),
    if(rule_km IS NULL, 'INFO:Missing_Account_Coordinates_For_Location_Check', NULL),
    if({sql.AMOUNT} > 1000, printf('RULE_VIOLATION:HIGH_AMOUNT ($%.2f > $1000)', amt), NULL),
    if({sql.AMOUNT} IS NULL, 'INFO:Missing_Amount_For_Check', NULL),
    if(young AND trans_24h > 5, 'RULE_VIOLATION:HIGH_VELOCITY_RECENT_ACCOUNT ('
        || trans_24h || ' trans in 24h > 5)', NULL)
] IF text IS NOT NULL] AS texts FROM {_rule_facts_sql(transactions, accounts)}))"""


def rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every transaction against the four fraud rules, and store the flagged transactions."""
    output = run_rule_check(
        *inputs.history(spark, data_dir), new_work_dir(spark, "rules")
    )
    return output.table().select("trans_num", *RESULT_COLUMNS)


RULE_CHECK_SQL = (
    f"SELECT trans_num, flag_names, rule_flags, rule_triggered FROM {rule_flags_sql()}"
)


def rule_trigger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of transactions that violate a rule."""
    return summarize_triggers(check_rules(*inputs.history(spark, data_dir)))


RULE_TRIGGER_SUMMARY_SQL = f"""
SELECT count(*) AS transactions, count(*) FILTER (rule_triggered = 1) AS triggered,
    {sql.safe_divide("100 * triggered", "transactions")} AS triggered_pct
FROM {rule_flags_sql()}"""


def rule_check_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rule flags incrementally from daily batches of new and corrected transactions."""
    store = FlagStore(
        spark, new_work_dir(spark, "flag-store"), inputs.accounts(spark, data_dir)
    )
    store.start_from(inputs.transactions(spark, data_dir))
    store.apply_by_day(inputs.deliveries(spark, data_dir))
    flags_df = store.table.read().withColumn("amt", finite_or_null("amt"))
    return flags_df.select(
        "trans_num", "received_at", "amt", "flag_names", "rule_triggered"
    )


_LATEST_TRANSACTIONS_SQL = """(
SELECT * FROM (FROM card_transactions UNION ALL BY NAME FROM new_transactions)
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY received_at DESC NULLS LAST) = 1)"""

RULE_CHECK_INCREMENTAL_SQL = f"""
SELECT trans_num, received_at, {sql.AMOUNT} AS amt, flag_names, rule_triggered
FROM {rule_flags_sql(_LATEST_TRANSACTIONS_SQL)}"""


def recheck_after_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose flags change after upserting the uploaded accounts."""
    transactions, accounts = inputs.history(spark, data_dir)
    updated_accounts = preview_account_upserts(
        accounts, inputs.table(spark, data_dir, "account_uploads")
    )
    return find_changed_flags(transactions, accounts, updated_accounts)


RECHECK_AFTER_ACCOUNT_CHANGES_SQL = f"""
SELECT DISTINCT trans_num, earlier.account_id,
    earlier.flag_names AS flags_before, later.flag_names AS flags_after,
    earlier.rule_triggered AS triggered_before, later.rule_triggered AS triggered_after
FROM {rule_flags_sql()} AS earlier
JOIN {rule_flags_sql(accounts=MERGED_ACCOUNTS_SQL)} AS later USING (trans_num)
WHERE flags_before <> flags_after"""


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test the amount, distance and velocity rules at looser and tighter thresholds."""
    return sweep_thresholds(*inputs.history(spark, data_dir))


RULE_THRESHOLD_SWEEP_SQL = f"""
WITH measures AS (
    SELECT is_fraud, unnest(['amount', 'distance', 'velocity']) AS rule,
        unnest([{sql.AMOUNT}, rule_km, if(young, trans_24h, NULL)]) AS measure
    FROM {_rule_facts_sql("card_transactions", "accounts")}
), limits AS (
    SELECT 'amount' AS rule, unnest([500, 1000, 2000, 4000]) AS threshold
    UNION ALL SELECT 'distance', unnest([250, 500, 1000, 2000])
    UNION ALL SELECT 'velocity', unnest([3, 5, 10, 20])
)
SELECT limits.rule, threshold, count(measure) AS hits,
    count(*) FILTER (is_fraud = 1) AS fraud_hits, count(*) FILTER (is_fraud = 0) AS false_alerts
FROM limits LEFT JOIN measures ON limits.rule = measures.rule AND measure > threshold
GROUP BY ALL"""


def account_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its account record and the account's age at purchase time."""
    return enrich_with_account(*inputs.history(spark, data_dir))


ACCOUNT_ENRICHMENT_SQL = f"""
SELECT trans_num, purchase.account_id, accounts.account_id IS NOT NULL AS account_found,
    street, email, {sql.parse_creation_time()} AS created_at,
    floor((epoch_us(trans_ts) - epoch_us(created_at)) / 86400e6)::INT AS age_days,
    age_days <= 30 AS is_recent
FROM {sql.PURCHASES} AS purchase LEFT JOIN accounts USING (account_id)"""


def home_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from home to the merchant for each purchase."""
    return compute_home_distances(*inputs.history(spark, data_dir))


WITH_HOME_LOCATION_SQL = f"""(
SELECT purchase.*, accounts.lat AS home_lat, accounts.long AS home_long
FROM {sql.PURCHASES} AS purchase LEFT JOIN accounts USING (account_id))"""
_WITH_ACCOUNT_KM_SQL = sql.with_distance(
    WITH_HOME_LOCATION_SQL, "account_km", "home_lat", "home_long"
)

HOME_DISTANCE_SQL = f"""
SELECT trans_num, account_km, row_km
FROM {sql.with_distance(_WITH_ACCOUNT_KM_SQL, "row_km", "lat", "long")}"""


def transaction_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the transactions for data quality issues that affect rule and model inputs."""
    return profile_defects(*inputs.history(spark, data_dir))


TRANSACTION_QUALITY_PROFILE_SQL = f"""
SELECT defect, row_count, {sql.safe_divide("100 * row_count", "all_rows")} AS share_pct
FROM (UNPIVOT (
    SELECT count(*) AS all_rows, count(*) - count(DISTINCT trans_num) AS repeated_row,
        count(*) FILTER (account_id IS NULL) AS missing_account,
        count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM accounts))
            AS unknown_account,
        count(*) FILTER (coalesce(trans_date_trans_time, '') = '') AS missing_time,
        count(*) FILTER (trans_date_trans_time <> '' AND trans_ts IS NULL) AS invalid_time,
        count(*) FILTER ({sql.AMOUNT} IS NULL) AS missing_amount,
        count(*) FILTER ({sql.AMOUNT} < 0) AS negative_amount,
        count(*) FILTER (NOT {sql.is_valid_location("merch_lat", "merch_long")}) AS bad_merchant_point,
        count(*) FILTER (NOT {sql.is_valid_location("lat", "long")}) AS bad_home_point,
        count(*) FILTER (coalesce({sql.trim_whitespace("merchant")}, '') = '') AS missing_merchant,
        count(*) FILTER (category IS NULL) AS missing_category,
        count(*) FILTER ((is_fraud IN (0, 1)) IS NOT TRUE) AS missing_label
    FROM {sql.PURCHASES}
) ON COLUMNS(* EXCLUDE all_rows) INTO NAME defect VALUE row_count)"""
