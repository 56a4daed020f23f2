"""Streaming jobs run as backfills: each replays stored tables and returns its final result."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.detection import saved_anomaly_model, saved_classifier
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.queries.merchants import KNOWN_COMPANIES_SQL, NAMED_TRANSACTIONS_SQL
from tillwatch.queries.models import (
    save_anomaly_model_of_history,
    save_classifier_of_history,
)
from tillwatch.queries.rules import rule_flags_sql
from tillwatch.session import map_concurrently, new_work_dir
from tillwatch.streaming import alerts, monitors
from tillwatch.streaming.adaptive import adaptive_scores
from tillwatch.streaming.bursts import quick_bursts
from tillwatch.streaming.feeds import replay_table, replay_in_order
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.velocity import velocity_alerts


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamJob],
    streamed: Sequence[str],
    *standing,
) -> DataFrame:
    """Run `job` with a replayed stream per `streamed` role, then the static `standing` inputs."""
    work_dir = new_work_dir(spark, job.__name__)
    paths = inputs.paths(data_dir, *streamed)
    feeds = map_concurrently(
        spark,
        lambda role: replay_table(spark, paths[role], f"{work_dir}/{role}"),
        streamed,
    )
    stream_job = job(*(feed.stream for feed in feeds), *standing, work_dir)
    return stream_job.catch_up(expected_rows=max(feed.rows for feed in feeds))


def stream_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a table that holds the latest version of each transaction."""
    return _backfill(spark, data_dir, monitors.latest_transactions, ["deliveries"])


STREAM_TRANSACTION_UPSERT_SQL = f"""
SELECT trans_num, account_id, {sql.parse_purchase_time()} AS trans_ts, merchant, {sql.AMOUNT} AS amt,
    received_at, count(DISTINCT received_at) OVER (PARTITION BY trans_num) AS deliveries
FROM new_transactions
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY received_at DESC) = 1"""


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a transaction violates the account-date, location or amount rule."""
    accounts = inputs.accounts(spark, data_dir)
    return _backfill(spark, data_dir, alerts.rule_alerts, ["transactions"], accounts)


STREAM_RULE_ALERTS_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT trans_num, account_id, [name FOR name IN flag_names IF name IN
        ('TRANSACTION_BEFORE_ACCOUNT_CREATION', 'LOCATION_FAR_FROM_HOME', 'HIGH_AMOUNT')
    ] AS violations
    FROM {rule_flags_sql()})
WHERE len(violations) > 0"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on recently created accounts with more than five transactions in 24 hours."""
    accounts = inputs.accounts(spark, data_dir)
    return _backfill(spark, data_dir, velocity_alerts, ["transactions"], accounts)


STREAM_VELOCITY_ALERTS_SQL = f"""
SELECT trans_num, account_id, trans_ts, {sql.TRAILING_DAY_COUNT} AS trans_24h
FROM (SELECT DISTINCT trans_num, account_id, trans_ts FROM {sql.TIMESTAMPED_PURCHASES})
JOIN accounts USING (account_id)
QUALIFY trans_24h > 5 AND trans_ts < {sql.parse_creation_time()} + INTERVAL 31 DAYS"""


def stream_quick_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream into bursts of rapid transactions per account."""
    return _backfill(spark, data_dir, quick_bursts, ["transactions"])


STREAM_QUICK_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, if(trans_ts < lag(trans_ts) OVER (PARTITION BY account_id ORDER BY trans_ts)
        + INTERVAL 300 SECONDS, 0, 1) AS opens
    FROM (SELECT DISTINCT trans_num, account_id, trans_ts, amt FROM {sql.TIMESTAMPED_PURCHASES})
)
SELECT account_id, min(trans_ts) AS first_ts, max(trans_ts) AS last_ts, count(*) AS transactions,
    coalesce(sum({sql.AMOUNT}), 0) AS total_amt
FROM (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY trans_ts) AS run FROM marked)
GROUP BY account_id, run HAVING count(*) > 1"""


def stream_daily_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of flagged and rule-triggering transactions."""
    return _backfill(spark, data_dir, monitors.daily_flag_counts, ["flags"])


STREAM_DAILY_FLAG_COUNTS_SQL = f"""
SELECT {sql.parse_purchase_time()}::DATE AS trans_date, count(*) AS transactions,
    count(*) FILTER ({sql.IS_FLAGGED}) AS flagged, count(*) FILTER (rule_triggered = 1) AS triggered
FROM past_flags WHERE trans_date IS NOT NULL GROUP BY 1"""


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on medium or high risk once a transaction's flags and both scores have arrived."""
    return _backfill(spark, data_dir, alerts.risk_alerts, inputs.PAST_RESULT_ROLES)


_SAME_RUN_SIGNALS_SQL = """(
SELECT trans_num, run_id, account_id, rule_triggered, anomaly_score, fraud_probability
FROM past_flags JOIN past_anomaly_scores USING (trans_num, run_id)
JOIN past_classifier_scores USING (trans_num, run_id))"""

STREAM_RISK_ALERTS_SQL = f"""
SELECT trans_num, run_id, account_id, risk_score, risk_level FROM {sql.with_risk(_SAME_RUN_SIGNALS_SQL)}
WHERE risk_level <> 'Low'"""


def stream_merchant_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of previously unseen merchant names that match no known company."""
    reference_dfs = inputs.transactions(spark, data_dir), inputs.companies(
        spark, data_dir
    )
    return _backfill(
        spark, data_dir, monitors.merchant_watchlist, ["deliveries"], *reference_dfs
    )


STREAM_MERCHANT_WATCHLIST_SQL = f"""
SELECT merchant_name, starts_with(merchant_name, 'fraud_') AS has_prefix,
    min(received_at) AS first_received_at, count(DISTINCT trans_num) AS transactions
FROM (SELECT *, {sql.normalize_name("merchant")} AS merchant_name FROM new_transactions)
ANTI JOIN {NAMED_TRANSACTIONS_SQL} USING (merchant_name)
WHERE merchant_name <> '' AND merchant_name NOT IN {KNOWN_COMPANIES_SQL} GROUP BY merchant_name"""


def stream_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the classifier's precision and recall over seven-day sliding windows."""
    return _backfill(
        spark, data_dir, monitors.sliding_classifier_metrics, ["classifier_scores"]
    )


STREAM_CLASSIFIER_METRICS_SQL = f"""
SELECT window_start, {sql.confusion_counts("predicted_fraud = 1")}, {sql.PRECISION_RECALL}
FROM (SELECT *, {sql.parse_purchase_time()}::DATE - unnest(range(7))::INT AS window_start
      FROM past_classifier_scores)
WHERE window_start IS NOT NULL AND is_fraud IN (0, 1) GROUP BY window_start"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transaction stream with the saved anomaly model and classifier."""
    train_fns = [save_anomaly_model_of_history, save_classifier_of_history]
    model_dirs = map_concurrently(
        spark, lambda train_fn: train_fn(spark, data_dir), train_fns
    )
    models = saved_anomaly_model(spark, model_dirs[0]), saved_classifier(
        spark, model_dirs[1]
    )
    accounts = inputs.accounts(spark, data_dir)
    return _backfill(
        spark, data_dir, alerts.model_scores, ["deliveries"], accounts, *models
    )


def stream_adaptive_account_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new transaction against its account's recent baseline, then update that baseline."""
    deliveries = inputs.deliveries(spark, data_dir)
    history = inputs.transactions(spark, data_dir)
    work_dir = new_work_dir(spark, "adaptive-scores")
    row_count = deliveries.count()
    for feed in replay_in_order(deliveries, f"{work_dir}/feed", "received_at"):
        scores = adaptive_scores(feed, history, work_dir).catch_up(
            expected_rows=row_count
        )
    return scores
