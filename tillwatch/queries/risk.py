"""Queries that merge the stored results of past runs into risk assessments."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import risk
from tillwatch.plans.assessment import run_integration
from tillwatch.plans.assessment_store import AssessmentStore
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.session import new_work_dir


def risk_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flags and both models' scores into a risk score and level, and write the assessment."""
    work_dir = new_work_dir(spark, "assessment")
    return run_integration(*inputs.results(spark, data_dir), work_dir).table()


RISK_INTEGRATION_SQL = f"""
SELECT trans_num, trans_date_trans_time, {sql.AMOUNT} AS amt, merchant, category, is_fraud,
    nullif(rule_flags, '') AS rule_flags, rule_triggered, anomaly, anomaly_score,
    predicted_fraud, fraud_probability, risk_score, risk_level
FROM {sql.RISK_ASSESSMENTS}"""


def risk_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of risk scores, overall and per risk level."""
    return risk.describe_risk(risk.assess_risk(*inputs.results(spark, data_dir)))


RISK_SCORE_SUMMARY_SQL = f"""
SELECT coalesce(risk_level, 'All') AS risk_level, count(*) AS row_count,
    100 * count(*) / max(count(*)) OVER () AS share_pct, avg(risk_score) AS mean,
    stddev_samp(risk_score) AS std, min(risk_score) AS min, quantile_cont(risk_score, 0.25) AS q1,
    median(risk_score) AS median, quantile_cont(risk_score, 0.75) AS q3, max(risk_score) AS max
FROM {sql.RISK_ASSESSMENTS} GROUP BY ROLLUP (risk_level) HAVING count(*) > 0"""


def account_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five transactions by risk score for each account."""
    return risk.build_review_queue(risk.assess_risk(*inputs.results(spark, data_dir)))


ACCOUNT_REVIEW_QUEUE_SQL = f"""
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY risk_score DESC, trans_num))::INT AS place,
    trans_num, risk_score, {sql.RISK_LEVEL} AS risk_level
FROM (SELECT account_id, trans_num, max(risk_score) AS risk_score FROM {sql.RISK_ASSESSMENTS}
      WHERE account_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""


def assessment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new or reprocessed run results, keeping the latest assessment per transaction."""
    store = AssessmentStore(spark, new_work_dir(spark, "assessment-store"))
    store.apply_in_batches(*inputs.results(spark, data_dir))
    return store.current()


_QUALIFY_LATEST_SQL = "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY run_id DESC, row_no DESC) = 1"
_CURRENT_SIGNALS_SQL = f"""(
SELECT trans_num, flags.run_id AS flag_run_id, coalesce(rule_triggered, 0) AS rule_triggered,
    anomaly_score, fraud_probability
FROM (FROM past_flags {_QUALIFY_LATEST_SQL}) AS flags
LEFT JOIN (FROM past_anomaly_scores {_QUALIFY_LATEST_SQL}) USING (trans_num)
LEFT JOIN (FROM past_classifier_scores {_QUALIFY_LATEST_SQL}) USING (trans_num))"""

ASSESSMENT_UPSERT_SQL = (
    f"SELECT * EXCLUDE anomaly_signal FROM {sql.with_risk(_CURRENT_SIGNALS_SQL)}"
)


def handoff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions missing or duplicated in the result tables, with their join row counts."""
    return risk.reconcile_results(*inputs.results(spark, data_dir))


HANDOFF_RECONCILIATION_SQL = """
SELECT trans_num, coalesce(f, 0) AS flag_rows, coalesce(a, 0) AS anomaly_rows,
    coalesce(c, 0) AS classifier_rows,
    flag_rows * coalesce(a, 1) * coalesce(c, 1) AS integrated_rows,
    flag_rows * anomaly_rows * classifier_rows AS matched_rows
FROM (SELECT trans_num, count(*) AS f FROM past_flags GROUP BY 1)
FULL JOIN (SELECT trans_num, count(*) AS a FROM past_anomaly_scores GROUP BY 1) USING (trans_num)
FULL JOIN (SELECT trans_num, count(*) AS c FROM past_classifier_scores GROUP BY 1) USING (trans_num)
WHERE matched_rows <> 1"""


def positional_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's three result tables by row position and mark mismatched transactions."""
    return risk.align_by_position(*inputs.results(spark, data_dir))


_SELECT_ROW_POSITION_SQL = "SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_no) - 1 AS row_position"

POSITIONAL_ALIGNMENT_SQL = f"""
SELECT run_id, row_position, f.is_fraud, rule_triggered, anomaly,
    {sql.finite("anomaly_score")} AS anomaly_score, predicted_fraud,
    {sql.finite("fraud_probability")} AS fraud_probability,
    (f.trans_num = a.trans_num AND f.trans_num = c.trans_num) IS TRUE AS same_transaction
FROM ({_SELECT_ROW_POSITION_SQL} FROM past_flags) AS f
FULL JOIN ({_SELECT_ROW_POSITION_SQL} FROM past_anomaly_scores) AS a USING (run_id, row_position)
FULL JOIN ({_SELECT_ROW_POSITION_SQL} FROM past_classifier_scores) AS c USING (run_id, row_position)"""
