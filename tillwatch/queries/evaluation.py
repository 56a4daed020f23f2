"""Queries that evaluate and tune the detectors using the stored results of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import calibration, evaluation
from tillwatch.operators.charts import compare_performance
from tillwatch.plans.assessment import (
    run_evaluation,
    run_integration,
    run_stored_evaluation,
)
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.session import new_work_dir
from tillwatch.settings import RiskSettings
from tillwatch.sources.tables import load_table

_SCORED_MODELS = "'pca_isolation_forest', 'random_forest', 'integrated_score'"
_PREDICTIONS = f"""(
SELECT is_fraud, category, unnest(['rules', {_SCORED_MODELS}]) AS model,
    unnest([rule_triggered = 1, anomaly = 1, predicted_fraud = 1, risk_level = 'High']) AS alert,
    unnest([NULL, 0 - anomaly_score, fraud_probability, floor(10000 * risk_score + 0.5) / 10000])
        AS score
FROM {sql.LABELLED_RESULTS})"""
_CURVE_POINTS = f"""(
SELECT model, row_number() OVER downward AS point, score AS threshold,
    (sum(sum(is_fraud)) OVER downward)::BIGINT AS tp,
    (sum(sum(1 - is_fraud)) OVER downward)::BIGINT AS fp,
    (sum(sum(is_fraud)) OVER (PARTITION BY model))::BIGINT - tp AS fn
FROM {_PREDICTIONS} WHERE score IS NOT NULL GROUP BY model, score
WINDOW downward AS (PARTITION BY model ORDER BY score DESC))"""


def _load_labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.build_labelled_results(*inputs.results(spark, data_dir))


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curves for both models and the integrated score."""
    return evaluation.curves(_load_labelled_results(spark, data_dir))


PRECISION_RECALL_CURVES_SQL = f"""
SELECT model, point, threshold, tp, fp, tp / (tp + fp) AS precision,
    if(tp + fn = 0, 1, tp / (tp + fn)) AS recall
FROM {_CURVE_POINTS}
UNION ALL SELECT unnest([{_SCORED_MODELS}]), 0, NULL, 0, 0, 1, 0"""


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules, both models and the integrated score, and write the report."""
    work_dir = new_work_dir(spark, "evaluation")
    return run_evaluation(*inputs.results(spark, data_dir), work_dir).table()


EVALUATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT model, {sql.confusion_counts("alert")}
    FROM (SELECT unnest(['rules', {_SCORED_MODELS}]) AS model) LEFT JOIN {_PREDICTIONS} USING (model)
    GROUP BY model
), areas AS (
    SELECT model, sum(strip) AS auprc FROM (
        SELECT model,
            (recall - lag(recall) OVER curve) * (precision + lag(precision) OVER curve) / 2 AS strip
        FROM ({PRECISION_RECALL_CURVES_SQL}) WINDOW curve AS (PARTITION BY model ORDER BY point))
    GROUP BY model
)
SELECT counts.*, {sql.safe_divide("tn + tp", "tn + fp + fn + tp")} AS accuracy,
    {sql.PRECISION_RECALL}, {sql.F1_SCORE}, auprc
FROM counts LEFT JOIN areas USING (model)"""


def stored_assessment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an assessment weighted towards the classifier, then read it back and evaluate it."""
    work_dir = new_work_dir(spark, "evaluation")
    results = inputs.results(spark, data_dir)
    weights = RiskSettings(rule_weight=0.2, anomaly_weight=0.2, classifier_weight=0.6)
    run_integration(*results, f"{work_dir}/assessment", weights)
    stored_assessment = load_table(spark, f"{work_dir}/assessment")
    return run_stored_evaluation(
        *results, stored_assessment, f"{work_dir}/evaluation"
    ).table()


def performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision, recall, F1 and AUPRC across the four detectors."""
    return compare_performance(
        evaluation.evaluate_results(_load_labelled_results(spark, data_dir))
    )


PERFORMANCE_COMPARISON_SQL = f"""
SELECT model, precision, recall, f1_score, coalesce(auprc, 0) AS auprc
FROM ({EVALUATION_REPORT_SQL})"""


def best_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each score."""
    return evaluation.find_best_thresholds(_load_labelled_results(spark, data_dir))


BEST_SCORE_THRESHOLDS_SQL = f"""
SELECT model, threshold, tp, fp, fn, {sql.F1_SCORE} FROM {_CURVE_POINTS}
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1_score DESC, threshold DESC) = 1"""


def evaluation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's classification metrics per merchant category."""
    return evaluation.evaluate_by_category(_load_labelled_results(spark, data_dir))


EVALUATION_BY_CATEGORY_SQL = f"""
SELECT *, {sql.PRECISION_RECALL}, {sql.F1_SCORE}
FROM (SELECT model, coalesce(category, '(none)') AS category, {sql.confusion_counts("alert")}
      FROM {_PREDICTIONS} GROUP BY 1, 2)"""


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fraud caught by each combination of the three detectors, or missed by all."""
    return evaluation.compute_alert_overlap(_load_labelled_results(spark, data_dir))


DETECTOR_OVERLAP_SQL = f"""
SELECT code & 4 > 0 AS by_rules, code & 2 > 0 AS by_anomaly, code & 1 > 0 AS by_classifier,
    count(is_fraud) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    coalesce(sum({sql.AMOUNT}) FILTER (is_fraud = 1), 0) AS fraud_amt
FROM range(8) AS combinations(code) LEFT JOIN {sql.LABELLED_RESULTS}
    ON code = if(rule_triggered = 1, 4, 0) + if(anomaly = 1, 2, 0) + if(predicted_fraud = 1, 1, 0)
GROUP BY code"""


def detector_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's alert rate and accuracy per run."""
    return evaluation.compute_alert_rates_per_run(*inputs.results(spark, data_dir))


DETECTOR_ALERT_RATES_SQL = """
SELECT detector, run_id, count(*) AS transactions, count(*) FILTER (verdict = 1) AS alerts,
    100 * alerts / transactions AS alert_pct,
    avg((if(verdict = 1, 1, 0) = is_fraud)::INT) FILTER (is_fraud IN (0, 1)) AS accuracy
FROM (
    SELECT 'rules' AS detector, run_id, is_fraud, rule_triggered AS verdict FROM past_flags
    UNION ALL SELECT 'pca_isolation_forest', run_id, is_fraud, anomaly FROM past_anomaly_scores
    UNION ALL SELECT 'random_forest', run_id, is_fraud, predicted_fraud FROM past_classifier_scores)
GROUP BY detector, run_id"""


def risk_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the three risk weights in steps of 0.1, ranked by F1 of the High risk level."""
    return calibration.search_weights(_load_labelled_results(spark, data_dir))


RISK_WEIGHT_SEARCH_SQL = f"""
WITH mixes AS (
    SELECT rule_tenths, unnest(range(11 - rule_tenths))::INT AS anomaly_tenths
    FROM (SELECT unnest(range(11))::INT AS rule_tenths)
), verdicts AS (
    SELECT mixes.*, 10 - rule_tenths - anomaly_tenths AS classifier_tenths, is_fraud,
        rule_tenths * coalesce(rule_triggered, 0) + anomaly_tenths * anomaly_signal
            + classifier_tenths * fraud_probability >= 7 - 1e-9 AS alert
    FROM mixes LEFT JOIN (SELECT *, unnest(range(11)) AS rule_tenths FROM {sql.LABELLED_RESULTS})
        USING (rule_tenths)
)
SELECT rule_tenths, anomaly_tenths, classifier_tenths, tp, fp, fn, {sql.F1_SCORE},
    (row_number() OVER (ORDER BY f1_score DESC, rule_tenths, anomaly_tenths))::INT AS place
FROM (SELECT rule_tenths, anomaly_tenths, classifier_tenths, {sql.confusion_counts("alert")}
      FROM verdicts GROUP BY ALL)"""


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weight of each risk signal on the labelled results."""
    return calibration.fit_weights(_load_labelled_results(spark, data_dir))


def anomaly_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that gives the target contamination rate for each past run."""
    return calibration.recalibrate_runs(
        inputs.table(spark, data_dir, "past_anomaly_scores")
    )


ANOMALY_RECALIBRATION_SQL = """
WITH runs AS (
    SELECT run_id, list(anomaly_score ORDER BY anomaly_score) AS scores, count(*) AS n,
        if(n < 50, n, 20) AS parts, (n - 1) // parts AS whole, (n - 1) % parts AS rest,
        scores[whole + 1] AS below, if(rest = 0, below, scores[whole + 2]) AS above
    FROM past_anomaly_scores WHERE isfinite(anomaly_score) GROUP BY run_id
)
SELECT run_id, n AS scored_rows, 1 / parts AS contamination,
    below + (above - below) * rest / parts AS score_offset,
    len([score FOR score IN scores IF score < 0]) AS anomalies_before,
    len([score FOR score IN scores IF score < above]) AS anomalies_after
FROM runs"""
