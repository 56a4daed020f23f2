"""Queries that build the report's chart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import charts
from tillwatch.operators.core.frames import union_all
from tillwatch.operators.evaluation import ANOMALY_MODEL, CLASSIFIER
from tillwatch.operators.risk import assess_risk
from tillwatch.operators.rules import check_rules
from tillwatch.plans.assessment import run_evaluation
from tillwatch.plans.chart_export import CHARTS, export_charts
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.queries.rules import rule_flags_sql
from tillwatch.session import map_concurrently, new_work_dir
from tillwatch.sources.outputs import Output, publish
from tillwatch.sources.tables import load_available_tables

_BOX_AGGREGATES = """count(value) AS row_count, max(q1) AS q1, median(value) AS median, max(q3) AS q3,
    min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers"""
_IQR_FENCE_COLUMNS = """*, quantile_cont(value, 0.25) OVER box AS q1,
    quantile_cont(value, 0.75) OVER box AS q3,
    value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside"""
_SCORE_PAIRS = "past_anomaly_scores JOIN past_classifier_scores USING (trans_num)"


def chart_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the chart tables and return an index of the tables written."""
    paths = inputs.paths(
        data_dir, "transactions", "accounts", *inputs.PAST_RESULT_ROLES
    )
    folder = new_work_dir(spark, "charts")
    chart_names = CHARTS.keys() - {"confusion_matrix_rf"}
    return export_charts(
        load_available_tables(spark, paths), folder, wanted=chart_names
    ).table()


def charts_from_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart values built separately from the evaluation report and each model's scores."""
    folder, (flags, *scores) = new_work_dir(spark, "charts"), inputs.results(
        spark, data_dir
    )
    predictions = dict(zip(("anomaly", "classifier"), scores, strict=True))

    def export_source_charts(source: str) -> DataFrame:
        if source == "evaluation":
            paths = {
                source: run_evaluation(flags, *scores, f"{folder}/{source}").report_path
            }
        else:
            paths = {f"{source}_scores": f"{folder}/{source}"}
            with publish(spark, f"{folder}/{source}") as output:
                output.write_table(predictions[source])
        exported = export_charts(
            load_available_tables(spark, paths), f"{folder}/{source}_charts"
        )
        return union_all(
            _unpivot_chart_table(exported, name).select(
                F.lit(source).alias("source"),
                F.lit(name).alias("chart_table"),
                "item",
                "value",
            )
            for name in exported.report()
        )

    return union_all(
        map_concurrently(spark, export_source_charts, ["evaluation", *predictions])
    )


def _unpivot_chart_table(exported: Output, name: str) -> DataFrame:
    """Convert a chart table to long format, with one `item` label and `value` per row."""
    table = exported.table(name)
    if "row_count" in table.columns:
        table = table.drop("series", "model", "bin_start", "bin_end")
    else:
        table = table.unpivot("model", None, "measure", "value")
    *key_columns, value_column = table.columns
    item = F.concat_ws("/", *(F.col(column).cast("string") for column in key_columns))
    return table.select(
        item.alias("item"), F.col(value_column).cast("double").alias("value")
    )


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount and log amount, with 30 equal-width bins each."""
    return charts.amount_bins(inputs.transactions(spark, data_dir))


AMOUNT_HISTOGRAMS_SQL = sql.histograms(
    f"""
SELECT 'amount' AS series, 30 AS bins, {sql.AMOUNT} AS value FROM card_transactions
UNION ALL SELECT 'log_amount', 30, ln(1 + amt) FROM card_transactions WHERE {sql.AMOUNT} > 0"""
)


def amount_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed density curve for the amount histogram."""
    return charts.amount_density(inputs.transactions(spark, data_dir))


def histogram_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram density curves for log amount, distance, both model scores and risk."""
    transactions, accounts = inputs.history(spark, data_dir)
    flags, *scores = inputs.results(spark, data_dir)
    checked = check_rules(transactions, accounts)
    assessed = assess_risk(flags, *scores)
    return charts.histogram_densities(transactions, checked, *scores, assessed)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all amounts: quartiles, whiskers and outlier count."""
    return charts.amount_box(inputs.transactions(spark, data_dir))


AMOUNT_BOX_STATS_SQL = f"""
SELECT {_BOX_AGGREGATES}
FROM (SELECT {_IQR_FENCE_COLUMNS} FROM (SELECT {sql.AMOUNT} AS value FROM card_transactions)
      WINDOW box AS ())"""


def amount_box_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for transaction amounts, grouped by triggered rule."""
    return charts.amount_boxes_by_rule(inputs.flags(spark, data_dir))


AMOUNT_BOX_BY_RULE_SQL = f"""
WITH caught AS (
    SELECT amt AS value,
        unnest(regexp_extract_all(rule_flags, 'RULE_VIOLATION:([A-Z_]+)', 1)) AS rule_type
    FROM past_flags WHERE isfinite(amt)
)
SELECT rule_type, {_BOX_AGGREGATES}
FROM (SELECT {_IQR_FENCE_COLUMNS} FROM caught WINDOW box AS (PARTITION BY rule_type)) GROUP BY rule_type"""


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day, by weekday and by date."""
    return charts.activity_by_time(inputs.transactions(spark, data_dir))


TIME_PATTERNS_SQL = f"""
WITH times AS (SELECT trans_ts FROM {sql.PURCHASES} WHERE trans_ts IS NOT NULL)
SELECT 'hour' AS series, printf('%02d', range) AS bucket, count(trans_ts) AS transactions
FROM range(24) LEFT JOIN times ON hour(trans_ts) = range GROUP BY range
UNION ALL SELECT 'weekday', name, count(trans_ts)
    FROM unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekdays(name)
    LEFT JOIN times ON strftime(trans_ts, '%a') = name GROUP BY name
UNION ALL SELECT 'date', trans_ts::DATE::VARCHAR, count(*) FROM times GROUP BY 2
    QUALIFY count(*) OVER () > 1"""


def trigger_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of transactions that triggered a rule, by hour of day."""
    return charts.hourly_trigger_rates(inputs.flags(spark, data_dir))


TRIGGER_RATE_BY_HOUR_SQL = f"""
SELECT hour({sql.parse_purchase_time()})::INT AS hour, count(*) AS transactions,
    count(*) FILTER (rule_triggered = 1) AS triggered,
    100 * triggered / transactions AS triggered_pct
FROM past_flags WHERE hour IS NOT NULL GROUP BY 1"""


def distance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of distance from home, overall and split by `rule_triggered`."""
    return charts.distance_bins(check_rules(*inputs.history(spark, data_dir)))


DISTANCE_HISTOGRAMS_SQL = sql.histograms(f"""
SELECT unnest(['all', if(rule_triggered = 1, 'triggered', 'not_triggered')]) AS series,
    unnest([30, 20]) AS bins, value
FROM {sql.with_distance(rule_flags_sql(), "value", "lat", "long")}""")


def amount_distance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of amount versus distance from home."""
    return charts.amount_by_distance(inputs.transactions(spark, data_dir))


AMOUNT_DISTANCE_GRID_SQL = f"""
SELECT (range // 30)::INT AS distance_bin, (range % 30)::INT AS amount_bin, count(cell) AS row_count
FROM range(900) LEFT JOIN (
    SELECT 30 * {sql.bin_index("km")} + {sql.bin_index("amt")} AS cell
    FROM {sql.with_distance("card_transactions", "km", "lat", "long")}
    WHERE km IS NOT NULL AND isfinite(amt)
) ON cell = range GROUP BY range"""


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin anomaly scores, fraud probabilities and risk scores into 30 equal-width bins each."""
    flags, *scores = inputs.results(spark, data_dir)
    return charts.score_bins(*scores, assess_risk(flags, *scores))


SCORE_HISTOGRAMS_SQL = sql.histograms(f"""
SELECT 'anomaly_score' AS series, 30 AS bins, {sql.finite("anomaly_score")} AS value
FROM past_anomaly_scores
UNION ALL SELECT 'fraud_probability', 30, {sql.finite("fraud_probability")}
    FROM past_classifier_scores
UNION ALL SELECT 'risk_score', 30, risk_score FROM {sql.RISK_ASSESSMENTS}""")


def score_amount_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of each model's score versus amount, split by predicted label."""
    return charts.amount_by_score(*inputs.scores(spark, data_dir))


SCORE_AMOUNT_GRIDS_SQL = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT model, {sql.bin_index("score", window="(PARTITION BY model)")} AS score_bin,
        {sql.bin_index("amt", window="(PARTITION BY model)")} AS amount_bin,
        if(verdict = 1, 1, 0) AS predicted
    FROM (
        SELECT 'pca_isolation_forest' AS model, anomaly_score AS score, anomaly AS verdict, amt
        FROM past_anomaly_scores
        UNION ALL SELECT 'random_forest', fraud_probability, predicted_fraud, amt
        FROM past_classifier_scores)
    WHERE isfinite(score) AND isfinite(amt))
GROUP BY ALL"""


def model_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of the two models' scores, split by whether their predictions agree."""
    return charts.build_score_grid(
        charts.join_model_scores(*inputs.scores(spark, data_dir))
    )


MODEL_SCORE_GRID_SQL = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT {sql.bin_index("anomaly_score")} AS anomaly_bin,
        {sql.bin_index("fraud_probability")} AS probability_bin,
        (anomaly = predicted_fraud) IS TRUE AS models_agree
    FROM {_SCORE_PAIRS} WHERE isfinite(anomaly_score) AND isfinite(fraud_probability))
GROUP BY ALL"""


def risk_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,000 points per risk level for the scatter plot of risk versus amount."""
    return charts.risk_scatter(assess_risk(*inputs.results(spark, data_dir)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the predictions of the anomaly model and the classifier."""
    return charts.verdict_crosstab(
        charts.join_model_scores(*inputs.scores(spark, data_dir))
    )


MODEL_AGREEMENT_SQL = f"""
WITH counts AS (
    SELECT anomaly, predicted_fraud, count(*) AS pairs FROM {_SCORE_PAIRS}
    WHERE anomaly IS NOT NULL AND predicted_fraud IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT DISTINCT anomaly, unnest(list(predicted_fraud) OVER ()) AS predicted_fraud FROM counts
)
SELECT anomaly, predicted_fraud, coalesce(pairs, 0) AS pairs
FROM cells LEFT JOIN counts USING (anomaly, predicted_fraud)"""


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions on which the two models disagree, with both scores."""
    return charts.disagreements(
        charts.join_model_scores(*inputs.scores(spark, data_dir))
    )


MODEL_DISAGREEMENTS_SQL = f"""
SELECT trans_num, past_anomaly_scores.is_fraud,
    anomaly, {sql.finite("anomaly_score")} AS anomaly_score,
    predicted_fraud, {sql.finite("fraud_probability")} AS fraud_probability
FROM {_SCORE_PAIRS} WHERE (anomaly = predicted_fraud) IS NOT TRUE"""


def top_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most anomalous transactions and the five with the highest fraud probability."""
    anomaly_scores, classifier_scores = inputs.scores(spark, data_dir)
    top_anomalies = charts.get_top_anomalies(anomaly_scores)
    top_fraud_predictions = charts.get_top_fraud_predictions(classifier_scores)
    return top_anomalies.select(F.lit(ANOMALY_MODEL).alias("model"), "*").unionByName(
        top_fraud_predictions.withColumn("model", F.lit(CLASSIFIER))
    )


TOP_SCORED_TRANSACTIONS_SQL = f"""
SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY rank, trans_num, run_id, row_no))::INT AS place,
    trans_num, trans_date_trans_time, merchant, {sql.AMOUNT} AS amt, is_fraud, score
FROM (
    SELECT *, 'pca_isolation_forest' AS model, anomaly_score AS score, anomaly_score AS rank
    FROM past_anomaly_scores
    UNION ALL BY NAME
    SELECT *, 'random_forest' AS model, fraud_probability AS score, -fraud_probability AS rank
    FROM past_classifier_scores)
WHERE isfinite(score) QUALIFY place <= 5"""
