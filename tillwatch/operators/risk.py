"""Combine rule flags and both models' scores into a risk assessment, and summarize it.

The three result tables are joined on `trans_num`. Duplicate join keys in any table yield one row
per combination; `reconcile_results` reports the affected transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null, finite_or_default, percent
from tillwatch.functions.risk import risk_level, risk_score
from tillwatch.functions.text import null_if_empty
from tillwatch.functions.times import TIME_COLUMN
from tillwatch.operators.core.frames import existing_columns, require_columns, union_all
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.core.quantiles import mean, quartiles, rank_values
from tillwatch.operators.core.ranking import top_per_group
from tillwatch.settings import RiskSettings

FLAG_RESULTS = ("is_fraud", "rule_triggered")
ANOMALY_RESULTS = ("anomaly", "anomaly_score")
CLASSIFIER_RESULTS = ("predicted_fraud", "fraud_probability")
SCORE_TABLES = {
    "anomaly_scores": ANOMALY_RESULTS,
    "classifier_scores": CLASSIFIER_RESULTS,
}
RESULTS = {
    "flag": FLAG_RESULTS,
    "anomaly": ANOMALY_RESULTS,
    "classifier": CLASSIFIER_RESULTS,
}

ASSESSMENT_COLUMNS = (
    "trans_num",
    TIME_COLUMN,
    "amt",
    "merchant",
    "category",
    "is_fraud",
    "flag_names",
    "rule_flags",
    "rule_triggered",
    *ANOMALY_RESULTS,
    *CLASSIFIER_RESULTS,
    "risk_score",
    "risk_level",
)


def join_results(
    flags: DataFrame, anomaly_scores: DataFrame, classifier_scores: DataFrame, how: str
) -> DataFrame:
    """Join both models' predictions and scores to the flags, using a `left` or `inner` join.

    `scored_by_both` is true if both score tables have a matching row, even one with null results.
    """
    require_columns(flags, ["trans_num", *FLAG_RESULTS], "flags")
    require_columns(anomaly_scores, ["trans_num", *ANOMALY_RESULTS], "anomaly scores")
    require_columns(
        classifier_scores, ["trans_num", *CLASSIFIER_RESULTS], "classifier scores"
    )
    anomalies = anomaly_scores.select(
        "trans_num", *ANOMALY_RESULTS, F.lit(1).alias("_one")
    )
    classified = classifier_scores.select(
        "trans_num", *CLASSIFIER_RESULTS, F.lit(1).alias("_two")
    )
    joined = flags.join(anomalies, "trans_num", how).join(classified, "trans_num", how)
    matched_both = F.col("_one").isNotNull() & F.col("_two").isNotNull()
    return joined.withColumn("scored_by_both", matched_both).drop("_one", "_two")


def with_risk(signals: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """Add `risk_score` and `risk_level`, filling null or non-finite model results with 0."""
    prediction_cols = existing_columns(signals, ["anomaly", "predicted_fraud"])
    filled = {name: finite_or_default(name, 0).cast("int") for name in prediction_cols}
    filled |= {
        name: finite_or_default(name, 0.0)
        for name in ("anomaly_score", "fraud_probability")
    }
    scored = signals.withColumns(filled | {"risk_score": risk_score(settings)})
    return scored.withColumn("risk_level", risk_level("risk_score", settings))


def assess_risk(
    flags: DataFrame,
    anomaly_scores: DataFrame,
    classifier_scores: DataFrame,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Add model scores and risk columns to every flag row, keeping unscored transactions."""
    return with_risk(
        join_results(flags, anomaly_scores, classifier_scores, "left"), settings
    )


def drop_unscored(
    assessed: DataFrame, anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Filter a stored assessment to the transactions present in both score tables."""
    for scores in (anomaly_scores, classifier_scores):
        assessed = assessed.join(scores.select("trans_num"), "trans_num", "left_semi")
    return assessed


def select_assessment_columns(assessed: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the published columns, replacing non-finite amounts and empty flags with null."""
    cleaned = {"amt": finite_or_null("amt"), "rule_flags": null_if_empty("rule_flags")}
    output_cols = existing_columns(assessed, [*leading_cols, *ASSESSMENT_COLUMNS])
    return assessed.select(
        *[cleaned.get(name, F.col(name)).alias(name) for name in output_cols]
    )


def describe_risk(assessed: DataFrame) -> DataFrame:
    """Compute count, share, mean, stddev, range and exact quartiles per risk level and overall."""
    groups = F.explode(F.array("risk_level", F.lit("All"))).alias("risk_level")
    ranked = rank_values(
        assessed.select(groups, "risk_score"), ["risk_level"], "risk_score"
    )
    value, frequency = F.col("value"), F.col("copies")
    deviation = value - F.col("value_sum") / F.col("total")
    variance = F.try_divide(
        F.sum(frequency * F.pow(deviation, 2)), F.sum(frequency) - 1
    )
    stats = ranked.groupBy("risk_level").agg(
        F.sum(frequency).alias("row_count"),
        mean().alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min(value).alias("min"),
        *quartiles(),
        F.max(value).alias("max"),
    )
    total_rows = F.max("row_count").over(Window.partitionBy())
    share = percent("row_count", total_rows).alias("share_pct")
    return stats.select("risk_level", "row_count", share, *stats.columns[2:])


def build_review_queue(
    assessed: DataFrame, top_n: int = 5, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return each account's `top_n` riskiest transactions, deduplicated by highest risk score."""
    deduplicated = (
        assessed.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "trans_num")
        .agg(F.max("risk_score").alias("risk_score"))
    )
    queue = top_per_group(
        deduplicated, ["account_id"], [F.desc("risk_score"), "trans_num"], top_n
    )
    level = risk_level("risk_score", settings).alias("risk_level")
    return queue.select("account_id", "place", "trans_num", "risk_score", level)


def reconcile_results(
    flags: DataFrame, anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Find transactions missing or duplicated in any result table, with their joined row counts."""
    counts = [
        F.count_if(F.col("source") == source).alias(f"{source}_rows")
        for source in RESULTS
    ]
    flag, anomaly, classifier = (F.col(f"{source}_rows") for source in RESULTS)
    left_join_count = (
        flag * F.greatest(anomaly, F.lit(1)) * F.greatest(classifier, F.lit(1))
    )
    return (
        _union_results(flags, anomaly_scores, classifier_scores, ["trans_num"])
        .groupBy("trans_num")
        .agg(*counts)
        .where((flag != 1) | (anomaly != 1) | (classifier != 1))
        .withColumn("integrated_rows", left_join_count)
        .withColumn("matched_rows", flag * anomaly * classifier)
    )


def align_by_position(
    flags: DataFrame, anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Align the rows of each `run_id` by position in `row_no` order, ignoring the join key.

    This is the fallback for result files without `trans_num`. If the files do have it,
    `same_transaction` indicates whether the aligned rows belong to the same transaction.
    """
    unioned = _union_results(
        flags, anomaly_scores, classifier_scores, ["trans_num", "run_id", "row_no"]
    )
    ordered = order_within(unioned, ["run_id", "source"], ["row_no"])
    result_aggs = [
        F.max(
            finite_or_null(name) if dict(unioned.dtypes)[name] == "double" else name
        ).alias(name)
        for columns in RESULTS.values()
        for name in columns
    ]
    return (
        ordered.with_position("row_position", first=0)
        .rows()
        .groupBy("run_id", "row_position")
        .agg(*result_aggs, _is_same_transaction(unioned).alias("same_transaction"))
    )


def _is_same_transaction(unioned: DataFrame) -> Column:
    if "trans_num" not in unioned.columns:
        return F.lit(False)
    return (F.count("trans_num") == len(RESULTS)) & (
        F.min("trans_num") == F.max("trans_num")
    )


def _union_results(
    flags: DataFrame,
    anomaly_scores: DataFrame,
    classifier_scores: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Union the key and result columns of all three tables, tagging each row with its `source`."""
    tables = zip(
        RESULTS.items(), (flags, anomaly_scores, classifier_scores), strict=True
    )
    return union_all(
        table.select(
            F.lit(source).alias("source"), *existing_columns(table, keys), *result_cols
        )
        for (source, result_cols), table in tables
    )
