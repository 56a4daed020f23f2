"""Validate and tune detector settings against observed data."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import TillwatchError
from tillwatch.functions.numeric import finite_or_null, indicator
from tillwatch.functions.risk import risk_signals
from tillwatch.operators.core.frames import create_local_dataframe, named
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.core.quantiles import rank_values, value_at
from tillwatch.operators.core.ranking import top_rows
from tillwatch.operators.evaluation import classification_metrics
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import AnomalySettings, RiskSettings

TERMS = ("intercept", "rule", "anomaly", "classifier")

_NUM_WEIGHT_COMBINATIONS = 66
_THRESHOLD_TOLERANCE = 1e-9
_MAX_NEWTON_PASSES = 200
_NEWTON_TOLERANCE = 1e-4


def search_weights(
    results: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Grid search the three risk weights in steps of 0.1, ranking by F1 at the High risk level."""
    weight_cols = ["rule_tenths", "anomaly_tenths", "classifier_tenths"]
    risk_score = sum(F.col(f"{signal}_tenths") * F.col(signal) for signal in TERMS[1:])
    is_alert = indicator(risk_score >= 10 * settings.high_from - _THRESHOLD_TOLERANCE)
    counts = _count_by_signals(results)
    # A zero-count placeholder keeps every weight combination in the result when the input is empty.
    placeholder_df = create_local_dataframe(
        results.sparkSession, [[0] * len(counts.columns)], counts.schema.toDDL()
    )
    metrics_df = (
        counts.unionByName(placeholder_df)
        .withColumn("rule_tenths", F.explode(F.sequence(F.lit(0), F.lit(10))))
        .withColumn(
            "anomaly_tenths", F.explode(F.sequence(F.lit(0), 10 - F.col("rule_tenths")))
        )
        .withColumn(
            "classifier_tenths", 10 - F.col("rule_tenths") - F.col("anomaly_tenths")
        )
        .groupBy(*weight_cols)
        .agg(
            F.sum(is_alert * F.col("fraud")).alias("tp"),
            F.sum(is_alert * (F.col("rows") - F.col("fraud"))).alias("fp"),
            F.sum((1 - is_alert) * F.col("fraud")).alias("fn"),
        )
        .withColumn("f1_score", classification_metrics()["f1_score"])
    )
    return top_rows(
        metrics_df, [F.desc("f1_score"), *weight_cols], _NUM_WEIGHT_COMBINATIONS
    )


def fit_weights(results: DataFrame, l2_penalty: float = 1e-4) -> DataFrame:
    """Fit a logistic regression of the label on the three risk signals.

    The loss is the mean log loss plus `l2_penalty` times the sum of squared coefficients. The
    intercept is also regularized, which Spark ML does not support, so a minimum exists even with
    one class. Each Newton iteration runs one aggregation; a step that increases the loss is halved.
    """
    signal_counts = checkpoint_dataframe(
        _count_by_signals(results).withColumn("intercept", F.lit(1.0))
    )
    coefficients = np.zeros(len(TERMS))
    best_loss, step = _compute_newton_step(signal_counts, coefficients, l2_penalty)
    for _ in range(_MAX_NEWTON_PASSES):
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            coefficient_rows = zip(TERMS, (coefficients + step).tolist(), strict=True)
            return create_local_dataframe(
                results.sparkSession,
                coefficient_rows,
                "term string, coefficient double",
            )
        loss, next_step = _compute_newton_step(
            signal_counts, coefficients + step, l2_penalty
        )
        if loss <= best_loss:
            coefficients = coefficients + step
            best_loss = loss
            step = next_step
        else:
            step = step / 2
    raise TillwatchError("the risk weights did not converge")


def recalibrate_runs(
    anomaly_scores: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Compute the score threshold that would have given each run the target contamination rate.

    A threshold far from 0 indicates that the run was scored by a stale model.
    """
    contamination = Fraction(str(settings.contamination))
    value = F.col("value")
    frequency = F.col("copies")
    total = F.col("total")
    is_small = total < settings.small_input_rows
    position = F.when(is_small, (total - 1) / total).otherwise(
        (total - 1) * contamination.numerator / contamination.denominator
    )
    # A value is below the threshold exactly when its last occurrence precedes the upper
    # interpolation index.
    is_below_threshold = F.col("up_to") <= F.ceil(position)
    return (
        rank_values(anomaly_scores, ["run_id"], finite_or_null("anomaly_score"))
        .groupBy("run_id")
        .agg(
            F.sum(frequency).alias("scored_rows"),
            F.max(F.when(is_small, 1 / total).otherwise(float(contamination))).alias(
                "contamination"
            ),
            value_at(position).alias("score_offset"),
            F.sum(frequency * indicator(value < 0)).alias("anomalies_before"),
            F.sum(frequency * indicator(is_below_threshold)).alias("anomalies_after"),
        )
    )


def measure_drift(
    history: DataFrame,
    recent: DataFrame,
    features: Sequence[str] = AnomalySettings().features,
) -> DataFrame:
    """Compare each feature across two datasets by count, median and Kolmogorov-Smirnov distance."""
    datasets = {"history": history, "new": recent}
    history_values, new_values = (
        df.select(
            F.lit(side).alias("side"),
            *named({name: finite_or_null(name) for name in features}),
        )
        for side, df in datasets.items()
    )
    counts = (
        history_values.unionByName(new_values)
        .unpivot("side", list(features), "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in datasets])
    )
    ranked = order_within(counts, ["feature"], ["value"]).with_sums(
        {f"{side}_up_to": side for side in datasets},
        totals={f"{side}_total": side for side in datasets},
    )
    history_cdf, new_cdf = (
        F.try_divide(f"{side}_up_to", f"{side}_total") for side in datasets
    )
    row_counts = {f"{side}_rows": F.sum(side) for side in datasets}
    medians = {
        f"{side}_median": F.when(
            F.sum(side) > 0,
            value_at((F.col(f"{side}_total") - 1) / 2, up_to=f"{side}_up_to"),
        )
        for side in datasets
    }
    ks_distance = F.max(F.abs(history_cdf - new_cdf)).alias("max_share_gap")
    drift_df = (
        ranked.rows().groupBy("feature").agg(*named(row_counts | medians), ks_distance)
    )
    features_df = create_local_dataframe(
        history.sparkSession, zip(features), "feature string"
    )
    return features_df.join(drift_df, "feature", "left").fillna(0, list(row_counts))


def _count_by_signals(results: DataFrame) -> DataFrame:
    """Count labelled rows and fraud cases for each distinct combination of risk signals."""
    return results.groupBy(*named(risk_signals())).agg(
        F.count("*").alias("rows"), F.sum("is_fraud").alias("fraud")
    )


def _compute_newton_step(
    signal_counts: DataFrame, coefficients: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    """Return the regularized loss and the Newton step at `coefficients`."""
    pairs = list(combinations_with_replacement(range(len(TERMS)), 2))
    sum_exprs = [
        "rows * (greatest(z, 0) + log1p(exp(-abs(z)))) - fraud * z",
        *(f"(rows * p - fraud) * {term}" for term in TERMS),
        *(f"rows * p * (1 - p) * {TERMS[i]} * {TERMS[j]}" for i, j in pairs),
    ]
    logit_expr = " + ".join(
        f"{value!r}D * {term}" for value, term in zip(coefficients.tolist(), TERMS)
    )
    means = (
        signal_counts.selectExpr("*", f"{logit_expr} AS z", "1 / (1 + exp(-z)) AS p")
        .selectExpr(*(f"coalesce(sum({expr}) / sum(rows), 0)" for expr in sum_exprs))
        .first()
    )
    gradient = np.array(means[1 : 1 + len(TERMS)]) + 2 * l2_penalty * coefficients
    hessian = np.zeros((len(TERMS), len(TERMS)))
    for (i, j), mean in zip(pairs, means[1 + len(TERMS) :], strict=True):
        hessian[i, j] = hessian[j, i] = mean
    step = -np.linalg.solve(hessian + 2 * l2_penalty * np.eye(len(TERMS)), gradient)
    return means[0] + l2_penalty * float(coefficients @ coefficients), step
