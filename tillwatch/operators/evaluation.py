"""Evaluate detectors against the fraud labels.

Most functions use long-format predictions: one row per labelled transaction and detector, with
the columns `model`, `is_fraud` (0 or 1), `alert` (boolean) and `score` (higher is more
suspicious; null for a detector that produces no score).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import (
    finite_or_default,
    indicator,
    is_labelled,
    is_one,
    percent,
    safe_divide,
)
from tillwatch.functions.risk import HIGH, rounded_risk_score
from tillwatch.operators.core.frames import (
    create_local_dataframe,
    named,
    union_all,
    fill_missing_counts,
)
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.core.ranking import top_per_group
from tillwatch.operators.risk import join_results, with_risk
from tillwatch.settings import RiskSettings

# Detector names used in reports.
RULES = "rules"
ANOMALY_MODEL = "pca_isolation_forest"
CLASSIFIER = "random_forest"
INTEGRATED = "integrated_score"

SCORED_MODELS = (ANOMALY_MODEL, CLASSIFIER, INTEGRATED)
MODELS = (RULES, *SCORED_MODELS)
PREDICTION_COLUMNS = {
    RULES: "rule_triggered",
    ANOMALY_MODEL: "anomaly",
    CLASSIFIER: "predicted_fraud",
}
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def build_labelled_results(
    flags: DataFrame,
    anomaly_scores: DataFrame,
    classifier_scores: DataFrame,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Return the labelled transactions present in all three result tables, with risk columns."""
    matched = join_results(flags, anomaly_scores, classifier_scores, "inner")
    return with_risk(matched.where(is_labelled()), settings)


def unpivot_detector_predictions(
    results: DataFrame, models: Sequence[str] = MODELS, keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot labelled, risk-scored results into one row per transaction and detector."""
    alerts = {model: is_one(column) for model, column in PREDICTION_COLUMNS.items()}
    alerts[INTEGRATED] = F.col("risk_level").eqNullSafe(HIGH)
    scores = {
        RULES: F.lit(None).cast("double"),
        ANOMALY_MODEL: 0.0 - F.col("anomaly_score"),
        CLASSIFIER: 0.0 + F.col("fraud_probability"),
        INTEGRATED: rounded_risk_score(),
    }
    prediction_structs = [
        F.struct(
            *named(
                {"model": F.lit(model), "alert": alerts[model], "score": scores[model]}
            )
        )
        for model in models
    ]
    return results.select(*keep, "is_fraud", F.inline(F.array(*prediction_structs)))


def normalize_classifier_predictions(
    predictions: DataFrame, model: Column
) -> DataFrame:
    """Convert a classifier's labelled, scored predictions to long format, tagged with `model`."""
    return predictions.where(
        is_labelled() & F.col("fraud_probability").isNotNull()
    ).select(
        model.alias("model"),
        "is_fraud",
        is_one("predicted_fraud").alias("alert"),
        F.col("fraud_probability").alias("score"),
    )


def confusion_counts(alert: Column) -> list[Column]:
    """Return aggregate expressions for `tn`, `fp`, `fn` and `tp` over labelled rows."""
    is_fraud = is_one("is_fraud")
    cells = (~is_fraud & ~alert, ~is_fraud & alert, is_fraud & ~alert, is_fraud & alert)
    return [
        F.count_if(cell).alias(name)
        for name, cell in zip(CONFUSION_COLUMNS, cells, strict=True)
    ]


def classification_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 expressions over confusion counts, 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def pr_curve_area() -> Column:
    """Return an aggregate expression for trapezoidal AUPRC, starting at recall 0, precision 1.

    Each input row is one threshold, with per-score counts `fraud` and `genuine` and cumulative
    counts `caught` (TP) and `false_alerts` (FP), so the previous point is derived by subtraction.
    If there are no fraud rows, recall is treated as 1 throughout, giving an area of 0.5.
    """
    tp = F.col("caught")
    alerts = F.col("caught") + F.col("false_alerts")
    fraud_count = F.col("fraud")
    row_count = F.col("fraud") + F.col("genuine")
    prev_precision = F.coalesce(
        F.try_divide(tp - fraud_count, alerts - row_count), F.lit(1.0)
    )
    area = F.sum(fraud_count * (tp / alerts + prev_precision) / 2)
    return F.coalesce(F.try_divide(area, F.sum(fraud_count)), F.lit(0.5))


def compute_model_metrics(
    predictions: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and AUPRC for each of `models`."""
    metrics = (
        _compute_threshold_counts(predictions)
        .groupBy("model")
        .agg(
            *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS],
            F.when(F.count("score") > 0, pr_curve_area()).alias("auprc"),
        )
    )
    expected_models = create_local_dataframe(
        predictions.sparkSession, zip(models), "model string"
    )
    row_count = sum(F.col(name) for name in CONFUSION_COLUMNS)
    accuracy = safe_divide(F.col("tn") + F.col("tp"), row_count).alias("accuracy")
    return (
        expected_models.join(metrics, "model", "left")
        .fillna(0, list(CONFUSION_COLUMNS))
        .select(
            "model",
            *CONFUSION_COLUMNS,
            accuracy,
            *named(classification_metrics()),
            "auprc",
        )
    )


def evaluate_results(results: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Evaluate the rules, both models and the integrated score on labelled, risk-scored rows."""
    return compute_model_metrics(unpivot_detector_predictions(results, models), models)


def curves(results: DataFrame) -> DataFrame:
    """Return each scored model's full precision-recall curve, one point per distinct score."""
    counts = _compute_threshold_counts(
        unpivot_detector_predictions(results, SCORED_MODELS)
    )
    tp, fp = F.col("caught"), F.col("false_alerts")
    points = counts.select(
        "model",
        "point",
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.coalesce(F.try_divide(tp, "all_fraud"), F.lit(1.0)).alias("recall"),
    )
    start_points = create_local_dataframe(
        results.sparkSession,
        [(model, 0, None, 0, 0, 1.0, 0.0) for model in SCORED_MODELS],
        "model string, point bigint, threshold double, tp bigint, fp bigint, "
        "precision double, recall double",
    )
    return start_points.unionByName(points)


def find_best_thresholds(results: DataFrame) -> DataFrame:
    """Find the threshold that maximizes F1 for each scored model, taking the highest on ties."""
    candidates = _compute_threshold_counts(
        unpivot_detector_predictions(results, SCORED_MODELS)
    ).select(
        "model",
        F.col("score").alias("threshold"),
        F.col("caught").alias("tp"),
        F.col("false_alerts").alias("fp"),
        (F.col("all_fraud") - F.col("caught")).alias("fn"),
    )
    with_f1 = candidates.withColumn("f1_score", classification_metrics()["f1_score"])
    best = top_per_group(
        with_f1, ["model"], [F.desc("f1_score"), F.desc("threshold")], 1
    )
    return best.drop("place")


def evaluate_by_category(results: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per detector and merchant category."""
    category = F.coalesce("category", F.lit("(none)")).alias("category")
    return (
        unpivot_detector_predictions(results, keep=[category])
        .groupBy("model", "category")
        .agg(*confusion_counts(F.col("alert")))
        .withColumns(classification_metrics())
    )


def compute_alert_overlap(results: DataFrame) -> DataFrame:
    """Compute row count, fraud count and fraud amount for each combination of the three alerts."""
    alert_rows = results.select(
        is_one("rule_triggered").alias("by_rules"),
        is_one("anomaly").alias("by_anomaly"),
        is_one("predicted_fraud").alias("by_classifier"),
        F.lit(1).alias("transactions"),
        F.col("is_fraud").alias("fraud_rows"),
        (F.col("is_fraud") * finite_or_default("amt", 0.0)).alias("fraud_amt"),
    )
    combinations = create_local_dataframe(
        results.sparkSession,
        product([False, True], repeat=3),
        "by_rules boolean, by_anomaly boolean, by_classifier boolean",
    )
    return fill_missing_counts(alert_rows, combinations)


def alert_metrics(prediction_col: str) -> list[Column]:
    """Return aggregates `transactions`, `alerts`, `alert_pct` and `accuracy` (on labelled rows)."""
    alert = is_one(prediction_col)
    is_correct = F.when(is_labelled(), indicator(alert == is_one("is_fraud")))
    return [
        F.count("*").alias("transactions"),
        F.count_if(alert).alias("alerts"),
        percent(F.count_if(alert), F.count("*")).alias("alert_pct"),
        F.avg(is_correct).alias("accuracy"),
    ]


def compute_alert_rates_per_run(
    flags: DataFrame, anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Compute each detector's alert rate per run, using only its own result table."""
    tables = zip(
        PREDICTION_COLUMNS.items(),
        (flags, anomaly_scores, classifier_scores),
        strict=True,
    )
    predictions = union_all(
        table.select(
            F.lit(model).alias("detector"),
            "run_id",
            "is_fraud",
            F.col(column).alias("verdict"),
        )
        for (model, column), table in tables
    )
    return predictions.groupBy("detector", "run_id").agg(*alert_metrics("verdict"))


def _compute_threshold_counts(predictions: DataFrame) -> DataFrame:
    """Return one row per model and distinct score, with cumulative counts by descending score."""
    per_score = (
        predictions.groupBy("model", "score")
        .agg(*confusion_counts(F.col("alert")))
        .withColumns(
            {"fraud": F.col("tp") + F.col("fn"), "genuine": F.col("tn") + F.col("fp")}
        )
    )
    running_sums = {"point": F.lit(1), "caught": "fraud", "false_alerts": "genuine"}
    ordered = order_within(per_score, ["model"], [F.desc("score")])
    return ordered.with_sums(running_sums, totals={"all_fraud": "fraud"}).rows()
