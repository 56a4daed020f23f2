"""Aggregations that produce the data for the report's charts.

Except for the list of disagreements, every output is small regardless of input size: scatter plots
are reduced to a 2D histogram or a fixed-size sample.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.flags import extract_rule_types
from tillwatch.functions.numeric import finite_or_null, indicator, is_one, sum_or_zero
from tillwatch.functions.times import TIME_COLUMN, parse_transaction_time
from tillwatch.operators.core.binning import full_grid, histograms, with_grid_cell
from tillwatch.operators.core.density import estimate_density_curves
from tillwatch.operators.core.frames import (
    with_pushdown_barrier,
    existing_columns,
    create_local_dataframe,
    named,
    union_all,
    fill_missing_counts,
)
from tillwatch.operators.core.joins import join_aggregate
from tillwatch.operators.core.quantiles import quartiles, rank_values
from tillwatch.operators.core.ranking import top_rows
from tillwatch.operators.core.sampling import sample_strata
from tillwatch.operators.evaluation import ANOMALY_MODEL, CLASSIFIER, CONFUSION_COLUMNS
from tillwatch.operators.geodesy import MERCHANT, ROW_HOME, with_distance
from tillwatch.operators.risk import ANOMALY_RESULTS, CLASSIFIER_RESULTS
from tillwatch.operators.rules import summarize_triggers
from tillwatch.session import checkpoint_dataframe

BINS = 30
SPLIT_BINS = 20
WHISKER_IQR_MULTIPLIER = 1.5
SCORES = ("anomaly_score", "fraud_probability", "risk_score")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def amount_series(transactions: DataFrame) -> DataFrame:
    """Return the amount, and ln(1 + amount) for positive amounts, as (`series`, `value`) rows."""
    amount = finite_or_null("amt")
    series = {"amount": amount, "log_amount": F.when(amount > 0, F.log1p(amount))}
    return transactions.select(*named(series)).unpivot(
        [], list(series), "series", "value"
    )


def distance_series(checked: DataFrame) -> DataFrame:
    """Return each row's home-to-merchant distance in km, overall and by rule trigger status."""
    distances = with_distance(checked, "value", ROW_HOME, MERCHANT)
    status = F.when(is_one("rule_triggered"), "triggered").otherwise("not_triggered")
    return checkpoint_dataframe(distances.select("rule_triggered", "value")).select(
        F.explode(F.array(F.lit("all"), status)).alias("series"), "value"
    )


def score_series(
    anomaly_scores: DataFrame | None,
    classifier_scores: DataFrame | None,
    assessment: DataFrame | None,
) -> DataFrame:
    """Return the anomaly score, fraud probability and risk score series, skipping None inputs."""
    risk_scores = (
        None
        if assessment is None
        else checkpoint_dataframe(assessment.select("risk_score"))
    )
    return union_all(
        df.select(
            F.lit(score_col).alias("series"), finite_or_null(score_col).alias("value")
        )
        for score_col, df in zip(
            SCORES, (anomaly_scores, classifier_scores, risk_scores), strict=True
        )
        if df is not None
    )


def amount_bins(transactions: DataFrame) -> DataFrame:
    """Compute histograms of the amount, and of ln(1 + amount) for positive amounts."""
    return histograms(amount_series(transactions), {"amount": BINS, "log_amount": BINS})


def amount_density(transactions: DataFrame, num_points: int = 200) -> DataFrame:
    """Estimate the kernel density curve for the amount histogram."""
    curve = estimate_density_curves(
        amount_series(transactions).where("series = 'amount'"), num_points
    )
    return curve.select("point", F.col("x").alias("amt"), "density")


def histogram_densities(
    transactions: DataFrame,
    checked: DataFrame,
    anomaly_scores: DataFrame,
    classifier_scores: DataFrame,
    assessment: DataFrame,
    num_points: int = 200,
) -> DataFrame:
    """Estimate kernel density curves for log amount, distance, both model scores and risk."""
    series_name = F.concat_ws("_", F.lit("distance"), F.nullif("series", F.lit("all")))
    series = [
        amount_series(transactions).where("series = 'log_amount'"),
        distance_series(checked).withColumn("series", series_name),
        score_series(anomaly_scores, classifier_scores, assessment),
    ]
    return estimate_density_curves(union_all(series), num_points)


def compute_box_stats(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers and outlier count."""
    ranked = rank_values(df, [key], value)
    quartiles_df = ranked.groupBy(key).agg(*quartiles())
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        join_aggregate(ranked, quartiles_df, [key])
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            *[F.max(name).alias(name) for name in quartiles_df.columns[1:]],
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            sum_or_zero(F.when(~is_inlier, F.col("copies"))).alias("outliers"),
        )
    )


def amount_box(transactions: DataFrame) -> DataFrame:
    """Return one row of box plot statistics for all amounts, even if there are none."""
    stats = compute_box_stats(
        transactions.withColumn("box", F.lit(0)), "box", finite_or_null("amt")
    ).drop("box")
    single_row_df = stats.agg(*[F.max(name).alias(name) for name in stats.columns])
    return single_row_df.fillna(0, ["row_count", "outliers"])


def amount_boxes_by_rule(flags: DataFrame) -> DataFrame:
    """Compute amount box plot statistics per rule type, counting a row once per violation."""
    violations = flags.select(F.explode(extract_rule_types()).alias("rule_type"), "amt")
    return compute_box_stats(violations, "rule_type", finite_or_null("amt"))


def activity_by_time(transactions: DataFrame) -> DataFrame:
    """Count transactions by hour of day and by weekday, and by date if there is more than one."""
    dated = _with_date_and_hour(transactions)
    hourly_counts = dated.groupBy("date", "hour").agg(
        F.count("*").alias("transactions")
    )
    buckets = {
        "hour": F.format_string("%02d", "hour"),
        "weekday": F.lit(list(WEEKDAYS))[F.weekday("date")],
        "date": F.col("date").cast("string"),
    }
    counts = hourly_counts.select("transactions", *named(buckets)).unpivot(
        "transactions", list(buckets), "series", "bucket"
    )
    required_buckets = [("hour", f"{hour:02d}") for hour in range(24)]
    required_buckets += [("weekday", day) for day in WEEKDAYS]
    expected = create_local_dataframe(
        transactions.sparkSession, required_buckets, "series string, bucket string"
    )
    return (
        fill_missing_counts(counts, expected)
        .withColumn("buckets", F.count("*").over(Window.partitionBy("series")))
        .where(F.col("buckets") > 1)
        .drop("buckets")
    )


def hourly_trigger_rates(flags: DataFrame) -> DataFrame:
    """Compute the rule trigger rate for each hour of day present in the data."""
    return summarize_triggers(_with_date_and_hour(flags), "hour")


def distance_bins(checked: DataFrame) -> DataFrame:
    """Compute histograms of each row's home-to-merchant km, overall and by rule trigger status."""
    bins = {"all": BINS, "triggered": SPLIT_BINS, "not_triggered": SPLIT_BINS}
    return histograms(distance_series(checked), bins)


def amount_by_distance(transactions: DataFrame) -> DataFrame:
    """Compute a dense 2D histogram of amount vs. each row's home-to-merchant distance in km."""
    points = with_distance(transactions, "distance", ROW_HOME, MERCHANT).select(
        "distance", finite_or_null("amt").alias("amount")
    )
    bin_cols = {"distance_bin": "distance", "amount_bin": "amount"}
    return full_grid(checkpoint_dataframe(points), bin_cols, BINS)


def score_bins(
    anomaly_scores: DataFrame | None,
    classifier_scores: DataFrame | None,
    assessment: DataFrame | None,
) -> DataFrame:
    """Compute a histogram for each of the three scores, skipping None inputs."""
    values = score_series(anomaly_scores, classifier_scores, assessment)
    return histograms(values, dict.fromkeys(SCORES, BINS))


def amount_by_score(
    anomaly_scores: DataFrame | None, classifier_scores: DataFrame | None
) -> DataFrame:
    """Compute a sparse 2D histogram of amount vs. score per given model, split by prediction."""
    model_outputs = {
        ANOMALY_MODEL: (anomaly_scores, *ANOMALY_RESULTS),
        CLASSIFIER: (classifier_scores, *CLASSIFIER_RESULTS),
    }
    points = union_all(
        df.select(
            F.lit(model).alias("series"),
            finite_or_null(score_col).alias("score"),
            finite_or_null("amt").alias("amount"),
            indicator(is_one(prediction_col)).alias("predicted"),
        )
        for model, (df, prediction_col, score_col) in model_outputs.items()
        if df is not None
    )
    bin_cols = {"score_bin": "score", "amount_bin": "amount"}
    return (
        with_grid_cell(points, bin_cols, dict.fromkeys(model_outputs, BINS))
        .groupBy(F.col("series").alias("model"), *bin_cols, "predicted")
        .agg(F.count("*").alias("row_count"))
    )


def risk_scatter(
    assessment: DataFrame, per_level: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample risk vs. amount points, stratified by risk level so that rare levels stay visible."""
    points = assessment.select(
        "risk_level", "trans_num", "risk_score", finite_or_null("amt").alias("amt")
    )
    sampled = sample_strata(checkpoint_dataframe(points), "risk_level", per_level, seed)
    level_rows = F.col("stratum_rows").alias("level_rows")
    return sampled.select("risk_level", level_rows, "trans_num", "risk_score", "amt")


def join_model_scores(
    anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Inner join both models' results on the transaction number."""
    label_cols = existing_columns(anomaly_scores, ["is_fraud"])
    return anomaly_scores.select("trans_num", *label_cols, *ANOMALY_RESULTS).join(
        classifier_scores.select("trans_num", *CLASSIFIER_RESULTS), "trans_num"
    )


def verdict_crosstab(score_pairs: DataFrame) -> DataFrame:
    """Cross-tabulate both models' observed predictions, including zero-count combinations."""
    prediction_cols = ["anomaly", "predicted_fraud"]
    counts = (
        score_pairs.dropna(subset=prediction_cols)
        .groupBy(*prediction_cols)
        .agg(F.count("*").alias("pairs"))
    )
    counts = checkpoint_dataframe(counts)
    combinations = counts.agg(
        *(F.collect_set(name).alias(name) for name in prediction_cols)
    )
    for name in prediction_cols:
        combinations = combinations.withColumn(name, F.explode(name))
    return fill_missing_counts(counts, combinations)


def build_score_grid(score_pairs: DataFrame) -> DataFrame:
    """Compute a sparse 2D histogram of both models' scores, split by prediction agreement."""
    bin_cols = {"anomaly_bin": "anomaly_score", "probability_bin": "fraud_probability"}
    scores = {name: finite_or_null(name) for name in bin_cols.values()}
    points = checkpoint_dataframe(
        score_pairs.select(*named(scores | {"models_agree": _models_agree()}))
    )
    return (
        with_grid_cell(
            points.withColumn("series", F.lit("all")), bin_cols, {"all": BINS}
        )
        .groupBy(*bin_cols, "models_agree")
        .agg(F.count("*").alias("row_count"))
    )


def disagreements(score_pairs: DataFrame) -> DataFrame:
    """Return the transactions where the models' predictions differ or either is null."""
    return (
        score_pairs.where(~_models_agree())
        .select("trans_num", "is_fraud", *ANOMALY_RESULTS, *CLASSIFIER_RESULTS)
        .withColumns(
            {
                name: finite_or_null(name)
                for name in ("anomaly_score", "fraud_probability")
            }
        )
    )


def compare_performance(evaluation: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and AUPRC per model, with 0 for metrics that do not apply."""
    return evaluation.select(
        "model", "precision", "recall", "f1_score", "auprc"
    ).fillna(0.0)


def classifier_confusion(evaluation: DataFrame) -> DataFrame:
    """Return the classifier's confusion matrix as one row per cell."""
    classifier_metrics = evaluation.where(F.col("model") == CLASSIFIER)
    return classifier_metrics.unpivot([], list(CONFUSION_COLUMNS), "cell", "row_count")


def get_top_anomalies(anomaly_scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` rows with the lowest anomaly scores."""
    return _get_top_scores(anomaly_scores, "anomaly_score", F.asc("score"), n)


def get_top_fraud_predictions(classifier_scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` rows with the highest fraud probabilities."""
    return _get_top_scores(classifier_scores, "fraud_probability", F.desc("score"), n)


def _models_agree() -> Column:
    """Return whether both predictions match; false if either is null."""
    return F.coalesce(F.col("anomaly") == F.col("predicted_fraud"), F.lit(False))


def _get_top_scores(
    df: DataFrame, score_col: str, sort_order: Column, n: int
) -> DataFrame:
    output_cols = existing_columns(
        df, ["trans_num", TIME_COLUMN, "merchant", "amt", "is_fraud"]
    )
    tiebreakers = existing_columns(df, ["trans_num", "run_id", "row_no"])
    numeric_cols = {"score": finite_or_null(score_col)} | {
        name: finite_or_null(name) for name in output_cols if name == "amt"
    }
    candidates = df.withColumns(numeric_cols).where(F.col("score").isNotNull())
    return top_rows(candidates, [sort_order, *tiebreakers], n).select(
        "place", *output_cols, "score"
    )


def _with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add `date` and `hour` columns, dropping rows without a valid timestamp."""
    timestamp = F.col("trans_ts")
    valid_df = with_pushdown_barrier(df, "trans_ts", parse_transaction_time()).where(
        timestamp.isNotNull()
    )
    return valid_df.withColumns(
        {"date": timestamp.cast("date"), "hour": F.hour(timestamp)}
    )
