"""Approximate aggregations with known error bounds, for tables too large for exact computation.

Each scans its input once or twice and shuffles only fixed-size sketches.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.flags import is_flagged
from tillwatch.functions.numeric import finite_or_null, is_labelled, is_one, sum_or_zero
from tillwatch.functions.times import parse_transaction_time
from tillwatch.operators.core.frames import (
    with_pushdown_barrier,
    partition_for_sketching,
    named,
    union_all,
)
from tillwatch.operators.evaluation import ANOMALY_MODEL, CLASSIFIER, pr_curve_area
from tillwatch.settings import AnomalySettings

PERCENTILES = (25, 50, 75)
RANK_ERROR = 1e-4
DISTINCT_SKETCH_BITS = 14
TRACKED_MERCHANTS = 4096
RECALL_STEPS = 1024


def estimate_quartiles(
    transactions: DataFrame, features: Sequence[str] = AnomalySettings().features
) -> DataFrame:
    """Estimate each feature's quartiles as observed values with rank error at most `RANK_ERROR`."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    accuracy = round(1 / RANK_ERROR)
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(finite_or_null(name), probabilities, accuracy).alias(
                "found"
            ),
        )
        for name in features
    ]
    return (
        partition_for_sketching(transactions)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percent"))
        .select(
            "feature",
            "percent",
            "value_count",
            F.get("found", "index").alias("estimate"),
        )
    )


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct merchants and accounts per day, per month and overall, to about 1%.

    Daily theta sketches are merged into the longer periods. A theta sketch depends only on the
    set of input values, and is exact until it reaches capacity.
    """
    source_cols = {"merchants": "merchant", "accounts": "account_id"}
    # Sketches ignore empty strings, so hash each non-null value first.
    sketches = {
        name: F.theta_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
        )
        for name, column in source_cols.items()
    }
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS))
        for name in source_cols
    }
    day = F.col("date").cast("string")
    return (
        with_pushdown_barrier(
            transactions, "date", parse_transaction_time().cast("date")
        )
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count("*").alias("rows"), *named(sketches))
        .withColumn(
            "period",
            F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
        )
        .groupBy("period")
        .agg(F.sum("rows").alias("transactions"), *named(estimates))
    )


def estimate_frequent_merchants(flags: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all merchants with at least `min_share` of flagged rows, and none below half of that."""
    max_tracked = max(TRACKED_MERCHANTS, math.ceil(16 / min_share))
    top_k = F.expr(f"approx_top_k(merchant, {math.ceil(2 / min_share)}, {max_tracked})")
    return (
        partition_for_sketching(
            flags.where(is_flagged() & F.col("merchant").isNotNull())
        )
        .agg(top_k.alias("heaviest"), F.count("*").alias("total_flagged"))
        .select(
            F.inline("heaviest").alias("merchant", "flagged_estimate"), "total_flagged"
        )
        .where(F.col("flagged_estimate") >= 0.75 * min_share * F.col("total_flagged"))
    )


def estimate_auprc_per_model(
    anomaly_scores: DataFrame, classifier_scores: DataFrame
) -> DataFrame:
    """Estimate each model's AUPRC to within 0.01, without sorting the scores."""
    scores = {
        ANOMALY_MODEL: (anomaly_scores, 0.0 - finite_or_null("anomaly_score")),
        CLASSIFIER: (classifier_scores, 0.0 + finite_or_null("fraud_probability")),
    }
    return union_all(
        _estimate_auprc(
            table.where(is_labelled() & score.isNotNull()).select(
                "is_fraud", score.alias("score")
            )
        ).select(F.lit(model).alias("model"), "*")
        for model, (table, score) in scores.items()
    )


def _estimate_auprc(scored: DataFrame) -> DataFrame:
    """Estimate AUPRC by linear interpolation between exact curve points at fraud score quantiles.

    Each quantile gets its own bucket, so ties are handled exactly, and each interpolated segment
    spans little more than `1 / RECALL_STEPS` of recall.
    """
    is_fraud = is_one("is_fraud")
    probabilities = [step / RECALL_STEPS for step in range(RECALL_STEPS + 1)]
    quantiles = partition_for_sketching(scored.where(is_fraud)).approxQuantile(
        "score", probabilities, RANK_ERROR
    )
    upper_bounds = [math.nextafter(quantile, math.inf) for quantile in quantiles]
    splits = sorted({-math.inf, 0.0, *quantiles, *upper_bounds, math.inf})
    descending_window = Window.orderBy(F.desc("bucket"))
    bucket_counts = (
        Bucketizer(splits=splits, inputCol="score", outputCol="bucket")
        .transform(scored)
        .groupBy("bucket")
        .agg(
            F.count_if(is_fraud).alias("fraud"), F.count_if(~is_fraud).alias("genuine")
        )
        .withColumn("caught", F.sum("fraud").over(descending_window))
        .withColumn("false_alerts", F.sum("genuine").over(descending_window))
    )
    return bucket_counts.agg(
        sum_or_zero(F.col("fraud") + F.col("genuine")).alias("scored_rows"),
        sum_or_zero("fraud").alias("fraud_rows"),
        F.when(F.count("*") > 0, pr_curve_area()).alias("auprc"),
    )
