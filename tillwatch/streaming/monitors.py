"""Monitoring jobs that materialize streaming aggregations as tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.flags import is_flagged
from tillwatch.functions.numeric import finite_or_null, is_labelled, is_one
from tillwatch.functions.times import parse_transaction_time
from tillwatch.operators.core.joins import fits_broadcast
from tillwatch.operators.evaluation import confusion_counts, classification_metrics
from tillwatch.operators.merchants import (
    has_suspicious_prefix,
    listed_names,
    with_merchant_name,
)
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import MerchantSettings
from tillwatch.streaming.feeds import DELIVERY_KEY, deduplicate_stream
from tillwatch.streaming.job import StreamJob


def latest_transactions(deliveries: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts each transaction's latest delivery and distinct delivery count."""
    version_col = F.struct(
        "account_id",
        parse_transaction_time().alias("trans_ts"),
        "merchant",
        finite_or_null("amt").alias("amt"),
        "received_at",
    )
    versions_df = deliveries.select(*DELIVERY_KEY, version_col.alias("version"))
    latest_df = (
        deduplicate_stream(versions_df, DELIVERY_KEY)
        .groupBy("trans_num")
        .agg(
            F.max_by("version", "received_at").alias("latest"),
            F.count("*").alias("deliveries"),
        )
        .select("trans_num", "latest.*", "deliveries")
    )
    return StreamJob.upserting(latest_df, folder, ["trans_num"])


def daily_flag_counts(flags: DataFrame, folder: str) -> StreamJob:
    """Create a job that counts total, flagged and rule-triggered transactions per date."""
    counts_df = (
        _with_transaction_date(flags)
        .groupBy("trans_date")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_flagged()).alias("flagged"),
            F.count_if(is_one("rule_triggered")).alias("triggered"),
        )
    )
    return StreamJob.upserting(counts_df, folder, ["trans_date"])


def sliding_classifier_metrics(
    predictions: DataFrame, folder: str, days: int = 7
) -> StreamJob:
    """Create a job that computes confusion counts, precision and recall per sliding window.

    Each window spans `days` calendar days and slides by one day.
    """
    window_start_col = F.explode(
        F.array(*[F.date_sub("trans_date", offset) for offset in range(days)])
    )
    metrics_df = (
        _with_transaction_date(predictions.where(is_labelled()))
        .withColumn("window_start", window_start_col)
        .groupBy("window_start")
        .agg(*confusion_counts(is_one("predicted_fraud")))
        .withColumns(classification_metrics())
        .drop("f1_score")
    )
    return StreamJob.upserting(metrics_df, folder, ["window_start"])


def merchant_watchlist(
    deliveries: DataFrame,
    history: DataFrame,
    companies: DataFrame,
    folder: str,
    settings: MerchantSettings = MerchantSettings(),
) -> StreamJob:
    """Create a job that tracks merchant names absent from both `companies` and `history`.

    If the known names are small enough to broadcast, they are filtered out before aggregation to
    keep them out of the state store. Otherwise, they are filtered out of each output micro-batch.
    """
    join_keys = ["merchant_name"]
    history_names_df = with_merchant_name(history.select("merchant").distinct()).select(
        *join_keys
    )
    known_names_df = checkpoint_dataframe(
        history_names_df.union(listed_names(companies).select(*join_keys)).distinct()
    )
    merchant_deliveries_df = with_merchant_name(deliveries).select(
        *join_keys, *DELIVERY_KEY
    )
    if fits_broadcast(known_names_df):
        unmatched_df = merchant_deliveries_df.join(
            F.broadcast(known_names_df), join_keys, "left_anti"
        )
        return StreamJob.upserting(
            _get_merchant_activity(unmatched_df, settings), folder, join_keys
        )
    job = StreamJob.upserting(
        _get_merchant_activity(merchant_deliveries_df, settings), folder, join_keys
    )
    return job.before_writing(
        lambda df: df.join(known_names_df, join_keys, "left_anti")
    )


def _get_merchant_activity(
    deliveries_df: DataFrame, settings: MerchantSettings
) -> DataFrame:
    """Return each merchant's suspicious-prefix flag, first arrival time and transaction count.

    The first arrival time considers every delivery, while the count is deduplicated by transaction.
    """
    deduplicated_df = deduplicate_stream(
        deliveries_df.drop("received_at"), ["merchant_name", "trans_num"]
    )
    return (
        deliveries_df.drop("trans_num")
        .unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("merchant_name")
        .agg(
            has_suspicious_prefix(settings).alias("has_prefix"),
            F.min("received_at").alias("first_received_at"),
            F.count("trans_num").alias("transactions"),
        )
    )


def _with_transaction_date(df: DataFrame) -> DataFrame:
    return df.withColumn("trans_date", parse_transaction_time().cast("date")).dropna(
        subset="trans_date"
    )
