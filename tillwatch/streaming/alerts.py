"""Streaming jobs that append alerts and scores to stored tables with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.anomaly import AnomalyModel, score_anomalies
from tillwatch.models.classifier import FraudClassifier
from tillwatch.models.features import FEATURE_INPUTS, with_features
from tillwatch.operators.accounts import select_account_attributes
from tillwatch.operators.core.frames import existing_columns, union_all
from tillwatch.operators.core.joins import fits_broadcast, join_with_size_check
from tillwatch.operators.risk import ANOMALY_RESULTS, CLASSIFIER_RESULTS, with_risk
from tillwatch.operators.rules import RULE_INPUTS, apply_stateless_rules
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import RiskSettings, RuleSettings
from tillwatch.sources.stored_tables import AppendTable
from tillwatch.streaming.feeds import DELIVERY_KEY, deduplicate_stream
from tillwatch.streaming.job import StreamJob

# The columns that each of the three input streams contributes to a risk alert.
_SIGNAL_COLUMNS = {
    "flag": ["account_id", "rule_triggered"],
    "anomaly_model": ["anomaly_score"],
    "classifier": ["fraud_probability"],
}


def rule_alerts(
    transactions: DataFrame,
    accounts: DataFrame,
    folder: str,
    settings: RuleSettings = RuleSettings(),
) -> StreamJob:
    """Emit one alert per transaction that violates the account-date, location or amount rule.

    If accounts can be broadcast, rules run before deduplication so only alerts are kept in state.
    """

    def find_violations(df: DataFrame, accounts_df: DataFrame = accounts) -> DataFrame:
        evaluated_df = apply_stateless_rules(df, accounts_df, settings)
        return evaluated_df.select("trans_num", "account_id", "violations").where(
            "size(violations) > 0"
        )

    if fits_broadcast(select_account_attributes(accounts)):
        alerts_df = find_violations(transactions, F.broadcast(accounts))
        return StreamJob.appending(deduplicate_stream(alerts_df, ["trans_num"]), folder)
    input_df = transactions.select(*existing_columns(transactions, RULE_INPUTS))
    job = StreamJob.appending(deduplicate_stream(input_df, ["trans_num"]), folder)
    return job.before_writing(find_violations)


def risk_alerts(
    flags: DataFrame,
    anomaly_scores: DataFrame,
    classifier_scores: DataFrame,
    folder: str,
    settings: RiskSettings = RiskSettings(),
) -> StreamJob:
    """Alert on medium and high risk once all three signals for a transaction and run have arrived.

    Signals are buffered in a table partitioned by `run_id` instead of the state store. Each
    micro-batch joins its transactions' signals as static DataFrames, so Spark can split skewed keys.
    """
    spark = flags.sparkSession
    join_keys = ["trans_num", "run_id"]
    signals_table = AppendTable(spark, f"{folder}/results", "run_id")
    alerts_table = AppendTable(spark, f"{folder}/table")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        batch_df = checkpoint_dataframe(batch_df.withColumn("batch", F.lit(batch)))
        signals_table.append(batch_df, batch)
        buffered_df = signals_table.read(signals_table.partitions_of(batch_df))
        matched_df = checkpoint_dataframe(
            join_with_size_check(
                buffered_df, batch_df.select(*join_keys), join_keys, "left_semi"
            )
        )
        flag_df, anomaly_df, classifier_df = (
            matched_df.where(F.col("source") == source).select(
                *join_keys, *columns, F.col("batch").alias(source)
            )
            for source, columns in _SIGNAL_COLUMNS.items()
        )
        has_new_signal = F.array_contains(F.array(*_SIGNAL_COLUMNS), batch)
        risks_df = with_risk(
            flag_df.join(anomaly_df, join_keys)
            .join(classifier_df, join_keys)
            .where(has_new_signal),
            settings,
        )
        alerts_df = risks_df.where(F.col("risk_score") >= settings.medium_from)
        alerts_table.append(
            alerts_df.select(*join_keys, "account_id", "risk_score", "risk_level"),
            batch,
        )

    streams = zip(
        _SIGNAL_COLUMNS.items(), (flags, anomaly_scores, classifier_scores), strict=True
    )
    signals_df = union_all(
        stream.select(*join_keys, *columns, F.lit(source).alias("source"))
        for (source, columns), stream in streams
    )
    return StreamJob(
        signals_df.dropna(subset=join_keys), folder, alerts_table, process_batch
    )


def model_scores(
    deliveries: DataFrame,
    accounts: DataFrame | None,
    anomaly_model: AnomalyModel,
    classifier: FraudClassifier,
    folder: str,
) -> StreamJob:
    """Score distinct deliveries with both models, imputing missing values with training medians."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = classifier.predict(
            with_features(score_anomalies(batch_df, anomaly_model), accounts)
        )
        return scored_df.select(*DELIVERY_KEY, *ANOMALY_RESULTS, *CLASSIFIER_RESULTS)

    input_columns = dict.fromkeys(
        [*DELIVERY_KEY, *FEATURE_INPUTS, *anomaly_model.medians]
    )
    input_df = deliveries.select(*existing_columns(deliveries, input_columns))
    job = StreamJob.appending(deduplicate_stream(input_df, DELIVERY_KEY), folder)
    return job.before_writing(score_batch)
