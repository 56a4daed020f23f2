"""Batch inference: score raw transaction files with saved models and write the risk assessment."""

from pyspark.sql import DataFrame

from tillwatch.models.anomaly import score_anomalies, with_medians_of
from tillwatch.models.features import FEATURES, prepared
from tillwatch.operators.risk import SCORE_TABLES, with_risk
from tillwatch.operators.rules import check_rules
from tillwatch.plans.assessment import store_assessment
from tillwatch.plans.detection import saved_anomaly_model, saved_classifier
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import Settings
from tillwatch.sources.outputs import Output, publish
from tillwatch.sources.transaction_files import (
    get_accepted_transactions,
    parse_lines,
    get_rejected_lines,
)

LINE_KEYS = ("file_id", "line_no")


def score_raw_files(
    lines: DataFrame,
    accounts: DataFrame,
    anomaly_model_folder: str,
    classifier_folder: str,
    folder: str,
    settings: Settings = Settings(),
) -> Output:
    """Score the valid lines of all files as one batch. No models are trained and labels are ignored.

    The output contains the assessment plus the `quarantine`, `flags`, `anomaly_scores` and
    `classifier_scores` tables. Each stage appends its results as columns, avoiding joins that could
    mismatch rows with the same `trans_num`. Missing values are imputed with this batch's medians.
    """
    spark = lines.sparkSession
    anomaly_model = saved_anomaly_model(spark, anomaly_model_folder)
    classifier = saved_classifier(spark, classifier_folder)
    parsed = checkpoint_dataframe(parse_lines(lines))
    with publish(spark, folder) as output:
        output.write_table(get_rejected_lines(parsed), "quarantine")
        checked = check_rules(
            get_accepted_transactions(parsed), accounts, settings.rules
        )
        flags = output.write_table(checked, "flags")
        scored = score_anomalies(flags, with_medians_of(flags, anomaly_model))
        scored = prepared(scored, accounts, *scored.columns)
        scored = classifier.with_medians_of(scored.select(FEATURES)).predict(scored)
        assessment = store_assessment(
            output, with_risk(scored, settings.risk), *LINE_KEYS
        )
        for name, result_columns in SCORE_TABLES.items():
            output.write_table(
                assessment.select(*LINE_KEYS, "trans_num", "amt", *result_columns), name
            )
    return output
