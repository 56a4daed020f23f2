"""Weighted risk scoring from a row's rule result and both model scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import (
    ColumnOrName,
    as_column,
    clamp,
    finite_or_default,
)
from tillwatch.settings import RiskSettings

LOW, MEDIUM, HIGH = "Low", "Medium", "High"

# The anomaly signal saturates at 1 when the score is this far below zero.
ANOMALY_SATURATION_SCORE = 0.1

_ROUNDING_FACTOR = 10_000


def risk_signals() -> dict[str, Column]:
    """Return the rule, anomaly and classifier signals, treating null or non-finite values as 0."""
    return {
        "rule": finite_or_default("rule_triggered", 0.0),
        "anomaly": clamp(
            -finite_or_default("anomaly_score", 0.0) / ANOMALY_SATURATION_SCORE,
            0.0,
            1.0,
        ),
        "classifier": finite_or_default("fraud_probability", 0.0),
    }


def risk_score(settings: RiskSettings = RiskSettings()) -> Column:
    """Return the weighted sum of the three signals, clamped to [0, 1]."""
    signals = risk_signals()
    weighted_sum = (
        settings.rule_weight * signals["rule"]
        + settings.anomaly_weight * signals["anomaly"]
        + settings.classifier_weight * signals["classifier"]
    )
    return clamp(weighted_sum, 0.0, 1.0)


def rounded_risk_score() -> Column:
    """Round `risk_score` half up to four decimals, as used for reporting and evaluation."""
    return (
        F.floor(_ROUNDING_FACTOR * finite_or_default("risk_score", 0.0) + 0.5)
        / _ROUNDING_FACTOR
    )


def risk_level(score: ColumnOrName, settings: RiskSettings = RiskSettings()) -> Column:
    """Map a score to Low, Medium or High; a score equal to a threshold gets the higher level."""
    score = as_column(score)
    return (
        F.when(score >= settings.high_from, HIGH)
        .when(score >= settings.medium_from, MEDIUM)
        .otherwise(LOW)
    )
