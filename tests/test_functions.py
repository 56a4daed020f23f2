"""Test column expressions on edge cases and boundary values."""

from datetime import datetime

from tests.making import INF, NAN
from tillwatch.functions import flags, risk, text, times
from tillwatch.functions.numeric import finite_or_null
from tillwatch.operators.core.frames import create_local_dataframe


def evaluate(spark, expression, cases: dict, schema: str = "x string") -> dict:
    """Evaluate the expression on each key of `cases` and return the results by key."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = create_local_dataframe(spark, rows, schema).select(expression).collect()
    return {case: row[0] for case, row in zip(cases, results, strict=True)}


def test_non_finite_and_non_numeric_values_become_null(spark):
    cases = {1.5: 1.5, -0.0: 0.0, NAN: None, INF: None, -INF: None, None: None}
    assert evaluate(spark, finite_or_null("x"), cases, "x double") == cases
    string_cases = {"12.5": 12.5, "twelve": None, "": None}
    assert evaluate(spark, finite_or_null("x"), string_cases) == string_cases


def test_transaction_time_requires_exact_format_and_valid_timestamp(spark):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2025-02-29 00:00:00", "2025-01-01 23:59:60", "0000-01-01 00:00:00"]
        ),
        **dict.fromkeys(
            ["2025-01-01", "2025-01-01T00:00:00", "2025-01-01 00:00:00\n", "", None]
        ),
    }
    assert evaluate(spark, times.parse_transaction_time("x"), cases) == cases


def test_creation_time_accepts_date_only_and_fractional_seconds(spark):
    cases = {
        "2025-01-02": datetime(2025, 1, 2),
        "2025-01-02T03:04:05.5": datetime(2025, 1, 2, 3, 4, 5, 500_000),
        **dict.fromkeys(
            ["2025-01-02 03:04:05", "2025-01-02T03:04:05.1234567", "2025-01-02T03:04"]
        ),
    }
    assert evaluate(spark, times.parse_creation_time("x"), cases) == cases


def test_whole_days_between_uses_24_hour_days_and_rounds_down(spark):
    cases = {
        (datetime(2025, 1, 1, 0, 0, 0, 1), datetime(2025, 1, 1)): -1,
        (datetime(2025, 1, 1, 0, 0, 0, 1), datetime(2025, 2, 1)): 30,
        (datetime(2025, 3, 8, 2, 30), datetime(2025, 3, 9, 2, 29, 59)): 0,
        (datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12)): 1,
    }
    schema = "x timestamp_ntz, y timestamp_ntz"
    assert evaluate(spark, times.whole_days_between("x", "y"), cases, schema) == cases


def test_name_normalization_trims_lowercases_and_preserves_accents(spark):
    cases = {"\t Café  NOIR\xa0\N{IDEOGRAPHIC SPACE}": "café  noir", "\n": ""}
    assert evaluate(spark, text.normalize_name("x"), cases) == cases
    alphanumeric_cases = {"*Café_No. 5!": "café no  5", "東京-1": "東京 1", "?!": ""}
    assert (
        evaluate(spark, text.normalize_alphanumeric("x"), alphanumeric_cases)
        == alphanumeric_cases
    )


def test_violation_names_and_rule_types_are_parsed_differently(spark):
    rule_flags = "INFO:Note; RULE_VIOLATION:TRY_2X (a; b); RULE_VIOLATION: by hand"
    assert evaluate(spark, flags.violations("x"), {rule_flags: None}) == {
        rule_flags: ["TRY_2X", "by hand"]
    }
    assert evaluate(spark, flags.extract_rule_types("x"), {rule_flags: None}) == {
        rule_flags: ["TRY_"]
    }


def test_risk_level_uses_weighted_score_and_inclusive_thresholds(spark):
    cases = {
        (1, -0.5, 1.0): "High",
        (1, 0.2, 1.0): "High",
        (0, 0.0, 1.0): "Medium",
        (1, -0.1, NAN): "Medium",
        (None, -INF, 0.99): "Low",
    }
    schema = "rule_triggered int, anomaly_score double, fraud_probability double"
    assert evaluate(spark, risk.risk_level(risk.risk_score()), cases, schema) == cases
