"""Test report and chart edge cases on small inputs against hand-computed results."""

import math

import pytest

from tests.comparing import assert_same_rows
from tests.making import (
    INF,
    NAN,
    at,
    make_account,
    holders,
    make_transaction,
    make_transactions_df,
    make_result_dfs,
    table,
)
from tillwatch.operators import charts, evaluation, risk
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.operators.evaluation import ANOMALY_MODEL, CLASSIFIER, INTEGRATED, RULES
from tillwatch.operators.quality import profile_defects

KM_PER_DEGREE = 6378.137 * math.radians(1)


def flag(trans_num: str, triggered: int | None, **overrides) -> dict:
    return {
        "trans_num": trans_num,
        "account_id": "a",
        "rule_triggered": triggered,
    } | overrides


def anomaly(
    trans_num: str, prediction: int | None, score: float | None, **overrides
) -> dict:
    return {
        "trans_num": trans_num,
        "anomaly": prediction,
        "anomaly_score": score,
    } | overrides


def make_prediction(
    trans_num: str, prediction: int | None, score: float | None, **overrides
) -> dict:
    return {
        "trans_num": trans_num,
        "predicted_fraud": prediction,
        "fraud_probability": score,
    } | overrides


@pytest.fixture(scope="module")
def tables(spark):
    """Return results with risk scores: `high` 0.7, `medium` 0.4, `twice` 0.15/0.3, `missed` 0."""
    flags = [
        flag("high", 1, is_fraud=1, amt=30.0),
        flag("medium", None, is_fraud=1, amt=NAN),
        flag("twice", 0, is_fraud=0, amt=5.0),
        flag("missed", 0, run_id=2),
    ]
    anomalies = [
        anomaly("high", 0, 0.25, is_fraud=1, amt=30.0),
        anomaly("twice", 1, -0.05, is_fraud=0, amt=INF),
        anomaly("twice", 1, -0.5, is_fraud=0, amt=5.0),
        anomaly("medium", None, NAN, is_fraud=1, amt=1.0),
    ]
    predictions = [
        make_prediction("high", 1, 1.0, is_fraud=1, amt=30.0),
        make_prediction("medium", None, 1.0, is_fraud=1, amt=30.0),
        make_prediction("twice", 1, None, is_fraud=0, amt=5.0),
        make_prediction("stray", 0, 0.5, amt=30.0),
    ]
    return make_result_dfs(spark, flags + anomalies + predictions)


def test_risk_score_at_threshold_gets_higher_level(tables):
    expected = [
        ("High", 1, 20.0, 0.7, None, *[0.7] * 5),
        ("Medium", 1, 20.0, 0.4, None, *[0.4] * 5),
        ("Low", 3, 60.0, 0.15, 0.15, 0.0, 0.075, 0.15, 0.225, 0.3),
        ("All", 5, 100.0, 0.31, math.sqrt(0.282 / 4), 0.0, 0.15, 0.3, 0.4, 0.7),
    ]
    assert_same_rows(risk.describe_risk(risk.assess_risk(*tables)), expected)


def test_review_queue_deduplicates_transactions_and_breaks_ties_by_code_point(spark):
    rows = [flag(trans_num, 0) for trans_num in "baZdce"] + [
        flag("e", 1),
        flag("f", 1, account_id=None),
    ]
    queue_df = risk.build_review_queue(risk.assess_risk(*make_result_dfs(spark, rows)))
    expected_scores = zip("eZabc", (0.3, 0.0, 0.0, 0.0, 0.0))
    assert_same_rows(
        queue_df,
        [("a", rank, *row, "Low") for rank, row in enumerate(expected_scores, 1)],
    )


def test_reconciliation_reports_missing_and_duplicate_results(tables):
    expected = [
        ("twice", 1, 2, 1, 2, 2),
        ("missed", 1, 0, 0, 1, 0),
        ("stray", 0, 0, 1, 0, 0),
    ]
    assert_same_rows(risk.reconcile_results(*tables), expected)


def test_positional_alignment_is_contiguous_and_ignores_join_keys(tables):
    expected = [
        (1, 0, 1, 1, 0, 0.25, 1, 1.0, True),
        (1, 1, 1, None, 1, -0.05, None, 1.0, False),
        (1, 2, 0, 0, 1, -0.5, 1, None, True),
        (1, 3, None, None, None, None, 0, 0.5, False),
        (2, 0, None, 0, None, None, None, None, False),
    ]
    assert_same_rows(risk.align_by_position(*tables), expected)


def test_null_prediction_is_not_an_alert_and_unlabelled_run_has_null_accuracy(tables):
    expected = [
        (RULES, 1, 3, 1, 100 / 3, 2 / 3),
        (RULES, 2, 1, 0, 0.0, None),
        (ANOMALY_MODEL, 1, 4, 2, 50.0, 0.0),
        (CLASSIFIER, 1, 4, 2, 50.0, 1 / 3),
    ]
    assert_same_rows(evaluation.compute_alert_rates_per_run(*tables), expected)


def test_alert_overlap_assigns_each_matched_row_to_one_of_eight_combinations(tables):
    overlap = evaluation.compute_alert_overlap(
        evaluation.build_labelled_results(*tables)
    ).collect()
    actual = {row[:3]: row[3:] for row in overlap}
    assert actual.pop((True, False, True)) == (1, 1, 30.0)
    assert actual.pop((False, False, False)) == (1, 1, 0.0)
    assert actual.pop((False, True, True)) == (2, 0, 0.0)
    assert list(actual.values()) == [(0, 0, 0.0)] * 5


def test_null_category_is_evaluated_as_separate_group(spark, tables):
    categories_df = create_local_dataframe(
        spark, [("high", "food")], "trans_num string, category string"
    )
    results_df = evaluation.build_labelled_results(*tables).join(
        categories_df, "trans_num", "left"
    )
    true_positive_metrics = (0, 0, 0, 1, 1.0, 1.0, 1.0)
    false_negative_metrics = (1, 0, 0.0, 0.0, 0.0)
    expected = [
        (model, "food", *true_positive_metrics)
        for model in (RULES, CLASSIFIER, INTEGRATED)
    ]
    expected.append((ANOMALY_MODEL, "food", 0, 0, *false_negative_metrics))
    expected += [
        (model, "(none)", 2, 0, *false_negative_metrics)
        for model in (RULES, INTEGRATED)
    ]
    expected += [
        (model, "(none)", 0, 2, *false_negative_metrics)
        for model in (ANOMALY_MODEL, CLASSIFIER)
    ]
    assert_same_rows(evaluation.evaluate_by_category(results_df), expected)


def test_two_null_predictions_disagree_and_are_excluded_from_crosstab(tables):
    scores_df = charts.join_model_scores(*tables[1:])
    expected = [("high", 1, 0, 0.25, 1, 1.0), ("medium", 1, None, None, None, 1.0)]
    assert_same_rows(charts.disagreements(scores_df), expected)
    assert_same_rows(charts.verdict_crosstab(scores_df), [(0, 1, 1), (1, 1, 2)])
    assert_same_rows(charts.build_score_grid(scores_df), [(0, 0, False, 1)])


def test_only_finite_scores_are_ranked(tables):
    top_anomalies_df = charts.get_top_anomalies(tables[1]).select(
        "place", "trans_num", "amt", "score"
    )
    expected = [
        (1, "twice", 5.0, -0.5),
        (2, "twice", None, -0.05),
        (3, "high", 30.0, 0.25),
    ]
    assert_same_rows(top_anomalies_df, expected)
    top_predictions_df = charts.get_top_fraud_predictions(tables[2]).select(
        "place", "trans_num"
    )
    assert_same_rows(top_predictions_df, [(1, "high"), (2, "medium"), (3, "stray")])


def test_grid_range_uses_only_rows_with_finite_amount_and_score(tables):
    expected = [(ANOMALY_MODEL, 29, 29, 0, 1), (ANOMALY_MODEL, 0, 0, 1, 1)]
    expected += [
        (CLASSIFIER, 29, 0, 1, 1),
        (CLASSIFIER, 29, 0, 0, 1),
        (CLASSIFIER, 0, 0, 0, 1),
    ]
    assert_same_rows(charts.amount_by_score(*tables[1:]), expected)


def test_each_score_is_binned_over_its_own_range(tables):
    bins_df = charts.score_bins(*tables[1:], risk.assess_risk(*tables)).where(
        "row_count > 0"
    )
    expected = [("anomaly_score", bin_index, 1) for bin_index in (0, 18, 29)]
    expected += [("fraud_probability", 0, 1), ("fraud_probability", 29, 2)]
    expected += [("risk_score", bin_index, 1) for bin_index in (0, 6, 12, 17, 29)]
    assert_same_rows(bins_df.select("series", "bin", "row_count"), expected)


def test_bins_include_lower_bound_and_constant_series_gets_one_bin(spark):
    amounts = (-58.0, -56.01, -56.0, 0.0, 2.0, 2.0, NAN, -INF, None)
    bins_df = charts.amount_bins(
        make_transactions_df(spark, [make_transaction("t", amt=amt) for amt in amounts])
    )
    counts = {0: 2, 1: 1, 29: 3}
    expected = [
        ("amount", n, 2.0 * n - 58, 2.0 * n - 56, counts.get(n, 0)) for n in range(30)
    ]
    assert_same_rows(
        bins_df, [*expected, ("log_amount", 0, math.log(3), math.log(3), 2)]
    )


def test_distances_use_home_coordinates_from_transaction_row(spark):
    cases = [(0.0, 0.0, 0), (1.05, 10.0, None), (3.0, 30.0, 1), (None, 99.0, 1)]
    equator_row = make_transaction("t", lat=0.0, long=0.0, merch_lat=0.0)
    rows = [
        equator_row | dict(zip(("merch_long", "amt", "rule_triggered"), case))
        for case in cases
    ]
    checked_df = table(spark, rows, rows[0])
    grid = charts.amount_by_distance(checked_df).collect()
    assert len(grid) == 900
    assert_same_rows(
        [row for row in grid if row.row_count], [(n, n, 1) for n in (0, 10, 29)]
    )
    bins_df = (
        charts.distance_bins(checked_df)
        .where("row_count = 1")
        .select("series", "bin", "bin_start")
    )
    bin_starts = [("all", 0, 0), ("all", 10, 1), ("all", 29, 2.9), ("triggered", 0, 3)]
    bin_starts += [("not_triggered", 0, 0), ("not_triggered", 19, 0.9975)]
    assert_same_rows(
        bins_df, [(*key, degrees * KM_PER_DEGREE) for *key, degrees in bin_starts], 1e-6
    )


def test_daily_series_requires_two_dates_and_hourly_series_is_always_present(spark):
    timestamps = [at(hours=12, seconds=-1)] * 2 + ["2025-01-10 24:00:00", at(hours=12)]
    rows = [
        make_transaction("t", trans_date_trans_time=timestamp)
        for timestamp in timestamps
    ]
    assert (
        charts.activity_by_time(make_transactions_df(spark, rows[:3])).count() == 24 + 7
    )
    expected = [("hour", "23", 2), ("weekday", "Fri", 2), ("date", "2025-01-10", 2)]
    expected += [("hour", "00", 1), ("weekday", "Sat", 1), ("date", "2025-01-11", 1)]
    activity_df = charts.activity_by_time(make_transactions_df(spark, rows))
    assert_same_rows(activity_df.where("transactions > 0"), expected)
    rows[0]["rule_triggered"] = rows[2]["rule_triggered"] = 1
    rates_df = charts.hourly_trigger_rates(table(spark, rows, rows[0]))
    assert_same_rows(rates_df, [(23, 2, 1, 50.0), (0, 1, 0, 0.0)])


def test_data_quality_defects_are_counted_independently(spark):
    rows = [
        *[make_transaction("sound", amt=0.0, lat=90.0, merch_long=500.0)] * 2,
        make_transaction(
            "gaps",
            account_id=None,
            trans_date_trans_time="",
            amt=-INF,
            merchant="\t\xa0",
        ),
        make_transaction(
            "odd",
            account_id="b",
            trans_date_trans_time=" ",
            amt=-0.01,
            merch_lat=-90.01,
        ),
        make_transaction("bare", long=NAN, category=None, is_fraud=2),
    ]
    profile = profile_defects(
        make_transactions_df(spark, rows), holders(spark, [make_account()])
    ).collect()
    assert len({row.defect for row in profile}) == 12
    assert [row[1:] for row in profile] == [(1, 20.0)] * 12
