"""Test boundary conditions on small DataFrames with hand-computed expected results."""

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
from tillwatch.operators import calibration, charts, evaluation, rules, timeline

FLAG_COLUMNS = [
    "account_id",
    "trans_date_trans_time",
    "merchant",
    "amt",
    "is_fraud",
    "rule_flags",
]


def after(seconds: int, **changes) -> dict:
    return (
        make_transaction(str(seconds), trans_date_trans_time=at(seconds=seconds))
        | changes
    )


def make_rule_flags(*names: str) -> str:
    return "; ".join(f"RULE_VIOLATION:{name} (details)" for name in names)


def test_replay_gaps_are_clamped_between_30_seconds_and_6_hours(spark):
    rows = [after(second) for second in (0, 0, 29, 60, 21_660, 43_261)]
    rows += [
        after(5, account_id=None),
        after(6, trans_date_trans_time="2025-02-30 00:00:00"),
    ]
    timeline_df = timeline.build_replay_timeline(
        make_transactions_df(spark, rows)
    ).select("seq", "clock_time", "clock_unix")
    offsets = enumerate((0, 30, 60, 91, 21_691, 43_291), start=1)
    assert_same_rows(
        timeline_df,
        [(seq, at(seconds=offset), 1_736_510_400 + offset) for seq, offset in offsets],
    )


def test_rapid_transactions_exclude_gap_of_exactly_five_minutes(spark):
    rows = [*map(after, (0, 299, 599, 1000, 1000)), after(1, account_id="b")]
    rapid_df = timeline.find_rapid_transactions(make_transactions_df(spark, rows))
    actual_df = rapid_df.select("trans_num", "gap_seconds", "next_quick_seconds")
    assert_same_rows(actual_df, [("299", 299, 701), ("1000", 0, None)])


def test_impossible_travel_requires_gap_under_one_hour(spark):
    longitudes = {0: 0.0, 3599: 5.0, 7199: 10.0, 7200: None, 7300: 14.4, 7400: 19.4}
    rows = [
        after(second, merch_lat=0.0, merch_long=long)
        for second, long in longitudes.items()
    ]
    five_degrees_km = 6378.137 * math.radians(5)
    expected = [
        ("3599", "a", "0", 3599, five_degrees_km),
        ("7400", "a", "7300", 100, five_degrees_km),
    ]
    assert_same_rows(
        timeline.find_impossible_travel(make_transactions_df(spark, rows * 2)),
        expected,
        1e-6,
    )


def test_sweep_triggers_rules_strictly_above_threshold(spark):
    rows = [after(0, amt=1000.0), after(1, amt=1000.01, is_fraud=1), after(2, amt=INF)]
    rows += [
        after(86_400, merch_lat=None, is_fraud=None),
        after(86_402, merch_lat=43.0),
    ]
    accounts_df = holders(spark, [make_account(account_creation_date="2025-01-05")])
    sweep_df = rules.sweep_thresholds(make_transactions_df(spark, rows), accounts_df)
    expected = [
        ("amount", 500, 2, 1, 1),
        ("amount", 1000, 1, 1, 0),
        ("velocity", 3, 1, 0, 0),
    ]
    expected += [("distance", km, 1, 0, 0) for km in (500, 1000, 2000)]
    expected.append(("distance", 250, 2, 0, 1))
    assert_same_rows(sweep_df.where("hits > 0"), expected)


def test_returns_only_flags_changed_by_account_corrections(spark):
    transactions_df = make_transactions_df(
        spark, [make_transaction(name, account_id=name) for name in "aabcd"]
    )
    original_accounts_df = holders(
        spark, [make_account(), make_account("b"), make_account("c")]
    )
    corrected = [
        make_account(lat=10.0),
        make_account("b", lat=40.5),
        make_account("c", email="new"),
        make_account("d"),
    ]
    expected = [("a", "a", [], [rules.FAR_FROM_HOME], 0, 1)]
    expected.append(("d", "d", [rules.MISSING_HOME_COORDINATES], [], 0, 0))
    assert_same_rows(
        rules.find_changed_flags(
            transactions_df, original_accounts_df, holders(spark, corrected)
        ),
        expected,
    )


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    history_df, recent_df = (
        make_transactions_df(
            spark,
            [
                make_transaction("t", amt=amt, lat=signed_zero, city_pop=city_pop)
                for amt in amounts
            ],
        )
        for amounts, signed_zero, city_pop in (
            ([1.0, 2.0, 2.0, 4.0, NAN], 0.0, 7),
            ([2.0, 9.0], -0.0, None),
        )
    )
    expected = [("amt", 4, 2, 2.0, 5.5, 0.5), ("lat", 5, 2, 0.0, 0.0, 0.0)]
    expected.append(("city_pop", 5, 0, 7.0, None, None))
    drift_df = calibration.measure_drift(
        history_df, recent_df, ["amt", "lat", "city_pop"]
    )
    assert_same_rows(drift_df, expected)


def test_recalibration_flags_one_row_for_runs_under_fifty_rows(spark):
    runs = {
        1: [-0.4, 0.0, 0.1, 0.2, NAN],
        2: [n / 100 for n in range(-10, 51)],
        3: [None],
    }
    rows = [
        {"run_id": run_id, "anomaly_score": score}
        for run_id in runs
        for score in runs[run_id]
    ]
    actual_df = calibration.recalibrate_runs(
        table(spark, rows, ["run_id", "anomaly_score"])
    )
    assert_same_rows(actual_df, [(1, 4, 0.25, -0.1, 1, 1), (2, 61, 0.05, -0.07, 10, 3)])


@pytest.fixture(scope="module")
def results(spark):
    signals = [(1, 1, 0.0, 0.9), (0, 0, 0.0, 0.8), (0, 0, NAN, 0.7), (1, 1, -0.2, 0.1)]
    signals.append((None, 1, -1.0, 1.0))
    columns = ("is_fraud", "rule_triggered", "anomaly_score", "fraud_probability")
    rows = [dict(zip(columns, row), trans_num=str(n)) for n, row in enumerate(signals)]
    return evaluation.build_labelled_results(*make_result_dfs(spark, rows))


def test_best_threshold_ties_resolve_to_highest(results):
    expected = [
        ("pca_isolation_forest", 0.2, 1, 0, 1, 2 / 3),
        ("random_forest", 0.9, 1, 0, 1, 2 / 3),
        ("integrated_score", 0.64, 2, 0, 0, 1.0),
    ]
    assert_same_rows(evaluation.find_best_thresholds(results), expected)


def test_weighted_score_exactly_at_threshold_triggers_alert(results):
    metrics = {
        row[:3]: row[3:] for row in calibration.search_weights(results).collect()
    }
    assert len(metrics) == 66
    assert metrics[0, 0, 10][:4] == (1, 2, 1, 0.4)
    assert (metrics[7, 3, 0][:3], metrics[6, 4, 0][:3]) == ((2, 0, 0), (1, 0, 1))
    assert metrics[5, 2, 3] == (2, 0, 0, 1.0, 1)


def test_box_plot_whiskers_include_values_on_iqr_fences(spark):
    amounts = [-10.01, -10.0, 20.0, 25.0, 30.0, 35.0, 40.0, 70.0, 70.01, INF, None]
    rows = [{"amt": amt, "rule_flags": make_rule_flags("A1")} for amt in amounts]
    expected_stats = (9, 20.0, 30.0, 40.0, -10.0, 70.0, 2)
    assert_same_rows(
        charts.amount_box(table(spark, rows, FLAG_COLUMNS)), [expected_stats]
    )
    rows += [{"amt": 1.0, "rule_flags": make_rule_flags("B", "B")}]
    rows += [{"amt": 5.0, "rule_flags": make_rule_flags("B")}]
    rule_stats_df = charts.amount_boxes_by_rule(table(spark, rows, FLAG_COLUMNS))
    assert_same_rows(
        rule_stats_df, [("A", *expected_stats), ("B", 3, 1.0, 1.0, 3.0, 1.0, 5.0, 0)]
    )
