"""Test sketches, fitted weights, density estimates and samples against exact computations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import pr_auc
from tests.comparing import assert_same_rows
from tests.making import (
    NAN,
    at,
    collect_by_key,
    make_transaction,
    make_transactions_df,
    make_result_dfs,
    table,
)
from tillwatch.operators import sketches
from tillwatch.operators.calibration import fit_weights
from tillwatch.operators.charts import amount_density
from tillwatch.operators.evaluation import build_labelled_results
from tillwatch.operators.risk import assess_risk
from tillwatch.queries import charts, estimates, inputs


def finite_values(data_dir: str, column: str) -> np.ndarray:
    values = pd.read_parquet(f"{data_dir}/card_transactions.parquet")[column].to_numpy(
        float
    )
    return np.sort(values[np.isfinite(values)])


def test_approx_quartiles_are_within_rank_error_bound(spark, awkward_data_dir):
    actual = estimates.approx_feature_quartiles(spark, awkward_data_dir).collect()
    assert len(actual) == 18
    for feature, percentile, count, estimate in actual:
        values = finite_values(awkward_data_dir, feature)
        assert count == len(values)
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    january_rows = [
        make_transaction(str(n), merchant=f"stall {n}") for n in range(40_000)
    ]
    february_rows = [
        make_transaction("x", merchant=name, trans_date_trans_time=at(days=30))
        for name in ("", " ", None)
    ]
    no_timestamp_row = make_transaction("y", account_id="b", trans_date_trans_time="")
    df = table(
        spark,
        [*january_rows, *february_rows, no_timestamp_row],
        ["trans_date_trans_time", "merchant", "account_id"],
    )
    actual = {
        row.period: row[1:] for row in sketches.estimate_distinct_counts(df).collect()
    }
    assert actual.keys() == {"2025-01-10", "2025-01", "2025-02-09", "2025-02", "all"}
    assert actual["2025-02"] == (3, 2, 1)
    assert actual["all"] == (40_003, pytest.approx(40_002, rel=0.03), 1)
    union_counts_df = sketches.estimate_distinct_counts(df.union(df).repartition(3))
    assert collect_by_key(union_counts_df, "merchants", "period") == {
        period: row[1] for period, row in actual.items()
    }


def test_finds_frequent_merchants_in_high_cardinality_data(spark):
    names = [
        *["big"] * 3000,
        *["notable"] * 300,
        *["minor"] * 140,
        *map(str, range(26_560)),
    ]
    rows = [{"merchant": name, "rule_flags": "INFO:Note"} for name in [*names, None]]
    rows += [{"merchant": "unflagged", "rule_flags": ""}] * 1000
    actual_df = sketches.estimate_frequent_merchants(
        table(spark, rows, ["merchant", "rule_flags"])
    )
    expected = {"big": 3000, "notable": 300}
    assert collect_by_key(actual_df, "flagged_estimate", "merchant") == pytest.approx(
        expected, abs=75
    )
    assert actual_df.first().total_flagged == 30_000


def test_estimated_auprc_is_within_tolerance_with_and_without_ties(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 6000)
    continuous_scores = rng.normal(labels, 1)
    tied_scores = np.clip(continuous_scores, 0, 1).round(1)
    rows = [
        {"is_fraud": label, "anomaly_score": -score, "fraud_probability": probability}
        for label, score, probability in zip(
            labels.tolist(),
            continuous_scores.tolist(),
            tied_scores.tolist(),
            strict=True,
        )
    ]
    rows += [
        {"is_fraud": 1, "anomaly_score": NAN},
        {"is_fraud": None, "fraud_probability": 0.5},
    ]
    actual = sorted(
        sketches.estimate_auprc_per_model(*make_result_dfs(spark, rows)[1:]).collect()
    )
    assert [row[1:] for row in actual] == [
        (6000, labels.sum(), pytest.approx(pr_auc(labels, scores), abs=0.002))
        for scores in (continuous_scores, tied_scores)
    ]


def test_estimated_auprc_handles_no_fraud_and_empty_input(spark):
    score_dfs = make_result_dfs(spark, [{"is_fraud": 0, "anomaly_score": 0.1}])[1:]
    expected = [("pca_isolation_forest", 1, 0, 0.5), ("random_forest", 0, 0, None)]
    assert_same_rows(sketches.estimate_auprc_per_model(*score_dfs), expected)


@pytest.mark.parametrize("kept", ["true", "is_fraud = 0", "false"])
def test_loss_gradient_is_zero_at_fitted_weights(spark, awkward_data_dir, kept):
    results_df = build_labelled_results(*inputs.results(spark, awkward_data_dir)).where(
        kept
    )
    pdf = results_df.toPandas()
    anomaly_signal = np.clip(-pdf["anomaly_score"] / 0.1, 0, 1)
    features = np.array(
        [
            np.ones(len(pdf)),
            pdf["rule_triggered"].fillna(0),
            anomaly_signal,
            pdf["fraud_probability"],
        ]
    )
    weights = np.array(
        list(collect_by_key(fit_weights(results_df), "coefficient", "term").values())
    )
    residuals = 1 / (1 + np.exp(-weights @ features)) - pdf["is_fraud"].to_numpy()
    np.testing.assert_allclose(
        features @ residuals / max(len(pdf), 1) + 2e-4 * weights, 0, atol=1e-9
    )


def test_density_curve_matches_exact_gaussian_kde(spark, awkward_data_dir):
    amounts = finite_values(awkward_data_dir, "amt")
    bandwidth = amounts.std(ddof=1) * len(amounts) ** -0.2
    grid = np.linspace(amounts[0], amounts[-1], 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - amounts) / bandwidth) ** 2)
    density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    expected = zip(range(200), grid.tolist(), density.tolist(), strict=True)
    assert_same_rows(charts.amount_density_curve(spark, awkward_data_dir), expected)
    assert amount_density(
        make_transactions_df(spark, [make_transaction("1"), make_transaction("2")])
    ).isEmpty()


def test_sample_queries_return_exact_sample_sizes(spark, larger_data_dir):
    assert estimates.sample_transactions(spark, larger_data_dir).count() == 75
    assert estimates.resample_with_replacement(spark, larger_data_dir).count() == 20_000

    risk_pdf = assess_risk(*inputs.results(spark, larger_data_dir)).toPandas()
    sample_pdf = charts.risk_scatter_sample(spark, larger_data_dir).toPandas()
    for level, stratum in risk_pdf.groupby("risk_level"):
        stratum_sample = sample_pdf[sample_pdf["risk_level"] == level]
        assert (len(stratum_sample), set(stratum_sample["level_rows"])) == (
            min(1000, len(stratum)),
            {len(stratum)},
        )
        assert Counter(stratum_sample["trans_num"]) <= Counter(stratum["trans_num"])
        assert stratum_sample["risk_score"].mean() == pytest.approx(
            stratum["risk_score"].mean(), abs=0.01
        )
