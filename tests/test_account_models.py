"""Test per-account models for accounts that fit in one task and accounts that span several."""

import numpy as np
import pytest
from tests.comparing import assert_same_rows
from tests.making import NAN, collect_by_key, make_transaction, make_transactions_df
from tillwatch.models.account_anomaly import (
    fit_account_anomaly_models,
    load_account_anomaly_models,
    score_by_account_models,
)
from tillwatch.models.account_classifier import (
    load_account_classifiers,
    train_account_classifiers,
)
from tillwatch.settings import ClassifierSettings

TASK_ROWS = 150


def history(
    account_id: str, size: int, typical_amount: float, fraud_amount: float
) -> list[dict]:
    """Build transactions: four frauds near `fraud_amount`, then the rest near `typical_amount`."""
    factors = np.random.default_rng(size).uniform(0.9, 1.1, size).tolist()
    return [
        make_transaction(
            f"{account_id}-{n}",
            account_id=account_id,
            is_fraud=int(n < 4),
            city_pop=None,
        )
        | {"amt": factor * (fraud_amount if n < 4 else typical_amount)}
        for n, factor in enumerate(factors)
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Transactions where typical `thrifty` amounts are anomalous for `fleet`, and vice versa."""
    fleet_rows = history("fleet", 400, 900, 20)
    return [
        *history("thrifty", 100, 20, 900),
        *fleet_rows,
        *fleet_rows[-1:] * 50,
        make_transaction("fleet-gap", account_id="fleet", amt=NAN, city_pop=None),
        *[
            make_transaction(
                "unsettled-bulk", account_id="unsettled bulk", is_fraud=None
            )
        ]
        * 200,
        make_transaction("lone", account_id="lone", is_fraud=1),
        make_transaction(
            "unsettled", account_id="unsettled", is_fraud=None, category=None
        ),
        make_transaction("unowned", account_id=None),
    ]


def test_scores_each_account_against_its_own_history(spark, rows, folder):
    scored_df = fit_account_anomaly_models(
        make_transactions_df(spark, rows), folder, task_rows=TASK_ROWS
    )
    scored_pdf = scored_df.toPandas()
    scores = collect_by_key(scored_df, "anomaly_score")
    assert len(scored_pdf) == len(rows) - 1
    assert scored_pdf.groupby("trans_num")["anomaly_score"].nunique().max() == 1
    assert scores["lone"] == scores["unsettled-bulk"] == 0
    for account_id in ("thrifty", "fleet"):
        account_pdf = scored_pdf[scored_pdf["account_id"] == account_id]
        assert account_pdf["anomaly"].sum() == pytest.approx(
            0.05 * len(account_pdf), abs=1
        )
        assert account_pdf.loc[account_pdf["is_fraud"] == 1, "anomaly"].all()

    saved_models = load_account_anomaly_models(spark, folder)
    inference_df = make_transactions_df(
        spark, [*rows, make_transaction("stranger", account_id="new")]
    )
    rescored_df = score_by_account_models(inference_df, saved_models, task_rows=60)
    unscored_rows = [
        ("unowned", None, 0, None, None),
        ("stranger", "new", 0, None, None),
    ]
    assert_same_rows(rescored_df, scored_df.collect() + unscored_rows, tolerance=0)

    single_account_df = fit_account_anomaly_models(
        make_transactions_df(spark, rows[99::-1]), f"{folder}-alone"
    )
    assert collect_by_key(single_account_df, "anomaly_score").items() <= scores.items()


@pytest.fixture(scope="module")
def varied(spark, rows):
    """Transactions with noisy labels, missing values, duplicates, mixed categories and edge cases."""
    rng = np.random.default_rng(3)
    noisy_rows = [
        make_transaction(
            str(n), account_id=f"a{n % 7 // 3}", amt=round(rng.lognormal(3, 1), 2)
        )
        | {
            "merch_lat": rng.normal(40, 1),
            "merch_long": [rng.normal(-100, 1), NAN][n % 9 == 0],
        }
        | {
            "category": ["food", "fuel", None][n % 3],
            "is_fraud": rng.choice([0, 0, 0, 1, None]),
        }
        for n in range(900)
    ]
    return make_transactions_df(
        spark, [*noisy_rows, *noisy_rows[:1] * 200, *rows[-204:]]
    )


def test_distributed_anomaly_model_matches_single_task(varied, folder):
    single_task_df, distributed_df = (
        fit_account_anomaly_models(varied, f"{folder}/{size}", task_rows=size)
        for size in (999, 90)
    )
    assert_same_rows(distributed_df, single_task_df)


def test_distributed_classifier_matches_single_task(spark, varied, folder):
    settings = ClassifierSettings(trees=12, max_depth=5)
    single_task_df, distributed_df = (
        train_account_classifiers(varied, None, f"{folder}/{size}", settings, size)
        for size in (999, 90)
    )
    assert single_task_df.select("fraud_probability").distinct().count() > 500
    assert_same_rows(distributed_df, single_task_df, tolerance=0)
    saved_models = (
        load_account_classifiers(spark, f"{folder}/{size}") for size in (999, 90)
    )
    assert_same_rows(*saved_models, tolerance=0)
