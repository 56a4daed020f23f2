"""Tests for streaming jobs: restarts, crash recovery and late-arriving data."""

import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.making import (
    DELIVERY_COLUMNS,
    NAN,
    START,
    at,
    collect_by_key,
    make_account,
    holders,
    make_transaction,
    make_transactions_df,
    make_result_dfs,
    table,
)
from tillwatch.operators.core import joins
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.streaming import alerts, monitors
from tillwatch.streaming.adaptive import adaptive_scores
from tillwatch.streaming.bursts import quick_bursts
from tillwatch.streaming.feeds import read_file_stream, replay_table
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.velocity import velocity_alerts


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and reopens the stream to simulate a restart."""

    def append_and_reopen(*rows: dict):
        landing_dir = str(tmp_path / "feed")
        table(spark, rows, DELIVERY_COLUMNS).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        return read_file_stream(spark, landing_dir, DELIVERY_COLUMNS)

    return append_and_reopen


def after(trans_num: str, seconds: int, **overrides) -> dict:
    """Build a transaction whose event and arrival times are both `seconds` after START."""
    event_time = START + timedelta(seconds=seconds)
    return (
        make_transaction(
            trans_num, trans_date_trans_time=str(event_time), received_at=event_time
        )
        | overrides
    )


@pytest.mark.parametrize(("per_file", "copied"), [(20, True), (7, False)])
def test_replay_emits_all_rows_in_multiple_batches(
    spark, tmp_path, folder, per_file, copied
):
    df = make_transactions_df(
        spark, [make_transaction(str(n % 15)) for n in range(20)]
    ).coalesce(1)
    df.write.option("maxRecordsPerFile", per_file).parquet(f"{tmp_path}/stored")
    feed = replay_table(spark, f"{tmp_path}/stored", f"{tmp_path}/copy")
    job = StreamJob.appending(feed.stream, folder)
    assert_same_rows(job.catch_up(), df)
    assert len(job.table.batches()) == 3
    assert (tmp_path / "copy").exists() == copied


@pytest.mark.parametrize("written_before_crash", [False, True])
def test_crash_recovery_applies_batch_exactly_once(
    deliver, folder, written_before_crash
):
    job = monitors.latest_transactions(
        deliver(after("t", 5, amt=2.0), after("t", 5, amt=2.0)), folder
    )

    def simulate_crash(batch_df, batch_id):
        if written_before_crash:
            job.write_batch(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, write_batch=simulate_crash).catch_up(expected_rows=10)
    stream_df = deliver(
        after("t", 1, amt=1.0), after("t", 5, amt=2.0), after("u", 9, amt=NAN)
    )
    result_df = monitors.latest_transactions(stream_df, folder).catch_up()
    assert_same_rows(
        result_df.select("trans_num", "amt", "deliveries"),
        [("t", 2.0, 2), ("u", None, 1)],
    )


def test_accounts_too_large_to_broadcast_are_joined_per_batch(
    spark, deliver, folder, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    distant_rows = [make_transaction(str(n), merch_lat=0.0) for n in range(50)]
    stream_df = deliver(
        *distant_rows,
        *distant_rows,
        make_transaction("near"),
        make_transaction("unowned", account_id=None, amt=2000.0),
    )
    alerts_df = alerts.rule_alerts(
        stream_df, holders(spark, [make_account()]), folder
    ).catch_up(expected_rows=100)
    expected = [(str(n), "a", ["LOCATION_FAR_FROM_HOME"]) for n in range(50)]
    assert_same_rows(alerts_df, [*expected, ("unowned", None, ["HIGH_AMOUNT"])])


@pytest.mark.parametrize("broadcast_limits", [(0, 1000), (1000, 0)])
def test_watchlist_deduplicates_when_join_strategy_changes_on_restart(
    spark, deliver, folder, monkeypatch, broadcast_limits
):
    reference_dfs = make_transactions_df(
        spark, [make_transaction("old")]
    ), create_local_dataframe(spark, [("Mill",)], "company string")
    first_batch = [
        after("1", 9, merchant="Fraud_Stall"),
        after("2", 0),
        after("3", 0, merchant=" MILL"),
    ]
    second_batch = [
        after("1", 0, merchant="fraud_stall "),
        after("4", 0, merchant=None),
        after("5", 0),
    ]
    for batch, limit in zip((first_batch, second_batch), broadcast_limits, strict=True):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        watchlist_df = monitors.merchant_watchlist(
            deliver(*batch), *reference_dfs, folder
        ).catch_up(10)
    assert_same_rows(watchlist_df, [("fraud_stall", True, START, 1)])


def test_stateful_stream_writes_batches_with_aqe_enabled(deliver, folder):
    def select_aqe_setting(batch_df):
        return batch_df.select(
            F.lit(batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )

    job = StreamJob.appending(deliver(after("1", 0)).dropDuplicates(), folder)
    assert_same_rows(job.before_writing(select_aqe_setting).catch_up(10), [("true",)])


def test_late_rows_trigger_and_update_velocity_alerts(spark, deliver, folder):
    accounts_df = holders(spark, [make_account(account_creation_date="2025-01-05")])

    def run_and_get_counts(*rows: dict) -> dict:
        return collect_by_key(
            velocity_alerts(deliver(*rows), accounts_df, folder).catch_up(10),
            "trans_24h",
        )

    on_time_rows = [after(str(n), 80_000 + n) for n in range(6)]
    assert run_and_get_counts(*on_time_rows) == {"5": 6}
    assert run_and_get_counts(after("late", 0), *on_time_rows[:2]) == {"4": 6, "5": 7}


def test_late_row_merges_adjacent_bursts(deliver, folder):
    def run_and_get_burst_sizes(*rows: dict) -> dict:
        sizes_by_start = collect_by_key(
            quick_bursts(deliver(*rows), folder).catch_up(10),
            "transactions",
            "first_ts",
        )
        return {
            (first_ts - START).total_seconds(): size
            for first_ts, size in sizes_by_start.items()
        }

    assert run_and_get_burst_sizes(
        *(after(str(s), s) for s in (0, 299, 599, 600, 1000))
    ) == {0: 2, 599: 2}
    assert run_and_get_burst_sizes(
        after("0", 0), after("bridge", 400), after("early", -10)
    ) == {-10: 6}


def test_risk_alert_requires_all_three_detector_results(spark, folder):
    signals = {
        "trans_num": "t",
        "rule_triggered": 1,
        "anomaly_score": NAN,
        "fraud_probability": 1.0,
    }
    result_dfs = make_result_dfs(
        spark, [signals, {"trans_num": "t", "run_id": 2, "anomaly_score": -1.0}]
    )

    def run_with_inputs(*input_indexes: int):
        for index, df in enumerate(result_dfs):
            df.limit(9 * (index in input_indexes)).write.mode("append").parquet(
                f"{folder}/{index}"
            )
        stream_dfs = [
            read_file_stream(spark, f"{folder}/{n}", df.columns)
            for n, df in enumerate(result_dfs)
        ]
        return alerts.risk_alerts(*stream_dfs, folder).catch_up(expected_rows=10)

    assert run_with_inputs(1, 2).isEmpty()
    assert_same_rows(run_with_inputs(0), [("t", 1, None, 0.7, "High")])
    assert_same_rows(run_with_inputs(0, 2), [("t", 1, None, 0.7, "High")] * 4)


def test_running_aggregates_resume_after_restart(spark, tmp_path):
    columns = ["trans_date_trans_time", "is_fraud", "rule_flags", "rule_triggered"]
    columns.append("predicted_fraud")
    true_positive = make_transaction(
        "1", is_fraud=1, rule_flags="X", rule_triggered=1, predicted_fraud=1
    )
    false_negative = make_transaction(
        "2", is_fraud=1, rule_flags="INFO:x", trans_date_trans_time=at(days=1)
    )
    for batch in (
        [true_positive, false_negative],
        [make_transaction("late", predicted_fraud=1), {}],
    ):
        table(spark, batch, columns).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = read_file_stream(spark, f"{tmp_path}/feed", columns)
        counts_df = monitors.daily_flag_counts(
            stream_df, f"{tmp_path}/counts"
        ).catch_up(10)
        metrics_df = monitors.sliding_classifier_metrics(
            stream_df, f"{tmp_path}/metrics", 2
        ).catch_up(10)
    assert {row[0].day: row[1:] for row in counts_df.collect()} == {
        10: (2, 1, 1),
        11: (1, 1, 0),
    }
    assert {row[0].day: row[1:] for row in metrics_df.collect()} == {
        9: (0, 1, 0, 1, 0.5, 1.0),
        10: (0, 1, 1, 1, 0.5, 0.5),
        11: (0, 0, 1, 0, 0.0, 0.0),
    }


def test_profiles_update_after_scoring_and_adapt_to_drift(spark, deliver, folder):
    baseline = [(-day * 86_400, 20.0 + day) for day in range(1, 21)]
    drifted = [(day * 86_400, 2000.0) for day in range(8)]
    baseline_rows = [after(f"old{offset}", offset, amt=amt) for offset, amt in baseline]
    history_df = make_transactions_df(
        spark,
        [
            *baseline_rows,
            make_transaction("misdated", trans_date_trans_time=at(days=10**6)),
        ],
    )
    drifted_rows = [after(str(offset), offset, amt=amt) for offset, amt in drifted]
    edge_cases = [
        after("first", 5, account_id="b"),
        after("gap", 6, amt=None),
        after("x", 7, account_id=None),
    ]
    for batch in (edge_cases[2:], drifted_rows[:3] + edge_cases, drifted_rows[2:]):
        scored_df = adaptive_scores(deliver(*batch), history_df, folder).catch_up(
            expected_rows=10
        )

    expected = {"first": None, "gap": None}
    for index, (current_offset, amount) in enumerate(drifted):
        offsets, amounts = np.array(baseline + drifted[:index]).T
        weights = 0.5 ** ((current_offset - offsets) / (30 * 86_400))
        mean = np.average(np.log1p(amounts), weights=weights)
        variance = (weights @ (np.log1p(amounts) - mean) ** 2 + 1) / weights.sum()
        expected[str(current_offset)] = (math.log1p(amount) - mean) / math.sqrt(
            variance
        )
    assert scored_df.count() == len(expected)
    assert collect_by_key(scored_df, "amount_z") == pytest.approx(expected)
    predictions = collect_by_key(scored_df, "anomaly")
    assert (
        predictions["0"],
        predictions[drifted_rows[-1]["trans_num"]],
        predictions["first"],
    ) == (1, 0, None)


def test_score_depends_only_on_earlier_rows_from_same_account(spark, deliver, folder):
    account_ids = ["alone", "later in the batch", "later in an earlier batch"]
    history = [
        after(
            f"{account_id}{day}", -day * 86_400, account_id=account_id, amt=30.0 + day
        )
        for account_id in account_ids
        for day in range(1, 21)
    ]

    def make_high_amount_rows(account_id: str, days: range) -> list[dict]:
        return [
            after(f"{account_id}+{n}", n * 86_400, account_id=account_id, amt=2000.0)
            for n in days
        ]

    unrelated_rows = [
        after(f"other{n}", n * 86_400, account_id="other") for n in (-400, 36_500)
    ]
    first_batch = make_high_amount_rows(
        account_ids[0], range(1)
    ) + make_high_amount_rows(account_ids[2], range(1, 6))
    second_batch = (
        make_high_amount_rows(account_ids[1], range(6))
        + make_high_amount_rows(account_ids[2], range(1))
        + unrelated_rows[1:]
    )
    for batch in (unrelated_rows[:1], first_batch, second_batch):
        scored_df = adaptive_scores(
            deliver(*batch), make_transactions_df(spark, history), folder
        ).catch_up(10)
    z_scores = collect_by_key(scored_df, "amount_z")
    assert z_scores["alone+0"] > 10
    assert [z_scores[f"{account_id}+0"] for account_id in account_ids] == pytest.approx(
        [z_scores["alone+0"]] * 3
    )
    assert collect_by_key(scored_df, "anomaly_score")["other36500"] is None
