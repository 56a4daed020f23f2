"""Tests for stored tables: atomic commits, idempotent writes and out-of-order batches."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.making import (
    DELIVERY_COLUMNS,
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
from tillwatch.operators.rules import check_rules
from tillwatch.plans.account_store import AccountStore
from tillwatch.plans.assessment_store import AssessmentStore
from tillwatch.plans.flag_store import FlagStore
from tillwatch.sources import stored_tables
from tillwatch.sources.stored_tables import AppendTable, KeyedTable
from tillwatch.sources.tables import load_table
from tillwatch.sources.versions import get_latest_version, new_version


def make_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value int")


def test_uncommitted_version_is_ignored(spark, folder):
    with new_version(spark, folder, "good"):
        pass
    with pytest.raises(InterruptedError), new_version(
        spark, folder, "stopped"
    ) as failed_path:
        make_key_value_df(spark, a=1).write.parquet(failed_path)
        raise InterruptedError
    assert get_latest_version(spark, folder).label == "good"
    with new_version(spark, folder, "stopped") as retry_path:
        assert retry_path != failed_path
    assert get_latest_version(spark, folder).label == "stopped"


def test_keyed_table_upserts_deletes_and_compacts(spark, folder):
    keyed_table = KeyedTable(spark, folder, ["key"])
    keyed_table.upsert(make_key_value_df(spark, a=1, b=1, c=1), "first")
    keyed_table.upsert(
        make_key_value_df(spark, a=2, d=2),
        "second",
        remove=make_key_value_df(spark, b=0, c=0),
    )
    keyed_table.upsert(make_key_value_df(spark, c=3), "third")
    with pytest.raises(PySparkException):
        keyed_table.upsert(
            make_key_value_df(spark, a=0)
            .repartition(2)
            .withColumn("value", 1 / F.col("value")),
            "bad",
        )
    expected = [("a", 2), ("c", 3), ("d", 2)]
    assert_same_rows(keyed_table.read(), expected)
    assert_same_rows(load_table(spark, folder), expected)
    assert_same_rows(
        keyed_table.lookup(make_key_value_df(spark, a=0, b=0, z=0)), [("a", 2)]
    )

    keyed_table.compact()
    reopened_table = KeyedTable(spark, folder, ["key"])
    reopened_table.upsert(make_key_value_df(spark, a=9), "second")
    assert_same_rows(reopened_table.read(), expected)


def test_auto_compaction_and_lookup_above_broadcast_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    keyed_table = KeyedTable(spark, folder, ["key"], partitioning="0")
    for batch_id in range(4):
        keyed_table.upsert(
            make_key_value_df(spark, latest=batch_id, **{f"k{batch_id}": batch_id}),
            f"batch-{batch_id}",
        )
    assert keyed_table.batches() == [f"batch-{batch_id}" for batch_id in range(4)]
    assert not any("batch-1" in file for file in keyed_table.read().inputFiles())
    assert_same_rows(
        keyed_table.lookup(make_key_value_df(spark, latest=0, k0=0)),
        [("latest", 3), ("k0", 0)],
    )


def test_compaction_skips_large_slices_and_unaffected_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    keyed_table = KeyedTable(spark, folder, ["key"], partitioning="length(key)")
    keyed_table.upsert(
        make_key_value_df(spark, a=0, **{f"k{n}": n for n in range(1000, 3000)}),
        "large",
    )
    keyed_table.upsert(
        make_key_value_df(spark, k1000=0),
        "change",
        remove=make_key_value_df(spark, k1001=0),
    )
    keyed_table.upsert(make_key_value_df(spark, k9999=0), "addition")
    versions = sorted(
        file.split("/")[-3].partition("-")[2]
        for file in keyed_table.read().inputFiles()
    )
    assert versions == ["_merged", "large", "large"]
    actual = collect_by_key(keyed_table.read(), "value", "key")
    assert (len(actual), actual["k1000"], "k1001" in actual) == (2001, 0, False)


def test_append_table_compacts_slices(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    append_table = AppendTable(spark, folder, partitioning="value")
    for batch_id in "abcc":
        append_table.append(make_key_value_df(spark, same=1, unplaced=None), batch_id)
    assert len(append_table.read().inputFiles()) == 2
    assert_same_rows(append_table.read(), [("same", 1), ("unplaced", None)] * 3)
    assert (append_table.read([1]).count(), append_table.read([]).count()) == (3, 0)


def test_daily_batch_scans_only_affected_and_adjacent_date_partitions(
    spark, folder, monkeypatch
):
    store = FlagStore(
        spark,
        folder,
        holders(spark, [make_account(account_creation_date="2025-01-05")]),
    )
    history = [
        make_transaction(str(n), trans_date_trans_time=at(days=n)) for n in range(12)
    ]
    store.start_from(make_transactions_df(spark, history))
    scanned_days = set()
    original_scan = KeyedTable._scan

    def record_scan(self, contents, slices):
        scanned_days.update(
            int(name.rpartition("=")[2]) for name, _ in slices if self is store.table
        )
        return original_scan(self, contents, slices)

    monkeypatch.setattr(KeyedTable, "_scan", record_scan)
    date_correction = make_transaction(
        "2", trans_date_trans_time=at(days=9), received_at=datetime(2025, 2, 1)
    )
    store.apply_by_day(table(spark, [date_correction], DELIVERY_COLUMNS))
    first_day = (date(2025, 1, 10) - date(1970, 1, 1)).days
    assert {day - first_day for day in scanned_days} == {1, 2, 3, 8, 9, 10}
    expected = [(str(n), at(days=9 if n == 2 else n)) for n in range(12)]
    assert_same_rows(
        store.table.read().select("trans_num", "trans_date_trans_time"), expected
    )


def test_account_store_handles_out_of_order_and_duplicate_uploads(spark, folder):
    def make_uploads_df(*uploads):
        rows = [
            (upload_id, datetime(2025, 4, day), json.dumps(body))
            for upload_id, day, body in uploads
        ]
        return create_local_dataframe(
            spark, rows, "upload_id bigint, received_at timestamp_ntz, body string"
        )

    newer_df = make_uploads_df(
        (1, 9, {"account_id": "a", "city": "Late"}),
        (2, 5, {"account_id": "new"}),
        (3, 5, []),
    )
    older_df = make_uploads_df(
        (4, 1, {"account_id": "a", "city": "Early"}),
        (5, 5, {"account_id": "new", "lat": 1}),
    )
    store = AccountStore(spark, folder)
    store.start_from(holders(spark, [make_account(), make_account("b")]))
    for batch_df in (newer_df, older_df, newer_df):
        store.apply(batch_df)
    expected = [("a", "updated", 1, "Late", None), ("b", "kept", None, None, 40.0)]
    expected.append(("new", "inserted", 5, None, 1.0))
    assert_same_rows(
        store.table.read().select("account_id", "action", "upload_id", "city", "lat"),
        expected,
    )
    assert_same_rows(
        store.quarantine.read().select("upload_id", "reason"), [(3, "not_an_object")]
    )


def test_assessment_requires_flags_and_keeps_scores_from_latest_run(spark, folder):
    store = AssessmentStore(spark, folder)
    newer_run = {
        "trans_num": "t",
        "run_id": 2,
        "anomaly_score": None,
        "fraud_probability": 1.0,
    }
    store.apply(*make_result_dfs(spark, [newer_run]), "second-run")
    assert store.current().isEmpty()
    older_run = {
        "trans_num": "t",
        "rule_triggered": 1,
        "anomaly_score": -0.1,
        "fraud_probability": 0.0,
    }
    store.apply(*make_result_dfs(spark, [older_run]), "first-run")
    assert_same_rows(store.current(), [("t", 1, 1, 0.0, 1.0, 0.7, "High")])


def test_new_backlog_with_same_run_ids_and_size_is_not_skipped_as_duplicate(
    spark, folder
):
    store = AssessmentStore(spark, folder)
    for row_no in (1, 2, 2):
        flag = {"trans_num": f"t{row_no}", "row_no": row_no, "rule_triggered": 1}
        store.apply_in_batches(*make_result_dfs(spark, [flag]), batches=1)
    assert len(store.table.batches()) == 2
    assert collect_by_key(store.current(), "risk_score") == {"t1": 0.3, "t2": 0.3}


def test_new_deliveries_on_same_day_are_not_skipped_as_duplicates(spark, folder):
    store = FlagStore(spark, folder, holders(spark, [make_account()]))
    store.start_from(make_transactions_df(spark, []))
    for hour in (8, 20):
        delivery = make_transaction(
            f"at-{hour}", received_at=datetime(2025, 1, 20, hour)
        )
        store.apply_by_day(table(spark, [delivery], DELIVERY_COLUMNS))
    assert collect_by_key(store.table.read(), "rule_triggered") == {
        "at-8": 0,
        "at-20": 0,
    }


def test_late_and_corrected_rows_update_flags_of_existing_rows(spark, folder):
    accounts_df = holders(spark, [make_account(account_creation_date="2025-01-05")])
    history = [
        make_transaction(str(n), trans_date_trans_time=at(hours=5 * n))
        for n in range(5)
    ]
    late = make_transaction(
        "late", trans_date_trans_time=at(hours=1), received_at=datetime(2025, 1, 20)
    )
    corrected = make_transaction("0", account_id="b", received_at=datetime(2025, 1, 21))
    stale = make_transaction("late", amt=5000.0, received_at=datetime(2025, 1, 19))

    def get_flagged_ids() -> list[str]:
        return list(
            collect_by_key(store.table.read().where("rule_triggered = 1"), "rule_flags")
        )

    store = FlagStore(spark, folder, accounts_df)
    store.start_from(make_transactions_df(spark, history * 2))
    assert get_flagged_ids() == []
    store.apply_by_day(table(spark, [late, late], DELIVERY_COLUMNS))
    assert get_flagged_ids() == ["4"]

    store = FlagStore(spark, folder, accounts_df)
    store.apply_by_day(table(spark, [stale, late, late, corrected], DELIVERY_COLUMNS))
    assert len(store.table.batches()) == 4
    recomputed_df = check_rules(
        make_transactions_df(spark, [corrected, late, *history[1:]]), accounts_df
    )
    assert collect_by_key(store.table.read(), "rule_flags") == collect_by_key(
        recomputed_df, "rule_flags"
    )
    assert get_flagged_ids() == []
