"""Test that the rules and flag store avoid unnecessary shuffles of full transaction rows."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.making import (
    DELIVERY_COLUMNS,
    at,
    collect_by_key,
    make_account,
    holders,
    make_transaction,
    make_transactions_df,
    table,
)
from tillwatch.operators.core import joins
from tillwatch.operators.rules import check_rules
from tillwatch.plans.flag_store import FlagStore
from tillwatch.sources.stored_tables import KeyedTable


@pytest.fixture
def wide_shuffles(configure, capsys):
    """Disable auto-broadcast and return a function counting shuffles of a column no rule reads."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.debug.maxToStringFields", 100)

    def count_wide_shuffles(df) -> int:
        df.explain("formatted")
        return len(
            re.findall(r"\) Exchange\nInput .*\bmerchant#", capsys.readouterr().out)
        )

    return count_wide_shuffles


@pytest.fixture
def accounts(spark):
    return holders(
        spark, [make_account(account_creation_date="2025-01-05"), make_account("old")]
    )


@pytest.fixture
def burst() -> list[dict]:
    return [
        make_transaction(f"{n:03}", trans_date_trans_time=at(seconds=n))
        for n in range(150)
    ]


def test_high_velocity_account_is_counted_without_shuffling_full_rows(
    spark, accounts, burst, wide_shuffles, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 12 * len(burst))
    checked_df = check_rules(make_transactions_df(spark, burst), F.broadcast(accounts))
    assert wide_shuffles(checked_df) == 0
    flags = collect_by_key(checked_df, "rule_flags")
    counts = [
        re.findall(r"(\d+) trans in 24h", flags[row["trans_num"]]) for row in burst
    ]
    assert counts == [[]] * 5 + [[str(n)] for n in range(6, 151)]


def test_initial_load_without_duplicates_does_not_shuffle_full_rows(
    spark, accounts, burst, folder, wide_shuffles, monkeypatch
):
    dedup_input_rows = []
    shuffle_counts = []
    df_class = type(accounts)
    original_distinct = df_class.distinct
    original_upsert = KeyedTable.upsert

    def spy_distinct(df):
        dedup_input_rows.extend(df.collect() if "merchant" in df.columns else [])
        return df if "merchant" in df.columns else original_distinct(df)

    def spy_upsert(self, rows, batch):
        shuffle_counts.append(wide_shuffles(rows))
        original_upsert(self, rows, batch)

    monkeypatch.setattr(df_class, "distinct", spy_distinct)
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    FlagStore(spark, folder, accounts).start_from(make_transactions_df(spark, burst))
    assert (dedup_input_rows, shuffle_counts) == ([], [0, 0])


@pytest.mark.parametrize("limit", [0, 100, 2**20])
def test_stored_flags_are_independent_of_broadcast_limit(
    spark, accounts, burst, folder, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rows = [
        *burst,
        make_transaction("calm", account_id="old"),
        make_transaction("unowned", account_id=None),
    ]
    reassigned_row = make_transaction(
        "000", account_id="old", received_at=datetime(2025, 1, 20)
    )
    store = FlagStore(spark, folder, accounts)
    store.start_from(make_transactions_df(spark, [*rows, rows[3], rows[-1]]))
    store.apply_by_day(table(spark, [reassigned_row], DELIVERY_COLUMNS))
    expected_df = check_rules(
        make_transactions_df(spark, [reassigned_row, *rows[1:]]), accounts
    )
    assert store.table.read().count() == len(rows)
    assert collect_by_key(store.table.read(), "rule_flags") == collect_by_key(
        expected_df, "rule_flags"
    )
