"""Test the fraud rules on boundary values and missing or invalid input."""

import csv

import pytest

from tests.making import (
    INF,
    NAN,
    at,
    collect_by_key,
    make_account,
    holders,
    make_transaction,
    make_transactions_df,
)
from tillwatch.errors import InputError
from tillwatch.operators import rules
from tillwatch.operators.timeline import compute_velocities


def test_flag_messages_and_trigger_conditions(spark):
    accounts = [
        make_account(),
        make_account("homeless", long=None),
        make_account("adrift", lat=NAN),
        make_account("undated", account_creation_date="last spring"),
        make_account("new", account_creation_date="2025-01-10T12:00:00.000001"),
        make_account("punctual", account_creation_date="2025-01-10T12:00:00"),
    ]
    inf_distance_flag = "RULE_VIOLATION:LOCATION_FAR_FROM_HOME (infkm > 500km)"
    cases = [
        ({}, ""),
        ({"amt": 1000.0}, ""),
        ({"amt": 1000.01}, "RULE_VIOLATION:HIGH_AMOUNT ($1000.01 > $1000)"),
        ({"amt": INF}, rules.MISSING_AMOUNT),
        ({"merch_lat": 44.5, "merch_long": -100.0}, ""),
        (
            {"merch_lat": 44.51, "merch_long": -100.0},
            inf_distance_flag.replace("inf", "501"),
        ),
        ({"merch_lat": None}, inf_distance_flag),
        ({"merch_lat": 91.0}, inf_distance_flag),
        ({"account_id": "adrift"}, inf_distance_flag),
        ({"account_id": "homeless", "merch_lat": None}, rules.MISSING_HOME_COORDINATES),
        ({"account_id": None}, rules.MISSING_HOME_COORDINATES),
        ({"trans_date_trans_time": ""}, ""),
        ({"account_id": "punctual"}, ""),
        (
            {"account_id": "new"},
            "RULE_VIOLATION:TRANSACTION_BEFORE_ACCOUNT_CREATION (2025-01-10 vs 2025-01-10)",
        ),
        (
            {
                "account_id": "undated",
                "trans_date_trans_time": "soon",
                "merch_long": NAN,
                "amt": None,
            },
            f"{rules.INVALID_TIMESTAMP}; {rules.INVALID_CREATION_DATE}; {inf_distance_flag}; {rules.MISSING_AMOUNT}",
        ),
    ]
    rows = [
        make_transaction(str(index), **overrides)
        for index, (overrides, _) in enumerate(cases)
    ]
    checked_rows = rules.check_rules(
        make_transactions_df(spark, rows), holders(spark, accounts)
    ).collect()
    actual = {
        int(row.trans_num): (row.rule_flags, row.rule_triggered) for row in checked_rows
    }
    assert actual == {
        index: (flags, "VIOLATION" in flags) for index, (_, flags) in enumerate(cases)
    }


def test_velocity_counts_transactions_in_preceding_24_hours(spark, many_partitions):
    offsets = [0, 0, 1, 86_400, 86_401, *range(100_000, 2_000_000, 21_600)]
    rows = [
        make_transaction(str(n), trans_date_trans_time=at(seconds=offset))
        for n, offset in enumerate(offsets)
    ]
    other_rows = [
        make_transaction("other", account_id="b"),
        make_transaction("unowned", account_id=None),
    ]
    expected = {
        str(n): 1
        + sum(window_end - 86_400 <= offset < window_end for offset in offsets)
        for n, window_end in enumerate(offsets)
    }
    actual = collect_by_key(
        compute_velocities(make_transactions_df(spark, rows + other_rows)), "trans_24h"
    )
    assert actual == expected | {"other": 1, "unowned": None}


def test_velocity_rule_triggers_from_sixth_transaction_until_account_is_31_days_old(
    spark,
):
    account = make_account(account_creation_date="2024-12-10T12:00:03")
    rows = [make_transaction("copied")] * 4
    rows += [
        make_transaction(str(n), trans_date_trans_time=at(seconds=n)) for n in (1, 2, 3)
    ]
    checked_df = rules.check_rules(
        make_transactions_df(spark, rows), holders(spark, [account])
    )
    assert collect_by_key(checked_df.where("rule_triggered = 1"), "rule_flags") == {
        "2": "RULE_VIOLATION:HIGH_VELOCITY_RECENT_ACCOUNT (6 trans in 24h > 5)"
    }


def test_missing_column_skips_rule_if_optional_and_raises_if_required(spark):
    transactions_df = make_transactions_df(spark, [make_transaction("1", amt=None)])
    accounts_df = holders(spark, [make_account(lat=None)])
    checked_row = rules.check_rules(
        transactions_df.drop("merch_long", "amt"), accounts_df
    ).first()
    assert (checked_row.flag_names, checked_row.rule_triggered) == (
        [rules.MISSING_MERCHANT_COORDINATES],
        0,
    )
    with pytest.raises(InputError, match="trans_date_trans_time"):
        rules.check_rules(transactions_df.drop("trans_date_trans_time"), accounts_df)
