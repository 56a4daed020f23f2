"""Builders for small test DataFrames. All people, cards and merchants are fictitious."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.sources.schemas import (
    ACCOUNT_SCHEMA,
    COLUMN_TYPES,
    TRANSACTION_SCHEMA,
    to_ddl,
)

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 1, 10, 12)

DELIVERY_COLUMNS = [
    *(name for name in TRANSACTION_SCHEMA if name != "is_fraud"),
    "received_at",
]


def at(**offset: float) -> str:
    """Return `START` plus the offset as a timestamp string in the source format."""
    return str(START + timedelta(**offset))


def make_transaction(trans_num: str, **overrides) -> dict:
    """Build a typical transaction near account `a`'s home location, with optional overrides."""
    return {
        "trans_num": trans_num,
        "account_id": "a",
        "trans_date_trans_time": at(),
        "merchant": "Corner Shop",
        "category": "food",
        "amt": 20.0,
        "lat": 40.0,
        "long": -100.0,
        "city_pop": 5000,
        "merch_lat": 40.01,
        "merch_long": -100.01,
        "is_fraud": 0,
    } | overrides


def make_account(account_id: str = "a", **overrides) -> dict:
    """Build an account created well before `START`, with optional overrides."""
    defaults = {
        "lat": 40.0,
        "long": -100.0,
        "account_creation_date": "2020-01-01T00:00:00",
    }
    return {"account_id": account_id} | defaults | overrides


def table(
    spark: SparkSession, rows: Iterable[Mapping], columns: Iterable[str]
) -> DataFrame:
    """Build a DataFrame using the declared column types. Missing fields are null."""
    schema = {name: COLUMN_TYPES[name] for name in columns}
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def make_transactions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a transactions DataFrame."""
    return table(spark, rows, TRANSACTION_SCHEMA)


def holders(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an accounts DataFrame."""
    return table(spark, rows, ACCOUNT_SCHEMA)


def make_result_dfs(spark: SparkSession, rows: list[Mapping]) -> list[DataFrame]:
    """Build rule, anomaly and classifier result DataFrames from the rows that have each signal."""
    numbered_rows = [
        {"run_id": 1, "row_no": index} | dict(row) for index, row in enumerate(rows)
    ]
    common_cols = ["trans_num", "run_id", "row_no", "amt", "is_fraud"]
    signal_cols = (
        ["account_id", "rule_flags", "rule_triggered"],
        ["anomaly", "anomaly_score"],
    )
    signal_cols += (["predicted_fraud", "fraud_probability"],)
    return [
        table(
            spark, [row for row in numbered_rows if cols[-1] in row], common_cols + cols
        )
        for cols in signal_cols
    ]


def collect_by_key(df: DataFrame, value_col: str, key_col: str = "trans_num") -> dict:
    """Collect a dict mapping `key_col` to `value_col`."""
    return dict(df.select(key_col, value_col).collect())
