"""Data quality profiling for transaction defects that affect rule and model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import (
    finite_or_null,
    is_labelled,
    percent,
    sum_or_zero,
)
from tillwatch.functions.text import null_if_empty, trimmed
from tillwatch.functions.times import (
    TIME_COLUMN,
    is_unparseable,
    parse_transaction_time,
)
from tillwatch.operators.core.frames import named, union_all
from tillwatch.operators.geodesy import MERCHANT, ROW_HOME, is_valid_point


def profile_defects(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the count and percentage of rows affected by each defect type."""
    row_checks = {
        "missing_account": F.col("account_id").isNull(),
        "missing_time": null_if_empty(TIME_COLUMN).isNull(),
        "invalid_time": is_unparseable(TIME_COLUMN, parse_transaction_time()),
        "missing_amount": finite_or_null("amt").isNull(),
        "negative_amount": finite_or_null("amt") < 0,
        "bad_merchant_point": ~is_valid_point(MERCHANT),
        "bad_home_point": ~is_valid_point(ROW_HOME),
        "missing_merchant": null_if_empty(trimmed("merchant")).isNull(),
        "missing_category": F.col("category").isNull(),
        "missing_label": F.col("is_fraud").isNull() | ~is_labelled(),
    }
    counts = {defect: F.count_if(condition) for defect, condition in row_checks.items()}
    account_counts = (
        transactions.select("account_id").dropna().groupBy("account_id").count()
    )
    unknown_accounts = account_counts.join(accounts, "account_id", "left_anti")
    duplicate_count = F.count("*") - F.count_distinct("trans_num")
    partial_totals = union_all(
        [
            transactions.agg(F.count("*").alias("rows"), *named(counts)),
            transactions.agg(duplicate_count.alias("repeated_row")),
            unknown_accounts.agg(F.sum("count").alias("unknown_account")),
        ]
    )
    return (
        partial_totals.agg(
            *[sum_or_zero(name).alias(name) for name in partial_totals.columns]
        )
        .unpivot("rows", None, "defect", "row_count")
        .select("defect", "row_count", percent("row_count", "rows").alias("share_pct"))
    )
