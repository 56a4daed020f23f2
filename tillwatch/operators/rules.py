"""The four fraud rules.

A transaction violates a rule if it predates its account, is far from the account's home, has a
high amount, or exceeds the 24-hour velocity limit on a new account. Missing or invalid inputs
that prevent a check are recorded as informational flags, which never trigger an alert.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.flags import SEPARATOR, format_violation
from tillwatch.functions.numeric import finite_or_null, indicator, is_one, percent
from tillwatch.functions.times import (
    DAY,
    MINUTE,
    TIME_COLUMN,
    epoch_seconds,
    is_unparseable,
    parse_transaction_time,
    seconds_between,
)
from tillwatch.operators.accounts import (
    select_account_attributes,
    with_default_account_id,
)
from tillwatch.operators.core.frames import (
    with_pushdown_barrier,
    has_columns,
    named,
    require_columns,
)
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.geodesy import ACCOUNT_HOME, MERCHANT, with_distance
from tillwatch.operators.timeline import (
    EVENT_KEYS,
    select_valid_events,
    compute_rolling_24h_counts,
)
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import RuleSettings
from tillwatch.sources.schemas import HAS_COORDINATES_COLUMN

# Violation and informational flag names, as they appear in the stored flag text.
BEFORE_CREATION = "TRANSACTION_BEFORE_ACCOUNT_CREATION"
FAR_FROM_HOME = "LOCATION_FAR_FROM_HOME"
HIGH_AMOUNT = "HIGH_AMOUNT"
HIGH_VELOCITY = "HIGH_VELOCITY_RECENT_ACCOUNT"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
INVALID_CREATION_DATE = "INVALID_ACCOUNT_DATE_FORMAT"
MISSING_MERCHANT_COORDINATES = "INFO:Missing_Merchant_Coordinates_For_Location_Check"
MISSING_HOME_COORDINATES = "INFO:Missing_Account_Coordinates_For_Location_Check"
MISSING_AMOUNT = "INFO:Missing_Amount_For_Check"

VIOLATIONS = (BEFORE_CREATION, FAR_FROM_HOME, HIGH_AMOUNT, HIGH_VELOCITY)
RULE_INPUTS = ("trans_num", "account_id", TIME_COLUMN, "amt", *MERCHANT)
RESULT_COLUMNS = ("flag_names", "rule_flags", "rule_triggered")

SWEPT_THRESHOLDS = {
    "amount": (500, 1000, 2000, 4000),
    "distance": (250, 500, 1000, 2000),
    "velocity": (3, 5, 10, 20),
}


@dataclass(frozen=True)
class Flag:
    """A named condition: a violation if it has `details`, otherwise informational."""

    name: str
    applies: Column
    details: Column | None = None

    @property
    def is_violation(self) -> bool:
        """Whether the flag triggers an alert."""
        return self.details is not None

    def text(self) -> Column:
        """Return the flag text to store, or null where the flag does not apply."""
        text = (
            format_violation(self.name, self.details)
            if self.is_violation
            else self.name
        )
        return F.when(self.applies, text)


def check_rules(
    transactions: DataFrame,
    accounts: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Apply all rules, adding `flag_names`, the formatted `rule_flags` and `rule_triggered`."""
    transactions = with_default_account_id(transactions.drop(*RESULT_COLUMNS), accounts)
    features = with_rule_features(transactions, accounts)
    events = select_new_account_events(transactions, accounts, settings)
    features = with_velocity(features, events, settings.max_daily_transactions)
    return features.select(
        *transactions.columns, *named(build_rule_columns(transactions, settings))
    )


def apply_stateless_rules(
    transactions: DataFrame,
    accounts: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Add `violations` from the stateless, row-level rules. Also supports streaming DataFrames."""
    flags = [flag for flag in _row_flags(transactions, settings) if flag.is_violation]
    features = with_rule_features(transactions, accounts)
    return features.select(
        *transactions.columns, _triggered_flag_names(flags).alias("violations")
    )


def with_rule_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the row-level rule features: `trans_ts`, the account attributes and `home_km`."""
    require_columns(transactions, [TIME_COLUMN, "account_id"], "transactions")
    features = transactions.join(
        select_account_attributes(accounts), "account_id", "left"
    )
    features = with_pushdown_barrier(features, "trans_ts", parse_transaction_time())
    if not has_columns(transactions, *MERCHANT):
        return features
    return with_distance(features, "home_km", ACCOUNT_HOME, MERCHANT)


def select_new_account_events(
    transactions: DataFrame,
    accounts: DataFrame,
    settings: RuleSettings,
    *extra_cols: str,
) -> DataFrame:
    """Select account, timestamp and `extra_cols` for transactions made while the account was new.

    The velocity rule needs no other rows: the account was also new at every earlier transaction.
    """
    creation_dates = select_account_attributes(accounts).select(
        "account_id", "created_at"
    )
    events = select_valid_events(transactions, *extra_cols).join(
        creation_dates, "account_id"
    )
    return events.where(is_new_account(settings)).drop("created_at")


def with_velocity(features: DataFrame, events: DataFrame, threshold: int) -> DataFrame:
    """Add `trans_24h`, the rolling 24-hour count of `events`, where it exceeds `threshold`."""
    return join_velocity_counts(
        features, compute_high_velocity_minutes(events, threshold)
    )


def compute_high_velocity_minutes(events: DataFrame, threshold: int) -> DataFrame:
    """Per account and minute, map each second to its 24-hour count if it exceeds `threshold`.

    Filtering out lower counts and grouping the rest by minute keeps the table small, even for
    an account with a transaction every second.
    """
    entry = F.struct(F.second("trans_ts"), "trans_24h")
    return checkpoint_dataframe(
        compute_rolling_24h_counts(events)
        .where(F.col("trans_24h") > threshold)
        .groupBy("account_id", _minute())
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_counts"))
    )


def join_velocity_counts(features: DataFrame, minute_counts: DataFrame) -> DataFrame:
    """Add `trans_24h` from the output of `compute_high_velocity_minutes`.

    `features` is not shuffled as long as `minute_counts` is small.
    """
    joined = join_with_size_check(
        features.select("*", _minute()),
        minute_counts,
        ["account_id", "_minute"],
        "left",
    )
    count = F.try_element_at("_counts", F.second("trans_ts")).alias("trans_24h")
    return joined.select(*EVENT_KEYS, *features.drop(*EVENT_KEYS).columns, count)


def build_rule_columns(
    transactions: DataFrame, settings: RuleSettings
) -> dict[str, Column]:
    """Build the `RESULT_COLUMNS` expressions, which require the rule features and velocity."""
    flags = [*_row_flags(transactions, settings), _velocity_flag(settings)]
    violation_indicators = [
        indicator(flag.applies) for flag in flags if flag.is_violation
    ]
    return {
        "flag_names": _triggered_flag_names(flags),
        "rule_flags": F.concat_ws(SEPARATOR, *[flag.text() for flag in flags]),
        "rule_triggered": F.greatest(*violation_indicators),
    }


def is_new_account(settings: RuleSettings) -> Column:
    """Return whether account age in whole days at `trans_ts` is within the limit or negative."""
    return (
        seconds_between("created_at", "trans_ts")
        < (settings.recent_account_days + 1) * DAY
    )


def summarize_triggers(rule_results: DataFrame, *keys: str) -> DataFrame:
    """Count the transactions that violated a rule, overall or grouped by `keys`."""
    counts = rule_results.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        F.count_if(is_one("rule_triggered")).alias("triggered"),
    )
    return counts.withColumn("triggered_pct", percent("triggered", "transactions"))


def find_changed_flags(
    transactions: DataFrame,
    accounts_before: DataFrame,
    accounts_after: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the distinct transactions whose flags differ between two account snapshots.

    Only accounts whose home or creation date changed are re-evaluated. Velocity does not depend
    on account attributes, so it is computed once for both snapshots.
    """
    before = select_account_attributes(accounts_before)
    after = select_account_attributes(accounts_after)
    version_counts = before.unionByName(after).groupBy(*before.columns).count()
    changed_accounts = version_counts.where(F.col("count") == 1).select("account_id")
    rule_inputs = transactions.select(*RULE_INPUTS)
    affected = checkpoint_dataframe(
        rule_inputs.join(changed_accounts, "account_id", "left_semi")
    )
    rule_cols = build_rule_columns(affected, settings)
    df = affected.distinct().withColumn("trans_ts", parse_transaction_time())
    df = with_velocity(
        df, select_valid_events(affected), settings.max_daily_transactions
    )
    for version, accounts in (("before", accounts_before), ("after", accounts_after)):
        df = with_rule_features(df, accounts).select(
            *df.columns,
            rule_cols["flag_names"].alias(f"flags_{version}"),
            rule_cols["rule_triggered"].alias(f"triggered_{version}"),
        )
    diff_cols = ["flags_before", "flags_after", "triggered_before", "triggered_after"]
    return df.where("flags_before != flags_after").select(
        "trans_num", "account_id", *diff_cols
    )


def sweep_thresholds(
    transactions: DataFrame,
    accounts: DataFrame,
    thresholds: Mapping[str, Sequence[int]] = SWEPT_THRESHOLDS,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Back-test the amount, distance and velocity rules at several thresholds in one pass."""
    features = with_rule_features(transactions, accounts)
    events = select_new_account_events(transactions, accounts, settings)
    measures = with_velocity(features, events, min(thresholds["velocity"])).select(
        "is_fraud",
        finite_or_null("amt").alias("amount"),
        _distance_for_rule().alias("distance"),
        F.col("trans_24h").alias("velocity"),
    )
    outcomes = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(limit).alias("threshold"),
            F.count_if(F.col(rule) > limit).alias("hits"),
            F.count_if((F.col(rule) > limit) & (F.col("is_fraud") == 1)).alias(
                "fraud_hits"
            ),
            F.count_if((F.col(rule) > limit) & (F.col("is_fraud") == 0)).alias(
                "false_alerts"
            ),
        )
        for rule, limits in thresholds.items()
        for limit in limits
    ]
    return measures.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _minute() -> Column:
    return F.floor(epoch_seconds("trans_ts") / MINUTE).alias("_minute")


def _has_home() -> Column:
    return F.col("home_lat").isNotNull() & F.col("home_long").isNotNull()


def _distance_for_rule() -> Column:
    """Return null if home coordinates are missing; otherwise `home_km`, or infinity if unknown."""
    return F.when(_has_home(), F.coalesce("home_km", F.lit(math.inf)))


def _row_flags(transactions: DataFrame, settings: RuleSettings) -> list[Flag]:
    dates = F.concat_ws(
        " vs ", F.col("trans_ts").cast("date"), F.col("created_at").cast("date")
    )
    flags = [
        Flag(INVALID_TIMESTAMP, is_unparseable(TIME_COLUMN, "trans_ts")),
        Flag(INVALID_CREATION_DATE, F.col("bad_creation_date")),
        Flag(BEFORE_CREATION, F.col("trans_ts") < F.col("created_at"), dates),
    ]
    if has_columns(transactions, *MERCHANT):
        has_coordinates = (
            F.col(HAS_COORDINATES_COLUMN)
            if has_columns(transactions, HAS_COORDINATES_COLUMN)
            else F.lit(True)
        )
        flags += _location_flags(settings.max_distance_km, has_coordinates)
    else:
        flags.append(Flag(MISSING_MERCHANT_COORDINATES, F.lit(True)))
    if has_columns(transactions, "amt"):
        flags += _amount_flags(settings.max_amount)
    return flags


def _location_flags(limit: float, has_coordinates: Column) -> list[Flag]:
    rounded_km = F.coalesce(
        F.rint("home_km").cast("bigint").cast("string"), F.lit("inf")
    )
    details = F.concat(rounded_km, F.lit(f"km > {limit:.15g}km"))
    return [
        Flag(FAR_FROM_HOME, has_coordinates & (_distance_for_rule() > limit), details),
        Flag(MISSING_HOME_COORDINATES, has_coordinates & ~_has_home()),
        Flag(MISSING_MERCHANT_COORDINATES, ~has_coordinates),
    ]


def _amount_flags(limit: float) -> list[Flag]:
    amount = finite_or_null("amt")
    return [
        Flag(
            HIGH_AMOUNT,
            amount > limit,
            F.format_string(f"$%.2f > ${limit:.15g}", amount),
        ),
        Flag(MISSING_AMOUNT, amount.isNull()),
    ]


def _velocity_flag(settings: RuleSettings) -> Flag:
    count = F.col("trans_24h")
    limit = settings.max_daily_transactions
    details = F.concat(count.cast("string"), F.lit(f" trans in 24h > {limit}"))
    return Flag(HIGH_VELOCITY, (count > limit) & is_new_account(settings), details)


def _triggered_flag_names(flags: Sequence[Flag]) -> Column:
    """Return the names of the flags that apply. Avoids `array_compact`, which disables codegen."""
    names = [F.when(flag.applies, flag.name).otherwise("") for flag in flags]
    return F.array_remove(F.array(*names), "")
