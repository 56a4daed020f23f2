"""Per-account time series operators: velocity counts, time gaps and a replay timeline.

Calculations use only rows with an account ID and a valid timestamp. `trans_num` breaks ties
within the same second.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import clamp
from tillwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    parse_transaction_time,
    seconds_between,
)
from tillwatch.operators.core.frames import with_pushdown_barrier
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.core.ordering import OrderedGroups, order_within
from tillwatch.operators.geodesy import MERCHANT, is_valid_point, with_distance
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.stored_tables import AppendTable, KeyedTable

RAPID_GAP_SECONDS = 5 * MINUTE
EVENT_KEYS = ["account_id", "trans_ts"]

_VELOCITY_BUCKET_SECONDS = 7 * DAY


def select_valid_events(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select `account_id`, `trans_ts` and `columns` from rows with an account ID and valid timestamp."""
    with_account = transactions.where(F.col("account_id").isNotNull())
    parsed = with_pushdown_barrier(with_account, "trans_ts", parse_transaction_time())
    return parsed.where(F.col("trans_ts").isNotNull()).select(*EVENT_KEYS, *columns)


def compute_rolling_24h_counts(events: DataFrame) -> DataFrame:
    """Compute `trans_24h` per account and timestamp t: 1 plus the account's rows in [t - 24 h, t).

    Rows are pre-aggregated per second. Each window partition covers one account and one week,
    plus a one-day lookback, so even a hot key has at most eight days of per-second counts.
    Subtracting two cumulative sums takes linear time; a sliding frame would be re-summed per row.
    """
    second = F.col("_second")
    event_bucket = F.floor(second / _VELOCITY_BUCKET_SECONDS)
    affected_buckets = F.sequence(
        event_bucket, F.floor((second + DAY) / _VELOCITY_BUCKET_SECONDS)
    )
    window = Window.partitionBy("account_id", "_block").orderBy(second)
    prior_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    expired_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -DAY - 1)
    )
    return (
        events.groupBy(*EVENT_KEYS)
        .count()
        .withColumn("_second", epoch_seconds("trans_ts"))
        .withColumn("_block", F.explode(affected_buckets))
        .withColumn(
            "trans_24h", 1 + F.zeroifnull(prior_count) - F.zeroifnull(expired_count)
        )
        .where(F.col("_block") == event_bucket)
        .select(*EVENT_KEYS, "trans_24h")
    )


def select_recompute_window(
    history: AppendTable | KeyedTable, changes: DataFrame
) -> DataFrame:
    """Select the `history` rows needed to recompute velocities after inserts or deletes.

    A change affects its account's counts from its timestamp into the next day; those rows are
    marked `due`. The previous day is included as lookback. `history` must be partitioned by
    `trans_date`, and only the partitions for these dates are read.
    """
    date = F.col("trans_ts").cast("date")
    day_offset = F.col("shift")
    account_dates = checkpoint_dataframe(
        changes.select(*EVENT_KEYS, F.explode(F.lit([-1, 0, 1])).alias("shift"))
        .dropna()
        .groupBy("account_id", F.date_add(date, day_offset).alias("trans_date"))
        .agg(F.min(F.when(day_offset >= 0, F.col("trans_ts"))).alias("due_from"))
    )
    pruned_history = history.read(history.partitions_of(account_dates))
    matched = join_with_size_check(
        pruned_history, account_dates, ["account_id", "trans_date"]
    )
    return matched.withColumn("due", F.col("trans_ts") >= F.col("due_from")).drop(
        "due_from"
    )


def compute_velocities(transactions: DataFrame) -> DataFrame:
    """Return each transaction's 24-hour count, or null if it lacks an account ID or valid timestamp."""
    return (
        transactions.select(
            "trans_num", "account_id", parse_transaction_time().alias("trans_ts")
        )
        .join(
            compute_rolling_24h_counts(select_valid_events(transactions)),
            EVENT_KEYS,
            "left",
        )
        .select("trans_num", "account_id", "trans_24h")
    )


def gaps(transactions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return valid events with `gap_minutes` since the account's previous event (null for the first)."""
    events = _with_gaps(
        select_valid_events(transactions, *tie_breakers), *tie_breakers
    ).rows()
    return events.select(
        *tie_breakers, *EVENT_KEYS, (F.col("gap_seconds") / MINUTE).alias("gap_minutes")
    )


def find_rapid_transactions(
    transactions: DataFrame, threshold_seconds: int = RAPID_GAP_SECONDS
) -> DataFrame:
    """Find transactions made less than `threshold_seconds` after the account's previous one.

    `next_quick_seconds` is the time until the account's next rapid transaction.
    """
    rapid = _with_gaps(
        select_valid_events(transactions, "trans_num"), "trans_num"
    ).where(F.col("gap_seconds") < threshold_seconds)
    next_gap = seconds_between("trans_ts", "next_trans_ts").alias("next_quick_seconds")
    return (
        rapid.with_next("trans_ts")
        .rows()
        .select("trans_num", *EVENT_KEYS, "gap_seconds", next_gap)
    )


def build_replay_timeline(
    transactions: DataFrame,
    min_step_seconds: int = 30,
    max_step_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Assign replay timestamps that preserve each account's event order and compress idle periods.

    The timeline starts at the account's first timestamp and advances by each gap, clamped to
    [`min_step_seconds`, `max_step_seconds`].
    """
    gap = F.col("gap_seconds")
    step = F.when(gap.isNull(), epoch_seconds("trans_ts")).otherwise(
        clamp(gap, min_step_seconds, max_step_seconds)
    )
    history = _with_gaps(select_valid_events(transactions, "trans_num"), "trans_num")
    return (
        history.with_sums({"seq": F.lit(1), "clock_unix": step})
        .rows()
        .withColumn("clock_time", from_epoch_seconds("clock_unix").cast("string"))
        .select("account_id", "seq", "trans_num", "clock_time", "clock_unix")
    )


def find_impossible_travel(
    transactions: DataFrame, threshold_seconds: int = HOUR, threshold_km: float = 500
) -> DataFrame:
    """Find consecutive purchases too far apart for the elapsed time. Duplicates count once."""
    geolocated = select_valid_events(
        transactions.where(is_valid_point(MERCHANT)), "trans_num", *MERCHANT
    )
    pairs = (
        order_within(geolocated, ["account_id"], ["trans_ts", "trans_num"])
        .with_previous("trans_num", "trans_ts", *MERCHANT)
        .rows()
        .withColumn("gap_seconds", seconds_between("previous_trans_ts", "trans_ts"))
        # Duplicates are adjacent after sorting, so only the first follows a different transaction.
        .where(F.col("previous_trans_num") != F.col("trans_num"))
        .where(F.col("gap_seconds") < threshold_seconds)
    )
    return (
        with_distance(
            pairs,
            "distance_km",
            ("previous_merch_lat", "previous_merch_long"),
            MERCHANT,
        )
        .where(F.col("distance_km") > threshold_km)
        .select(
            "trans_num",
            "account_id",
            "previous_trans_num",
            "gap_seconds",
            "distance_km",
        )
    )


def _with_gaps(events: DataFrame, *tie_breakers: str) -> OrderedGroups:
    ordered = order_within(events, ["account_id"], ["trans_ts", *tie_breakers])
    return ordered.with_previous("trans_ts").with_columns(
        gap_seconds=seconds_between("previous_trans_ts", "trans_ts")
    )
