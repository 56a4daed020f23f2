"""Queries on the order and timing of each account's transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import timeline
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql

_ACCOUNT_WINDOW_SQL = "PARTITION BY account_id ORDER BY trans_ts, trans_num"
_GAPS_SQL = f"""(
SELECT trans_num, account_id, trans_ts, row_number() OVER history AS seq,
    date_diff('second', lag(trans_ts) OVER history, trans_ts) AS gap_seconds
FROM {sql.TIMESTAMPED_PURCHASES} WINDOW history AS ({_ACCOUNT_WINDOW_SQL}))"""


def trailing_day_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each transaction together with its account's transactions in the preceding 24 hours."""
    return timeline.compute_velocities(inputs.transactions(spark, data_dir))


TRAILING_DAY_VELOCITY_SQL = f"""
SELECT trans_num, account_id, {sql.TRAILING_DAY_COUNT} AS trans_24h FROM {sql.PURCHASES}"""


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes since the same account's previous transaction."""
    return timeline.gaps(inputs.transactions(spark, data_dir), "trans_num")


TRANSACTION_GAPS_SQL = f"""
SELECT trans_num, account_id, trans_ts, gap_seconds / 60 AS gap_minutes FROM {_GAPS_SQL}"""


def quick_succession_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions within five minutes of the previous one, and the time to the next match."""
    return timeline.find_rapid_transactions(inputs.transactions(spark, data_dir))


QUICK_SUCCESSION_GAPS_SQL = f"""
SELECT trans_num, account_id, trans_ts, gap_seconds,
    date_diff('second', trans_ts, lead(trans_ts) OVER (PARTITION BY account_id ORDER BY seq))
        AS next_quick_seconds
FROM {_GAPS_SQL} WHERE gap_seconds < 300"""


def account_running_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replay timeline per account that preserves event order and caps idle gaps."""
    return timeline.build_replay_timeline(inputs.transactions(spark, data_dir))


ACCOUNT_RUNNING_CLOCK_SQL = f"""
SELECT account_id, seq, trans_num, make_timestamp(clock_unix * 1000000)::VARCHAR AS clock_time,
    clock_unix
FROM (
    SELECT *, (sum(if(seq = 1, epoch(trans_ts)::BIGINT, least(greatest(gap_seconds, 30), 21600)))
        OVER (PARTITION BY account_id ORDER BY seq))::BIGINT AS clock_unix
    FROM {_GAPS_SQL})"""


def distant_quick_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's consecutive purchases that are under an hour but over 500 km apart."""
    return timeline.find_impossible_travel(inputs.transactions(spark, data_dir))


_CONSECUTIVE_PURCHASES_SQL = f"""(
SELECT *, lag(trans_num) OVER history AS previous_trans_num,
    date_diff('second', lag(trans_ts) OVER history, trans_ts) AS gap_seconds,
    lag(merch_lat) OVER history AS previous_lat, lag(merch_long) OVER history AS previous_long
FROM (SELECT DISTINCT * FROM {sql.TIMESTAMPED_PURCHASES} WHERE {sql.is_valid_location("merch_lat", "merch_long")})
WINDOW history AS ({_ACCOUNT_WINDOW_SQL}))"""

DISTANT_QUICK_PURCHASES_SQL = f"""
SELECT trans_num, account_id, previous_trans_num, gap_seconds, distance_km
FROM {sql.with_distance(_CONSECUTIVE_PURCHASES_SQL, "distance_km", "previous_lat", "previous_long")}
WHERE gap_seconds < 3600 AND distance_km > 500"""
