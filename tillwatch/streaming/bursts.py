"""Detect bursts of rapid transactions by incrementally sessionizing out-of-order events.

A *session* is a sequence of one account's transactions, each less than `gap` seconds from the next.
Single-transaction sessions are stored too, since a late row may extend a session or merge two.
Sessions are partitioned by end date, so each batch can prune those too old for it to affect.
"""

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_default, indicator
from tillwatch.functions.times import DAY, epoch_seconds, seconds_between
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.timeline import RAPID_GAP_SECONDS, select_valid_events
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.stored_tables import KeyedTable, partition_by_date
from tillwatch.streaming.feeds import deduplicate_stream
from tillwatch.streaming.job import StreamJob

_BURST_KEY = ["account_id", "last_ts"]


def quick_bursts(
    transactions: DataFrame, folder: str, gap: int = RAPID_GAP_SECONDS
) -> StreamJob:
    """Build a job that reports sessions of at least two transactions after deduplication."""
    sessions_table = KeyedTable(
        transactions.sparkSession,
        f"{folder}/table",
        _BURST_KEY,
        partition_by_date("last_ts"),
    )

    def upsert_sessions(batch_df: DataFrame, batch: str) -> None:
        # Transactions in the same `gap`-second bucket belong to one session. Pre-aggregating leaves
        # at most one new partial session per account and bucket, regardless of the row count.
        bucketed_df = batch_df.withColumn(
            "run", F.floor(epoch_seconds("first_ts") / gap)
        )
        partial_sessions_df = checkpoint_dataframe(_aggregate_sessions(bucketed_df))
        if not sessions_table.exists():
            sessions_table.upsert(_merge_sessions(partial_sessions_df, gap), batch)
            return
        batch_start = partial_sessions_df.agg(F.min(epoch_seconds("first_ts"))).first()[
            0
        ]
        recent_df = sessions_table.read(
            ()
            if batch_start is None
            else range((batch_start - gap) // DAY, sys.maxsize)
        )
        adjacent_df = checkpoint_dataframe(
            _find_adjacent_sessions(recent_df, partial_sessions_df, gap)
        )
        merged_df = checkpoint_dataframe(
            _merge_sessions(partial_sessions_df.unionByName(adjacent_df), gap)
        )
        changed_df = merged_df.join(
            adjacent_df, [*_BURST_KEY, "transactions"], "left_anti"
        ).select(*merged_df.columns)
        sessions_table.upsert(
            changed_df,
            batch,
            remove=adjacent_df.join(merged_df, _BURST_KEY, "left_anti"),
        )

    def read_bursts() -> DataFrame:
        return sessions_table.read().where(F.col("transactions") > 1)

    initial_sessions_df = deduplicate_stream(
        select_valid_events(transactions, "trans_num", "amt"), ["trans_num"]
    ).select(
        "account_id",
        F.col("trans_ts").alias("first_ts"),
        F.col("trans_ts").alias("last_ts"),
        F.lit(1).alias("transactions"),
        finite_or_default("amt", 0.0).alias("total_amt"),
    )
    return StreamJob(
        initial_sessions_df,
        folder,
        sessions_table,
        upsert_sessions,
        read_result=read_bursts,
    )


def _find_adjacent_sessions(
    stored_df: DataFrame, partial_sessions_df: DataFrame, gap: int
) -> DataFrame:
    """Return stored sessions less than `gap` seconds from their account's new data time range."""
    time_ranges_df = partial_sessions_df.groupBy("account_id").agg(
        F.min("first_ts").alias("since"), F.max("last_ts").alias("until")
    )
    return (
        join_with_size_check(stored_df, time_ranges_df, ["account_id"])
        .where(seconds_between("last_ts", "since") < gap)
        .where(seconds_between("until", "first_ts") < gap)
        .select(*stored_df.columns)
    )


def _merge_sessions(sessions_df: DataFrame, gap: int) -> DataFrame:
    """Merge sessions that overlap or are less than `gap` seconds apart.

    An account's window partition holds at most two rows per `gap` seconds of the batch's time
    range, regardless of how many transactions they represent.
    """
    account_window = Window.partitionBy("account_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "opens", indicator(seconds_between(previous_end, "first_ts") >= gap)
    )
    return _aggregate_sessions(
        flagged_df.withColumn("run", F.sum("opens").over(account_window))
    )


def _aggregate_sessions(sessions_df: DataFrame) -> DataFrame:
    return (
        sessions_df.groupBy("account_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("transactions").alias("transactions"),
            F.sum("total_amt").alias("total_amt"),
        )
        .drop("run")
    )
