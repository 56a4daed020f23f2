"""Streaming velocity alerts, updated when late-arriving transactions increase earlier counts.

State is persisted as a table of new-account transactions rather than a list per account, so rows
for a high-volume account are distributed across tasks like any others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import TIME_COLUMN
from tillwatch.operators.rules import with_velocity, select_new_account_events
from tillwatch.operators.timeline import EVENT_KEYS, select_recompute_window
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import RuleSettings
from tillwatch.sources.stored_tables import AppendTable, KeyedTable, partition_by_date
from tillwatch.streaming.job import StreamJob


def velocity_alerts(
    transactions: DataFrame,
    accounts: DataFrame,
    folder: str,
    settings: RuleSettings = RuleSettings(),
) -> StreamJob:
    """Create a job that alerts on new-account transactions whose 24-hour count exceeds the limit.

    Counts never decrease, so an alert may be updated but is never retracted.
    """
    spark = transactions.sparkSession
    history_table = AppendTable(
        spark, f"{folder}/young_transactions", partition_by_date("trans_date")
    )
    alerts_table = KeyedTable(
        spark, f"{folder}/table", ["trans_num"], partition_by_date("trans_ts")
    )

    def upsert_alerts(batch_df: DataFrame, batch_name: str) -> None:
        events_df = select_new_account_events(
            batch_df, accounts, settings, "trans_num"
        ).distinct()
        dated_events_df = checkpoint_dataframe(
            events_df.withColumn("trans_date", F.col("trans_ts").cast("date"))
        )
        history_table.append(dated_events_df, batch_name)
        window_df = checkpoint_dataframe(
            select_recompute_window(history_table, dated_events_df).distinct()
        )
        velocity_df = with_velocity(
            window_df.where("due"), window_df, settings.max_daily_transactions
        )
        alerts_table.upsert(
            velocity_df.select("trans_num", *EVENT_KEYS, "trans_24h").dropna(),
            batch_name,
        )

    stream_df = transactions.select("trans_num", "account_id", TIME_COLUMN)
    return StreamJob(stream_df, folder, alerts_table, upsert_alerts)
