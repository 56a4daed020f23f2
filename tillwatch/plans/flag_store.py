"""Persistent table of rule results, updated incrementally from new and corrected transactions."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.accounts import select_account_attributes
from tillwatch.operators.core.frames import require_columns, union_all
from tillwatch.operators.core.joins import (
    fits_broadcast,
    join_with_size_check,
    split_by_candidate_keys,
    split_candidate_duplicates,
)
from tillwatch.operators.core.ranking import latest_per_key
from tillwatch.operators.rules import (
    compute_high_velocity_minutes,
    is_new_account,
    build_rule_columns,
    join_velocity_counts,
    with_rule_features,
    with_velocity,
    select_new_account_events,
)
from tillwatch.operators.timeline import EVENT_KEYS, select_recompute_window
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import RuleSettings
from tillwatch.sources.stored_tables import (
    KeyedTable,
    partition_by_date,
    content_digest,
)

_INDEX_COLUMNS = ["trans_num", "received_at", *EVENT_KEYS, "young"]


class FlagStore:
    """Store for the latest version of each transaction, with flags matching a full recompute.

    Only the velocity rule depends on other rows. It has a 24-hour lookback and applies only to new
    accounts, so an update affects other rows only for the same new account, on the same or next
    date. Rule features are stored with each row, and only the affected rows are re-evaluated.
    The table is partitioned by date, and a narrow index maps each transaction to its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accounts: DataFrame,
        settings: RuleSettings = RuleSettings(),
    ):
        self.table = KeyedTable(
            spark, folder, ["trans_num"], partition_by_date("trans_date")
        )
        self._index = KeyedTable(spark, f"{folder}/index", ["trans_num"])
        self._given_accounts = accounts
        self._settings = settings

    def start_from(self, history: DataFrame) -> None:
        """Deduplicate, flag and store the history, unless the store is already initialized.

        Shuffling full rows is expensive, so rows are deduplicated only where `trans_num` repeats
        and joined to velocity counts only for accounts that have any.
        """
        require_columns(history, ["trans_num"], "transactions")
        unique, candidate_duplicates = split_candidate_duplicates(
            history, ["trans_num"]
        )
        deduplicated = unique.unionByName(candidate_duplicates.distinct())
        deduplicated = deduplicated.withColumn(
            "received_at", F.lit(None).cast("timestamp_ntz")
        )
        events = select_new_account_events(unique, self._accounts, self._settings)
        duplicate_events = select_new_account_events(
            candidate_duplicates, self._accounts, self._settings, "trans_num"
        )
        events = events.unionByName(duplicate_events.distinct().drop("trans_num"))
        high_velocity = compute_high_velocity_minutes(
            events, self._settings.max_daily_transactions
        )
        unmatched, candidates = split_by_candidate_keys(
            deduplicated, high_velocity.select("account_id").distinct()
        )
        parts = [
            join_velocity_counts(self._with_facts(candidates), high_velocity),
            self._with_facts(unmatched),
        ]
        self.table.upsert(self._flagged(union_all(parts)), "history")
        self._index.upsert(_build_index_entries(self.table.read()), "history")

    def apply_by_day(self, updates: DataFrame) -> None:
        """Merge updates into an initialized store, in one batch per arrival date.

        A date is skipped if it was already committed with the same updates.
        """
        require_columns(updates, ["trans_num", "received_at"], "deliveries")
        arrival_date = F.col("received_at").cast("date")
        latest_per_day = latest_per_key(
            updates, ["trans_num", arrival_date], "received_at"
        )
        features = checkpoint_dataframe(self._with_facts(latest_per_day))
        daily_digests = features.groupBy(arrival_date).agg(
            content_digest("trans_num", "received_at")
        )
        for date, digest in sorted(daily_digests.collect()):
            self._merge(features.where(arrival_date == date), f"day-{date}-{digest}")

    @cached_property
    def _accounts(self) -> DataFrame:
        """The accounts, with a broadcast hint if small enough. Cached so the size check runs once."""
        accounts = self._given_accounts
        return (
            F.broadcast(accounts)
            if fits_broadcast(select_account_attributes(accounts))
            else accounts
        )

    def _with_facts(self, transactions: DataFrame) -> DataFrame:
        return (
            with_rule_features(transactions, self._accounts)
            .withColumn("trans_date", F.col("trans_ts").cast("date"))
            .withColumn("young", is_new_account(self._settings))
        )

    def _flagged(self, features: DataFrame) -> DataFrame:
        return features.withColumns(build_rule_columns(features, self._settings)).drop(
            "trans_24h"
        )

    def _merge(self, features: DataFrame, batch_id: str) -> None:
        """Upsert new and updated transactions, plus stored rows whose flags change as a result.

        The index is written last, so retrying an interrupted batch selects the same upserts.
        """
        if self._index.has_batch(batch_id):
            return
        upserts = checkpoint_dataframe(self._winners(features))
        incoming = upserts.drop("replaced").withColumn("due", F.lit(True))
        recompute_rows = checkpoint_dataframe(
            union_all([self._neighbours(upserts), incoming])
        )
        is_changed = F.col("due") & ~F.col("rule_flags").eqNullSafe(
            F.col("stored_flags")
        )
        new_account_rows = recompute_rows.where("young")
        limit = self._settings.max_daily_transactions
        changes = self._flagged(
            with_velocity(recompute_rows, new_account_rows, limit)
        ).where(is_changed)
        old_date = F.col("replaced.trans_ts").cast("date")
        moved = upserts.dropna(subset="replaced").where(
            ~old_date.eqNullSafe(F.col("trans_date"))
        )
        stale_keys = moved.select("trans_num", old_date.alias("trans_date"))
        self.table.upsert(
            changes.drop("due", "stored_flags"), batch_id, remove=stale_keys
        )
        self._index.upsert(_build_index_entries(upserts), batch_id)

    def _winners(self, features: DataFrame) -> DataFrame:
        """Return incoming rows that are new or more recent than the stored version.

        The `replaced` struct holds the event keys and new-account flag of the superseded row.
        """
        stored = self._index.lookup(features).select(
            "trans_num",
            F.col("received_at").alias("stored_at"),
            F.struct(*EVENT_KEYS, "young").alias("replaced"),
        )
        return (
            join_with_size_check(
                features, checkpoint_dataframe(stored), ["trans_num"], "left"
            )
            .where(
                F.col("stored_at").isNull()
                | (F.col("received_at") > F.col("stored_at"))
            )
            .drop("stored_at")
        )

    def _neighbours(self, upserts: DataFrame) -> DataFrame:
        """Return stored rows in the recompute window of any added or replaced new-account event."""
        changed_events = upserts.select(
            F.inline(F.array(F.struct(*EVENT_KEYS, "young"), "replaced"))
        )
        return (
            select_recompute_window(self.table, changed_events.where("young"))
            .where("young")
            .join(upserts, "trans_num", "left_anti")
            .withColumnRenamed("rule_flags", "stored_flags")
        )


def _build_index_entries(df: DataFrame) -> DataFrame:
    """Select the index columns. `account_id` is only looked up for new accounts, so null it otherwise."""
    return df.select(*_INDEX_COLUMNS).withColumn(
        "account_id", F.expr("if(young, account_id, NULL)")
    )
