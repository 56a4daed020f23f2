"""Persistent account table, maintained by upserting full account snapshots."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null
from tillwatch.operators.core.frames import require_columns
from tillwatch.operators.core.ranking import latest_per_key
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.account_documents import (
    get_accepted_accounts,
    parse_account_documents,
    get_rejected_uploads,
)
from tillwatch.sources.schemas import ACCOUNT_SCHEMA
from tillwatch.sources.stored_tables import KeyedTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_RECENCY_COLUMNS = ("received_at", "upload_id")


class AccountStore:
    """Store for accounts and their latest upload metadata, with a quarantine for rejected uploads.

    The latest upload per account always takes precedence, so upserts are idempotent and
    order-independent. `action` records how a row has changed relative to the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/accounts", ["account_id"])
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["upload_id"])

    def start_from(self, accounts: DataFrame) -> None:
        """Load the initial accounts, unless the store is already initialized."""
        require_columns(accounts, ACCOUNT_SCHEMA, "accounts")
        initial = accounts.select(*ACCOUNT_SCHEMA).withColumns(
            {
                "lat": finite_or_null("lat"),
                "long": finite_or_null("long"),
                "received_at": F.lit(None).cast("timestamp_ntz"),
                "upload_id": F.lit(None).cast("bigint"),
                "action": F.lit(KEPT),
            }
        )
        self.table.upsert(initial, "initial")

    def apply(self, uploads: DataFrame) -> None:
        """Parse raw uploads and upsert them into an initialized store."""
        require_columns(uploads, _RECENCY_COLUMNS, "account uploads")
        parsed = checkpoint_dataframe(parse_account_documents(uploads))
        latest_accounts = _winners(parsed)
        stored = self.table.lookup(latest_accounts).select(
            "account_id",
            F.struct(*_RECENCY_COLUMNS).alias("stored"),
            F.col("action").alias("so_far"),
        )
        action = F.when(F.col("so_far").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        changes = (
            latest_accounts.join(stored, "account_id", "left")
            .where(
                F.col("stored").isNull()
                | (F.struct(*_RECENCY_COLUMNS) > F.col("stored"))
            )
            .select(*ACCOUNT_SCHEMA, *_RECENCY_COLUMNS, action.alias("action"))
        )
        batch_id = f"uploads-{uuid.uuid4().hex}"
        self.quarantine.upsert(get_rejected_uploads(parsed), batch_id)
        self.table.upsert(changes, batch_id)


def preview_account_upserts(accounts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the accounts with the uploads applied, without writing to the store."""
    upserts = checkpoint_dataframe(
        _winners(parse_account_documents(uploads)).select(*ACCOUNT_SCHEMA)
    )
    unchanged = accounts.join(upserts, "account_id", "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def _winners(parsed: DataFrame) -> DataFrame:
    return latest_per_key(
        get_accepted_accounts(parsed), ["account_id"], *_RECENCY_COLUMNS
    )
