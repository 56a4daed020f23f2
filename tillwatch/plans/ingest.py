"""Ingest raw transaction files and account uploads into typed tables, quarantining invalid records."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.core.frames import require_columns
from tillwatch.operators.core.joins import join_aggregate
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.account_documents import (
    get_accepted_accounts,
    parse_account_documents,
    get_rejected_uploads,
    with_creation_time,
)
from tillwatch.sources.outputs import Output, publish
from tillwatch.sources.stored_tables import AppendTable
from tillwatch.sources.transaction_files import (
    get_accepted_transactions,
    audit_files,
    parse_lines,
    get_rejected_lines,
)


class IngestResult:
    """The accepted and quarantine tables for one type of raw file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.accepted = AppendTable(spark, f"{folder}/accepted")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def add(self, accepted: DataFrame, rejected: DataFrame, file_key: str) -> None:
        """Append rows to each table, skipping files it has already loaded.

        A file's rows are written to a table in a single batch, and each table is checked
        independently. Loads are therefore idempotent, and a retry completes a load that failed
        between the two writes.
        """
        batch_id = f"load-{uuid.uuid4().hex}"
        for table, df in ((self.quarantine, rejected), (self.accepted, accepted)):
            if table.exists():
                loaded_files = table.read().select(file_key).distinct()
                df = join_aggregate(df, loaded_files, [file_key], "left_anti").select(
                    *df.columns
                )
            table.append(df, batch_id)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table, keyed by its folder."""
        return {
            table.folder: table.read().count()
            for table in (self.accepted, self.quarantine)
        }


def run_file_audit(lines: DataFrame, folder: str) -> Output:
    """Write audit results for each raw CSV file and report file counts by status."""
    with publish(lines.sparkSession, folder) as output:
        status_counts = output.write_table(audit_files(lines)).groupBy("status").count()
        output.write_report(dict(sorted(status_counts.collect())))
    return output


def load_transaction_files(lines: DataFrame, folder: str) -> IngestResult:
    """Load valid CSV lines as typed rows and quarantine the rest with a rejection reason."""
    parsed = checkpoint_dataframe(parse_lines(lines))
    result = IngestResult(lines.sparkSession, folder)
    result.add(get_accepted_transactions(parsed), get_rejected_lines(parsed), "file_id")
    return result


def load_account_documents(uploads: DataFrame, folder: str) -> IngestResult:
    """Load valid account uploads as typed rows and quarantine the rest with a rejection reason."""
    require_columns(uploads, ["upload_id"], "account uploads")
    parsed = checkpoint_dataframe(parse_account_documents(uploads))
    result = IngestResult(uploads.sparkSession, folder)
    result.add(
        with_creation_time(get_accepted_accounts(parsed)),
        get_rejected_uploads(parsed),
        "upload_id",
    )
    return result
