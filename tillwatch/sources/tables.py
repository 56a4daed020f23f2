"""Load input tables from Parquet, CSV, JSON or another job's output folder."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.operators.core.ordering import with_input_position
from tillwatch.session import enable_skew_join_optimization
from tillwatch.sources.account_documents import (
    get_accepted_accounts,
    parse_account_documents,
)
from tillwatch.sources.files import exists, read_json, require_path
from tillwatch.sources.outputs import CSV_OPTIONS, get_latest_output
from tillwatch.sources.schemas import COLUMN_TYPES, EVALUATION_SCHEMA, to_ddl
from tillwatch.sources.stored_tables import content_digest, read_stored_table
from tillwatch.sources.transaction_files import INDEX_COLUMN_PREFIX, cast_field

log = logging.getLogger(__name__)


def load_table(spark: SparkSession, path: str, role: str = "accounts") -> DataFrame:
    """Load a table from a path or glob pattern, raising `InputError` if it cannot be opened.

    The suffix determines the format: `.parquet`, `.csv` with a header, or `.json`. Any other path
    is read as a folder of Parquet files or partitions, a job's output folder, or a stored table.
    For JSON, `role` selects the content: `accounts` (one object per file) or an `evaluation` report.
    """
    enable_skew_join_optimization(spark)
    path = path.rstrip("/")
    require_path(spark, path)
    try:
        return (
            _read_json(spark, path, role)
            if path.endswith(".json")
            else _read_table(spark, path)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"unreadable input: {path}") from error


def load_available_tables(
    spark: SparkSession, paths: Mapping[str, str | None]
) -> dict[str, DataFrame]:
    """Load tables keyed by role, skipping missing or unreadable inputs with a warning."""
    tables = {}
    for role, path in paths.items():
        try:
            if path:
                tables[role] = load_table(spark, path, role)
        except InputError as error:
            log.warning("skipping %s: %s", role, error)
    return tables


def listing_digest(spark: SparkSession, path: str) -> str | None:
    """Hash the file paths, sizes and modification times under a path; None if there are no files."""
    if not exists(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(content_digest("path", "length", "modificationTime")).first()[0]


def with_default_columns(transactions: DataFrame) -> DataFrame:
    """Add `trans_num` (the row position) and `is_fraud` (0) if those columns are missing."""
    if "trans_num" not in transactions.columns:
        log.warning("no trans_num column: numbering the rows instead")
        numbered_df = with_input_position(transactions, "trans_num")
        transactions = numbered_df.withColumn(
            "trans_num", F.col("trans_num").cast("string")
        )
    if "is_fraud" not in transactions.columns:
        log.warning("no is_fraud column: using 0")
        transactions = transactions.withColumn("is_fraud", F.lit(0))
    return transactions


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith((".csv", ".csv.gz", "/csv")):
        return _read_csv(spark, path)
    if path.endswith(".parquet") or exists(spark, path + "/{*.parquet,*=*}"):
        return spark.read.parquet(path)
    output = get_latest_output(spark, path)
    if output is None:
        raise InputError(f"neither a known format nor a finished output: {path}")
    return output.table() if output.has_table() else read_stored_table(spark, path)


def _read_json(spark: SparkSession, path: str, role: str) -> DataFrame:
    if role == "accounts":
        documents_df = spark.read.text(path, wholetext=True).toDF("body")
        return get_accepted_accounts(parse_account_documents(documents_df))
    if role != "evaluation":
        raise InputError(f"{role} cannot be read from JSON: {path}")
    try:
        model_metrics = [
            {"model": model, **metrics, **metrics["confusion_matrix"]}
            for model, metrics in read_json(spark, path).items()
        ]
        rows = [
            [metrics[name] for name in EVALUATION_SCHEMA] for metrics in model_metrics
        ]
        return create_local_dataframe(spark, rows, to_ddl(EVALUATION_SCHEMA))
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise InputError(f"not an evaluation report: {path}") from error


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read same-layout CSV files as strings, drop any leading index and cast known columns."""
    df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    first_column = next(iter(df.columns), "")
    if first_column == "_c0" or first_column.startswith(INDEX_COLUMN_PREFIX):
        df = df.drop(first_column)
    known_columns = [name for name in df.columns if name in COLUMN_TYPES]
    return df.withColumns(
        {name: cast_field(F.col(name), COLUMN_TYPES[name]) for name in known_columns}
    )
