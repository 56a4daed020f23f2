"""Queries that ingest raw transaction files and account uploads."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.core.frames import repartition_if_small
from tillwatch.plans.account_store import AccountStore
from tillwatch.plans.ingest import load_account_documents, load_transaction_files
from tillwatch.queries import inputs
from tillwatch.queries import sql_terms as sql
from tillwatch.session import new_work_dir
from tillwatch.sources.transaction_files import audit_files

_SPLIT_LINES = """(
SELECT *, first(fields) OVER file AS header, line_no > first(line_no) OVER file AS is_data,
    len(string_split(line_text, '"')) % 2 = 0 OR len(fields) <> len(header) AS is_broken
FROM (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
    FROM csv_lines)
WINDOW file AS (PARTITION BY file_id ORDER BY line_no))"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _numeric_field_sql(name: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_sql = sql.finite(f"try_cast({_field_sql(name)} AS DOUBLE)")
    return f"if(regexp_full_match({_field_sql(name)}, '{decimal_pattern}'), {cast_sql}, NULL) AS {name}"


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV files with varying schemas into one typed table."""
    lines = repartition_if_small(inputs.table(spark, data_dir, "csv_lines"))
    ingest_result = load_transaction_files(
        lines, new_work_dir(spark, "transaction-files")
    )
    metadata_columns = [
        "file_id",
        "line_no",
        "trans_num",
        "account_id",
        "trans_ts",
        "cc_num",
        "zip",
    ]
    purchase_columns = ["merchant", "amt", "merch_lat", "merch_long", "is_fraud"]
    return ingest_result.accepted.read().select(*metadata_columns, *purchase_columns)


INGEST_TRANSACTION_FILES_SQL = f"""
SELECT file_id, line_no,
    if(list_contains(header, 'trans_num'), {_field_sql("trans_num")},
       (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::VARCHAR) AS trans_num,
    {_field_sql("account_id")} AS account_id,
    {sql.parse_purchase_time(_field_sql("trans_date_trans_time"))} AS trans_ts,
    {_field_sql("cc_num")} AS cc_num, {_field_sql("zip")} AS zip, {_field_sql("merchant")} AS merchant,
    {_numeric_field_sql("amt")}, {_numeric_field_sql("merch_lat")}, {_numeric_field_sql("merch_long")},
    CASE WHEN NOT list_contains(header, 'is_fraud') THEN 0
        WHEN trim({_field_sql("is_fraud")}) IN ('0', '1') THEN {_field_sql("is_fraud")}::INT END AS is_fraud
FROM {_SPLIT_LINES}
WHERE is_data AND line_text <> '' AND NOT is_broken
    AND list_contains(header, 'trans_date_trans_time')"""


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw CSV input for missing required columns, empty files and malformed lines."""
    return audit_files(inputs.table(spark, data_dir, "csv_lines"))


TRANSACTION_FILE_AUDIT_SQL = f"""
SELECT file_id,
    CASE WHEN list_contains(missing_columns, 'trans_date_trans_time') THEN 'rejected'
        WHEN data_lines = 0 THEN 'empty'
        WHEN len(missing_columns) > 0 OR broken_lines > 0 THEN 'warning' ELSE 'ok' END AS status,
    missing_columns, has_index_column, data_lines, broken_lines
FROM (
    SELECT file_id,
        [name FOR name IN ['trans_num', 'account_id', 'trans_date_trans_time', 'merchant',
            'category', 'amt', 'merch_lat', 'merch_long', 'is_fraud']
            IF NOT list_contains(header, name)] AS missing_columns,
        header[1] = '' OR header[1] LIKE 'Unnamed:%' AS has_index_column,
        count(*) FILTER (is_data AND line_text <> '') AS data_lines,
        count(*) FILTER (is_data AND line_text <> '' AND is_broken) AS broken_lines
    FROM {_SPLIT_LINES} GROUP BY file_id, header)"""


def _json_number_sql(name: str, data_type: str, *json_types: str) -> str:
    cast_sql = f"try_cast(body ->> '{name}' AS {data_type})"
    return (
        f"if(json_type(body, '$.{name}') IN {json_types}, {cast_sql}, NULL) AS {name}"
    )


_ACCEPTED_UPLOADS_SQL = f"""(
SELECT upload_id, received_at, body ->> 'account_id' AS account_id, body ->> 'cc_num' AS cc_num,
    body ->> 'last' AS "last", body ->> 'zip' AS zip, body ->> 'city' AS city,
    body ->> 'email' AS email, body ->> 'account_creation_date' AS account_creation_date,
    {_json_number_sql("lat", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")},
    {_json_number_sql("long", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")},
    {_json_number_sql("city_pop", "BIGINT", "BIGINT", "UBIGINT")},
    {sql.parse_date("(body ->> 'dob')")} AS dob
FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM account_uploads)
WHERE json_type(body, '$.account_id') = 'VARCHAR' AND (body ->> 'account_id') <> '')"""


def ingest_account_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON account files into typed account records."""
    uploads = inputs.table(spark, data_dir, "account_uploads")
    ingest_result = load_account_documents(
        uploads, new_work_dir(spark, "account-documents")
    )
    columns = ["account_id", "cc_num", "last", "zip", "lat", "long", "city_pop", "dob"]
    return ingest_result.accepted.read().select(
        "upload_id", *columns, "created_at", "bad_creation_date"
    )


INGEST_ACCOUNT_DOCUMENTS_SQL = f"""
SELECT upload_id, account_id, cc_num, "last", zip, lat, long, city_pop, dob,
    {sql.parse_creation_time()} AS created_at,
    coalesce(account_creation_date, '') <> '' AND created_at IS NULL AS bad_creation_date
FROM {_ACCEPTED_UPLOADS_SQL}"""


def account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded account records into the stored account table."""
    store = AccountStore(spark, new_work_dir(spark, "account-store"))
    store.start_from(inputs.accounts(spark, data_dir))
    store.apply(inputs.table(spark, data_dir, "account_uploads"))
    return store.table.read().select(
        "account_id",
        "action",
        "upload_id",
        "city",
        "lat",
        "long",
        "account_creation_date",
        "email",
    )


MERGED_ACCOUNTS_SQL = f"""(
WITH winners AS (
    SELECT * FROM {_ACCEPTED_UPLOADS_SQL} QUALIFY row_number()
        OVER (PARTITION BY account_id ORDER BY received_at DESC, upload_id DESC) = 1
)
SELECT account_id,
    if(account_id IN (SELECT account_id FROM accounts), 'updated', 'inserted') AS action,
    upload_id, city, lat, long, account_creation_date, email
FROM winners
UNION ALL
SELECT account_id, 'kept', NULL, city, lat, long, account_creation_date, email
FROM accounts ANTI JOIN winners USING (account_id))"""

ACCOUNT_UPSERT_SQL = f"""
SELECT * REPLACE ({sql.finite("lat")} AS lat, {sql.finite("long")} AS long)
FROM {MERGED_ACCOUNTS_SQL}"""
