"""Parsing of raw account files, each a single JSON object with a full account snapshot.

Fields are read as variants, which preserve their JSON type, so the string "12" is never accepted
as a number, nor the number 12 as an account ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null
from tillwatch.functions.text import null_if_empty, trimmed
from tillwatch.functions.times import parse_date, parse_creation_time, is_unparseable
from tillwatch.operators.core.frames import (
    with_pushdown_barrier,
    named,
    require_columns,
)
from tillwatch.sources.schemas import ACCOUNT_SCHEMA, to_ddl

EMPTY_BODY = "empty_body"
NOT_AN_OBJECT = "not_an_object"
MALFORMED_JSON = "malformed_json"
NO_ACCOUNT_ID = "no_account_id"

_DOCUMENTS_SCHEMA = (
    f"array<struct<{to_ddl(dict.fromkeys(ACCOUNT_SCHEMA, 'variant'))}, _seal string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_account_documents(uploads: DataFrame) -> DataFrame:
    """Parse each `body` into typed account fields, adding a rejection `reason` if it is invalid."""
    require_columns(uploads, ["body"], "account uploads")
    body, document = F.col("body"), F.col("_document")
    fields = {
        name: _cast_variant(document[name], data_type)
        for name, data_type in ACCOUNT_SCHEMA.items()
    }
    id_is_string = F.schema_of_variant(document["account_id"]) == "STRING"
    has_id = id_is_string & (fields["account_id"] != "")
    reason = (
        F.when(null_if_empty(trimmed(body)).isNull(), EMPTY_BODY)
        .when(~trimmed(body).startswith("{"), NOT_AN_OBJECT)
        .when(document.isNull(), MALFORMED_JSON)
        .when(~has_id.eqNullSafe(True), NO_ACCOUNT_ID)
    )
    return _with_parsed_document(uploads).select(
        *uploads.columns, *named(fields), reason.alias("reason")
    )


def get_accepted_accounts(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed uploads, without the raw `body` and the `reason` column."""
    return parsed_df.where(F.col("reason").isNull()).drop("body", "reason")


def get_rejected_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected uploads in their raw form, each with its `reason`."""
    return parsed_df.where(F.col("reason").isNotNull()).drop(*ACCOUNT_SCHEMA)


def with_creation_time(accounts: DataFrame) -> DataFrame:
    """Parse the creation date into `created_at`, and flag dates that are present but invalid."""
    is_invalid = is_unparseable("account_creation_date", "created_at")
    return accounts.withColumn("created_at", parse_creation_time()).withColumn(
        "bad_creation_date", is_invalid
    )


def _with_parsed_document(uploads: DataFrame) -> DataFrame:
    """Add `_document`: the parsed body, or null unless it is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is parsed
    as the first of two array elements. The second is a sentinel holding the body's hash, which the
    body cannot forge, and it appears at index 1 only if there is no trailing content.
    """
    sentinel = F.sha2("body", 256)
    pair = F.col("_pair")
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    parsed_df = with_pushdown_barrier(
        uploads,
        "_pair",
        F.from_json(wrapped_json, _DOCUMENTS_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn(
        "_document", F.when(F.get(pair, 1)["_seal"] == sentinel, F.get(pair, 0))
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    json_type = F.schema_of_variant(value)
    if data_type == "double":
        return F.when(
            json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), finite_or_null(value)
        )
    if data_type == "bigint":
        return F.when(json_type == "BIGINT", value.try_cast("bigint"))
    text = value.try_cast("string")
    return parse_date(text) if data_type == "date" else text
