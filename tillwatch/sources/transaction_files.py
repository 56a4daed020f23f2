"""Parse raw transaction CSV files whose column layouts differ from file to file.

The input has one row per line: `file_id`, `line_no` and `line_text`. A file's first line is its
header. Each line is joined to its file's layout and parsed independently, so a large file is
processed in parallel across all partitions that hold its lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null
from tillwatch.functions.text import null_if_empty, trimmed
from tillwatch.functions.times import TIME_COLUMN, parse_date, parse_transaction_time
from tillwatch.operators.core.frames import (
    with_pushdown_barrier,
    named,
    require_columns,
)
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.core.ordering import order_within, with_input_position
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.files import require_path
from tillwatch.sources.schemas import HAS_COORDINATES_COLUMN, TRANSACTION_SCHEMA

# The columns that the jobs rely on, and the header prefix of an exported pandas index column.
EXPECTED_COLUMNS = (
    "trans_num",
    "account_id",
    TIME_COLUMN,
    "merchant",
    "category",
    "amt",
    "merch_lat",
    "merch_long",
    "is_fraud",
)
INDEX_COLUMN_PREFIX = "Unnamed:"

NO_TIME_COLUMN = "no_time_column"
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

# Possessive quantifiers prevent backtracking, keeping match time linear in the line length.
_CSV_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL_PATTERN = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\z"
_ZERO_FRACTION_PATTERN = r"\.0*+\s*+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines numbered from 0 within each file, with its path as `file_id`."""
    require_path(spark, path)
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"), "value"
    )
    numbered_df = with_input_position(lines_df, "line_no", restart_by=["file_id"])
    return numbered_df.select("file_id", "line_no", F.col("value").alias("line_text"))


def cast_field(raw_value: Column, data_type: str) -> Column:
    """Cast a CSV field to the given type, returning null for invalid values."""
    if data_type == "double":
        return finite_or_null(F.regexp_extract(trimmed(raw_value), _DECIMAL_PATTERN, 0))
    if data_type in ("int", "bigint"):
        # pandas exports integer columns that contain nulls as floats (1.0, 2.0, ...).
        return F.regexp_replace(raw_value, _ZERO_FRACTION_PATTERN, "").try_cast(
            data_type
        )
    if data_type == "date":
        return parse_date(raw_value)
    return raw_value.try_cast(data_type)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns, setting `reason` on rejected lines.

    `is_fraud` defaults to 0 for files without it. `keyed` is true if the file has `trans_num`.
    """
    raw_values = F.transform(
        "places", lambda position: null_if_empty(_unquote(F.get("fields", position)))
    )
    typed_columns = {
        name: cast_field(F.get("texts", index), data_type)
        for index, (name, data_type) in enumerate(TRANSACTION_SCHEMA.items())
    }
    binary_label = F.get(F.lit([0, 1]), typed_columns["is_fraud"])
    typed_columns["is_fraud"] = F.when(_has_column("is_fraud"), binary_label).otherwise(
        0
    )
    reason = F.when(~_has_column(TIME_COLUMN), NO_TIME_COLUMN).otherwise(
        F.col("defect")
    )
    return with_pushdown_barrier(
        _split_data_lines(lines_df, _parse_headers(lines_df)), "texts", raw_values
    ).select(
        "file_id",
        "line_no",
        *named(typed_columns),
        (_has_column("merch_lat") & _has_column("merch_long")).alias(
            HAS_COORDINATES_COLUMN
        ),
        _has_column("trans_num").alias("keyed"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection `reason`."""
    rejected_df = parsed_df.where(F.col("reason").isNotNull())
    return rejected_df.select("file_id", "line_no", "line_text", "reason")


def get_accepted_transactions(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows, with the parsed timestamp in `trans_ts` where valid.

    For files without `trans_num`, it is set to the row's position among the file's accepted rows.
    """
    valid_df = parsed_df.where(F.col("reason").isNull()).drop("reason", "line_text")
    numbered = (
        order_within(valid_df.where(~F.col("keyed")), ["file_id"], ["line_no"])
        .with_position("trans_num", first=0)
        .with_columns(trans_num=F.col("trans_num").cast("string"))
    )
    accepted_df = valid_df.where("keyed").unionByName(numbered.rows())
    return accepted_df.drop("keyed").withColumn("trans_ts", parse_transaction_time())


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's status, missing columns, and counts of data lines and malformed lines."""
    layouts_df = _parse_headers(lines_df)
    counts_df = (
        _split_data_lines(lines_df, layouts_df)
        .groupBy("file_id")
        .agg(F.count("*").alias("data_lines"), F.count("defect").alias("broken_lines"))
    )
    missing_columns = F.array_compact(
        F.array(*[F.when(~_has_column(name), name) for name in EXPECTED_COLUMNS])
    )
    status = (
        F.when(~_has_column(TIME_COLUMN), "rejected")
        .when(F.col("data_lines") == 0, "empty")
        .when((F.size(missing_columns) > 0) | (F.col("broken_lines") > 0), "warning")
        .otherwise("ok")
    )
    audit_columns = named({"status": status, "missing_columns": missing_columns})
    return (
        layouts_df.join(counts_df, "file_id", "left")
        .fillna(0, ["data_lines", "broken_lines"])
        .select(
            "file_id", *audit_columns, "has_index_column", "data_lines", "broken_lines"
        )
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's field count (`width`) and known column indices (`places`, -1 if absent)."""
    require_columns(lines_df, ["file_id", "line_no", "line_text"], "transaction files")
    header = F.col("header")
    first_column = F.get("header", 0)
    positions = F.transform(
        F.lit(list(TRANSACTION_SCHEMA)), lambda name: F.array_position(header, name) - 1
    )
    has_index = (first_column == "") | first_column.startswith(INDEX_COLUMN_PREFIX)
    return checkpoint_dataframe(
        lines_df.groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by("line_text", "line_no").alias("text"),
        )
        .withColumn("header", F.transform(_fields(F.col("text")), _unquote))
        .select(
            "file_id",
            "header_line",
            F.size(header).alias("width"),
            positions.cast("array<int>").alias("places"),
            has_index.eqNullSafe(True).alias("has_index_column"),
        )
    )


def _split_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Split non-empty data lines into `fields`, adding the file's layout and any `defect`."""
    line_text = F.col("line_text")
    joined_df = join_with_size_check(
        lines_df.where(line_text != ""), layouts_df, ["file_id"]
    )
    split_df = with_pushdown_barrier(
        joined_df.where("line_no > header_line"), "fields", _fields(line_text)
    )
    quote_count = F.octet_length(line_text) - F.octet_length(
        F.replace(line_text, F.lit('"'))
    )
    parse_error = F.when(quote_count.bitwiseAND(1) == 1, UNCLOSED_QUOTE).when(
        F.size("fields") != F.col("width"), WRONG_FIELD_COUNT
    )
    return split_df.withColumn("defect", parse_error)


def _fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def _has_column(column: str) -> Column:
    return F.col("places")[list(TRANSACTION_SCHEMA).index(column)] >= 0
