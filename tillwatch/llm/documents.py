"""Helpers for checkpointing, deduplicating and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import require_columns
from tillwatch.operators.core.joins import join_with_size_check, join_aggregate
from tillwatch.session import get_shared_dir, enable_skew_join_optimization


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    enable_skew_join_optimization(df.sparkSession)
    return df.checkpoint()


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return the row with the greatest `order_col` value for each non-null key.

    Duplicates are rare, so the initial check for them shuffles only the keys.
    """
    df = df.where(F.col(key_col).isNotNull())
    duplicate_keys = df.groupBy(key_col).count().where("count > 1").select(key_col)
    if duplicate_keys.isEmpty():
        return df
    row_struct = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(
        row_struct, F.struct(order_col, F.xxhash64(F.to_json(row_struct)))
    )
    deduped = (
        join_aggregate(df, duplicate_keys, [key_col], "semi")
        .groupBy(key_col)
        .agg(max_row.alias("row"))
    )
    return deduped.select("row.*").unionByName(
        join_aggregate(df, duplicate_keys, [key_col], "anti")
    )


def select_texts(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Select the key and `text`, replace null texts with empty strings and deduplicate by key."""
    require_columns(docs, [key_col, "text"], "texts")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(F.col(key_col).cast("long"), text.alias("text")), key_col
    )


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids_df`, which must be cheap to evaluate twice."""
    return join_with_size_check(docs, ids_df.select("doc_id"), ["doc_id"], "semi")


def exclude_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids_df`, which must be cheap to evaluate twice."""
    remaining = join_with_size_check(docs, ids_df.select("doc_id"), ["doc_id"], "anti")
    return remaining.select(*map(quoted, docs.columns))
