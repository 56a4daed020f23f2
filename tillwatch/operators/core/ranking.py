"""Top-N row selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a one-based rank in `place`, avoiding a full global sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the top `n` rows per group with a one-based rank in `place`.

    For `n` up to 1000, Spark applies the limit in each input partition before the shuffle, so
    even a very large group shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], *recency_cols: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row according to `recency_cols`."""
    return top_per_group(df, keys, [F.desc(column) for column in recency_cols], 1).drop(
        "place"
    )
