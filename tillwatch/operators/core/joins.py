"""Joins between a large, possibly skewed DataFrame and one with few rows per join key.

Nothing is broadcast without a size check. Adaptive query execution (AQE) broadcasts a side it has
measured as small and otherwise splits skewed partitions; these helpers cover the cases it misses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import checkpoint_dataframe, enable_skew_join_optimization

MAX_BROADCAST_BYTES = 64 * 2**20


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate that was grouped by the join keys.

    Spark would reuse the aggregate's partitioning for the join, which prevents skew join
    optimization. Rebalancing the aggregate, the smaller side, lets it split hot keys again.
    """
    enable_skew_join_optimization(rows.sparkSession)
    return rows.join(aggregate_df.hint("rebalance"), list(keys), how)


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether `side` is small enough to broadcast. Scans it to estimate its size."""
    size_bytes = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_with_size_check(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `side` is small enough, falling back to a shuffle join.

    AQE only detects a small side after it has started shuffling the large one, so `side` is
    measured up front. It should be cheap to read twice.
    """
    if fits_broadcast(side):
        return rows.join(F.broadcast(side), list(keys), how)
    return join_aggregate(rows, side, keys, how)


def split_by_candidate_keys(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible matches of `keys_df`, without a shuffle.

    If `keys_df` is too large to broadcast, every row is treated as a possible match.
    """
    keys_df = checkpoint_dataframe(keys_df)
    if not fits_broadcast(keys_df):
        return rows.limit(0), rows
    broadcast_df = F.broadcast(keys_df)
    keys = keys_df.columns
    return rows.join(broadcast_df, keys, "left_anti"), rows.join(
        broadcast_df, keys, "left_semi"
    )


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique key and possible duplicates, shuffling only key hashes."""
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    unique_df, candidates_df = split_by_candidate_keys(hashed, duplicate_hashes)
    return unique_df.drop("_hash"), candidates_df.drop("_hash")
