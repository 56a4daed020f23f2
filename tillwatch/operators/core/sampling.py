"""Deterministic random sampling with exact sample sizes.

All randomness derives from row content hashes and a seed. Samples are therefore independent of
input order and partitioning, and a retried task selects the same rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import get_parallelism
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.core.ranking import top_per_group
from tillwatch.session import checkpoint_dataframe

RANDOM_KEY = "_random"
COPIES_PER_TASK = 8192
BUCKETS = 2**18

_BUCKETS_PER_PARTITION = 128


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def get_oversample_size(wanted: int) -> float:
    """Return the expected size a Bernoulli sample needs in order to yield at least `wanted` rows.

    By the Chernoff bound, the probability of getting fewer rows is below 1e-30.
    """
    return wanted + 12 * wanted**0.5 + 144


def with_random_key(rows: DataFrame, seed: int) -> DataFrame:
    """Add `RANDOM_KEY`, uniform in [0, 1) and independent even across duplicate rows."""
    key = uniform(F.lit(seed), *rows.columns, "_copy")
    return _number_duplicates(rows).select(*rows.columns, key.alias(RANDOM_KEY))


def select_rows_at_positions(rows: DataFrame, positions: np.ndarray) -> DataFrame:
    """Select the row at each position, adding its index in `positions` as `draw`.

    Rows are ordered by hash bucket, then by content. Bucket sizes determine which buckets contain
    a requested row. Only those are shuffled, with duplicates pre-aggregated into counts.
    """
    bucketed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKETS))
    )
    bucket_counts = bucketed.groupBy("_bucket").count().toArrow()
    bucket_sizes = np.zeros(BUCKETS, np.int64)
    bucket_sizes[bucket_counts["_bucket"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_ids = np.searchsorted(bucket_ends, positions, "right")
    offsets = positions - (bucket_ends - bucket_sizes)[bucket_ids]
    draw_ids = np.arange(len(positions))
    lookup_table = pa.table(
        {"_bucket": bucket_ids, "_place": offsets, "draw": draw_ids}
    )
    lookup_df = rows.sparkSession.createDataFrame(lookup_table)

    end_offset = F.sum("_copies").over(
        Window.partitionBy("_bucket").orderBy(*rows.columns)
    )
    row_counts = _count_duplicates(
        join_with_size_check(
            bucketed, lookup_df.select("_bucket"), ["_bucket"], "left_semi"
        )
    )
    return (
        row_counts.withColumn("_end", end_offset)
        .join(lookup_df, "_bucket")
        .where("_place >= _end - _copies AND _place < _end")
        .select(*rows.columns, "draw")
    )


def sample_rows(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer."""
    row_count = rows.count()
    positions = np.random.default_rng(seed).choice(
        row_count, min(size, row_count), replace=False
    )
    return select_rows_at_positions(rows, positions).select(*rows.columns)


def sample_strata(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows per value of `key`, or the whole stratum if it has fewer.

    `stratum_rows` holds each stratum's row count before sampling. A Bernoulli pre-filter reduces
    the number of candidates to rank.
    """
    stratum = F.struct(key).alias("_stratum")
    stratum_sizes = checkpoint_dataframe(
        rows.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    )
    keyed = join_with_size_check(
        with_random_key(rows, seed).select("*", stratum), stratum_sizes, ["_stratum"]
    )
    candidates = keyed.where(
        F.col(RANDOM_KEY) * F.col("stratum_rows") < get_oversample_size(size)
    )
    sampled = top_per_group(candidates, [key], [RANDOM_KEY], size)
    return sampled.select(*rows.columns, "stratum_rows")


def sample_with_replacement(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows with replacement, numbered from 1 in `draw_no`; none for empty input."""
    numbered = (
        order_within(rows, [], rows.columns).with_position("_row", first=0).rows()
    )
    sampled_index = F.floor(uniform(F.lit(seed), "draw_no") * rows.count())
    draws = (
        rows.sparkSession.range(1, size + 1)
        .toDF("draw_no")
        .withColumn("_row", sampled_index)
    )
    return draws.join(numbered, "_row").select("draw_no", *rows.columns)


def repartition_deterministically(
    rows: DataFrame, num_partitions: int, order_by: Sequence[Column]
) -> DataFrame:
    """Hash-partition rows by their content alone and sort each partition by `order_by`.

    Spark ML samples by partition and row position. A deterministic layout keeps those samples
    reproducible across reruns and task retries after executor loss.
    """
    row_hash = F.xxhash64(*rows.columns, "_first")

    def repartition_and_sort(chunks: DataFrame) -> DataFrame:
        return chunks.repartition(num_partitions, row_hash).sortWithinPartitions(
            *order_by, row_hash
        )

    if _has_skewed_bucket(rows, num_partitions * _BUCKETS_PER_PARTITION):
        return _explode_chunks(
            repartition_and_sort(_chunk_duplicates(_count_duplicates(rows)))
        ).select(*rows.columns)
    # Duplicates that fit in one chunk hash to the same partition either way, so skip counting them.
    return repartition_and_sort(
        rows.withColumn("_first", F.lit(1).cast("long"))
    ).select(*rows.columns)


def _has_skewed_bucket(rows: DataFrame, num_buckets: int) -> bool:
    """Return whether any hash bucket exceeds `COPIES_PER_TASK` rows. Only counts are shuffled."""
    bucket_sizes = rows.groupBy(
        F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets)).alias("_bucket")
    ).count()
    return not bucket_sizes.where(F.col("count") > COPIES_PER_TASK).isEmpty()


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Number duplicate rows from 1 in `_copy`, spreading heavily duplicated rows across tasks."""
    counts = _count_duplicates(rows)
    is_skewed = F.col("_copies") > COPIES_PER_TASK
    unskewed_chunks = counts.where(~is_skewed).withColumn("_first", F.lit(1))
    num_partitions = get_parallelism(rows.sparkSession)
    skewed_chunks = _chunk_duplicates(counts.where(is_skewed)).repartition(
        num_partitions, *rows.columns, "_first"
    )
    return _explode_chunks(unskewed_chunks.unionByName(skewed_chunks))


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))


def _chunk_duplicates(counts: DataFrame) -> DataFrame:
    """Return one row per chunk of duplicates, with its starting copy number in `_first`."""
    chunk_starts = F.sequence(F.lit(1), F.col("_copies"), F.lit(COPIES_PER_TASK))
    return counts.withColumn("_first", F.explode(chunk_starts))


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    chunk_end = F.least(F.col("_copies"), F.col("_first") + (COPIES_PER_TASK - 1))
    return chunks.withColumn("_copy", F.explode(F.sequence(F.col("_first"), chunk_end)))
