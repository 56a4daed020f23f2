"""Utilities for validating, reshaping, partitioning and collecting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    PandasCogroupedOps,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.errors import MissingInputError


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise `MissingInputError` if any required column is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(
            f"{input_name}: missing required column(s) {', '.join(missing)}"
        )


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether `df` contains all the given columns."""
    return set(columns) <= set(df.columns)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the columns that exist in `df`, in the order given."""
    return [column for column in columns if column in df.columns]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the optimizer."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def fill_missing_counts(counts: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Sum `counts` by the columns of `expected_keys`, filling in zeros for missing keys."""
    measures = [
        column for column in counts.columns if column not in expected_keys.columns
    ]
    totals = [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in measures]
    return (
        union_all([counts, expected_keys]).groupBy(*expected_keys.columns).agg(*totals)
    )


def collect_if_within(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from recomputing it.

    Spark pushes a filter below a projection by inlining the column's whole expression into it.
    It cannot push that filter below a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work, regardless of data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def partition_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce partitions to limit the number of sketches, since a single task merges them all."""
    return df.coalesce(get_parallelism(df.sparkSession))


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group by `keys` so that CPU-bound work uses all cores even on small data."""
    return df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, re-aliasing columns to avoid ambiguity when they share lineage."""
    left_groups, right_groups = (
        repartition_and_group(df.toDF(*df.columns), keys) for df in (left, right)
    )
    return left_groups.cogroup(right_groups)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Apply `func` to each partition's groups, each sorted by `order_by`. Keys must not be null.

    `applyInArrow` sends each group to Python separately, and that overhead dominates for small
    groups. This transfers full Arrow batches and splits them into groups in the Python worker.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = reduce(
                pc.or_, (pc.not_equal(batch[k][1:], batch[k][:-1]) for k in keys)
            )
            offsets = [
                0,
                *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            split_by_key(batches), lambda chunk: [chunk[key][0].as_py() for key in keys]
        )
        group_chunks = (list(chunks) for _, chunks in groups)
        return func(
            chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
            for chunks in group_chunks
        )

    partitioned = df.repartition(get_parallelism(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it would otherwise use at most half of them.

    Read parallelism for a Parquet file is limited by its row groups, and it often has just one.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= num_cores:
        num_partitions = len(df.select(F.spark_partition_id()).distinct().collect())
    return df if num_partitions > num_cores / 2 else df.repartition(num_cores)
