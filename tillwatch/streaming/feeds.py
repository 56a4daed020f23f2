"""Parquet streaming sources: a live landing folder, or a stored table replayed for a backfill."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import epoch_seconds
from tillwatch.sources.files import count_matching_paths, get_size_bytes
from tillwatch.sources.schemas import COLUMN_TYPES, to_ddl
from tillwatch.sources.tables import load_table

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 32 * 2**30
DELIVERY_KEY = ["trans_num", "received_at"]


class ReplayStream(NamedTuple):
    """A streaming DataFrame that replays a table, and the table's row count."""

    stream: DataFrame
    rows: int


def read_file_stream(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, reading known columns as their declared types."""
    schema = {name: COLUMN_TYPES[name] for name in columns if name in COLUMN_TYPES}
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key across all micro-batches.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds its key's state.
    Deduplicating each Arrow record batch first keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            indexed_table = pa.table(record_batch).append_column(
                "_row", pa.arange(0, len(record_batch))
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield record_batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def replay_table(
    spark: SparkSession, path: str, folder: str, num_batches: int = REPLAY_BATCHES
) -> ReplayStream:
    """Replay a Parquet table in about `num_batches` batches, or more if they would be too large.

    Micro-batches consist of whole files, so a table with too few files is first copied, with its
    rows unchanged, into smaller files in a new `folder`.
    """
    df = load_table(spark, path)
    row_count = df.count()
    num_batches = max(
        num_batches, math.ceil(get_size_bytes(spark, path) / MAX_BATCH_BYTES)
    )
    if count_matching_paths(spark, f"{path}/*.parquet") < num_batches:
        df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_batches)
        ).parquet(folder)
        path = folder
    files_per_batch = max(
        1, round(count_matching_paths(spark, f"{path}/*.parquet") / num_batches)
    )
    return ReplayStream(
        read_file_stream(spark, path, df.columns, files_per_batch), row_count
    )


def replay_in_order(
    df: DataFrame, folder: str, arrival_column: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Append rows to `folder` in consecutive arrival-time ranges, yielding a stream after each."""
    arrival_seconds = epoch_seconds(arrival_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    for start, end in pairwise([-math.inf, *boundaries, math.inf]):
        df.where((arrival_seconds > start) & (arrival_seconds <= end)).write.mode(
            "append"
        ).parquet(folder)
        yield read_file_stream(df.sparkSession, folder, df.columns)
