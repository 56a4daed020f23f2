"""Pass rows to NumPy code in Arrow batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.operators.core.frames import arrow_schema

BATCH_BYTES = 2**20

Columns = Mapping[str, object]


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call `func` once per partition, on batches of at most `batch_bytes` of `size_col` plus one row.

    `func` yields mappings from column name to values, which are converted to the types in `schema`.
    """
    output_schema = arrow_schema(schema)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_bytes = pc.binary_length(batch[size_col]).to_numpy().astype(np.int64)
            chunk_ids = (np.cumsum(row_bytes) - row_bytes) // batch_bytes
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                yield batch.slice(start, stop - start)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield pa.RecordBatch.from_pydict(dict(columns), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stateless `func` to each batch to produce the output columns."""
    return map_tasks(
        df, lambda batches: map(func, batches), schema, size_col, batch_bytes
    )
