"""A Structured Streaming job and the sink table it writes to."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.files import is_local
from tillwatch.sources.stored_tables import AppendTable, KeyedTable

_BATCH_PREFIX = "batch-"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_STATE_PARTITION = 25_000

# State grows unbounded without a watermark, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns processes for each file.
# A plain rename is atomic there, so the FileSystem-based manager is safe to use instead.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of `rows` to `table` using `write_batch`.

    After a restart, Spark replays the last micro-batch with the same batch ID. The table tracks
    committed batches, so each is applied exactly once. The job's result is read from the table
    unless `read_result` is provided.
    """

    rows: DataFrame
    folder: str
    table: AppendTable | KeyedTable
    write_batch: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    read_result: Callable[[], DataFrame] | None = None

    @classmethod
    def appending(cls, stream_df: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends every row of the stream to the sink table."""
        table = AppendTable(stream_df.sparkSession, f"{folder}/table")
        return cls(stream_df, folder, table, table.append)

    @classmethod
    def upserting(
        cls, aggregate_df: DataFrame, folder: str, keys: Sequence[str]
    ) -> "StreamJob":
        """Create a job that upserts the changed rows of a streaming aggregation by `keys`."""
        table = KeyedTable(aggregate_df.sparkSession, f"{folder}/table", keys)
        return cls(aggregate_df, folder, table, table.upsert, "update")

    def before_writing(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "StreamJob":
        """Return a copy of the job that applies `transform` to each micro-batch before writing.

        Use this to join a table too large to broadcast. In a stateful stream, Spark would send
        all rows of a hot key to one task. Here the input is a batch DataFrame, so Spark can
        split skewed partitions.
        """
        return replace(
            self,
            write_batch=lambda df, batch_name: self.write_batch(
                transform(df), batch_name
            ),
        )

    def start(self, expected_rows: int | None = None, **trigger) -> StreamingQuery:
        """Start or restart the query, passing `trigger` to `DataStreamWriter.trigger`.

        The number of state partitions is fixed permanently on the first start. It equals the
        session's shuffle partition count, or fewer if `expected_rows` (the total over the
        stream's lifetime) does not need that many.
        """
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store)
        )
        spark = self.rows.sparkSession
        with _override_conf(
            spark, _build_stream_conf(spark, self.folder, expected_rows)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, expected_rows: int | None = None) -> DataFrame:
        """Process all available data, then stop the query and return the result."""
        self.start(expected_rows, availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.read_result() if self.read_result else self.table.read()

    def finished_batches(self) -> int:
        """Return the number of micro-batches committed across all restarts."""
        return sum(name.startswith(_BATCH_PREFIX) for name in self.table.batches())

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{_BATCH_PREFIX}{batch_id}"
        if self.table.has_batch(batch_name):
            # Spark commits a batch's state only when its rows are consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write_batch(
                _rebind_to_session(self.rows.sparkSession, batch_df), batch_name
            )


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to `spark`, since the stream's session disables adaptive execution.

    This works because a union is planned in the session of its left operand.
    """
    return spark.createDataFrame([], batch_df.schema).limit(0).union(batch_df)


def _build_stream_conf(
    spark: SparkSession, folder: str, expected_rows: int | None
) -> dict[str, str]:
    """Build the stream's Spark config. Session values take precedence, except shuffle partitions."""
    defaults = _ROCKSDB_STATE_STORE_CONF | (
        _CHECKPOINT_FILE_MANAGER_CONF if is_local(spark, folder) else {}
    )
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if expected_rows is not None:
        num_partitions = expected_rows // _ROWS_PER_STATE_PARTITION + 1
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), num_partitions)
        )
    return settings


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session config.

    A streaming query copies the config on start, so it is safe to restore immediately afterwards.
    """
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
