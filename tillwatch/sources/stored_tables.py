"""Partitioned Parquet tables that are written incrementally in batches.

Each batch is committed as one version, labelled with the batch name, and adds a *slice* (a
directory of Parquet files) to each partition it touches. Commits are atomic and idempotent. Each
version has a small manifest of the active slices, which readers use for partition pruning. Once a
partition has too many slices, the newest are compacted; old, large slices are rarely rewritten.
"""

from collections.abc import Container, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.errors import InputError
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.core.ranking import latest_per_key
from tillwatch.sources.files import (
    list_paths_descending,
    read_json,
    get_size_bytes,
    write_json,
)
from tillwatch.sources.versions import (
    Version,
    get_latest_version,
    iter_committed_versions,
    has_committed_version,
    new_version,
)

MAX_CHANGE_SETS = 32

_VERSION = "_version"
_REMOVED = "_removed"
_PART = "_part"
_MERGED = "_merged"
_MANIFEST_FILE = "_contents.json"
_NULL_PARTITION = -(2**63)


def partition_by_date(column: str) -> str:
    """Return a SQL expression that partitions by the column's date, as days since the epoch."""
    return f"unix_date(cast({column} AS date))"


class _BatchedTable:
    """Base table. `partitioning` is an integer SQL expression, fixed by the first batch."""

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str, partitioning: str = "0"):
        self._spark = spark
        self.folder = folder
        self._first_partitioning = partitioning

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return get_latest_version(self._spark, self.folder) is not None

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return has_committed_version(self._spark, self.folder, batch)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        labels = [
            version.label
            for version in iter_committed_versions(self._spark, self.folder)
        ]
        return [label for label in reversed(labels) if label != _MERGED]

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of the given rows."""
        return {
            part
            for (part,) in rows.select(_partition_expr(self._contents()))
            .distinct()
            .collect()
        }

    def compact(self) -> None:
        """Compact each partition into a single slice."""
        self._merge(dict.fromkeys(self._contents()["slices"], 0))

    def _contents(self) -> dict:
        return _read_manifest(self._spark, self.folder)

    def _scan(self, manifest: dict, slices: Iterable[Sequence]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*(f"{self.folder}/{name}" for name, _ in slices))

    def _add(self, rows: DataFrame, batch: str) -> None:
        slices = self._commit(rows, batch, {})
        parts_to_compact = [
            part for part in slices if len(slices[part]) > MAX_CHANGE_SETS
        ]
        if parts_to_compact:
            self._merge(
                {part: _count_slices_to_keep(slices[part]) for part in parts_to_compact}
            )

    def _merge(self, keep_counts: Mapping[str, int]) -> None:
        """Compact each given partition, leaving its oldest `keep_counts[part]` slices untouched."""
        manifest = self._contents()
        slices_to_merge = [
            entry
            for part in keep_counts
            for entry in manifest["slices"][part][keep_counts[part] :]
        ]
        rows = self._scan(manifest, slices_to_merge)
        if self.keys:
            # Retain a tombstone for as long as an older slice may still contain its key.
            has_older_slices = _partition_expr(manifest).isin(
                [int(part) for part in keep_counts if keep_counts[part]]
            )
            rows = _get_latest_records(rows, manifest).where(
                ~F.col(_REMOVED) | has_older_slices
            )
        self._commit(rows, _MERGED, keep_counts)

    def _commit(
        self, rows: DataFrame, label: str, keep_counts: Mapping[str, int]
    ) -> dict[str, list]:
        initial_manifest = {
            "keys": self.keys,
            "partitioning": self._first_partitioning,
            "slices": {},
        }
        manifest = self._contents() if self.exists() else initial_manifest
        slices = {
            part: entries[: keep_counts.get(part)]
            for part, entries in manifest["slices"].items()
        }
        with new_version(self._spark, self.folder, label) as path:
            partitioned_df = rows.withColumn(_PART, _partition_expr(manifest)).hint(
                "rebalance", _PART
            )
            if self.keys:
                # Add the version last so all batches reuse the generated code before the shuffle.
                partitioned_df = partitioned_df.withColumn(
                    _VERSION, F.lit(Version.at(path).number)
                )
            partitioned_df.write.partitionBy(_PART).parquet(path, compression="zstd")
            for slice_path in list_paths_descending(self._spark, f"{path}/{_PART}=*"):
                name, size = "/".join(slice_path.split("/")[-2:]), get_size_bytes(
                    self._spark, slice_path
                )
                slices.setdefault(name.rpartition("=")[2], []).append((name, size))
            schema = partitioned_df.drop(_PART).schema.jsonValue()
            manifest = {"schema": schema} | manifest | {"slices": slices}
            write_json(self._spark, f"{path}/{_MANIFEST_FILE}", manifest)
        return slices


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append the rows, unless the batch is already committed."""
        if not self.has_batch(batch):
            self._add(rows, batch)

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        manifest = self._contents()
        return self._scan(manifest, _slices(manifest, partitions))


class KeyedTable(_BatchedTable):
    """A table with one row per non-null key that supports upserts and deletes.

    By default, keys are hashed into one partition per core. With custom partitioning, a row that
    changes partition must be explicitly deleted from its old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partitioning: str | None = None,
    ):
        bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {spark.sparkContext.defaultParallelism})"
        super().__init__(spark, folder, partitioning or bucket_expr)
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, batch: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete those in `remove`, unless the batch is already committed.

        Keys must be unique within each partition across both inputs combined.
        """
        if self.has_batch(batch):
            return
        changes_df = rows.withColumn(_REMOVED, F.lit(False))
        if remove is not None:
            tombstones_df = remove.withColumn(_REMOVED, F.lit(True))
            changes_df = changes_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )[changes_df.columns]
        self._add(changes_df, batch)

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions.

        Later slices are merged into the oldest on read. Single-slice partitions skip the join.
        """
        manifest = self._contents()
        changed_parts = {
            int(part) for part, slices in manifest["slices"].items() if len(slices) > 1
        }
        selected_parts = {
            p
            for p in map(int, manifest["slices"])
            if partitions is None or p in partitions
        }
        rows = self._scan(manifest, _slices(manifest, selected_parts - changed_parts))
        if parts_to_merge := selected_parts & changed_parts:
            base_df = self._scan(manifest, _slices(manifest, parts_to_merge, slice(1)))
            changes_df = self._scan(
                manifest, _slices(manifest, parts_to_merge, slice(1, None))
            )
            join_sides = (
                df.withColumn(_PART, _partition_expr(manifest))
                for df in (base_df, changes_df)
            )
            unchanged_df = next(join_sides).join(
                next(join_sides), [_PART, *self.keys], "left_anti"
            )
            rows = rows.unionByName(unchanged_df.drop(_PART)).unionByName(
                _get_latest_records(changes_df, manifest)
            )
        return _drop_tombstones(rows)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return current rows for the keys in `wanted`. A small key set avoids a table shuffle."""
        manifest = self._contents()
        history_df = self._scan(manifest, _slices(manifest, self.partitions_of(wanted)))
        matched_df = join_with_size_check(
            history_df, wanted.select(*self.keys), self.keys, "left_semi"
        )
        return _drop_tombstones(_get_latest_records(matched_df, manifest))


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a keyed or append-only table."""
    keys = _read_manifest(spark, folder)["keys"]
    return (
        KeyedTable(spark, folder, keys) if keys else AppendTable(spark, folder)
    ).read()


def content_digest(*columns: str) -> Column:
    """Aggregate the columns into an order-independent hash of digits, for use in batch names."""
    return F.abs(F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).cast("string")


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    version = get_latest_version(spark, folder)
    if version is None:
        raise InputError(f"nothing has been written to {folder} yet")
    return read_json(spark, f"{version.path}/{_MANIFEST_FILE}")


def _partition_expr(manifest: dict) -> Column:
    return F.coalesce(F.expr(manifest["partitioning"]), F.lit(_NULL_PARTITION))


def _slices(
    manifest: dict, partitions: Container[int] | None, index_range: slice = slice(None)
) -> list:
    """Return the name and size of each selected slice, oldest first within each partition."""
    selected_parts = [
        part
        for part in manifest["slices"]
        if partitions is None or int(part) in partitions
    ]
    return [
        entry
        for part in selected_parts
        for entry in manifest["slices"][part][index_range]
    ]


def _count_slices_to_keep(slices: Sequence[Sequence]) -> int:
    """Count the oldest slices that are each larger than all newer slices combined."""
    sizes = [size for _, size in slices]
    keep_count = 0
    while keep_count < len(sizes) - 2 and sizes[keep_count] > sum(
        sizes[keep_count + 1 :]
    ):
        keep_count += 1
    return keep_count


def _get_latest_records(rows: DataFrame, manifest: dict) -> DataFrame:
    return latest_per_key(
        rows, [_partition_expr(manifest), *manifest["keys"]], _VERSION
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(_REMOVED)).drop(_VERSION, _REMOVED)
