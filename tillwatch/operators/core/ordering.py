"""Skew-resistant window functions for groups of any size.

A standard window processes a whole group in one task. Here the rows are range-partitioned by group
and sort keys into evenly sized *slices*, so a large group spans many slices while small groups
share one. Each window runs within a slice. For the few groups that cross a slice boundary, a
summary with one row per slice carries over row numbers, sums and lag/lead values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName
from tillwatch.operators.core.frames import named, get_parallelism
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.session import checkpoint_dataframe

_SLICE = "_slice"
_ORDINAL = "_ordinal"
_CARRIED = "_carried"
_ROWS_PER_RANGE = 250_000
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with a fixed row order within each group. Created by `order_within`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _slices: int
    _partitioned_by_slice: bool

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far, dropping internal columns."""
        return self._rows.drop(_SLICE, _ORDINAL)

    def where(self, condition: Column) -> Self:
        """Filter rows, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_previous(self, *columns: str) -> Self:
        """Add each column's lag as `previous_<column>`, null in a group's first row."""
        return self._with_neighbour("previous", columns, direction=1)

    def with_next(self, *columns: str) -> Self:
        """Add each column's lead as `next_<column>`, null in a group's last row."""
        return self._with_neighbour("next", columns, direction=-1)

    def with_sums(
        self,
        running: Mapping[str, ColumnOrName],
        totals: Mapping[str, ColumnOrName] | None = None,
    ) -> Self:
        """Add `running` sums (current row included) and group `totals` of non-null values."""
        totals = totals or {}
        slice_sums = self._rows.groupBy(*self._piece).agg(
            *named(
                {name: F.sum(value) for name, value in {**running, **totals}.items()}
            )
        )
        summary_window = self._across_slices()
        row_window = self._within_slice()
        carry_cols, output_cols = {}, {}
        for name, value in running.items():
            carry_cols[name] = F.sum(name).over(
                summary_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            running_sum = F.sum(value).over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            output_cols[name] = F.zeroifnull(F.col(_CARRIED)[name]) + running_sum
        for name, value in totals.items():
            carry_cols[name] = F.sum(name).over(
                summary_window.rowsBetween(*_UNBOUNDED_FRAME)
            )
            slice_total = F.sum(value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))
            output_cols[name] = F.coalesce(F.col(_CARRIED)[name], slice_total)
        return self._completed(slice_sums, carry_cols, output_cols)

    def with_position(self, name: str, first: int = 1) -> Self:
        """Add consecutive row numbers within each group, starting at `first`."""
        numbered = self.with_sums({name: F.lit(1)})
        return numbered.with_columns(**{name: F.col(name) + (first - 1)})

    @property
    def _piece(self) -> list[str]:
        return [*self._keys, _SLICE]

    def _within_slice(self, direction: int = 1) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(F.col(_ORDINAL) * direction)

    def _across_slices(self, direction: int = 1) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(F.col(_SLICE) * direction)

    def _with_neighbour(
        self, prefix: str, columns: Sequence[str], direction: int
    ) -> Self:
        last_values = self._rows.groupBy(*self._piece).agg(
            *named(
                {name: F.max_by(name, F.col(_ORDINAL) * direction) for name in columns}
            )
        )
        carry_cols = {
            name: F.lag(name).over(self._across_slices(direction)) for name in columns
        }
        row_window = self._within_slice(direction)
        is_first_in_slice = F.row_number().over(row_window) == 1
        output_cols = {
            f"{prefix}_{name}": F.when(
                is_first_in_slice, F.col(_CARRIED)[name]
            ).otherwise(F.lag(name).over(row_window))
            for name in columns
        }
        return self._completed(last_values, carry_cols, output_cols)

    def _completed(
        self,
        summary: DataFrame,
        carry_cols: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> Self:
        """Add `output_cols`, which may reference `_CARRIED` (null for single-slice groups)."""
        slices_per_group = F.count("*").over(Window.partitionBy(*self._keys))
        crosses_boundary = slices_per_group > 1 if self._slices > 1 else F.lit(False)
        carry_df = summary.select(
            *self._piece,
            F.when(crosses_boundary, F.struct(*named(carry_cols))).alias(_CARRIED),
        ).where(F.col(_CARRIED).isNotNull())
        df = self._rows
        if not self._partitioned_by_slice:
            df = df.repartitionById(self._slices, _SLICE)
        # Safe to broadcast: only a slice's first and last groups can cross a boundary.
        df = df.join(F.broadcast(carry_df), self._piece, "left").withColumns(
            output_cols
        )
        return replace(self, _rows=df.drop(_CARRIED), _partitioned_by_slice=True)


def sort_into_balanced_ranges(
    df: DataFrame, order_by: Sequence[ColumnOrName], row_count: int = 0
) -> DataFrame:
    """Sort rows into range partitions of roughly equal size.

    The source partition ID breaks ties, so even heavily duplicated rows spread across partitions.
    If `row_count` is given, enough partitions are used for each to be sorted in memory.
    """
    min_partitions = row_count // _ROWS_PER_RANGE
    partition_args = (
        [min_partitions] if min_partitions > get_parallelism(df.sparkSession) else []
    )
    tagged = df.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*partition_args, *order_by, "_origin")
    return partitioned.sortWithinPartitions(*order_by).drop("_origin")


def order_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Sort rows within each group. Keys must not be null; empty `keys` means a single group.

    Spark picks range boundaries by sampling, so the slices are checkpointed to ensure that the
    rows and their summary use the same boundaries.
    """
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ORDINAL: F.monotonically_increasing_id(),
    }
    sliced = checkpoint_dataframe(
        sort_into_balanced_ranges(df, [*keys, *order_by]).withColumns(position_cols)
    )
    num_slices = sliced.rdd.getNumPartitions()
    return OrderedGroups(
        sliced, tuple(keys), num_slices, _partitioned_by_slice=num_slices == 1
    )


def with_input_position(
    df: DataFrame, name: str, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index to a direct file scan, ordered by file name and position in file.

    Only the row counts of the input blocks are sorted, not the rows. The index restarts for each
    value of the `restart_by` columns, which must be constant within a file.
    """
    block_cols = {
        "_file": F.input_file_name(),
        "_block_start": F.input_file_block_start(),
        "_reader": F.spark_partition_id(),
    }
    tagged = checkpoint_dataframe(
        df.withColumns(block_cols | {_ORDINAL: F.monotonically_increasing_id()})
    )
    block_stats = tagged.groupBy(*restart_by, *block_cols).agg(
        F.count("*").alias("rows"), F.max(_ORDINAL).alias("last")
    )
    running_counts = (
        order_within(block_stats, restart_by, list(block_cols))
        .with_sums({"up_to": "rows"})
        .rows()
    )
    offsets = running_counts.select(
        *block_cols, (F.col("up_to") - 1 - F.col("last")).alias("_shift")
    )
    return (
        join_with_size_check(tagged, offsets, list(block_cols))
        .withColumn(name, F.col(_ORDINAL) + F.col("_shift"))
        .drop(*block_cols, _ORDINAL, "_shift")
    )
