"""Job output artifacts: a typed table, a CSV copy, a model and a JSON report.

All artifacts belong to one version of the job's output directory, so they are published atomically.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.files import exists, read_json, write_json
from tillwatch.sources.versions import get_latest_version, new_version

# Escape quotes by doubling them, and preserve leading and trailing whitespace in fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Output:
    """One version of a job's output."""

    spark: SparkSession
    path: str

    @property
    def csv_path(self) -> str:
        """Directory of the CSV part files, which are ordered by file name."""
        return f"{self.path}/csv"

    @property
    def model_path(self) -> str:
        """Directory of the saved model."""
        return f"{self.path}/model"

    @property
    def report_path(self) -> str:
        """Path of the JSON report."""
        return f"{self.path}/report.json"

    def has_table(self, name: str = "table") -> bool:
        """Return whether the named table exists in this output."""
        return exists(self.spark, f"{self.path}/{name}")

    def table(self, name: str = "table") -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def report(self) -> Any:
        """Read the report."""
        return read_json(self.spark, self.report_path)

    def write_table(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write `df` as Parquet and read it back, so callers avoid recomputing it."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write_csv(self, df: DataFrame, decimals: int | None = None) -> None:
        """Write `df` as CSV with a header, formatting doubles to `decimals` places if given."""
        if decimals is not None:
            double_cols = [
                name for name, data_type in df.dtypes if data_type == "double"
            ]
            df = df.withColumns(
                {name: _format_fixed_point(name, decimals) for name in double_cols}
            )
        df.write.options(**CSV_OPTIONS, emptyValue="").csv(self.csv_path)

    def write_report(self, report: Any) -> None:
        """Write the report as a single JSON file."""
        write_json(self.spark, self.report_path, report)


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[Output]:
    """Yield an empty output that replaces the previous version in `folder` if the block succeeds."""
    with new_version(spark, folder) as path:
        yield Output(spark, path)


def get_latest_output(spark: SparkSession, folder: str) -> Output | None:
    """Return the latest committed output in `folder`, or None if there is none."""
    version = get_latest_version(spark, folder)
    return Output(spark, version.path) if version else None


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a fixed-size summary, such as a top five, as dicts for a report."""
    return [row.asDict() for row in df.collect()]


def _format_fixed_point(col_name: str, decimals: int) -> Column:
    """Format to `decimals` places; overflowing or non-finite values use a plain string cast."""
    rounded = F.col(col_name).try_cast(f"decimal(38,{decimals})")
    return F.coalesce(rounded.cast("string"), F.col(col_name).cast("string"))
