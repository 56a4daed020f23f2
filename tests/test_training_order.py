"""Tests for training data partitioning and order, which determine each classifier tree's sample."""

import re

import pytest
from pyspark.sql import functions as F
from tillwatch.operators.core import sampling


def collect_with_partition_ids(df) -> list:
    """Collect rows in order, each with its partition ID."""
    return df.withColumn("partition", F.spark_partition_id()).collect()


def test_rows_with_few_duplicates_are_shuffled_once(spark, capsys):
    df = spark.range(20_000).select((F.col("id") % 7000).alias("value"))
    sampling.repartition_deterministically(df, 4, [F.col("value")]).explain()
    assert len(re.findall(r"\bExchange\b", capsys.readouterr().out)) == 1


def test_skewed_duplicates_span_partitions_without_moving_other_rows(spark):
    values = [None, None, -0.0, 0.0, *(float(n % 70) for n in range(200))]
    baseline_df = spark.createDataFrame([(value,) for value in values], "value double")
    skewed_df = spark.range(10 * sampling.COPIES_PER_TASK).select(
        F.lit(0.5).alias("value")
    )
    baseline_rows, combined_rows = (
        collect_with_partition_ids(
            sampling.repartition_deterministically(df, 4, [F.col("value") > 30])
        )
        for df in (baseline_df, skewed_df.union(baseline_df))
    )
    assert len(baseline_rows) == len(values)
    assert [row for row in combined_rows if row.value != 0.5] == baseline_rows
    duplicate_partition_ids = [
        row.partition for row in combined_rows if row.value == 0.5
    ]
    assert (
        len(duplicate_partition_ids) == skewed_df.count()
        and len(set(duplicate_partition_ids)) > 1
    )
