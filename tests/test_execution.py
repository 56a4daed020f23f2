"""Test physical plan scans and shuffles, and the location of intermediate results."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillwatch.errors import TillwatchError
from tillwatch.operators.core import joins
from tillwatch.operators.core.frames import repartition_if_small
from tillwatch.queries import risk, rules
from tillwatch.session import CHECKPOINT_DIR_KEY, new_work_dir


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_rules_run_in_jvm_with_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(rules.rule_trigger_summary(spark, data_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        *("account_id", "trans_date_trans_time", "amt", "merch_lat", "merch_long"),
        *("lat", "long", "account_creation_date"),
    }
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_review_queue_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        risk.account_review_queue(spark, data_dir)
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(1000, True), (10, False)])
def test_join_broadcasts_only_within_size_limit(
    spark, plan_of, configure, monkeypatch, limit, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.join_with_size_check(spark.range(100), spark.range(5), ["id"])
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast
    assert joined_df.count() == 5


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (200, False)])
def test_repartitions_only_when_scan_parallelism_is_low(
    spark, tmp_path, plan_of, configure, row_groups, shuffled
):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.files.openCostInBytes", 1024)
    arrow_table = pa.table({"n": range(20_000)})
    pq.write_table(
        arrow_table,
        tmp_path / "n.parquet",
        row_group_size=len(arrow_table) // row_groups,
    )
    df = repartition_if_small(spark.read.parquet(str(tmp_path)))
    assert ("Exchange" in plan_of(df)) == (shuffled and cores > 1)
    assert df.select(F.spark_partition_id()).distinct().count() > cores / 2


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(TillwatchError, match=CHECKPOINT_DIR_KEY):
        new_work_dir(make_fake_cluster_session({}), "rules")
    session = make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_work_dir(session, "rules").startswith("hdfs:///shared/tillwatch-rules-")
    assert session.sparkContext.folder == "hdfs:///shared/"
