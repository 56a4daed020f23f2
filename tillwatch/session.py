"""Spark session setup, the shared working directory, and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import TillwatchError

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_CONCURRENT_JOBS = 6

SESSION_DEFAULTS = {
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stores and streams run the same plans for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `options`."""
    builder = SparkSession.builder.appName("tillwatch")
    return builder.config(map=SESSION_DEFAULTS | (options or {})).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless already configured.

    By default Spark does not split a skewed join when the next operator reuses its partitioning,
    which is the case whenever several tables are joined on the same key.
    """
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise TillwatchError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillwatch-{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    # Declare a single-partition result with coalesce(1), or Spark shuffles it again.
    return (
        checkpointed
        if checkpointed.rdd.getNumPartitions() > 1
        else checkpointed.coalesce(1)
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
