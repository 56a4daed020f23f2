"""Shared utilities for per-account models: single-task fitting and sharding of large accounts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import arrow_schema, map_groups, union_all
from tillwatch.operators.core.joins import join_with_size_check
from tillwatch.operators.core.quantiles import compute_group_medians
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import AccountModelSettings

ID_COLUMNS = ["trans_num", "account_id", "is_fraud"]
SHARD_KEYS = ["account_id", "piece"]
TASK_ROWS = AccountModelSettings().task_rows

_MODEL = "_model"
_ROWS_PER_BATCH = 5_000


class Account(NamedTuple):
    """One account's in-memory rows, imputed feature matrix, and the medians used to impute it."""

    rows: pa.RecordBatch
    points: np.ndarray
    medians: dict[str, float]

    @classmethod
    def of(cls, rows: pa.RecordBatch, features: Sequence[str]) -> "Account":
        """Build an account with median-imputed features. An all-missing feature is filled with 0."""
        feature_matrix = to_feature_matrix(rows, features)
        valid_counts = np.count_nonzero(~np.isnan(feature_matrix), axis=0)
        sorted_values = np.sort(feature_matrix, axis=0)
        columns = np.arange(len(features))
        lower = sorted_values[(valid_counts - 1) // 2, columns]
        upper = sorted_values[valid_counts // 2, columns]
        medians = np.where(valid_counts > 0, lower + (upper - lower) / 2, 0.0)
        imputed = np.where(np.isnan(feature_matrix), medians, feature_matrix)
        return cls(rows, imputed, dict(zip(features, medians.tolist(), strict=True)))


def to_feature_matrix(
    rows: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Convert the feature columns to a float64 matrix, with NaN for nulls."""
    if isinstance(rows, pa.RecordBatch) and len(rows):
        return (
            rows.select(features).to_tensor(null_to_nan=True).to_numpy().astype(float)
        )
    return np.column_stack([column_to_numpy(rows, name) for name in features]).astype(
        float
    )


def column_to_numpy(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. Nulls become NaN for numbers and None for strings."""
    return rows.column(name).to_numpy(zero_copy_only=False)


def split_by_size(
    df: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into accounts that fit in one task and larger ones sharded by `assign_shards`.

    The second result is None if there are no large accounts.
    """
    df = df.where(F.col("account_id").isNotNull())
    large_account_sizes = checkpoint_dataframe(
        df.groupBy("account_id").count().where(F.col("count") > rows_per_task)
    )
    if large_account_sizes.isEmpty():
        return df, None
    small_accounts_df = join_with_size_check(
        df, large_account_sizes, ["account_id"], "left_anti"
    )
    return small_accounts_df, assign_shards(df, large_account_sizes, rows_per_task)


def assign_shards(
    df: DataFrame, account_sizes: DataFrame, rows_per_task: int
) -> DataFrame:
    """Shard the rows of the accounts that have a `count` in `account_sizes`.

    Adds a shard ID (`piece`) and shard count (`pieces`). Rows are hashed by position, so even
    duplicates are spread across shards. The checkpoint freezes this nondeterministic assignment;
    results must not depend on which shard a row is in.
    """
    shard_counts = account_sizes.select(
        "account_id", F.ceil(F.col("count") / rows_per_task).alias("pieces")
    )
    shard_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "pieces")
    return checkpoint_dataframe(
        join_with_size_check(df, shard_counts, ["account_id"]).withColumn(
            "piece", shard_id
        )
    )


def replicate_per_shard(df: DataFrame) -> DataFrame:
    """Replicate each row once per shard ID (`piece`), using its account's shard count (`pieces`)."""
    return df.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))


def compute_account_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute an array of feature `medians` per account, using 0 for an all-missing feature."""
    return (
        df.select("account_id")
        .distinct()
        .join(compute_group_medians(df, "account_id", features), "account_id", "left")
        .select("account_id", F.array(*map(F.zeroifnull, features)).alias("medians"))
    )


def score_shards(
    sharded_df: DataFrame,
    models: DataFrame,
    score_fn: Callable[[dict, pa.RecordBatch], np.ndarray],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score each shard with a copy of its account's model.

    `score` is null if the account has no model or `score_fn` returns NaN.
    """

    def score_shard(shard: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        model_records = shard[_MODEL].flatten().to_pylist()
        rows = shard.slice(len(model_records))
        return rows.select(passthrough_cols), (
            score_fn(model_records[0], rows)
            if model_records
            else np.full(len(rows), np.nan)
        )

    def score_partition(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_results(map(score_shard, shards)):
            yield _build_scored_batch(*zip(*results, strict=True))

    shard_counts = checkpoint_dataframe(
        sharded_df.select("account_id", "pieces").distinct()
    )
    replicated_models = replicate_per_shard(
        join_with_size_check(models, shard_counts, ["account_id"])
    )
    model_rows = replicated_models.select(
        *SHARD_KEYS, F.array(F.struct(*models.columns)).alias(_MODEL)
    )
    # The model row sorts first in its shard. Data rows carry an empty array, because null structs
    # are slow to transfer.
    data_rows = sharded_df.withColumn(
        _MODEL, F.array().cast(model_rows.schema[_MODEL].dataType)
    )
    schema = sharded_df.select(*passthrough_cols).schema.add("score", "double")
    sort_order = [F.size(_MODEL).desc()]
    return map_groups(
        union_all([data_rows, model_rows]),
        SHARD_KEYS,
        score_partition,
        schema,
        sort_order,
    )


def load_models(spark: SparkSession, path: str, model_fields: str) -> DataFrame:
    """Load the models saved under `path`, one row per account, regardless of how each was fitted."""
    reader = spark.read.schema(f"account_id string, {model_fields}")
    return reader.option("recursiveFileLookup", True).parquet(path)


def fit_in_tasks(
    df: DataFrame,
    features: Sequence[str],
    fit_fn: Callable[[Account], tuple[dict, np.ndarray]],
    model_fields: str,
    path: str,
) -> DataFrame:
    """Fit and score each account in one task, and write one row per account to `path`.

    `fit_fn` returns a model record matching `model_fields` and a score for each row. Scores are
    saved with the model. The result has one row per transaction: its ID columns, `score` and model.
    """
    entry_type = (
        df.select("trans_num", "is_fraud").schema.add("score", "double").simpleString()
    )
    output_fields = f"account_id string, {model_fields}, scores array<{entry_type}>"
    *model_arrow_fields, scores_field = arrow_schema(output_fields)
    model_schema = pa.schema(model_arrow_fields)

    def fit_account(group: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, dict]:
        account = Account.of(group, features)
        model, scores = fit_fn(account)
        account_key = {"account_id": group["account_id"][0].as_py()}
        return (
            account.rows.select(["trans_num", "is_fraud"]),
            scores,
            model | account_key,
        )

    def fit_partition(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_results(map(fit_account, groups)):
            batches, scores, models = zip(*results, strict=True)
            columns = _build_scored_batch(batches, scores).columns
            entries = pa.StructArray.from_arrays(
                columns, type=scores_field.type.value_type
            )
            offsets = np.cumsum([0, *map(len, batches)])
            score_lists = pa.ListArray.from_arrays(offsets, entries, scores_field.type)
            records = pa.RecordBatch.from_pylist(list(models), model_schema)
            yield records.append_column(scores_field, score_lists)

    sort_order = [F.asc_nulls_last("trans_num")]
    map_groups(
        df, ["account_id"], fit_partition, output_fields, sort_order
    ).write.parquet(path)
    saved_models = df.sparkSession.read.schema(output_fields).parquet(path)
    return saved_models.select(*model_schema.names, F.inline("scores"))


def _batch_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Buffer results until they reach `_ROWS_PER_BATCH` rows, to reduce transfer overhead.

    The first element of each result must hold its rows.
    """
    buffer, row_count = [], 0
    for result in results:
        buffer.append(result)
        row_count += len(result[0])
        if row_count >= _ROWS_PER_BATCH:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def _build_scored_batch(
    batches: Sequence[pa.RecordBatch], batch_scores: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Concatenate the batches and append a `score` column, converting NaN to null."""
    scores = np.concatenate(batch_scores)
    return pa.concat_batches(batches).append_column(
        "score", pa.array(scores, mask=np.isnan(scores))
    )
