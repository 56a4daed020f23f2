"""Per-account anomaly models, which score each transaction against its own account's history.

An ordinary-sized account is fitted and scored in a single task. A large account stays distributed:
Spark aggregates its medians, moments and score offset over all rows, gathers only the rows sampled
for its trees, and scores it in shards. Both paths sample the same positions from the rows sorted
by feature values, so they produce the same model.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null
from tillwatch.models.anomaly import (
    MODEL_FIELDS,
    RAW_SCORE,
    AnomalyModel,
    draw_positions,
    isolate,
    usable_features,
    with_verdict,
)
from tillwatch.models.per_account import (
    ID_COLUMNS,
    TASK_ROWS,
    Account,
    compute_account_medians,
    to_feature_matrix,
    fit_in_tasks,
    assign_shards,
    load_models,
    score_shards,
    split_by_size,
)
from tillwatch.models.projection import (
    Moments,
    Projection,
    centred_features,
    imputed_features,
    moment_aggregates,
)
from tillwatch.operators.core.frames import (
    arrow_schema,
    cogroup_by_keys,
    existing_columns,
    repartition_and_group,
    named,
)
from tillwatch.operators.core.joins import join_aggregate
from tillwatch.operators.core.ordering import order_within
from tillwatch.operators.core.quantiles import rank_values, value_at
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import AnomalySettings


def fit_account_anomaly_models(
    transactions: DataFrame,
    model_path: str,
    settings: AnomalySettings = AnomalySettings(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit one model per account, save it under `model_path`, and return the transaction scores."""
    features = usable_features(transactions, settings)
    features_df = transactions.select(
        *ID_COLUMNS, *named({name: finite_or_null(name) for name in features})
    )
    ordinary_df, large_df = split_by_size(features_df, task_rows)

    fit_fn = partial(_fit_in_task, settings=settings)
    fitted_df = fit_in_tasks(
        ordinary_df, features, fit_fn, MODEL_FIELDS, f"{model_path}/ordinary"
    )
    raw_scores = fitted_df.select(*ID_COLUMNS, "score", "score_offset")
    if large_df is not None:
        raw_scores = raw_scores.unionByName(
            _fit_large_accounts(large_df, features, f"{model_path}/large", settings)
        )
    return _add_anomaly_predictions(raw_scores)


def load_account_anomaly_models(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the saved models as one row per account, readable by `AnomalyModel.from_record`."""
    return load_models(spark, model_path, MODEL_FIELDS)


def score_by_account_models(
    transactions: DataFrame,
    models: DataFrame,
    settings: AnomalySettings = AnomalySettings(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Score each transaction with its account's saved model.

    Missing values are imputed with the model's medians. Results are null if there is no model.
    """
    features = usable_features(transactions, settings)
    passthrough_columns = existing_columns(transactions, [*ID_COLUMNS, "received_at"])
    features_df = transactions.select(
        *passthrough_columns, *named({name: finite_or_null(name) for name in features})
    )
    sharded_df = assign_shards(
        features_df,
        checkpoint_dataframe(features_df.groupBy("account_id").count()),
        task_rows,
    )
    raw_scores = score_shards(sharded_df, models, _score_shard, passthrough_columns)
    scored_df = _add_anomaly_predictions(
        raw_scores.join(
            models.select("account_id", "score_offset"), "account_id", "left"
        )
    )
    null_account_df = features_df.where(F.col("account_id").isNull()).select(
        *passthrough_columns
    )
    return null_account_df.unionByName(scored_df, allowMissingColumns=True)


def _add_anomaly_predictions(raw_scores: DataFrame) -> DataFrame:
    scored_df = with_verdict(
        raw_scores.withColumnRenamed("score", RAW_SCORE), F.col("score_offset")
    )
    return scored_df.drop("score_offset")


def _score_shard(record: dict, piece: pa.RecordBatch) -> np.ndarray:
    feature_matrix = to_feature_matrix(piece, record["features"])
    imputed = np.where(np.isnan(feature_matrix), record["medians"], feature_matrix)
    return AnomalyModel.from_record(record).raw_scores(imputed)


def _fit_in_task(
    account: Account, settings: AnomalySettings
) -> tuple[dict, np.ndarray]:
    sorted_matrix = account.points[np.lexsort(account.points.T[::-1])]
    moments = Moments.of_array(sorted_matrix, list(account.medians.values()))
    sample_indices = draw_positions(len(sorted_matrix), settings)
    model = _build_model(
        sorted_matrix, sample_indices, list(account.medians), moments, settings
    )
    raw_scores = model.raw_scores(account.points)
    offset = float(np.quantile(raw_scores, settings.contamination_for(len(raw_scores))))
    return model._replace(offset=offset).to_record(), raw_scores


def _build_model(
    feature_matrix: np.ndarray,
    sample_indices: np.ndarray,
    features: list[str],
    moments: Moments,
    settings: AnomalySettings,
) -> AnomalyModel:
    """Build a model with one tree per row of `sample_indices`, leaving the score offset unset."""
    projection = Projection.from_moments(moments, settings.max_components)
    forest = isolate(
        projection.apply(feature_matrix)[sample_indices],
        np.random.default_rng(settings.seed),
    )
    return AnomalyModel(
        dict(zip(features, moments.medians, strict=True)), projection, forest
    )


def _fit_large_accounts(
    features_df: DataFrame, features: list[str], path: str, settings: AnomalySettings
) -> DataFrame:
    """Fit and write the models to `path`; return each row's raw `score` and `score_offset`."""
    medians = {name: F.col("medians")[index] for index, name in enumerate(features)}
    imputed_df = join_aggregate(
        features_df, compute_account_medians(features_df, features), ["account_id"]
    )
    imputed_df = checkpoint_dataframe(
        imputed_df.select("account_id", "medians", *named(imputed_features(medians)))
    )
    moments = checkpoint_dataframe(
        imputed_df.withColumns(centred_features(medians))
        .groupBy("account_id", "medians")
        .agg(F.count("*").alias("rows"), *moment_aggregates(features))
    )
    models = checkpoint_dataframe(
        _fit_from_samples(imputed_df.drop("medians"), moments, features, settings)
    )
    raw_scores = checkpoint_dataframe(
        score_shards(features_df, models, _score_shard, ID_COLUMNS)
    )

    total = F.col("total")
    contamination = F.when(total < settings.small_input_rows, 1 / total).otherwise(
        settings.contamination
    )
    ranked_df = rank_values(raw_scores, ["account_id"], "score")
    offsets = ranked_df.groupBy("account_id").agg(
        value_at(contamination * (total - 1)).alias("score_offset")
    )
    models.drop("score_offset").join(offsets, "account_id").write.parquet(path)
    saved_models = features_df.sparkSession.read.parquet(path)
    return raw_scores.join(
        saved_models.select("account_id", "score_offset"), "account_id"
    )


def _fit_from_samples(
    imputed_df: DataFrame,
    moments: DataFrame,
    features: list[str],
    settings: AnomalySettings,
) -> DataFrame:
    """Sample positions using only each account's row count, fetch those rows, and fit its trees."""
    fields = f"account_id string, {MODEL_FIELDS}"
    schema = arrow_schema(fields)

    def sample_positions(account_size: pa.Table) -> pa.Table:
        positions = np.unique(draw_positions(account_size["rows"][0].as_py(), settings))
        account_ids = pa.repeat(account_size["account_id"][0], len(positions))
        return pa.table({"account_id": account_ids, "position": positions})

    def fit_account(samples: pa.Table, summary: pa.Table) -> pa.Table:
        (account,), samples = summary.to_pylist(), samples.sort_by("position")
        sample_indices = np.searchsorted(
            samples["position"], draw_positions(account["rows"], settings)
        )
        account_moments = Moments(*(account[field] for field in Moments._fields))
        model = _build_model(
            to_feature_matrix(samples, features),
            sample_indices,
            features,
            account_moments,
            settings,
        )
        return pa.Table.from_pylist([account | model.to_record()], schema)

    account_sizes = repartition_and_group(
        moments.select("account_id", "rows"), ["account_id"]
    )
    positions_df = account_sizes.applyInArrow(
        sample_positions, "account_id string, position bigint"
    )
    numbered = order_within(imputed_df, ["account_id"], features).with_position(
        "position", first=0
    )
    sampled_df = numbered.rows().join(positions_df, ["account_id", "position"])
    return cogroup_by_keys(sampled_df, moments, ["account_id"]).applyInArrow(
        fit_account, fields
    )
