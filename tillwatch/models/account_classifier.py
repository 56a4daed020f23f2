"""Per-account fraud classifiers, each trained on the account's own labelled history.

An ordinary-sized account is trained and scored in a single task, while large accounts are
processed together across the cluster. Both paths produce identical forests.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import indicator
from tillwatch.models.account_forests import (
    MODEL_FIELDS,
    ROW_KEY,
    build_constant_forest,
    encode_features,
    train_large_accounts,
)
from tillwatch.models.decision_trees import fit_decision_trees
from tillwatch.models.features import FEATURES, category_of, feature_names, prepared
from tillwatch.models.forest import Forest
from tillwatch.models.per_account import (
    ID_COLUMNS,
    TASK_ROWS,
    Account,
    column_to_numpy,
    to_feature_matrix,
    fit_in_tasks,
    load_models,
    score_shards,
    split_by_size,
)
from tillwatch.settings import ClassifierSettings


def train_account_classifiers(
    transactions: DataFrame,
    accounts: DataFrame | None,
    model_path: str,
    settings: ClassifierSettings = ClassifierSettings(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Train one classifier per account, save it under `model_path`, and return transaction scores.

    `classes` is the account's number of distinct labels. With no labels the results are null; with
    one they equal that label. Duplicates of a transaction are always sampled together for a tree.
    """
    features_df = prepared(transactions, accounts, *ID_COLUMNS)
    features = feature_names(features_df)
    category = category_of(features_df).alias("category")
    flattened_df = features_df.select(*ID_COLUMNS, category, f"{FEATURES}.*")
    ordinary_df, large_df = split_by_size(
        flattened_df.withColumn(ROW_KEY, F.xxhash64("trans_num")), task_rows
    )

    train_fn = partial(_train_in_task, settings=settings)
    fitted_df = fit_in_tasks(
        ordinary_df, features, train_fn, MODEL_FIELDS, f"{model_path}/ordinary"
    )
    scores = fitted_df.select(*ID_COLUMNS, "classes", "score")
    if large_df is not None:
        train_large_accounts(large_df, features, settings).write.parquet(
            f"{model_path}/large"
        )
        models = load_account_classifiers(large_df.sparkSession, f"{model_path}/large")
        large_account_scores = score_shards(large_df, models, _score_shard, ID_COLUMNS)
        scores = scores.unionByName(
            large_account_scores.join(models["account_id", "classes"], "account_id")
        )
    score = F.col("score")
    prediction = F.when(score.isNotNull(), indicator(score > settings.fraud_above))
    return scores.select(
        *ID_COLUMNS,
        "classes",
        prediction.alias("predicted_fraud"),
        score.alias("fraud_probability"),
    )


def load_account_classifiers(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the saved classifiers as one row per account, for use with `predict_probabilities`."""
    return load_models(spark, model_path, MODEL_FIELDS)


def predict_probabilities(
    model: dict, feature_matrix: np.ndarray, categories: np.ndarray
) -> np.ndarray:
    """Return fraud probabilities from an account's saved classifier, or NaN if it had no labels."""
    if not model["classes"]:
        return np.full(len(feature_matrix), np.nan)
    forest = Forest.from_record(model)
    if model["classes"] == 1:
        return np.full(len(feature_matrix), float(forest.value[0]))
    return forest.predict(encode_features(model, feature_matrix, categories))


def _score_shard(model: dict, piece: pa.RecordBatch) -> np.ndarray:
    feature_matrix = to_feature_matrix(piece, model["features"])
    return predict_probabilities(
        model, feature_matrix, column_to_numpy(piece, "category")
    )


def _train_in_task(
    account: Account, settings: ClassifierSettings
) -> tuple[dict, np.ndarray]:
    labels, categories, row_keys = (
        column_to_numpy(account.rows, name)
        for name in ("is_fraud", "category", ROW_KEY)
    )
    is_labelled = (labels == 0) | (labels == 1)
    classes = np.unique(labels[is_labelled])
    model = {
        "classes": len(classes),
        "features": list(account.medians),
        "medians": list(account.medians.values()),
        "categories": sorted(set(categories) - {None}),
    }
    if len(classes) == 1:
        model |= build_constant_forest(*classes).to_record()
    elif len(classes) == 2:
        feature_matrix = encode_features(model, account.points, categories)
        examples = (
            feature_matrix[is_labelled],
            labels[is_labelled].astype(int),
            row_keys[is_labelled],
        )
        forest = fit_decision_trees(
            *examples, settings.trees, settings.max_depth, settings.seed
        )
        model |= forest.to_record()
    return model, predict_probabilities(model, account.points, categories)
