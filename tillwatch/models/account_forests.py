"""Distributed random forest training for large accounts, with one aggregation per tree level.

At each level, every shard of an account computes histograms for the active nodes of the account's
trees. Spark sums the histograms, and each batch of trees is grown by a task using only those sums.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import is_labelled
from tillwatch.models.decision_trees import (
    MAX_SPLIT_THRESHOLDS,
    PARTIAL_FOREST_FIELDS,
    TreeBuilder,
    Sapling,
    pad_thresholds,
    init_partial_forests,
)
from tillwatch.models.forest import FOREST_FIELDS, LEAF, Forest
from tillwatch.models.per_account import (
    SHARD_KEYS,
    compute_account_medians,
    to_feature_matrix,
    replicate_per_shard,
)
from tillwatch.models.projection import imputed_features
from tillwatch.operators.core.frames import (
    arrow_schema,
    cogroup_by_keys,
    repartition_and_group,
)
from tillwatch.operators.core.joins import join_aggregate
from tillwatch.operators.core.ordering import order_within
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import ClassifierSettings

MODEL_FIELDS = (
    "classes int, features array<string>, medians array<double>, categories array<string>, "
    + FOREST_FIELDS
)
ROW_KEY = "_key"

_TREES_PER_BATCH = 5
_TREE_BATCH_KEYS = ["account_id", "first_tree"]
_TREE_BATCH_FIELDS = f"account_id string, {PARTIAL_FOREST_FIELDS}"
_HISTOGRAM_FIELDS = "account_id string, first_tree int, cell bigint, draws double"


def encode_features(
    model: dict, feature_matrix: np.ndarray, categories: np.ndarray
) -> np.ndarray:
    """Impute missing feature values with medians and append the one-hot encoded category."""
    imputed = np.where(np.isnan(feature_matrix), model["medians"], feature_matrix)
    category_to_index = {name: index for index, name in enumerate(model["categories"])}
    indices = np.array([category_to_index.get(name, -1) for name in categories], int)
    return np.hstack([imputed, indices[:, None] == np.arange(len(category_to_index))])


def build_constant_forest(label: int) -> Forest:
    """Build a forest that always predicts `label`, for an account with only one class."""
    return Forest.of_levels([(np.array([LEAF]), np.array([label]))])


def train_large_accounts(
    sharded_df: DataFrame, features: Sequence[str], settings: ClassifierSettings
) -> DataFrame:
    """Train on rows sharded by `split_by_size` and return one `MODEL_FIELDS` row per account."""
    account_stats = checkpoint_dataframe(_compute_account_stats(sharded_df, features))
    two_class_accounts = account_stats.where("array_min(class_rows) > 0")
    output_fields = f"account_id string, {MODEL_FIELDS}"
    tree_batch_schema = arrow_schema(_TREE_BATCH_FIELDS)
    model_schema = arrow_schema(output_fields)

    def init_tree_batches(key: tuple, _: pa.Table) -> pa.Table:
        partial_forests = init_partial_forests(settings.trees, _TREES_PER_BATCH)
        records = [
            forest.to_record() | {"account_id": key[0]} for forest in partial_forests
        ]
        return pa.Table.from_pylist(records, tree_batch_schema)

    def assemble_model(stats_table: pa.Table, tree_table: pa.Table) -> pa.Table:
        (model,) = stats_table.to_pylist()
        labels = np.flatnonzero(model["class_rows"])
        model |= {"classes": len(labels), "features": features}
        if len(labels) == 2:
            forests = map(
                Forest.from_record, tree_table.sort_by("first_tree").to_pylist()
            )
            model |= Forest.merged(list(forests)).to_record()
        elif len(labels) == 1:
            model |= build_constant_forest(*labels).to_record()
        return pa.Table.from_pylist([model], model_schema)

    tree_batches = repartition_and_group(
        two_class_accounts.select("account_id"), ["account_id"]
    ).applyInArrow(init_tree_batches, _TREE_BATCH_FIELDS)
    for _ in range(settings.max_depth):
        tree_batches = checkpoint_dataframe(
            _grow_next_level(
                sharded_df, two_class_accounts, tree_batches, features, settings
            )
        )
        if tree_batches.where("array_max(tips) > 0").isEmpty():
            break
    return cogroup_by_keys(account_stats, tree_batches, ["account_id"]).applyInArrow(
        assemble_model, output_fields
    )


def _grow_next_level(
    sharded_df: DataFrame,
    account_stats: DataFrame,
    tree_batches: DataFrame,
    features: Sequence[str],
    settings: ClassifierSettings,
) -> DataFrame:
    histogram_schema = arrow_schema(_HISTOGRAM_FIELDS)
    tree_batch_schema = arrow_schema(_TREE_BATCH_FIELDS)

    def compute_histograms(shard: pa.Table, tree_table: pa.Table) -> pa.Table:
        if not len(shard) or not len(tree_table):
            return histogram_schema.empty_table()
        records = tree_table.to_pylist()
        builder = _create_tree_builder(records[0], settings)
        histograms = []
        feature_matrix = encode_features(
            records[0], to_feature_matrix(shard, features), shard["category"].to_numpy()
        )
        labels = shard["is_fraud"].to_numpy().astype(int)
        examples = builder.examples(feature_matrix, labels, shard[ROW_KEY].to_numpy())
        for record in records:
            counts = builder.tally(Sapling.from_record(record), examples)
            cells = np.flatnonzero(counts)
            keys = [pa.repeat(record[name], len(cells)) for name in _TREE_BATCH_KEYS]
            histograms.append(
                pa.table([*keys, cells, counts[cells]], schema=histogram_schema)
            )
        return pa.concat_tables(histograms)

    def split_nodes(histogram: pa.Table, tree_table: pa.Table) -> pa.Table:
        (record,) = tree_table.to_pylist()
        builder = _create_tree_builder(record, settings)
        partial_forest = Sapling.from_record(record)
        counts = np.zeros(builder.cells(partial_forest))
        counts[histogram["cell"].to_numpy()] = histogram["draws"].to_numpy()
        updated_record = record | builder.extended(partial_forest, counts).to_record()
        return pa.Table.from_pylist([updated_record], tree_batch_schema)

    batches_with_stats = tree_batches.join(account_stats, "account_id")
    merged_histograms = (
        cogroup_by_keys(
            sharded_df.where(is_labelled()),
            replicate_per_shard(batches_with_stats),
            SHARD_KEYS,
        )
        .applyInArrow(compute_histograms, _HISTOGRAM_FIELDS)
        .groupBy(*_TREE_BATCH_KEYS, "cell")
        .agg(F.sum("draws").alias("draws"))
    )
    return cogroup_by_keys(
        merged_histograms, batches_with_stats, _TREE_BATCH_KEYS
    ).applyInArrow(split_nodes, _TREE_BATCH_FIELDS)


def _create_tree_builder(stats: dict, settings: ClassifierSettings) -> TreeBuilder:
    """Create a `TreeBuilder` from an account's statistics.

    A one-hot column is splittable only if some, but not all, labelled rows have its category.
    """
    labelled_count = sum(stats["class_rows"])
    thresholds = stats["cuts"] or []
    midpoints = [
        [
            threshold["midpoint"]
            for threshold in thresholds
            if threshold["feature"] == feature
        ]
        for feature in range(len(stats["medians"]))
    ]
    midpoints += [
        [0.5] * (0 < count < labelled_count) for count in stats["category_rows"]
    ]
    padded = np.array(
        [pad_thresholds(feature_midpoints) for feature_midpoints in midpoints]
    )
    return TreeBuilder(
        padded, np.array(stats["class_rows"]), settings.max_depth, settings.seed
    )


def _compute_account_stats(sharded_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute per-account training statistics.

    Includes the shard count, feature medians, split thresholds, and labelled row counts by class
    and by category.
    """
    medians = checkpoint_dataframe(compute_account_medians(sharded_df, features))
    category_counts = sharded_df.groupBy("account_id", "pieces", "category").agg(
        F.count_if(F.col("is_fraud") == 0).alias("genuine"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
    )
    entry = F.struct("category", (F.col("genuine") + F.col("fraud")).alias("labelled"))
    categories = F.sort_array(
        F.collect_list(F.when(F.col("category").isNotNull(), entry))
    )
    account_counts = category_counts.groupBy("account_id", "pieces").agg(
        F.array(F.sum("genuine"), F.sum("fraud")).alias("class_rows"),
        categories["category"].alias("categories"),
        categories["labelled"].alias("category_rows"),
    )
    thresholds = _compute_split_thresholds(
        join_aggregate(sharded_df.where(is_labelled()), medians, ["account_id"]),
        features,
    )
    return account_counts.join(medians, "account_id").join(
        thresholds, "account_id", "left"
    )


def _compute_split_thresholds(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute midpoints between distinct feature values, subsampled as in single-task training."""
    imputed = imputed_features(
        {name: F.col("medians")[index] for index, name in enumerate(features)}
    )
    values = labelled_df.select(
        "account_id", F.posexplode(F.array(*imputed.values())).alias("feature", "value")
    )
    ranked = (
        order_within(values.distinct(), ["account_id", "feature"], ["value"])
        .with_next("value")
        .with_sums({"rank": F.lit(1)}, totals={"distinct": F.lit(1)})
        .rows()
    )
    indices = F.sequence(F.lit(0), F.lit(MAX_SPLIT_THRESHOLDS - 1))
    last_index = F.col("distinct") - 2
    is_selected = F.exists(
        indices,
        lambda i: F.floor(i * last_index / (MAX_SPLIT_THRESHOLDS - 1))
        == F.col("rank") - 1,
    )
    threshold = F.struct(
        "feature", ((F.col("value") + F.col("next_value")) / 2).alias("midpoint")
    )
    return (
        ranked.where(F.col("next_value").isNotNull() & is_selected)
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(threshold)).alias("cuts"))
    )
