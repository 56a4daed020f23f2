"""Test that small accounts share Arrow batches and use resources proportional to their size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.making import make_transaction, make_transactions_df
from tillwatch.models.account_anomaly import (
    fit_account_anomaly_models,
    load_account_anomaly_models,
    score_by_account_models,
)
from tillwatch.models.decision_trees import TreeBuilder, Sapling, pad_thresholds
from tillwatch.operators.core.frames import map_groups


def test_groups_stay_complete_and_sorted_across_batch_boundaries(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(900).withColumn("key", F.floor(F.sqrt("id")))

    def collect_ids(groups):
        for group in groups:
            yield pa.record_batch({"ids": [group["id"].to_pylist()]})

    actual = map_groups(
        df, ["key"], collect_ids, "ids array<bigint>", [F.desc("id")]
    ).collect()
    expected = [list(range(n**2, (n + 1) ** 2))[::-1] for n in range(30)]
    assert sorted(row.ids for row in actual) == expected


def test_feature_histograms_exclude_padding_bins():
    features = np.array([[0.0, 0.0], [1.0, 1.0], [1.0, 2.0]])
    labels = np.array([0, 0, 1])
    builder = TreeBuilder(
        np.array([pad_thresholds([0.5]), pad_thresholds([0.5, 1.5])]),
        np.array([2, 1]),
        3,
        1,
    )
    histogram = builder.tally(
        Sapling.planted(0, 10), builder.examples(features, labels, np.arange(3))
    )
    assert len(histogram) == 10 * 2 * (2 + 3)


def test_saved_models_reproduce_scores_without_cogroup(
    spark, folder, configure, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rows = [
        make_transaction(str(n), account_id=f"a{n % 30}", amt=float(n**2))
        for n in range(200)
    ]
    training_scores_df = fit_account_anomaly_models(
        make_transactions_df(spark, rows), folder
    )
    saved_models = load_account_anomaly_models(spark, folder)
    rescored_df = score_by_account_models(
        make_transactions_df(spark, rows), saved_models, task_rows=2
    )
    rescored_df.explain()
    assert "FlatMapCoGroups" not in capsys.readouterr().out
    assert_same_rows(rescored_df, training_scores_df, tolerance=0)
