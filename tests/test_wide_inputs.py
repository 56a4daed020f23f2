"""Tests for inputs with unusually high cardinality."""

import json

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillwatch.errors import InputError
from tillwatch.operators import charts
from tillwatch.operators.core.sampling import sample_strata
from tillwatch.plans.chart_export import CHARTS, ChartSpec, export_charts
from tillwatch.sources.files import iter_nested_json


def test_incremental_json_matches_json_dumps():
    entries = [
        (["a", "b", 'é"'], 1),
        (["a", "b", "d"], None),
        (["a", "e"], 2.5),
        (["f", "g"], 3),
    ]
    document = {"a": {"b": {'é"': 1, "d": None}, "e": 2.5}, "f": {"g": 3}}
    expected = json.dumps(document, indent=2, ensure_ascii=False)
    assert "".join(iter_nested_json(entries)) == expected + "\n"


def test_crosstab_and_stratified_sampling_handle_high_cardinality(spark):
    predictions_df = spark.range(1100).selectExpr(
        "int(id) AS anomaly", "int(id % 2) AS predicted_fraud"
    )
    cell_counts_df = charts.verdict_crosstab(predictions_df).groupBy("pairs").count()
    assert_same_rows(cell_counts_df, [(0, 1100), (1, 1100)])
    sampled_df = sample_strata(
        spark.range(15_000).withColumn("key", F.col("id") % 5000), "key", 2, 1
    )
    assert_same_rows(sampled_df.groupBy("stratum_rows").count(), [(3, 10_000)])


def test_chart_export_propagates_errors_other_than_missing_input(
    spark, folder, monkeypatch
):
    def raise_input_error(_):
        raise InputError("unusable")

    monkeypatch.setitem(
        CHARTS, "time_patterns", ChartSpec(raise_input_error, {"transactions": []})
    )
    with pytest.raises(InputError, match="unusable"):
        export_charts({"transactions": spark.range(1)}, folder)
