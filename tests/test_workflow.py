"""Integration tests for the pipeline: full and resumed runs, reports and charts."""

import json
from dataclasses import replace

import pytest
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.making import at, make_transaction, make_transactions_df, table
from tillwatch.errors import InputError
from tillwatch.plans.chart_export import export_charts
from tillwatch.queries import charts, evaluation, inputs, rules


def past_result_paths(data_dir: str) -> dict[str, str]:
    return inputs.paths(data_dir, *inputs.PAST_RESULT_ROLES)


def test_exported_charts_match_reference_sql(spark, data_dir):
    chart_index = {
        row.chart_table: row
        for row in charts.chart_tables_export(spark, data_dir).collect()
    }
    assert len(chart_index) == 15
    module_attrs = vars(charts) | vars(evaluation)
    for name, entry in chart_index.items():
        chart_df = spark.read.parquet(entry.path)
        assert chart_df.count() == entry.row_count
        if sql := module_attrs.get(f"{name.upper()}_SQL"):
            assert_matches_sql(chart_df, sql, data_dir)


def test_charts_with_missing_inputs_are_skipped(spark, folder, caplog):
    timestamps_df = make_transactions_df(spark, [make_transaction("1")]).select(
        "trans_date_trans_time"
    )
    index_df = export_charts({"transactions": timestamps_df}, folder).table()
    assert_same_rows(
        index_df.select("chart_table", "row_count"), [("time_patterns", 31)]
    )
    assert "skipping amount_histograms" in caplog.text
    with pytest.raises(InputError):
        export_charts({}, folder)
