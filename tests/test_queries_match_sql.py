"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

import tillwatch.queries
from tests.comparing import assert_matches_sql


def _find_queries_with_sql() -> dict:
    queries = {}
    for module_info in pkgutil.iter_modules(tillwatch.queries.__path__):
        members = vars(importlib.import_module(f"tillwatch.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                queries[name] = (query, members[f"{name.upper()}_SQL"])
    return queries


QUERIES_WITH_SQL = _find_queries_with_sql()
NON_EMPTY_ON_EMPTY_INPUT = [
    "amount_box_stats",
    "amount_distance_grid",
    "detector_overlap",
    "evaluation_report",
    "feature_drift",
    "flag_analysis_detailed",
    "flag_analysis_report",
    "precision_recall_curves",
    "risk_weight_search",
    "rule_threshold_sweep",
    "time_patterns",
    "transaction_quality_profile",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_data_dir, name):
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, awkward_data_dir), reference_sql, awkward_data_dir)


@pytest.mark.parametrize("name", NON_EMPTY_ON_EMPTY_INPUT)
def test_query_matches_sql_on_empty_tables(spark, empty_data_dir, name):
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, empty_data_dir), reference_sql, empty_data_dir)
