"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    charts,
    estimates,
    evaluation,
    features,
    flags,
    ingestion,
    merchants,
    models,
    risk,
    rules,
    streams,
    timeline,
    workflow,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    workflow,
    rules,
    timeline,
    ingestion,
    features,
    models,
    risk,
    evaluation,
    flags,
    merchants,
    charts,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions defined in `TOPICS`, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }
