"""Test the skew-resistant core operators against plain Python reference results."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillwatch.operators.core import quantiles, sampling
from tillwatch.operators.core.components import find_connected_components
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.operators.core.ordering import order_within

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> list[tuple[str, int]]:
    """Return skewed rows: most share one hot key, and half of those are duplicates."""
    rng = random.Random(1)
    hot_rows = [("hot", 50)] * 800 + [("hot", rng.randrange(100)) for _ in range(800)]
    return hot_rows + [
        (f"key-{rng.randrange(200)}", rng.randrange(100)) for _ in range(800)
    ]


def make_partitioned_df(spark, rows):
    return create_local_dataframe(spark, rows, "key string, n bigint").repartition(12)


def test_window_functions_span_partition_boundaries(spark, skewed):
    expected = []
    for key, rows in groupby(sorted(skewed), lambda row: row[0]):
        values = [value for _, value in rows]
        window_rows = zip(
            values,
            [None, *values],
            [*values[1:], None],
            accumulate(values),
            strict=False,
        )
        expected += [
            (key, *row, sum(values), position)
            for position, row in enumerate(window_rows, start=1)
        ]
    ordered = (
        order_within(make_partitioned_df(spark, skewed), ["key"], ["n"])
        .with_previous("n")
        .with_next("n")
    )
    actual = ordered.with_sums({"running": "n"}, totals={"total": "n"}).with_position(
        "place"
    )
    assert_same_rows(actual.rows(), expected)


def test_hot_keys_and_duplicates_are_split_across_partitions(spark, skewed):
    ordered_df = order_within(make_partitioned_df(spark, skewed), ["key"], ["n"]).rows()
    partition_sizes = Counter(
        row[0] for row in ordered_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(skewed) / 5


def test_grouped_quantiles_are_exact(spark, skewed):
    ranked_df = quantiles.rank_values(
        make_partitioned_df(spark, [*skewed, ("hot", None)]), ["key"], "n"
    )
    expected = [
        (key, *np.quantile([value for _, value in rows], [0.25, 0.5, 0.75]).tolist())
        for key, rows in groupby(sorted(skewed), lambda row: row[0])
    ]
    assert_same_rows(ranked_df.groupBy("key").agg(*quantiles.quartiles()), expected)


@pytest.mark.parametrize("fraction", [0.05, 0.5, 1.0])
@pytest.mark.parametrize("one_slice", [False, True])
def test_column_quantiles_are_exact(spark, configure, fraction, one_slice):
    configure("spark.sql.adaptive.coalescePartitions.enabled", one_slice)
    rng = np.random.default_rng(2)
    columns = {
        f"c{size}": rng.lognormal(size=size).tolist()
        for size in (1, 2, 4, 21, 250, 3000)
    }
    columns |= {"tied": [1.0] * 1500 + [2.0] * 1500, "none": []}
    rows = zip(
        *(values + [None] * (3000 - len(values)) for values in columns.values()),
        strict=True,
    )
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    actual = quantiles.compute_column_quantiles(df, fraction)
    assert actual.pop("none") is None
    expected = {
        name: np.quantile(values, fraction)
        for name, values in columns.items()
        if values
    }
    assert actual == pytest.approx(expected, rel=1e-14)


def test_sample_depends_only_on_data_and_seed(spark, skewed, monkeypatch):
    sample_counts = Counter(
        map(
            tuple,
            sampling.sample_rows(make_partitioned_df(spark, skewed), 300, 1).collect(),
        )
    )
    assert sample_counts.total() == 300
    assert sample_counts <= Counter(skewed)
    assert sample_counts["hot", 50] == pytest.approx(100, abs=30)
    assert (
        Counter(
            sampling.sample_rows(make_partitioned_df(spark, skewed), 300, 2).collect()
        )
        != sample_counts
    )

    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 7)
    reordered_df = make_partitioned_df(spark, skewed[::-1]).repartition(3)
    assert_same_rows(
        sampling.sample_rows(reordered_df, 300, 1), sample_counts.elements()
    )
    assert_same_rows(sampling.sample_rows(reordered_df, 5000, 1), skewed)


def test_stratified_sample_keeps_all_rows_of_small_strata(spark, skewed):
    sample_df = sampling.sample_strata(make_partitioned_df(spark, skewed), "key", 5, 1)
    stratum_sizes = Counter(key for key, _ in skewed)
    expected = [(key, size, min(size, 5)) for key, size in stratum_sizes.items()]
    assert_same_rows(sample_df.groupBy("key", "stratum_rows").count(), expected)


def test_draws_with_replacement_are_independent(spark):
    rows = [("once", n) for n in range(2000)] + [("copied", None)] * 1000
    sample = sampling.sample_with_replacement(
        make_partitioned_df(spark, rows), 6000, 1
    ).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 6001))
    assert 1 - len({row.n for row in sample} - {None}) / 2000 == pytest.approx(
        np.exp(-2), abs=0.03
    )
    assert sum(row.key == "copied" for row in sample) / 6000 == pytest.approx(
        1 / 3, abs=0.03
    )
    reordered_df = make_partitioned_df(spark, rows[::-1]).repartition(2)
    assert_same_rows(sampling.sample_with_replacement(reordered_df, 6000, 1), sample)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = random.Random(3).sample(range(200), 200)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(find_connected_components(edges_df), expected)
