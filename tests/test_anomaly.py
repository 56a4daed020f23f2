"""Test the anomaly model's features, invariants and persistence."""

import numpy as np
import pytest
from tests.comparing import assert_same_rows
from tests.making import INF, NAN, make_transaction, make_transactions_df
from tillwatch.queries import features
from tillwatch.sources.files import write_text


def make_transactions_with_outlier(n_inliers: int) -> list[dict]:
    """Build inliers (a third are duplicates), two rows with non-finite values and one outlier."""
    values = (
        np.random.default_rng(1)
        .normal([30, 40, -100], [5, 0.1, 0.1], (n_inliers, 3))
        .tolist()
    )
    inliers = [
        make_transaction(str(n), amt=amt, merch_lat=lat, merch_long=long)
        for n, (amt, lat, long) in enumerate(values)
    ]
    non_finite = [
        make_transaction("gap", amt=NAN, lat=None),
        make_transaction("endless", merch_long=INF),
    ]
    duplicates = inliers[:1] * (n_inliers // 2)
    return [
        *inliers,
        *duplicates,
        *non_finite,
        make_transaction("outlier", amt=900.0, merch_lat=5.0),
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Few enough rows that most trees sample the outlier; the rest score it as a boundary point."""
    return make_transactions_with_outlier(200)


def test_principal_components_match_svd(spark, awkward_data_dir):
    scaled_pdf = features.standardized_features(spark, awkward_data_dir).toPandas()
    feature_matrix = scaled_pdf.drop(columns="trans_num").to_numpy()
    _, singular_values, vectors = np.linalg.svd(feature_matrix, full_matrices=False)
    vectors *= np.sign(vectors[range(6), np.abs(vectors).argmax(axis=1)])[:, None]
    variance_ratios = (singular_values**2 / np.sum(singular_values**2)).tolist()
    loadings = [
        (index + 1, name.removeprefix("z_"), loading, variance_ratios[index])
        for index, vector in enumerate(vectors.tolist())
        for name, loading in zip(scaled_pdf.columns[1:], vector, strict=True)
    ]
    assert_same_rows(features.principal_components(spark, awkward_data_dir), loadings)
    scores = zip(
        scaled_pdf["trans_num"], *(vectors @ feature_matrix.T).tolist(), strict=True
    )
    assert_same_rows(
        features.principal_component_scores(spark, awkward_data_dir), scores
    )
