"""Test decision trees trained within a single task."""

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tillwatch.models.decision_trees import fit_decision_trees


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(1)


def test_decision_trees_generalize_to_holdout_data(random):
    features = np.column_stack([random.normal(size=(2000, 4)), np.zeros(2000)])
    labels = ((features[:, 0] > 0.5) & (features[:, 1] < -0.5)).astype(int)
    forest = fit_decision_trees(
        features[:1000], labels[:1000], np.arange(1000), 50, 4, seed=1
    )
    probabilities = forest.predict(features[1000:])
    assert roc_auc(labels[1000:], probabilities) > 0.98
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert forest.depths().max() == 4
    assert 4 not in forest.feature


def test_class_weights_balance_minority_and_majority_classes():
    labels = np.array([1] * 40 + [0] * 960)
    forest = fit_decision_trees(
        np.zeros((1000, 2)), labels, np.arange(1000), 100, 10, seed=1
    )
    assert forest.predict(np.zeros((1, 2))) == pytest.approx([0.5], abs=0.03)
