"""Level-wise, histogram-based random forest training for a single account.

Spark ML trains one forest at a time across the cluster, which does not suit millions of small ones.
Here all randomness comes from hashing row keys for bootstrap sampling and node IDs for feature
sampling, and splits are chosen from integer counts. Those counts are additive across shards, so
single-task and distributed training produce the same forest.
"""

import math
from typing import NamedTuple

import numpy as np

from tillwatch.models.forest import FOREST_FIELDS, LEAF, Forest, first_child

MAX_SPLIT_THRESHOLDS = 31
PARTIAL_FOREST_FIELDS = f"first_tree int, {FOREST_FIELDS}, tips array<bigint>"

_SAMPLES_PER_BATCH = 50_000
_FINISHED = -1
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


class BinnedExamples(NamedTuple):
    """Labelled rows with binned features. A value's bin is the number of thresholds below it."""

    points: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray


class Sapling(NamedTuple):
    """A partially trained batch of trees, numbered from `first_tree`.

    Nodes on the last level are provisional leaves. For each one, `tips` holds a node ID that is
    unique across all trees, or `_FINISHED` if the node will not be split further.
    """

    first_tree: int
    forest: Forest
    tips: np.ndarray

    @classmethod
    def planted(cls, first_tree: int, num_trees: int) -> "Sapling":
        """Create root-only trees. A tree with an empty bootstrap sample keeps the value 0.5."""
        roots = Forest.of_levels([(np.full(num_trees, LEAF), np.full(num_trees, 0.5))])
        return cls(first_tree, roots, (first_tree + np.arange(num_trees) << 32) + 1)

    @classmethod
    def from_record(cls, record: dict) -> "Sapling":
        """Deserialize from a record with `PARTIAL_FOREST_FIELDS`."""
        return cls(
            record["first_tree"],
            Forest.from_record(record),
            np.array(record["tips"], int),
        )

    def to_record(self) -> dict:
        """Serialize to a record with `PARTIAL_FOREST_FIELDS`."""
        return {
            "first_tree": self.first_tree,
            **self.forest.to_record(),
            "tips": self.tips,
        }

    @property
    def growing(self) -> np.ndarray:
        """Boolean mask over `tips` of the active nodes, which may still be split."""
        return self.tips != _FINISHED


class _Draws(NamedTuple):
    """Bootstrap samples: the current `node` and weight (`times`) for each tree and sampled row."""

    node: np.ndarray
    row: np.ndarray
    times: np.ndarray

    def where(self, mask: np.ndarray) -> "_Draws":
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _Draws(*(column.take(indices) for column in self))
        )


class _SplitCandidates(NamedTuple):
    """The candidate `features` of each active node, with a histogram cell per candidate and bin."""

    features: np.ndarray
    bins: np.ndarray
    borders: np.ndarray


class TreeBuilder(NamedTuple):
    """Builds trees using the split thresholds and class counts shared by an account's shards.

    Class weights are balanced. Each tree uses a Poisson bootstrap sample, each node considers
    sqrt(n) of the n non-constant features, and a leaf predicts its weighted fraction of label 1.
    """

    cuts: np.ndarray
    class_rows: np.ndarray
    max_depth: int
    seed: int

    def examples(
        self, feature_matrix: np.ndarray, labels: np.ndarray, keys: np.ndarray
    ) -> BinnedExamples:
        """Bin the feature values of labelled rows."""
        bins = [
            thresholds.searchsorted(column)
            for thresholds, column in zip(self.cuts, feature_matrix.T, strict=True)
        ]
        return BinnedExamples(
            feature_matrix, np.array(bins, np.uint8).T.copy(), labels, keys
        )

    def grow(self, partial_forest: Sapling, examples: BinnedExamples) -> Forest:
        """Train root-only trees to completion on all of the account's examples."""
        samples = self._bootstrap(partial_forest, examples)
        while partial_forest.growing.any():
            samples = _route_to_active_nodes(partial_forest, examples, samples)
            candidates = self._trials(partial_forest)
            partial_forest = self._extended(
                partial_forest,
                candidates,
                _counts(partial_forest, candidates, examples, samples),
            )
        return partial_forest.forest

    def tally(self, partial_forest: Sapling, examples: BinnedExamples) -> np.ndarray:
        """Compute these examples' contribution to the histogram used to choose the next splits."""
        samples = _route_to_active_nodes(
            partial_forest, examples, self._bootstrap(partial_forest, examples)
        )
        return _counts(partial_forest, self._trials(partial_forest), examples, samples)

    def cells(self, partial_forest: Sapling) -> int:
        """Return the length of the partial forest's flattened histogram."""
        return 2 * int(self._trials(partial_forest).borders[-1])

    def extended(self, partial_forest: Sapling, counts: np.ndarray) -> Sapling:
        """Split each active node that has a valid split, minimizing Gini impurity."""
        return self._extended(partial_forest, self._trials(partial_forest), counts)

    def _extended(
        self, partial_forest: Sapling, candidates: _SplitCandidates, counts: np.ndarray
    ) -> Sapling:
        first_tree, forest, frontier_ids = partial_forest
        candidate, threshold_index, child_values = self._best_splits(
            candidates, counts.reshape(2, -1)
        )
        frontier_index = np.flatnonzero(partial_forest.growing)[
            candidate // candidates.features.shape[1]
        ]
        node = len(forest.feature) - len(frontier_ids) + frontier_index
        feature = np.append(
            forest.feature, np.full(len(child_values), LEAF, forest.feature.dtype)
        )
        value = np.append(forest.value, child_values.astype(forest.value.dtype))
        feature[node] = candidates.features.take(candidate)
        value[node] = self.cuts[feature[node], threshold_index]

        # The low 32 bits of a node ID encode its path: a leading 1, then one bit per branch taken.
        path = frontier_ids[frontier_index] % 2**32
        child_ids = ((frontier_ids[frontier_index] + path)[:, None] + [0, 1]).ravel()
        can_split = (
            (child_values > 0)
            & (child_values < 1)
            & (child_ids % 2**32 < 2**self.max_depth)
        )
        updated_forest = Forest(forest.trees, feature, value)
        return Sapling(
            first_tree, updated_forest, np.where(can_split, child_ids, _FINISHED)
        )

    def _best_splits(
        self, candidates: _SplitCandidates, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the best candidate, threshold index and child values for each splittable node.

        A child's value is its weighted fraction of label 1. Only thresholds between non-empty bins
        are evaluated; the others duplicate a split or leave one side empty. Ties go to the first.
        """
        nonempty_cells = np.flatnonzero(counts[0] + counts[1] > 0)
        candidate = np.repeat(np.arange(len(candidates.bins)), candidates.bins).take(
            nonempty_cells
        )
        prefix_sums = np.zeros((2, len(nonempty_cells) + 1))
        counts.take(nonempty_cells, axis=1).cumsum(axis=1, out=prefix_sums[:, 1:])
        num_nonempty = np.bincount(candidate + 1, minlength=len(candidates.borders))
        boundary_sums = prefix_sums.take(num_nonempty.cumsum(), axis=1)

        split_indices = np.flatnonzero(candidate[:-1] == candidate[1:])
        candidate = candidate.take(split_indices)
        split_sums = prefix_sums.take(split_indices + 1, axis=1)
        left = (split_sums - boundary_sums.take(candidate, axis=1)) / self.class_rows[
            :, None
        ]
        right = (
            boundary_sums.take(candidate + 1, axis=1) - split_sums
        ) / self.class_rows[:, None]
        fraud_rates = [fraud / (genuine + fraud) for genuine, fraud in (left, right)]
        impurity = left[0] * fraud_rates[0] + right[0] * fraud_rates[1]

        best = _argmin_per_group(
            impurity,
            candidate // candidates.features.shape[1],
            len(candidates.features),
        )
        child_values = np.array([rate[best] for rate in fraud_rates]).T.ravel()
        return (
            candidate[best],
            nonempty_cells[split_indices[best]] - candidates.borders[candidate[best]],
            child_values,
        )

    def _trials(self, partial_forest: Sapling) -> _SplitCandidates:
        is_splittable = np.isfinite(self.cuts[:, 0])
        max_features = max(1, math.ceil(math.sqrt(np.count_nonzero(is_splittable))))
        random_values = _hash_to_uniform(
            self.seed,
            partial_forest.tips[partial_forest.growing, None],
            np.arange(len(self.cuts)),
        )
        features = np.argsort(random_values - is_splittable)[:, :max_features]
        num_bins = ((self.cuts < np.inf).sum(axis=1) + 1).take(features).ravel()
        return _SplitCandidates(
            features, num_bins, np.concatenate([[0], num_bins.cumsum()])
        )

    def _bootstrap(self, partial_forest: Sapling, examples: BinnedExamples) -> _Draws:
        tree_ids = partial_forest.first_tree + np.arange(partial_forest.forest.trees)
        random_values = _hash_to_uniform(self.seed, tree_ids[:, None], examples.keys)
        sampled_indices = np.flatnonzero(random_values > _POISSON_CDF[0])
        weights = (random_values.take(sampled_indices) > _POISSON_CDF[:, None]).sum(
            axis=0, dtype=np.uint8
        )
        node = sampled_indices // len(examples.keys)
        return _Draws(
            node, sampled_indices - node * len(examples.keys), weights.astype(float)
        )


def fit_decision_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    keys: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Fit a random forest within a single task. Both classes must be present in `labels`.

    To bound memory use, fewer trees are trained per batch as the row count increases.
    """
    builder = TreeBuilder(
        _compute_split_thresholds(feature_matrix), np.bincount(labels), max_depth, seed
    )
    examples = builder.examples(feature_matrix, labels, keys)
    batch_size = _SAMPLES_PER_BATCH // len(labels)
    return Forest.merged(
        [
            builder.grow(batch, examples)
            for batch in init_partial_forests(num_trees, max(1, batch_size))
        ]
    )


def init_partial_forests(num_trees: int, batch_size: int) -> list[Sapling]:
    """Initialize `num_trees` root-only trees in batches of at most `batch_size`."""
    return [
        Sapling.planted(start, min(batch_size, num_trees - start))
        for start in range(0, num_trees, batch_size)
    ]


def pad_thresholds(midpoints: np.ndarray | list[float]) -> np.ndarray:
    """Round a feature's ascending thresholds to forest precision (float32) and pad with infinity."""
    thresholds = np.full(MAX_SPLIT_THRESHOLDS, np.inf)
    thresholds[: len(midpoints)] = np.float32(midpoints)
    return thresholds


def _compute_split_thresholds(feature_matrix: np.ndarray) -> np.ndarray:
    """Compute evenly subsampled midpoints between each feature's distinct values.

    The result is rounded and padded as in `pad_thresholds`.
    """
    values = np.sort(feature_matrix.T, axis=1)
    is_boundary = values[:, 1:] != values[:, :-1]
    midpoints = (values[:, 1:][is_boundary] + values[:, :-1][is_boundary]) / 2
    num_midpoints = is_boundary.sum(axis=1, keepdims=True)
    indices = np.arange(MAX_SPLIT_THRESHOLDS)
    selected = np.where(
        num_midpoints > MAX_SPLIT_THRESHOLDS,
        indices * (num_midpoints - 1) // (MAX_SPLIT_THRESHOLDS - 1),
        indices,
    )
    thresholds = np.full(selected.shape, np.inf)
    is_valid = indices < num_midpoints
    thresholds[is_valid] = midpoints[
        (num_midpoints.cumsum(axis=0) - num_midpoints + selected)[is_valid]
    ].astype(np.float32)
    return thresholds


def _counts(
    partial_forest: Sapling,
    candidates: _SplitCandidates,
    examples: BinnedExamples,
    samples: _Draws,
) -> np.ndarray:
    """Build a flattened histogram of sample weights by label, split candidate and bin."""
    num_cells = candidates.borders[-1]
    offsets = candidates.borders[:-1].reshape(candidates.features.shape)
    frontier_start = len(partial_forest.forest.feature) - len(partial_forest.tips)
    active_index = (partial_forest.growing.cumsum() - 1).take(
        samples.node - frontier_start
    )
    row_offset = samples.row * examples.bins.shape[1]
    label_offset = (examples.labels * num_cells).take(samples.row)
    counts = np.zeros(2 * num_cells)
    for feature, offset in zip(candidates.features.T, offsets.T, strict=True):
        bins = examples.bins.take(row_offset + feature.take(active_index))
        np.add.at(
            counts, label_offset + offset.take(active_index) + bins, samples.times
        )
    return counts


def _argmin_per_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the index of the first minimum in each non-empty group."""
    minima = np.full(num_groups, np.inf)
    first_indices = np.full(num_groups, len(values))
    np.minimum.at(minima, group_ids, values)
    min_indices = np.flatnonzero(values == minima.take(group_ids))
    np.minimum.at(first_indices, group_ids.take(min_indices), min_indices)
    return first_indices[first_indices < len(values)]


def _route_to_active_nodes(
    partial_forest: Sapling, examples: BinnedExamples, samples: _Draws
) -> _Draws:
    """Route samples down to the active nodes, dropping those that reach a finished leaf.

    All samples must start at the same tree level.
    """
    forest = partial_forest.forest
    is_split = forest.feature != LEAF
    left_child = forest.trees + first_child(is_split)
    keep_mask = is_split.copy()
    keep_mask[len(keep_mask) - len(partial_forest.tips) :] = partial_forest.growing
    while True:
        node, row, weights = samples = samples.where(keep_mask.take(samples.node))
        if not is_split[node[:1]].any():
            return samples
        values = examples.points.take(
            row * examples.points.shape[1] + forest.feature.take(node)
        )
        samples = _Draws(
            left_child.take(node) + (values > forest.value.take(node)), row, weights
        )


def _hash_to_uniform(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Hash the seed and keys to deterministic values in [0, 1) using the SplitMix64 mixing step."""
    state = np.array([seed]).astype(np.uint64)
    for key in (np.zeros(1), *keys):
        state = state + key.astype(np.uint64)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ state >> shift) * multiplier
    return (state >> 11) / 2.0**53
