"""Brute-force reference implementations of the library's optimized algorithms."""

from fractions import Fraction

import numpy as np


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def name_similarity(left: str, right: str) -> Fraction:
    """Return the fuzzy match score of two normalized names, without pruning any comparison."""
    if not left or not right:
        return Fraction(0)
    left_tokens = set(left.split())
    right_tokens = set(right.split())
    common_tokens = sorted(left_tokens & right_tokens)
    token_sorted = [" ".join(sorted(name.split())) for name in (left, right)]
    length_ratio = Fraction(max(len(left), len(right)), min(len(left), len(right)))
    full_score = _similarity_ratio(left, right)
    token_weight = Fraction(95, 100)
    if length_ratio < Fraction(3, 2):
        common, left_text, right_text = (
            " ".join(common_tokens + sorted(diff))
            for diff in ((), left_tokens - right_tokens, right_tokens - left_tokens)
        )
        pairs = [
            token_sorted,
            (common, left_text),
            (common, right_text),
            (left_text, right_text),
        ]
        return max(
            full_score, token_weight * max(_similarity_ratio(*pair) for pair in pairs)
        )
    partial_weight = Fraction(6 if length_ratio > 8 else 9, 10)
    token_score = 100 if common_tokens else _partial_ratio(*token_sorted)
    return max(
        full_score,
        partial_weight * _partial_ratio(left, right),
        token_weight * partial_weight * token_score,
    )


def roc_auc(labels, scores) -> float:
    """Return the probability that a fraud row outscores a non-fraud row, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def pr_auc(labels, scores) -> float:
    """Return the trapezoidal PR AUC, with one point per distinct score, starting at (0, 1)."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recalls = [0] + [
        flagged.sum() / labels.sum() if labels.any() else 1
        for flagged in flagged_labels
    ]
    return float(
        np.trapezoid([1] + [flagged.mean() for flagged in flagged_labels], recalls)
    )


def isolation_scores(
    points: np.ndarray, num_trees: int, rows_per_tree: int = 256
) -> np.ndarray:
    """Return raw isolation forest scores, building each tree recursively."""
    rng = np.random.default_rng(0)
    sample_size = min(rows_per_tree, len(points))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-7)
        if depth >= np.log2(sample_size) or not len(splittable_features):
            path_lengths[indices] += depth + _average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = indices[compare(points[indices, feature], threshold)]
            grow_tree(
                sample[compare(sample[:, feature], threshold)], child_indices, depth + 1
            )

    for _ in range(num_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / num_trees / _average_path_length(sample_size)))


def _average_path_length(num_rows: int) -> float:
    if num_rows <= 2:
        return num_rows - 1
    return 2 * (np.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _similarity_ratio(left: str, right: str) -> Fraction:
    lcs = [0] * (len(right) + 1)
    for left_char in left:
        prev_lcs, lcs = lcs, [0]
        for j, right_char in enumerate(right):
            lcs.append(
                prev_lcs[j] + 1
                if left_char == right_char
                else max(prev_lcs[j + 1], lcs[-1])
            )
    return Fraction(200 * lcs[-1], len(left) + len(right))


def _partial_ratio(left: str, right: str) -> Fraction:
    return max(
        _similarity_ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((left, right), (right, left))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )
