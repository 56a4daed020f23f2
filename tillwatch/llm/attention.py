"""A small causal self-attention network over subword token ids, with backpropagation, in NumPy.

The model has one single-head attention layer, a residual connection and a learned relative position
bias. A full-vocabulary softmax would dominate the cost, so the output is factored as
P(class | context) * P(id | class), following Goodman, "Classes for Fast Maximum Entropy Training"
(2001). The network predicts the first factor; the second is estimated from corpus token counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

from tillwatch.errors import InputError
from tillwatch.llm.ragged import Ragged, concat_ranges

# Logits are clipped to this magnitude, so exponentials stay finite without subtracting the maximum.
_MAX_LOGIT = 40.0
_SMOOTHING = 0.1
_INITIAL_DISTANCE_BIAS = -0.4


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each window holds `window` tokens, of which the first `overlap` are context.

    Context tokens are scored by the previous window. The most frequent tokens have their own
    embeddings; the rest share the last quarter of the embedding table.
    """

    window: int = 32
    overlap: int = 8
    width: int = 16
    embeddings: int = 4096
    classes: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise InputError("overlap must be at least 0 and less than window")
        if self.width % 2 or min(self.classes, self.embeddings) < 4:
            raise InputError(
                "width must be even, and classes and embeddings at least 4"
            )

    @property
    def stride(self) -> int:
        """The number of tokens scored per window."""
        return self.window - self.overlap

    @property
    def distances(self) -> np.ndarray:
        """The distance from each query back to each key; `window` marks masked future positions."""
        distances = np.arange(self.overlap, self.window)[:, None] - np.arange(
            self.window
        )
        return np.where(distances < 0, self.window, distances)


class Weights(NamedTuple):
    """Views into a flat array. With one head, the query and key projections merge into `query`."""

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    distance_bias: np.ndarray


class Windows(NamedTuple):
    """A batch of windows: source row indices, input ids, target ids and a mask of valid targets."""

    rows: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray


class _Activations(NamedTuple):
    slots: np.ndarray
    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    prior_odds: np.ndarray
    total_odds: np.ndarray


def iter_window_batches(
    ids: Ragged, arch: Architecture, bos_id: int, batch: int
) -> Iterator[Windows]:
    """Yield batches of overlapping windows that predict each token once, left-padded with `bos_id`.

    Each batch draws its windows from across all texts, making it suitable as a training minibatch.
    """
    window_counts = -(-ids.sizes // arch.stride)
    window_rows = np.repeat(np.arange(len(ids)), window_counts)
    target_starts = ids.bounds[window_rows] + arch.stride * concat_ranges(
        0, window_counts
    )
    num_batches = -(-len(window_rows) // batch)
    for batch_idx in range(num_batches):
        rows = window_rows[batch_idx::num_batches]
        positions = target_starts[batch_idx::num_batches, None] + np.arange(
            -arch.overlap - 1, arch.stride
        )
        tokens = ids.values.take(positions, mode="clip").astype(np.intp)
        tokens[positions < ids.bounds[rows, None]] = bos_id
        target_mask = positions[:, -arch.stride :] < ids.bounds[rows + 1, None]
        yield Windows(rows, tokens[:, :-1], tokens[:, -arch.stride :], target_mask)


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters, plus each token's embedding index, class and ln P(id | class)."""

    shape: Architecture
    parameters: np.ndarray
    slot_of: np.ndarray
    class_of: np.ndarray
    log_within_class: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        arch: Architecture,
        seed: int,
    ) -> Self:
        """Initialize an untrained model that predicts smoothed unigram probabilities."""
        token_probs = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        num_shared = arch.embeddings // 4
        embedding_ids = np.minimum(
            rank, arch.embeddings - num_shared + rank % num_shared
        )
        class_ids = _frequency_classes(token_probs, is_word_start, arch.classes)
        class_probs = np.bincount(class_ids, token_probs, arch.classes)

        num_parameters = sum(np.prod(shape) for shape in _weight_shapes(arch))
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, num_parameters)
            .astype(np.float32)
        )
        weights = _unflatten_weights(parameters, arch)
        weights.output[:] = 0
        weights.output_bias[:] = np.log(np.maximum(class_probs, 1e-9))
        weights.distance_bias[:] = _INITIAL_DISTANCE_BIAS * np.arange(arch.window)
        return cls(
            arch,
            parameters,
            embedding_ids,
            class_ids,
            np.log(token_probs / class_probs[class_ids]),
        )

    def with_parameters(self, parameters: np.ndarray) -> Self:
        """Return a new model that uses a copy of the given parameters."""
        return replace(self, parameters=parameters.astype(self.parameters.dtype))

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 past the end of a text."""
        cache = self._forward(windows.inputs)
        classes = self.class_of.take(windows.targets.ravel())
        target_odds = cache.odds.take(
            _flat_indices(classes, cache.odds)
        ) * cache.prior_odds.take(classes)
        class_log_probs = np.log(target_odds / cache.total_odds).reshape(
            windows.targets.shape
        )
        return (
            class_log_probs + self.log_within_class.take(windows.targets)
        ) * windows.real

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to the parameters."""
        arch = self.shape
        cache = self._forward(windows.inputs)
        flat_grads = np.zeros_like(self.parameters)
        weights = _unflatten_weights(self.parameters, arch)
        grads = _unflatten_weights(flat_grads, arch)

        # The logit gradient is `scale * error * prior_odds`; the outer factors go on smaller matrices.
        classes = self.class_of.take(windows.targets.ravel())
        error = cache.odds
        error.ravel()[
            _flat_indices(classes, error)
        ] -= cache.total_odds / cache.prior_odds.take(classes)
        scale = windows.real.ravel() / (int(windows.real.sum()) * cache.total_odds)
        grads.output[:] = (cache.hidden * scale[:, None]).T @ error * cache.prior_odds
        grads.output_bias[:] = scale @ error * cache.prior_odds
        grad_hidden = error @ (weights.output * cache.prior_odds).T
        grad_hidden *= scale[:, None]

        grads.value[:] = cache.context.T @ grad_hidden
        grad_context = (grad_hidden @ weights.value.T).reshape(cache.queries.shape)
        grad_score = grad_context @ cache.inputs.mT
        grad_score -= _row_sums(
            grad_context * cache.context.reshape(grad_context.shape)
        )[..., None]
        grad_score *= cache.attention
        grads.distance_bias[:] = np.bincount(
            arch.distances.ravel(), grad_score.sum(0).ravel()
        )[:-1]

        grad_query = (grad_score @ cache.inputs).reshape(cache.current.shape)
        grads.query[:] = cache.current.T @ grad_query / arch.width
        grad_hidden += grad_query @ (weights.query.T / arch.width)
        grad_input = cache.attention.mT @ grad_context
        grad_input += grad_score.mT @ cache.queries
        grad_input[:, arch.overlap :] += grad_hidden.reshape(cache.queries.shape)
        _scatter_add_rows(
            grads.embedding, cache.slots.ravel(), grad_input.reshape(-1, arch.width)
        )
        return flat_grads

    def _forward(self, ids: np.ndarray) -> _Activations:
        arch = self.shape
        weights = _unflatten_weights(self.parameters, self.shape)
        embedding_ids = self.slot_of.take(ids)
        inputs = weights.embedding.take(embedding_ids, axis=0)
        current = inputs[:, arch.overlap :].reshape(-1, arch.width)
        # Scale the queries down so attention does not collapse onto one position early in training.
        queries = (current @ (weights.query / arch.width)).reshape(
            len(ids), arch.stride, -1
        )

        attention = _exponentiate(queries @ inputs.mT)
        attention *= np.pad(np.exp(weights.distance_bias), (0, 1)).take(arch.distances)
        attention *= 1 / _row_sums(attention)[..., None]

        context = (attention @ inputs).reshape(current.shape)
        hidden = context @ weights.value
        hidden += current
        odds = _exponentiate(hidden @ weights.output)
        prior = np.exp(weights.output_bias)
        return _Activations(
            embedding_ids,
            inputs,
            current,
            queries,
            attention,
            context,
            hidden,
            odds,
            prior,
            odds @ prior,
        )


def _frequency_classes(
    token_probs: np.ndarray, is_word_start: np.ndarray, classes: int
) -> np.ndarray:
    """Bin tokens by frequency into classes of roughly equal mass, with word starts binned separately."""
    class_ids = np.zeros(len(token_probs), np.intp)
    classes_per_group = classes // 2
    for starts_word in (False, True):
        ids = np.flatnonzero(is_word_start == starts_word)
        ids = ids[np.argsort(-token_probs[ids], kind="stable")]
        for class_idx in range(classes_per_group):
            class_ids[ids] = starts_word * classes_per_group + class_idx
            cum_probs = np.cumsum(token_probs[ids])
            ids = ids[
                max(
                    1,
                    np.searchsorted(
                        cum_probs,
                        token_probs[ids].sum() / (classes_per_group - class_idx),
                    ),
                ) :
            ]
    return class_ids


def _weight_shapes(arch: Architecture) -> list[tuple[int, ...]]:
    width = arch.width
    matrix_shapes = [
        (arch.embeddings, width),
        (width, width),
        (width, width),
        (width, arch.classes),
    ]
    return [*matrix_shapes, (arch.classes,), (arch.window,)]


def _unflatten_weights(flat: np.ndarray, arch: Architecture) -> Weights:
    shapes = _weight_shapes(arch)
    spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
    return Weights(
        *(
            flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(spans, shapes)
        )
    )


def _flat_indices(columns: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the flat index of the selected column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `table` at `indices`, using a complex view to process two columns at once."""
    complex_dtype = np.result_type(table, np.complex64)
    for target, column in zip(table.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(target, indices, column)


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Approximate `exp` by linear interpolation between powers of two (Schraudolph, 1999).

    Writing the logit into a float's exponent bits is several times faster than `exp`. Callers
    normalize the results, so probabilities still sum to one.
    """
    if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    float_info = np.finfo(logits.dtype)
    logits *= 2**float_info.nmant / math.log(2)
    bits = logits.astype(f"i{logits.itemsize}")
    bits += (float_info.maxexp - 1) << float_info.nmant
    return bits.view(logits.dtype)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis with a matrix product, which is much faster than `sum` on short rows."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        values.shape[:-1]
    )
