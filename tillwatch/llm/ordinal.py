"""Cumulative-link ordinal regression on hashed text features (McCullagh, 1980).

All grades share one weight per feature. A text's latent score is its weighted feature sum, and
P(grade >= k) = sigmoid(latent - threshold[k]) with ascending thresholds. Sampling, feature
selection and scoring are distributed; only the fit on the training matrix runs on the driver.

The L1 penalty determines which weights are nonzero. The matrix holds an active set of features,
which grows until no inactive feature has a likelihood gradient that exceeds the penalty.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.adam import Adam
from tillwatch.llm.batches import Columns, map_batches
from tillwatch.llm.documents import materialize, select_texts
from tillwatch.llm.ragged import Ragged
from tillwatch.operators.core.frames import require_columns

log = logging.getLogger(__name__)

# Maps each text to its distinct hashed features and their values.
Featurizer = Callable[[pa.Array], tuple[Ragged, np.ndarray]]


@dataclass(frozen=True)
class OrdinalSettings:
    """Training settings for ordinal regression.

    Training uses up to `max_examples` rated documents, sampled by hash. The active set starts with
    `first_features` features and grows as needed. `only_raising` constrains the weights to be
    non-negative, so additional text can never lower a grade.
    """

    max_examples: int = 30_000
    first_features: int = 1024
    only_raising: bool = False
    l1_penalty: float = 0.5
    l2_penalty: float = 0.02
    steps: int = 200
    learning_rate: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class SourceTexts:
    """The source `texts` of a training matrix, and their sorted `doc_ids`, one per row."""

    texts: DataFrame
    doc_ids: np.ndarray
    featurize: Featurizer


@dataclass(frozen=True)
class Examples:
    """A sparse training matrix with one labeled row per text; `columns` indexes into `features`."""

    features: np.ndarray
    columns: Ragged
    values: np.ndarray
    grades: np.ndarray
    source: SourceTexts | None = None

    def latent(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's latent score, the weighted sum of its features."""
        return _weighted_sums(self.columns, self.values, weights)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with one weight per hashed feature and one threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def sample_examples(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    featurize: Featurizer,
    settings: OrdinalSettings,
) -> Examples:
    """Sample rated documents and vectorize them using the features most correlated with the grade.

    `ratings` must have `doc_id` and `grade`. Grades outside 0 to `n_grades` - 1 and unknown
    documents are ignored. If a document has multiple ratings, the highest is used.
    """
    require_columns(ratings, ["doc_id", "grade"], "ratings")
    texts = select_texts(docs)
    sampled_ratings = (
        ratings.where(F.col("grade").isin(list(range(n_grades))))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id")
        .limit(settings.max_examples)
    )
    sample = materialize(texts.join(F.broadcast(sampled_ratings), "doc_id"))
    features = _select_top_features(sample, featurize, settings.first_features)
    return _build_examples(sample, featurize, features)


def fit_all_features(
    examples: Examples, n_grades: int, settings: OrdinalSettings, default_grade: int = 0
) -> tuple[OrdinalModel, Examples]:
    """Fit a model to sampled examples, considering every feature found in at least two texts.

    Returns the model and the examples vectorized with its final feature set.
    """
    while True:
        model = fit_ordinal(examples, n_grades, settings, default_grade)
        new_features = _next_active_features(examples, model, settings)
        if not len(new_features):
            return model, examples
        features = np.union1d(examples.features, new_features)
        expanded = _build_examples(
            examples.source.texts, examples.source.featurize, features
        )
        examples = replace(expanded, grades=examples.grades)


def fit_ordinal(
    examples: Examples, n_grades: int, settings: OrdinalSettings, default_grade: int = 0
) -> OrdinalModel:
    """Maximize the penalized likelihood over the features in the training matrix.

    If all examples have the same grade, the model always predicts that grade. With no examples,
    it predicts `default_grade`.
    """
    grades = examples.grades
    n_features = len(examples.features)
    if len(np.unique(grades)) < 2:
        grade = grades[0] if len(grades) else default_grade
        log.warning(
            "fewer than two grades among the examples: every text gets grade %d", grade
        )
        saturated_thresholds = np.where(np.arange(1, n_grades) <= grade, -40.0, 40.0)
        return OrdinalModel(
            examples.features, np.zeros(n_features), saturated_thresholds
        )

    # Parameterize all thresholds after the first as log gaps to keep them ordered.
    parameters = np.zeros(n_features + n_grades - 1)
    weights = parameters[:n_features]
    gaps = parameters[n_features:]
    optimizer = Adam(parameters)
    sizes = examples.columns.sizes
    for step in range(settings.steps):
        latent_grad, gap_grad = likelihood_gradients(
            examples.latent(weights), gaps, grades
        )
        grad_terms = np.repeat(latent_grad, sizes) * examples.values
        weight_grad = np.bincount(examples.columns.values, grad_terms, n_features)
        gradient = np.concatenate(
            [weight_grad + settings.l2_penalty * weights, gap_grad]
        )
        step_sizes = optimizer.step(
            gradient, settings.learning_rate * (1 - step / settings.steps)
        )
        shrinkage = settings.l1_penalty * step_sizes[:n_features]
        weights -= np.clip(
            weights, None if settings.only_raising else -shrinkage, shrinkage
        )
    return OrdinalModel(examples.features, weights, thresholds_from_gaps(gaps))


def thresholds_from_gaps(gaps: np.ndarray) -> np.ndarray:
    """Compute ascending thresholds from the first threshold and the log gaps that follow it."""
    return np.cumsum([gaps[0], *np.exp(gaps[1:])])


def likelihood_gradients(
    latent: np.ndarray, gaps: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to `latent` and `gaps`."""
    cutpoints = np.concatenate([[-np.inf], thresholds_from_gaps(gaps), [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    width_term = 1 / np.expm1(np.minimum(upper - lower, 700))
    lower_grad = _sigmoid(lower - latent) + width_term
    upper_grad = -_sigmoid(latent - upper) - width_term
    cutpoint_grad = np.bincount(grades, lower_grad, len(cutpoints))
    cutpoint_grad += np.bincount(grades + 1, upper_grad, len(cutpoints))
    suffix_sums = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
    return -lower_grad - upper_grad, suffix_sums * [1, *np.exp(gaps[1:])]


def grade_texts(
    docs: DataFrame, model: OrdinalModel, featurize: Featurizer
) -> DataFrame:
    """Predict each document's grade and tail probabilities.

    `tails` lists P(grade >= k) starting at k = 1, `expected_grade` is their sum, and `grade` is
    the median grade. A text with no features gets grade 0.
    """
    index = pd.Index(model.features)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        features, values = featurize(batch["text"])
        latent = _weighted_sums(
            *_filter_known_features(index, features, values), model.weights
        )
        latent[features.sizes == 0] = -np.inf
        tail_probs = _sigmoid(latent[:, None] - model.thresholds)
        return {
            "doc_id": batch["doc_id"],
            "grade": (tail_probs >= 0.5).sum(axis=1),
            "expected_grade": tail_probs.sum(axis=1),
            "tails": tail_probs.tolist(),
        }

    schema = "doc_id long, grade int, expected_grade double, tails array<double>"
    return map_batches(select_texts(docs), predict_batch, schema)


def _select_top_features(
    sample: DataFrame, featurize: Featurizer, limit: int
) -> np.ndarray:
    """Select the top features by squared correlation with the grade, among those in 2+ examples."""

    def compute_moments(batch: pa.RecordBatch) -> Columns:
        features, values = featurize(batch["text"])
        codes, unique_features = pd.factorize(features.values)
        grades = batch["grade"].to_numpy()[features.rows]
        return {
            "feature": unique_features,
            "texts": np.bincount(codes),
            "total": np.bincount(codes, values),
            "squares": np.bincount(codes, values**2),
            "products": np.bincount(codes, values * grades),
        }

    n_examples, mean_grade = sample.agg(F.count("*"), F.avg("grade")).first()
    if not n_examples:
        return np.empty(0, np.int64)
    schema = "feature long, texts long, total double, squares double, products double"
    covariance = F.sum("products") - F.sum("total") * mean_grade
    variance = F.sum("squares") - F.sum("total") ** 2 / n_examples
    top_features = (
        map_batches(sample, compute_moments, schema)
        .groupBy("feature")
        .agg(
            F.sum("texts").alias("texts"),
            (covariance**2 / (variance + 1e-6)).cast("float").alias("strength"),
        )
        .where("texts > 1")
        .orderBy(F.desc("strength"), "feature")
        .limit(limit)
    )
    return np.array(sorted(row.feature for row in top_features.collect()), np.int64)


def _next_active_features(
    examples: Examples, model: OrdinalModel, settings: OrdinalSettings
) -> np.ndarray:
    """Return features to add to the active set, or none if no gradient exceeds the L1 penalty.

    Features with gradients above half the penalty are added too, to reduce the number of passes.
    Each pass at most doubles the set, since most gradients shrink once the top features are fitted.
    """
    if len(np.unique(examples.grades)) < 2:
        return np.empty(0, np.int64)
    gaps = np.concatenate([model.thresholds[:1], np.log(np.diff(model.thresholds))])
    latent_grad, _ = likelihood_gradients(
        examples.latent(model.weights), gaps, examples.grades
    )
    doc_ids = examples.source.doc_ids
    featurize = examples.source.featurize
    index = pd.Index(examples.features)

    def compute_gradients(batch: pa.RecordBatch) -> Columns:
        features, values = featurize(batch["text"])
        codes, unique_features = pd.factorize(features.values)
        row_grad = latent_grad[np.searchsorted(doc_ids, batch["doc_id"].to_numpy())]
        is_inactive = index.get_indexer(unique_features) < 0
        return {
            "feature": unique_features[is_inactive],
            "texts": np.bincount(codes)[is_inactive],
            "squares": np.bincount(codes, values**2)[is_inactive],
            "slope": np.bincount(codes, values * row_grad[features.rows])[is_inactive],
        }

    schema = "feature long, texts long, squares double, slope double"
    grad_score = -F.sum("slope") if settings.only_raising else F.abs(F.sum("slope"))
    gain = (grad_score - settings.l1_penalty) / F.sqrt(F.sum("squares") + 1e-6)
    candidates = (
        map_batches(examples.source.texts, compute_gradients, schema)
        .groupBy("feature")
        .agg(
            F.sum("texts").alias("texts"),
            grad_score.alias("pull"),
            gain.cast("float").alias("gain"),
        )
        .where((F.col("texts") > 1) & (F.col("pull") > settings.l1_penalty / 2))
        .orderBy(F.desc("gain"), "feature")
        .limit(max(len(index), 1))
        .collect()
    )
    converged = not candidates or candidates[0].gain <= 0
    return np.array([] if converged else [row.feature for row in candidates], np.int64)


def _build_examples(
    sample: DataFrame, featurize: Featurizer, features: np.ndarray
) -> Examples:
    index = pd.Index(features)

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        columns, values = _filter_known_features(index, *featurize(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "columns": columns.to_lists(),
            "values": columns.holding(values.astype(np.float32)).to_lists(),
        }

    schema = "doc_id long, grade int, columns array<int>, values array<float>"
    matrix = map_batches(sample, vectorize_batch, schema).toArrow().sort_by("doc_id")
    columns, values = (
        Ragged.from_lists(matrix[n].combine_chunks()) for n in ("columns", "values")
    )
    source = SourceTexts(sample, matrix["doc_id"].to_numpy(), featurize)
    return Examples(
        features, columns, values.values, matrix["grade"].to_numpy(), source
    )


def _filter_known_features(
    index: pd.Index, features: Ragged, values: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    columns = index.get_indexer(features.values)
    return features.holding(columns).where(columns >= 0), values[columns >= 0]


def _weighted_sums(
    columns: Ragged, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return columns.holding(weights.take(columns.values) * values).sums()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
