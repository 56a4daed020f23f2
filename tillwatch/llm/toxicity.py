"""Toxicity severity scoring by ordinal regression on word and word-prefix features."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import deduplicate_by_key, materialize, exclude_by_ids
from tillwatch.llm.ordinal import (
    OrdinalModel,
    OrdinalSettings,
    fit_all_features,
    sample_examples,
    grade_texts,
)
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.words import ALPHANUMERIC, hash_integers, split_words
from tillwatch.operators.core.frames import require_columns

SEVERITIES = ("none", "mild", "moderate", "severe")
STEM_BYTES = (4, 5, 6, 7)

# Features may only raise the score: benign words must not offset an insult, and their absence
# must not make a short text look toxic.
TOXICITY_SETTINGS = OrdinalSettings(only_raising=True)


def toxicity_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return hashed words and prefix stems with their log-scaled counts.

    Stems let inflected forms share a weight. Counts are not normalized by text length, because an
    insult is just as severe in a long text.
    """
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    word_hashes = words.hashes()
    stem_hashes = [
        word_hashes.holding(hash_integers(words.hashes(size).values, size))
        for size in STEM_BYTES
    ]
    features, counts = Ragged.side_by_side([word_hashes, *stem_hashes]).counted()
    return features, np.log1p(counts)


def fit_toxicity(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = len(SEVERITIES),
    settings: OrdinalSettings = TOXICITY_SETTINGS,
) -> OrdinalModel:
    """Fit a model on `ratings` with columns `doc_id` and `grade`, where grade 0 is non-toxic."""
    examples = sample_examples(docs, ratings, n_grades, toxicity_features, settings)
    return fit_all_features(examples, n_grades, settings)[0]


def fit_toxicity_from_flags(
    docs: DataFrame, labels: DataFrame, settings: OrdinalSettings = TOXICITY_SETTINGS
) -> OrdinalModel:
    """Fit a four-grade severity model from binary `labels`, where `toxic` is 1 for toxic documents.

    A binary model ranks the toxic examples by latent score, and the tertiles become mild, moderate
    and severe. The labels alone still determine which examples are non-toxic.
    """
    require_columns(labels, ["doc_id", "toxic"], "labels")
    binary_ratings = labels.select("doc_id", F.col("toxic").cast("int").alias("grade"))
    examples = sample_examples(docs, binary_ratings, 2, toxicity_features, settings)
    grades = examples.grades.copy()
    is_toxic = examples.grades == 1
    if is_toxic.any():
        binary_model, examples = fit_all_features(examples, 2, settings)
        latent_scores = examples.latent(binary_model.weights)[is_toxic]
        thresholds = np.quantile(
            latent_scores, np.linspace(0, 1, len(SEVERITIES))[1:-1]
        )
        grades[is_toxic] += np.searchsorted(thresholds, latent_scores)
    return fit_all_features(
        replace(examples, grades=grades), len(SEVERITIES), settings
    )[0]


def score_toxicity(
    docs: DataFrame, model: OrdinalModel, threshold: float = 0.5
) -> DataFrame:
    """Return each document's toxicity probability, `toxic` prediction and severity.

    `severity` is the median grade. Null, empty and wordless texts have zero toxicity probability.
    """
    probability = F.col("tails")[0]
    return grade_texts(docs, model, toxicity_features).select(
        "doc_id",
        (probability >= threshold).alias("toxic"),
        probability.alias("toxic_probability"),
        F.col("expected_grade").alias("expected_severity"),
        F.col("grade").alias("severity"),
    )


def drop_toxic(
    docs: DataFrame, model: OrdinalModel, threshold: float = 0.5
) -> DataFrame:
    """Deduplicate the documents by key and drop those classified as toxic, keeping all columns."""
    toxic_ids = score_toxicity(docs, model, threshold).where("toxic").select("doc_id")
    return exclude_by_ids(deduplicate_by_key(docs), materialize(toxic_ids))
