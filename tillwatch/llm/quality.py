"""Quality scoring for document filtering, using ordinal regression on hashed text features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.ordinal import (
    OrdinalModel,
    OrdinalSettings,
    fit_all_features,
    sample_examples,
    grade_texts,
)
from tillwatch.llm.ragged import Ragged, bounds_from_sizes
from tillwatch.llm.words import (
    NON_BLANK,
    WordSpans,
    hash_integers,
    shingles,
    split_words,
)
from tillwatch.operators.core.frames import require_columns

GRADES = ("junk", "sound but abusive", "sound")
REPEAT_WIDTHS = (2, 5)

# Relative frequencies are small and need large weights, so regularize less than for raw counts.
QUALITY_SETTINGS = OrdinalSettings(l1_penalty=0.05, l2_penalty=0.001, learning_rate=1.0)

_BYTE_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def quality_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Compute square-root relative frequencies of words, word shapes and repeated n-grams."""
    words = split_words(texts, NON_BLANK)
    hashes = words.hashes()
    repeats = [_repeated_ngram_features(hashes, width) for width in REPEAT_WIDTHS]
    features, counts = Ragged.side_by_side(
        [hashes, _word_shape_features(texts, words), *repeats]
    ).counted()
    return features, np.sqrt(counts / hashes.sizes[features.rows])


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map binary `quality` and `toxic` labels to the three `GRADES`, or null if undetermined."""
    require_columns(labels, ["doc_id", "quality", "toxic"], "labels")
    quality = F.col("quality").cast("int")
    toxic = F.col("toxic").cast("int")
    grade = F.when(quality == 0, 0).when((quality == 1) & toxic.isin(0, 1), 2 - toxic)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = len(GRADES),
    settings: OrdinalSettings = QUALITY_SETTINGS,
) -> OrdinalModel:
    """Train a quality model on `ratings` with `doc_id` and `grade`, where 0 is the worst grade.

    With no ratings, the model defaults to the highest grade.
    """
    examples = sample_examples(docs, ratings, n_grades, quality_features, settings)
    return fit_all_features(examples, n_grades, settings, default_grade=n_grades - 1)[0]


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's expected grade, median grade and `keep` flag.

    `keep` is true if `tail_probability`, P(grade >= `min_grade`), is at least `min_probability`.
    A null, empty or blank text gets grade 0 with probability 1.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise InputError(f"min_grade must be from 1 to {len(model.thresholds)}")
    tail_prob = F.col("tails")[min_grade - 1]
    return grade_texts(docs, model, quality_features).select(
        "doc_id",
        (tail_prob >= min_probability).alias("keep"),
        tail_prob.alias("tail_probability"),
        "expected_grade",
        "grade",
    )


def _word_shape_features(texts: pa.Array, words: WordSpans) -> Ragged:
    """Hash the classes of each word's first, middle and last bytes, keeping punctuation as is."""
    text_bytes = Ragged.from_bytes(texts).values.tobytes()
    byte_classes = np.frombuffer(text_bytes.translate(_BYTE_CLASS_TABLE), np.uint8)
    shapes = np.zeros(len(words.starts), np.int64)
    for offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | byte_classes[words.starts + offset]
    return Ragged(hash_integers(shapes), words.bounds)


def _repeated_ngram_features(words: Ragged, width: int) -> Ragged:
    """Emit the same feature ID for every `width`-word n-gram already seen in its text."""
    ngrams = shingles(words, width)
    repeat_counts = ngrams.sizes - ngrams.distinct().sizes
    return Ragged(np.full(repeat_counts.sum(), width), bounds_from_sizes(repeat_counts))
