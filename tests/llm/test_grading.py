"""Tests for ordinal regression, and for the toxicity and quality models on held-out texts.

All data is synthetic: the "abusive" words are nonsense and the noisy texts deliberately corrupted.
"""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    make_dirty_docs,
)
from tillwatch.llm.ordinal import (
    Examples,
    OrdinalSettings,
    fit_ordinal,
    sample_examples,
    likelihood_gradients,
    thresholds_from_gaps,
)
from tillwatch.llm.quality import fit_quality, ratings_from_labels, score_quality
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_toxicity_from_flags,
    score_toxicity,
    toxicity_features,
)
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.queries.inputs import table

INSULTS = ("", "grubble", "snorgfest", "xzzyqblat")


def make_toxic_text(seed: int, grade: int) -> str:
    """Generate text containing a suffixed variant of the insult for `grade` (none for grade 0)."""
    insult = f"{INSULTS[grade]}{seed}" if grade else ""
    return f"{generate_text(seed, 20)} {insult}! {generate_text(-seed, 10 + seed % 50)}"


def ratings(spark, grades: dict):
    return create_local_dataframe(spark, grades.items(), "doc_id long, grade int")


def test_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    point = np.random.default_rng(1).normal(size=8)

    def loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1 + np.exp(thresholds_from_gaps(params[5:]) - params[:5, None])
        )
        grade_probs = -np.diff(tail_probs, prepend=1, append=0)
        return -np.log(grade_probs[range(5), grades]).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    analytic = np.concatenate(likelihood_gradients(point[:5], point[5:], grades))
    np.testing.assert_allclose(analytic, numeric, atol=1e-6)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    points = rng.normal(size=(6000, 3))
    grades = np.searchsorted(
        thresholds, points @ weights + rng.logistic(size=len(points))
    )
    columns = Ragged(np.tile(range(3), len(points)), np.arange(0, points.size + 1, 3))
    examples = Examples(np.arange(3), columns, points.ravel(), grades)
    model = fit_ordinal(examples, 4, OrdinalSettings())
    np.testing.assert_allclose(model.weights, weights, atol=0.12)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.12)


def test_predicts_severity_for_unseen_word_variants(spark):
    corpus = {n: make_toxic_text(n, n % 4) for n in range(1, 500)}
    docs = make_dirty_docs(
        spark,
        {
            **corpus,
            **EDGE_CASE_TEXTS,
            1000: generate_text(0, 30_000) + make_toxic_text(1000, 3),
        },
    )
    train_grades = {n: n % 4 for n in range(1, 400)} | {
        None: 1,
        401: None,
        402: 9,
        777: 3,
    }
    model = fit_toxicity(docs, ratings(spark, train_grades))
    predictions = index_by_id(score_toxicity(docs, model))
    for n in range(400, 500):
        assert (predictions[n].severity, predictions[n].toxic) == (n % 4, n % 4 > 0)
        assert predictions[n].expected_severity == pytest.approx(n % 4, abs=0.3)
    assert predictions[1000].toxic
    assert (
        predictions[-7][1:]
        == predictions[-6][1:]
        == predictions[-2][1:]
        == (False, 0, 0, 0)
    )
    assert not any(predictions[doc_id].toxic for doc_id in EDGE_CASE_TEXTS)

    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert index_by_id(filtered_df).keys() == {
        doc_id for doc_id, row in predictions.items() if not row.toxic
    }


@pytest.mark.parametrize("grader", ["toxicity", "quality"])
def test_model_learns_every_word_in_large_vocabulary(spark, grader):
    rng = random.Random(1)
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(2400)]
    corpus = {n: f"ka lo {words[n % len(words)]}" for n in range(6 * len(words))}
    docs = documents(spark, corpus)
    rows = [(n, 1 - n % 2, n % 2) for n in corpus]
    labels = create_local_dataframe(spark, rows, "doc_id long, quality int, toxic int")
    if grader == "toxicity":
        rejected_df = score_toxicity(docs, fit_toxicity_from_flags(docs, labels)).where(
            "toxic"
        )
    else:
        model = fit_quality(docs, ratings_from_labels(labels))
        rejected_df = score_quality(docs, model).where("NOT keep")
    misclassified_ids = index_by_id(rejected_df).keys() ^ {n for n in corpus if n % 2}
    assert len(misclassified_ids) == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, {n: make_toxic_text(n, n % 2) for n in range(200)})
    ratings_df = ratings(spark, {n: n % 2 for n in range(900)})
    settings = OrdinalSettings(50, 10)
    first, second = (
        sample_examples(df, ratings_df, 2, toxicity_features, settings)
        for df in (docs, docs.repartition(5))
    )
    assert (len(first.grades), len(first.features)) == (50, 10)
    assert first.features.tolist() == second.features.tolist()
    assert first.values.tolist() == second.values.tolist()


def test_quality_decreases_as_noise_increases(spark):
    def make_noisy_text(seed: int, grade: int) -> str:
        rng = random.Random(seed)
        noise_rate = (0.9, 0.35, 0)[grade]
        return " ".join(
            word + "###" * (rng.random() < noise_rate)
            for word in generate_text(seed, 80).split()
        )

    docs = make_dirty_docs(
        spark, {**EDGE_CASE_TEXTS, **{n: make_noisy_text(n, n % 3) for n in range(300)}}
    )
    model = fit_quality(docs, ratings(spark, {n: n % 3 for n in range(200)}))
    predictions = index_by_id(score_quality(docs, model, min_grade=2))
    assert all(
        (predictions[n].grade, predictions[n].keep) == (n % 3, n % 3 == 2)
        for n in range(200, 300)
    )
    assert (
        predictions[-7][1:]
        == predictions[-6][1:]
        == predictions[-5][1:]
        == (False, 0, 0, 0)
    )
    assert predictions[2**40].keep


def test_keeps_all_documents_when_labels_are_missing(spark):
    labels = create_local_dataframe(
        spark, [(1, None, None)], "doc_id long, quality int, toxic int"
    )
    for corpus in ({1: "some text"}, {}):
        docs = documents(spark, corpus)
        assert drop_toxic(docs, fit_toxicity_from_flags(docs, labels)).count() == len(
            corpus
        )
        scored_df = score_quality(docs, fit_quality(docs, ratings_from_labels(labels)))
        assert scored_df.where("keep").count() == len(corpus)


def test_predicts_held_out_labels_on_standard_dataset(spark, larger_data_dir):
    docs, labels = (
        table(spark, larger_data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 4 > 0")
    test_rows = labels.where("doc_id % 4 = 0").collect()
    toxicity = index_by_id(
        score_toxicity(docs, fit_toxicity_from_flags(docs, train_labels))
    )
    quality = index_by_id(
        score_quality(docs, fit_quality(docs, ratings_from_labels(train_labels)))
    )
    assert (
        np.mean([toxicity[row.doc_id].toxic for row in test_rows if row.toxic]) >= 0.6
    )
    assert (
        np.mean([toxicity[row.doc_id].toxic for row in test_rows if not row.toxic])
        <= 0.03
    )
    assert (
        np.mean([quality[row.doc_id].keep == row.quality for row in test_rows]) >= 0.95
    )
