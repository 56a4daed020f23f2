"""Test the attention model, its distributed training and the unigram baseline."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    make_dirty_docs,
    words_of,
)
from tillwatch.llm import attention
from tillwatch.llm.attention import Architecture, AttentionModel, iter_window_batches
from tillwatch.llm.language_model import (
    TrainingSettings,
    split_into_phases,
    held_out_tenth,
    score_corpus,
)
from tillwatch.llm.ragged import Ragged, bounds_from_sizes
from tillwatch.llm.unigrams import score_by_unigrams

ARCHITECTURE = Architecture(window=6, overlap=2, width=4, embeddings=8, classes=4)
IDS, START = 12, 11


@pytest.fixture(scope="module")
def model() -> AttentionModel:
    """An attention model with random double-precision parameters."""
    rng = np.random.default_rng(1)
    base_model = AttentionModel.from_counts(
        rng.integers(0, 50, IDS), np.arange(IDS) % 2 == 0, ARCHITECTURE, 1
    )
    return replace(
        base_model, parameters=rng.normal(0, 0.7, len(base_model.parameters))
    )


def make_windows(*sequences: list[int]):
    ids = Ragged(
        np.concatenate(sequences),
        bounds_from_sizes(np.array(list(map(len, sequences)))),
    )
    return next(iter_window_batches(ids, ARCHITECTURE, START, 1000))


def token_log_probabilities(model: AttentionModel, token_ids: list[int]) -> np.ndarray:
    windows = make_windows(token_ids)
    return model.log_probabilities(windows)[windows.real]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_windows_score_each_token_once_with_preceding_context():
    sizes = np.array([1, 4, 5, 23])
    ids = Ragged(np.arange(100, 100 + sizes.sum()), bounds_from_sizes(sizes))
    scored_ids = []
    for windows in iter_window_batches(ids, ARCHITECTURE, START, batch=3):
        for row, inputs, targets, mask in zip(*windows):
            padded = [START] * (ARCHITECTURE.overlap + 1) + ids[row].tolist()
            for position in np.flatnonzero(mask):
                context = inputs[: ARCHITECTURE.overlap + position + 1].tolist()
                assert (
                    context
                    == padded[: padded.index(targets[position])][-len(context) :]
                )
            scored_ids += targets[mask].tolist()
    assert sorted(scored_ids) == ids.values.tolist()


def test_attention_is_causal(model):
    before, after = (
        token_log_probabilities(model, [1, 2, 3, 4, 5, token_id, 7, 8, 9])
        for token_id in (0, 6)
    )
    assert (before[:5] == after[:5]).all()
    assert (before[5:] != after[5:]).all()


@pytest.mark.parametrize("context", [[], [3], [1, 2, 3, 4], [9, 8, 7, 6, 5, 4, 3]])
def test_next_token_probabilities_sum_to_one(model, context):
    total = sum(
        math.exp(token_log_probabilities(model, [*context, next_id])[-1])
        for next_id in range(IDS)
    )
    assert total == pytest.approx(1)


def test_fast_exp_approximates_exact_exp(model, monkeypatch):
    token_ids = np.random.default_rng(2).integers(0, IDS, 500).tolist()
    fast_log_probs = token_log_probabilities(
        replace(model, parameters=model.parameters.astype(np.float32)), token_ids
    )
    monkeypatch.setattr(attention, "_exponentiate", np.exp)
    np.testing.assert_allclose(
        fast_log_probs, token_log_probabilities(model, token_ids), atol=0.1
    )
    assert fast_log_probs.sum() == pytest.approx(
        token_log_probabilities(model, token_ids).sum(), rel=0.002
    )


def test_gradients_match_finite_differences(model, monkeypatch):
    monkeypatch.setattr(attention, "_exponentiate", np.exp)
    windows = make_windows([1, 5, 9, 2, 2, 10, 0], [4], [7, 3, 8, 6, 11])

    def loss(delta: np.ndarray) -> float:
        perturbed_model = model.with_parameters(model.parameters + delta)
        return -perturbed_model.log_probabilities(windows).sum() / windows.real.sum()

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(model.parameters))
    ]
    np.testing.assert_allclose(model.gradient(windows), numerical_grad, atol=1e-7)


@pytest.mark.parametrize("common_words", [0, 40])
def test_unigram_scores_match_reference_counts(spark, common_words):
    corpus = {
        **EDGE_CASE_TEXTS,
        **{n: generate_text(n, 3 * n).title() for n in range(40)},
    }
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in corpus.items()}
    counts = Counter(token for n in corpus if not is_held_out(n) for token in tokens[n])
    total = counts.total() + 0.1 * (len(counts) + 1)
    actual = index_by_id(
        score_by_unigrams(
            make_dirty_docs(spark, corpus), ~held_out_tenth(), common_words
        )
    )
    assert actual.keys() == corpus.keys()
    for doc_id, doc_tokens in tokens.items():
        n_known = sum(token in counts for token in doc_tokens)
        score = sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        assert actual[doc_id][1:] == (
            len(doc_tokens),
            n_known,
            counts.total(),
            pytest.approx(score, 1e-10),
        )


def test_phases_contain_each_document_once_without_per_task_full_scans(spark):
    task_id_udf = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    docs_df = (
        spark.range(0, 2000, 1, 8)
        .toDF("doc_id")
        .withColumn("read_by", task_id_udf("doc_id"))
    )
    phases = split_into_phases(docs_df, loads=24, seed=1)
    phase_rows = [phase.collect() for phase in phases]

    assert [phase.rdd.getNumPartitions() for phase in phases] == [1, 4, 8]
    assert sorted(row.doc_id for phase in phase_rows for row in phase) == list(
        range(2000)
    )
    assert list(map(len, phase_rows)) == pytest.approx([80, 320, 1600], rel=0.3)
    first_task_ids, second_task_ids, _ = (
        {row.read_by for row in phase} for phase in phase_rows
    )
    assert len(first_task_ids) == 8
    assert first_task_ids == second_task_ids


def test_model_learns_dependency_between_non_adjacent_words(spark, vocabulary, encode):
    def generate_sentences(seed: int, is_correct: bool) -> str:
        rng = random.Random(seed)
        verbs = ["bark", "sing"][:: 1 if is_correct else -1]
        subject_indices = rng.choices(range(2), k=30)
        return "".join(
            f" {['dogs', 'birds'][i]} will often {verbs[i]}" for i in subject_indices
        )

    held_out_ids = [n for n in range(400) if is_held_out(n)]
    incorrect_ids = held_out_ids[::2]
    corpus = {n: generate_sentences(n, n not in incorrect_ids) for n in range(400)}
    corpus |= {
        doc_id: text
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if len(text or "") < 100
    }
    corpus[next(filter(is_held_out, range(400, 999)))] = generate_text(1, 40_000)
    settings = TrainingSettings(task_tokens=10_000, step_windows=2)
    actual = index_by_id(
        score_corpus(
            make_dirty_docs(spark, corpus), vocabulary, held_out_tenth(), settings
        )
    )

    assert actual.keys() == corpus.keys()
    for doc_id, row in actual.items():
        assert row.held_out == is_held_out(doc_id)
        assert row.n_subwords == len(encode(corpus[doc_id])) + 1
        assert -math.inf < row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_subwords))
    correct_rows = [actual[n] for n in held_out_ids[1::2]]
    assert (
        max(actual[n].score for n in incorrect_ids)
        < min(row.score for row in correct_rows) - 20
    )
    assert all(row.score > row.base_score / 3 for row in correct_rows)


def test_empty_training_set_gives_uniform_token_distribution(spark, vocabulary):
    held_out_id = next(filter(is_held_out, range(99)))
    scored_row = score_corpus(
        documents(spark, {held_out_id: "a"}), vocabulary, held_out_tenth()
    ).first()
    assert scored_row[2:6] == (2, 0, 0, 0)
    assert scored_row.perplexity == pytest.approx(len(vocabulary), rel=1e-4)
    assert (
        score_corpus(documents(spark, {}), vocabulary, held_out_tenth()).collect() == []
    )
