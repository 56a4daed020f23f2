"""Distributed training of the attention model, and document scoring.

Training uses local gradient descent with model averaging (McDonald et al., 2010). Documents are
split by hash into phases of increasing size and decreasing learning rate. In each phase, every task
trains on its own documents starting from the current parameters, and Spark averages the results,
weighted by token count. Replicas that start from random parameters diverge too much to average
well, so the first phase holds only one task's workload. Each epoch trains on every token once. The
resulting parameters depend slightly on how the input is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.adam import Adam
from tillwatch.llm.attention import Architecture, AttentionModel, iter_window_batches
from tillwatch.llm.batches import Columns, map_batches, map_tasks
from tillwatch.llm.documents import materialize, select_texts
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.subwords import Vocabulary, map_subwords
from tillwatch.llm.unigrams import score_by_unigrams

SCORING_WINDOWS = 128

_PHASE_GROWTH_FACTOR = 5
_PARAMETER_SLICES = 32


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for distributed training.

    Each task gets about `task_tokens` tokens, or its partition's share of the phase if larger.
    """

    shape: Architecture = Architecture()
    epochs: int = 1
    task_tokens: int = 2_000_000
    step_windows: int = 256
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class EncodedCorpus:
    """Tokenized `rows` with `doc_id` and packed `ids`. The last vocabulary id separates texts."""

    rows: DataFrame
    vocabulary: Vocabulary

    @property
    def border_id(self) -> int:
        """The end-of-text token id, also used as the context before a text's first token."""
        return len(self.vocabulary) - 1

    def where(self, condition: Column) -> "EncodedCorpus":
        """Return a corpus of the documents that satisfy `condition`."""
        return EncodedCorpus(self.rows.where(condition), self.vocabulary)


def held_out_tenth() -> Column:
    """Return a predicate that selects a deterministic 10% holdout set by `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def score_corpus(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_held_out: Column,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the documents outside the holdout set, then score all documents.

    `is_held_out` is a predicate on `doc_id`. `score` is the model's log10 probability of a text's
    `n_subwords` tokens, including the end-of-text token. The `score_by_unigrams` columns are
    included as a baseline. A null or empty text is scored on the end-of-text token alone. If there
    is no training data, all tokens are equally likely.
    """
    corpus = encode_corpus(docs, vocabulary)
    model = train_language_model(corpus.where(~is_held_out), settings)
    scores = score_by_unigrams(docs, ~is_held_out).join(
        score_texts(corpus, model), "doc_id"
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def encode_corpus(docs: DataFrame, vocabulary: Vocabulary) -> EncodedCorpus:
    """Tokenize the documents once and checkpoint the result for later passes."""
    border_id = len(vocabulary) - 1

    def pack_token_ids(batch: pa.RecordBatch, token_ids: Ragged) -> Columns:
        downcast_ids = token_ids.holding(
            token_ids.values.astype(np.min_scalar_type(border_id))
        )
        return {"doc_id": batch["doc_id"], "ids": downcast_ids.to_bytes()}

    encoded = map_subwords(
        select_texts(docs),
        vocabulary,
        border_id,
        pack_token_ids,
        "doc_id long, ids binary",
    )
    return EncodedCorpus(materialize(encoded), vocabulary)


def train_language_model(
    corpus: EncodedCorpus, settings: TrainingSettings = TrainingSettings()
) -> AttentionModel:
    """Initialize a model from the corpus token counts and train it on every token."""
    token_counts = _count_token_ids(corpus)
    opens_word = corpus.vocabulary.opens_word
    model = AttentionModel.from_counts(
        token_counts, opens_word, settings.shape, settings.seed
    )
    loads = max(1, token_counts.sum() / settings.task_tokens)
    for phase, phase_df in enumerate(
        settings.epochs * split_into_phases(corpus.rows, loads, settings.seed)
    ):
        learning_rate = settings.learning_rate / (1 + phase)
        model = _train_phase(
            phase_df.select("ids"),
            model,
            corpus.border_id,
            settings.step_windows,
            learning_rate,
        )
    return model


def split_into_phases(df: DataFrame, loads: float, seed: int) -> list[DataFrame]:
    """Split documents by hash into disjoint training phases of increasing size.

    `loads` is the number of tasks that the documents would fill. Large phases keep the existing
    partitioning. A phase spread over too many partitions is repartitioned and checkpointed together
    with all smaller phases, which are then filtered from that checkpoint. As a result, no task
    scans the full corpus, and the number of passes over the corpus does not grow with its size.
    """
    boundaries = [
        0,
        *(
            _PHASE_GROWTH_FACTOR**phase
            for phase in range(math.ceil(math.log(loads, _PHASE_GROWTH_FACTOR)) + 1)
        ),
    ]
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.pmod(doc_hash, F.lit(boundaries[-1]))
    phases = []
    for stop, start in pairwise(reversed(boundaries)):
        num_tasks = math.ceil(loads * (stop - start) / boundaries[-1])
        df = df.where(bucket < stop)
        if df.rdd.getNumPartitions() >= 2 * num_tasks:
            df = materialize(
                df.repartition(num_tasks, "doc_id").sortWithinPartitions(doc_hash)
            )
        phases.append(df.where(bucket >= start))
    return phases[::-1]


def score_texts(corpus: EncodedCorpus, model: AttentionModel) -> DataFrame:
    """Return each document's log10 probability `score`, `n_subwords` and per-token `perplexity`."""
    border_id = corpus.border_id

    def score_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = _unpack_token_ids(batch, border_id)
        log_probs = np.zeros(len(batch))
        for windows in iter_window_batches(
            token_ids, model.shape, border_id, SCORING_WINDOWS
        ):
            np.add.at(
                log_probs, windows.rows, model.log_probabilities(windows).sum(axis=1)
            )
        return {
            "doc_id": batch["doc_id"],
            "score": log_probs / math.log(10),
            "n_subwords": token_ids.sizes,
            "perplexity": np.exp(-log_probs / token_ids.sizes),
        }

    schema = "doc_id long, score double, n_subwords long, perplexity double"
    return map_batches(corpus.rows, score_batch, schema, "ids")


def _unpack_token_ids(batch: pa.RecordBatch, border_id: int) -> Ragged:
    return Ragged.from_bytes(batch["ids"], np.min_scalar_type(border_id))


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block so that malloc retains that much freed memory for reuse.

    Otherwise working memory is returned to the OS and page-faulted back in on every training step.
    """
    np.empty(24 * 2**20, np.uint8)


def _count_token_ids(corpus: EncodedCorpus) -> np.ndarray:
    """Count occurrences of each token id, collecting at most one row per id to the driver."""
    vocab_size = len(corpus.vocabulary)
    border_id = corpus.border_id

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_token_ids(batch, border_id).values, minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "seen": counts[counts > 0]}

    partial_counts = map_tasks(
        corpus.rows, count_partition, "id long, seen long", "ids"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["seen"].to_numpy(), vocab_size)


def _train_phase(
    df: DataFrame,
    model: AttentionModel,
    border_id: int,
    step_windows: int,
    learning_rate: float,
) -> AttentionModel:
    """Train a model replica in each task and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        _raise_malloc_trim_threshold()
        replica = model.with_parameters(model.parameters)
        optimizer = Adam(replica.parameters)
        num_tokens = 0
        for batch in batches:
            token_ids = _unpack_token_ids(batch, border_id)
            num_tokens += len(token_ids.values)
            for windows in iter_window_batches(
                token_ids, model.shape, border_id, step_windows
            ):
                optimizer.step(replica.gradient(windows), learning_rate)
        if num_tokens:
            yield {
                "slice": range(_PARAMETER_SLICES),
                "tokens": [num_tokens] * _PARAMETER_SLICES,
                "values": np.array_split(
                    replica.parameters.astype(np.float64), _PARAMETER_SLICES
                ),
            }

    replica_slices = map_tasks(
        df, train_partition, "slice int, tokens double, values array<double>", "ids"
    )
    weighted_mean = Summarizer.mean(array_to_vector(F.col("values")), F.col("tokens"))
    slices = dict(replica_slices.groupBy("slice").agg(weighted_mean).collect())
    if not slices:
        return model
    return model.with_parameters(
        np.concatenate([slices[i].toArray() for i in sorted(slices)])
    )
