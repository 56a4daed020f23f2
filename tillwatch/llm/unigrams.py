"""A smoothed word-unigram model over all training documents, used as a language model baseline.

The vocabulary grows with the corpus, so it is never collected in full. The most frequent words, at
most `max_common_words` of them, are sent to every task, which keeps hot keys out of the shuffle.
The counts of all other words are looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, map_batches
from tillwatch.llm.documents import materialize, select_texts
from tillwatch.llm.ragged import Ragged, bounds_from_sizes
from tillwatch.llm.words import NON_BLANK, split_words

SMOOTHING = 0.1
MAX_COMMON_WORDS = 2**20

_END_TOKEN = 0
_COUNT_BATCH_BYTES = 6 * 2**20


@dataclass(frozen=True)
class _TokenStats:
    """Total and distinct token counts, and the minimum frequency of a common token."""

    tokens: int
    distinct: int
    common_from: int


def score_by_unigrams(
    docs: DataFrame, is_training: Column, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score all documents using counts from those matching `is_training`, a predicate on `doc_id`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
    For a token count c, N total and V distinct training tokens, `base_score` is the sum of
    log10((c + 0.1) / (N + 0.1 * (V + 1))). `n_known` counts the tokens with c > 0.
    """
    texts = select_texts(docs)
    counts = materialize(_count_tokens(texts.where(is_training)))
    stats = _compute_token_stats(counts, max_common_words)
    is_common = F.col("seen") >= stats.common_from
    common_scores = materialize(
        _score_common_tokens(texts, counts.where(is_common).toArrow())
    )
    rare_scores = (
        common_scores.select("doc_id", F.explode("others").alias("token"))
        .join(counts.where(~is_common), "token")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("seen") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    unseen_log_prob = float(
        np.log10(SMOOTHING / (stats.tokens + SMOOTHING * (stats.distinct + 1)))
    )
    score = (
        F.col("n_tokens") * unseen_log_prob
        + F.col("common_gain")
        + F.zeroifnull("rare_gain")
    )
    return common_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(stats.tokens).cast("long").alias("train_tokens"),
        score.alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = split_words(texts, NON_BLANK).hashes()
    return Ragged(
        np.insert(words.values, words.bounds[1:], _END_TOKEN),
        bounds_from_sizes(words.sizes + 1),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, counts = np.unique(_tokenize(batch["text"]).values, return_counts=True)
        return {"token": tokens, "seen": counts}

    partial_counts = map_batches(
        texts, count_batch, "token long, seen long", batch_bytes=_COUNT_BATCH_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))


def _compute_token_stats(counts: DataFrame, max_common_words: int) -> _TokenStats:
    """Compute token statistics from counts bucketed by bit length, collecting at most 63 rows."""
    histogram = counts.groupBy(F.length(F.bin("seen"))).agg(F.count("*"), F.sum("seen"))
    n_tokens, n_distinct, min_common_count = 0, 0, 1
    for bit_length, bucket_distinct, bucket_tokens in sorted(
        histogram.collect(), reverse=True
    ):
        n_tokens = n_tokens + bucket_tokens
        n_distinct = n_distinct + bucket_distinct
        if n_distinct > max_common_words:
            min_common_count = max(min_common_count, 2**bit_length)
    return _TokenStats(n_tokens, n_distinct, min_common_count)


def _score_common_tokens(texts: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Sum the log-probability gain of each document's common tokens relative to unseen tokens.

    The remaining tokens are returned in the `others` column.
    """
    token_index = pd.Index(common_counts["token"].to_numpy())
    gains = np.log10(common_counts["seen"].to_numpy() / SMOOTHING + 1)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        indices = token_index.get_indexer(tokens.values)
        matches = tokens.holding(indices).where(indices >= 0)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.sizes,
            "n_common": matches.sizes,
            "common_gain": matches.holding(gains[matches.values]).sums(),
            "others": tokens.where(indices < 0).to_lists(),
        }

    schema = "doc_id long, n_tokens long, n_common long, common_gain double, others array<long>"
    return map_batches(texts, score_batch, schema)
