"""License detection using an exact set-similarity join between text blocks and license templates.

Applies the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), to containment. A token is a three-word shingle, so scattered occurrences of a template's
words do not match it. Words are runs of digits, letters and non-ASCII characters.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.batches import Columns, map_batches
from tillwatch.llm.documents import materialize, select_texts
from tillwatch.llm.license_notices import PHRASES, TEMPLATES
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.words import ALPHANUMERIC, shingles, split_words
from tillwatch.operators.core.frames import create_local_dataframe

TOKEN_WORDS = 3
MENTION_SCORE = 0.5

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Detect license mentions and notices, returning one row per document.

    `n_base` is the number of phrase matches, `first_word` and `last_word` are the word offsets of
    the first and last match, and `base_labels` lists their labels. `labels` also includes the
    labels of matching templates. `score` is the highest containment among matching templates, 0.5
    if only a phrase matches, and 0 otherwise. A null or empty text has zero words, null offsets
    and empty labels.
    """
    texts = select_texts(docs)
    template_matches = (
        _find_template_matches(texts, templates, min_percent)
        .groupBy("doc_id")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
    )
    mention_score = F.when(F.size("starts") > 0, MENTION_SCORE).otherwise(0.0)
    return (
        _find_mentions(texts, phrases)
        .join(template_matches, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.size("starts").cast("long").alias("n_base"),
            F.array_min("starts").alias("first_word"),
            F.array_max("starts").alias("last_word"),
            _format_labels(F.col("named")).alias("base_labels"),
            _format_labels(F.concat("named", F.coalesce("matched", F.array()))).alias(
                "labels"
            ),
            F.coalesce("best", mention_score).alias("score"),
        )
    )


def match_templates(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, min_percent: int = 80
) -> DataFrame:
    """Find text blocks that contain at least `min_percent` of a template's distinct tokens.

    Blocks are twice as long as the longest template and overlap by half, so each notice fits
    entirely within a block. The result has `doc_id`, `block_start` (word offset), `template` (index
    into `templates`), `label` and `containment`.
    """
    return _find_template_matches(select_texts(docs), templates, min_percent)


def _find_template_matches(
    texts: DataFrame, templates: LabelledTexts, min_percent: int
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise InputError("min_percent must be from 1 to 100")
    words = _tokenize_labelled_texts(templates, TOKEN_WORDS)
    tokens = shingles(words, TOKEN_WORDS).distinct()
    template_tokens = create_local_dataframe(
        texts.sparkSession,
        [
            (row, templates[row][0], token)
            for row, token in zip(tokens.rows, tokens.values)
        ],
        "template int, label string, token long",
    )
    block_tokens = materialize(
        _block_tokens(texts, np.unique(tokens.values), int(words.sizes.max()))
    )

    # These broadcasts are small: each has at most one row per template token.
    all_tokens = block_tokens.select("token").union(template_tokens.select("token"))
    frequencies = F.broadcast(all_tokens.groupBy("token").count())
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    block_sets = (
        block_tokens.join(frequencies, "token")
        .groupBy("doc_id", "block_start")
        .agg(tokens_by_frequency.alias("held"))
    )
    template_sets = (
        template_tokens.join(frequencies, "token")
        .groupBy("template", "label")
        .agg(tokens_by_frequency.alias("wanted"))
        .withColumn("needed", F.ceil(F.size("wanted") * min_percent / 100).cast("int"))
    )
    overlap = F.size(F.array_intersect("held", "wanted"))
    containment = (overlap / F.size("wanted")).alias("containment")
    return (
        _find_candidates(block_sets, template_sets)
        .join(F.broadcast(template_sets), "template")
        .where(overlap >= F.col("needed"))
        .select("doc_id", "block_start", "template", "label", containment)
    )


def _find_candidates(block_sets: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index = template_sets.select(
        "template", "needed", F.explode(prefix).alias("token")
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.col("position") <= F.size("held") - F.col("needed")
    return (
        block_sets.select("*", F.posexplode("held").alias("position", "token"))
        .join(F.broadcast(prefix_index), "token")
        .where(length_filter & positional_filter)
        .select(*block_sets.columns, "template")
        .distinct()
    )


def _block_tokens(texts: DataFrame, vocabulary: np.ndarray, stride: int) -> DataFrame:
    """Return each block's distinct tokens that occur in a template; others cannot add overlap."""
    vocab_index = pd.Index(vocabulary)

    def split_into_blocks(batch: pa.RecordBatch) -> Columns:
        tokens = shingles(
            split_words(batch["text"], ALPHANUMERIC).hashes(), TOKEN_WORDS
        )
        hits = np.flatnonzero(vocab_index.get_indexer(tokens.values) >= 0)
        rows = np.searchsorted(tokens.bounds, hits, side="right") - 1
        block_ids = (hits - tokens.bounds[rows]) // stride
        block_hits = [
            [rows, block, tokens.values[hits]]
            for block in (np.maximum(block_ids - 1, 0), block_ids)
        ]
        row, block, token = np.unique(np.hstack(block_hits), axis=1)
        return {
            "doc_id": batch["doc_id"].take(row),
            "block_start": block * stride,
            "token": token,
        }

    return map_batches(
        texts, split_into_blocks, "doc_id long, block_start long, token long"
    )


def _find_mentions(texts: DataFrame, phrases: LabelledTexts) -> DataFrame:
    """Return each document's word count, and the word offset and label of every phrase match."""
    phrase_words = _tokenize_labelled_texts(phrases, 1)
    labels = np.array([label for label, _ in phrases])

    def match_phrases(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], ALPHANUMERIC).hashes()
        matches = [
            _phrase_starts(words, phrase_words[i]) for i in range(len(phrase_words))
        ]
        match_labels = [
            hits.holding(np.full(len(hits.values), label))
            for hits, label in zip(matches, labels)
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.sizes,
            "starts": Ragged.side_by_side(matches).to_lists(),
            "named": Ragged.side_by_side(match_labels).to_lists(),
        }

    schema = "doc_id long, n_words long, starts array<long>, named array<string>"
    return map_batches(texts, match_phrases, schema)


def _phrase_starts(words: Ragged, phrase: np.ndarray) -> Ragged:
    starts = np.flatnonzero(words.values == phrase[0])
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    windows = words.values.take(starts[:, None] + np.arange(len(phrase)), mode="clip")
    is_match = (windows == phrase).all(axis=1) & (
        starts + len(phrase) <= words.bounds[rows + 1]
    )
    return Ragged.from_pairs(
        rows[is_match], (starts - words.bounds[rows])[is_match], len(words)
    )


def _tokenize_labelled_texts(labelled_texts: LabelledTexts, min_words: int) -> Ragged:
    texts = pa.array([text for _, text in labelled_texts], pa.string())
    words = split_words(texts, ALPHANUMERIC).hashes()
    if not labelled_texts or words.sizes.min() < min_words:
        raise InputError(
            f"license wordings: need at least one, each of {min_words} or more words"
        )
    return words


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
