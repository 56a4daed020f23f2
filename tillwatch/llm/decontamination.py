"""Benchmark decontamination: MinHash containment search for short items in long documents.

MinHash estimates Jaccard similarity, which is uninformative when set sizes differ greatly, so sets
are partitioned by size, following Zhu et al., "LSH Ensemble" (2016). Items are grouped into buckets
of up to 1, 2, 4, ... shingles, and for each bucket a document's shingles are split into chunks of
that size. If a document contains a fraction t of an item's q shingles, a permutation gives the item
and some chunk of size u the same MinHash value with probability at least t * q / (q + u),
regardless of document length. This bound determines the number of permutations for each bucket.
Every candidate is then verified by computing its exact containment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.batches import Columns, map_tasks
from tillwatch.llm.documents import (
    deduplicate_by_key,
    materialize,
    select_texts,
    exclude_by_ids,
)
from tillwatch.llm.ragged import Ragged, concat_ranges
from tillwatch.llm.words import ALPHANUMERIC, hash_integers, shingles, split_words
from tillwatch.operators.core.frames import union_all


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the containment search.

    `miss_probability` bounds the false negative rate for pairs with at least `min_percent`
    containment. A benchmark larger than `block_bytes` is searched in blocks, one pass per block.
    An item shorter than a shingle is matched as a phrase if it has at least `min_phrase_words`
    words. Lower that with care: one or two common words appear in many clean documents.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-9
    block_bytes: int = 8 * 2**20
    min_phrase_words: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise InputError(
                "min_percent must be from 1 to 100, miss_probability within (0, 1)"
            )
        if min(self.shingle_words, self.min_phrase_words) < 1:
            raise InputError("shingle_words and min_phrase_words must be positive")


@dataclass(frozen=True)
class _SizeBucket:
    """Inverted index from MinHash values to items with up to `size` shingles."""

    size: int
    multipliers: np.ndarray
    minima: pd.Index
    items: Ragged


class _ItemIndex:
    """MinHash index of benchmark items for one shingle `width`, bucketed by shingle count."""

    def __init__(
        self, ids: np.ndarray, words: Ragged, width: int, settings: SearchSettings
    ):
        self._ids = ids
        self._width = width
        self._min_percent = settings.min_percent
        self._sets = shingles(words, width).distinct()
        self._classes = _index_by_size(self._sets, settings)

    def leaks_in(self, doc_ids: np.ndarray, words: Ragged) -> Columns:
        """Return document-item pairs that share a MinHash value and meet the containment threshold."""
        doc_sets = shingles(words, self._width).distinct()
        hits = [_matching_minhashes(doc_sets, bucket) for bucket in self._classes]
        leaks = {"doc_id": [], "item_id": [], "containment": []}
        for row in np.flatnonzero(sum(hit.sizes for hit in hits)):
            postings = [
                bucket.items.take(hit[row]).values
                for bucket, hit in zip(self._classes, hits)
            ]
            candidates = np.unique(np.concatenate(postings))
            candidate_sets = self._sets.take(candidates)
            overlap_counts = candidate_sets.overlaps(doc_sets[row])
            is_contained = (
                100 * overlap_counts >= self._min_percent * candidate_sets.sizes
            )
            leaks["doc_id"] += [doc_ids[row]] * is_contained.sum()
            leaks["item_id"] += self._ids[candidates[is_contained]].tolist()
            leaks["containment"] += (overlap_counts / candidate_sets.sizes)[
                is_contained
            ].tolist()
        return leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the matching `doc_id` and `item_id` pairs with their `containment`.

    Containment is the fraction of the item's shingles found in the document. `benchmark` has
    `item_id` and `text`, and follows the same input rules as documents. Case and ASCII punctuation
    are ignored. An item too short for a shingle or a phrase matches only a document consisting of
    exactly its words, and an item with no words matches nothing.
    """
    texts = select_texts(docs)
    items = select_texts(benchmark, "item_id")
    total_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_col = F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
    return union_all(
        materialize(
            _search_benchmark_block(
                texts, items.where(block_col == block_id).toArrow(), settings
            )
        )
        for block_id in range(num_blocks)
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each document's `contaminated` flag, match count and highest-containment item.

    Ties are broken by the smallest `item_id`. Clean documents get a null item and containment 0.
    """
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    scored_docs = (
        select_texts(docs)
        .join(leak_summary, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return scored_docs.select(
        "doc_id", is_contaminated, "containment", "n_items", "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_key(docs), find_leaks(docs, benchmark, settings)
    )


def _words(texts: pa.Array) -> Ragged:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC).hashes()


def _search_benchmark_block(
    texts: DataFrame, items: pa.Table, settings: SearchSettings
) -> DataFrame:
    indexes = list(_index_by_width(items, settings))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            words = _words(batch["text"])
            for index in indexes:
                yield index.leaks_in(doc_ids, words)

    return map_tasks(
        texts, search_partition, "doc_id long, item_id long, containment double"
    )


def _index_by_width(items: pa.Table, settings: SearchSettings) -> Iterator[_ItemIndex]:
    """Yield one index for full-width shingles and one for each shorter phrase length."""
    ids = items["item_id"].to_numpy()
    words = _words(items["text"].combine_chunks())
    is_phrase = (words.sizes >= settings.min_phrase_words) & (
        words.sizes < settings.shingle_words
    )
    widths = np.where(is_phrase, words.sizes, settings.shingle_words)
    for width in np.unique(widths).tolist():
        item_indices = np.flatnonzero(widths == width)
        yield _ItemIndex(ids[item_indices], words.take(item_indices), width, settings)


def _index_by_size(item_sets: Ragged, settings: SearchSettings) -> list[_SizeBucket]:
    buckets, set_sizes = [], item_sets.sizes
    for bucket_size in {
        1 << (count - 1).bit_length() for count in set_sizes[set_sizes > 0].tolist()
    }:
        item_indices = np.flatnonzero(
            (set_sizes > bucket_size // 2) & (set_sizes <= bucket_size)
        )
        num_permutations = _num_permutations(
            set_sizes[item_indices].min(), bucket_size, settings
        )
        multipliers = hash_integers(np.arange(num_permutations)).astype(np.uint32) | 1
        _, signatures = _minhash_signatures(
            item_sets.take(item_indices), bucket_size, multipliers
        )
        hash_indices, minhashes = pd.factorize(signatures.ravel())
        postings = Ragged.from_pairs(
            hash_indices, np.tile(item_indices, num_permutations), len(minhashes)
        )
        buckets.append(
            _SizeBucket(bucket_size, multipliers, pd.Index(minhashes), postings)
        )
    return buckets


def _num_permutations(
    min_item_size: int, bucket_size: int, settings: SearchSettings
) -> int:
    """Return the number of permutations needed for a bucket's smallest item.

    One is enough for a single shingle, which is the minimum under every permutation.
    """
    if bucket_size == 1:
        return 1
    collision_prob = (
        settings.min_percent / 100 * min_item_size / (min_item_size + bucket_size)
    )
    return math.ceil(math.log(settings.miss_probability) / math.log1p(-collision_prob))


def _matching_minhashes(doc_sets: Ragged, bucket: _SizeBucket) -> Ragged:
    """For each document, return the indices of the bucket's MinHash values that match any chunk."""
    chunk_rows, signatures = _minhash_signatures(
        doc_sets, bucket.size, bucket.multipliers
    )
    hash_indices = bucket.minima.get_indexer(signatures.ravel()).reshape(
        signatures.shape
    )
    perm_idx, chunk_idx = np.nonzero(hash_indices >= 0)
    return Ragged.from_pairs(
        chunk_rows[chunk_idx], hash_indices[perm_idx, chunk_idx], len(doc_sets)
    ).distinct()


def _minhash_signatures(
    sets: Ragged, chunk_size: int, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each set into chunks; return each chunk's source row and its MinHash per permutation."""
    chunk_counts = -(-sets.sizes // chunk_size)
    chunk_rows = np.repeat(np.arange(len(sets)), chunk_counts)
    positions = (
        sets.bounds[chunk_rows]
        + chunk_size * concat_ranges(0, chunk_counts)
        + np.arange(chunk_size)[:, None]
    )
    shingle_hashes = sets.values[
        np.minimum(positions, sets.bounds[chunk_rows + 1] - 1)
    ].astype(np.uint32)
    minhashes = np.stack(
        [(shingle_hashes * multiplier).min(axis=0) for multiplier in multipliers]
    )
    return chunk_rows, minhashes | np.arange(len(multipliers))[:, None] << 32
