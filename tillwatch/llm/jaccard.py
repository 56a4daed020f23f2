"""Exact Jaccard similarity join of documents on their word shingles, using parity sketches.

1. Documents with identical shingle sets are represented by the one with the lowest `doc_id`.
2. Linked sets differ in at most d block keys of their size band. By the pigeonhole principle, a set
   with more than d private (unshared) keys has no match, and matching sets share one of their
   d + 1 rarest keys. Key buckets with the same pivot (most typical member) form a *group*.
3. Candidates are pruned by the Hamming distance of their sketches, then verified on their sets.

Groups are never expanded into all pairs. For connected components, each set is first compared with
one pivot, which resolves a large cluster of near-duplicates in linear time. The remaining
comparisons run within tiles of bounded size, and only between different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, map_batches, map_tasks
from tillwatch.llm.documents import (
    deduplicate_by_key,
    filter_by_ids,
    materialize,
    select_texts,
    exclude_by_ids,
)
from tillwatch.llm.jaccard_tiles import GROUP, links_within_groups
from tillwatch.llm.parity import Similarity
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.words import NON_BLANK, build_shingle_sets
from tillwatch.operators.core.components import find_connected_components
from tillwatch.operators.core.joins import join_aggregate

_DOC_BAND_KEYS = ["doc_id", "band"]


@dataclass(frozen=True)
class _Candidates:
    """Candidate group `members`, with their per-band `sketches` and shingle `sets`."""

    members: DataFrame
    sketches: DataFrame
    sets: DataFrame


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the component's lowest `doc_id`.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    length yields one shingle. A null, empty or blank text has no shingles and is never linked.
    """
    texts = select_texts(docs)
    membership = _build_membership(texts, similarity)
    candidates = _find_candidates(texts, membership, similarity)
    pivot_components = find_connected_components(
        _links_to_edges(_links_to_pivots(candidates, similarity))
    )
    members = _with_component_id(candidates.members, "doc_id", pivot_components)
    group_links = links_within_groups(
        members, candidates.sketches, candidates.sets, similarity, spanning=True
    )
    components = find_connected_components(
        pivot_components.unionByName(_links_to_edges(group_links))
    )
    labelled = _with_component_id(membership, "representative", components)
    return labelled.select("doc_id", "n_shingles", "component_id")


def jaccard_links(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping to extend them to duplicates.

    The first DataFrame links representatives and has `doc_id`, `other_id` and `jaccard`, with
    `doc_id < other_id`. The second maps every `doc_id` to its `n_shingles` and `representative`.
    """
    texts = select_texts(docs)
    membership = _build_membership(texts, similarity)
    candidates = _find_candidates(texts, membership, similarity)
    members = candidates.members.withColumn("component_id", F.col("doc_id"))
    links = links_within_groups(
        members, candidates.sketches, candidates.sets, similarity, spanning=False
    )
    return links.distinct(), membership.select("doc_id", "n_shingles", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each component, preserving all columns."""
    duplicate_ids = (
        jaccard_components(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_by_ids(deduplicate_by_key(docs), materialize(duplicate_ids))


def _sets(batch: pa.RecordBatch, similarity: Similarity) -> Ragged:
    return build_shingle_sets(batch["text"], NON_BLANK, similarity.shingle_words)


def _build_membership(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's set size, representative, bands and maximum difference per band."""

    def summarize_sets(batch: pa.RecordBatch) -> Columns:
        sets = _sets(batch, similarity)
        bands = similarity.bands(sets.sizes)
        max_differences = similarity.max_difference(
            sets.sizes[bands.rows], bands.values
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            "band": bands.to_lists(),
            "allowed": bands.holding(max_differences).to_lists(),
        }

    schema = "doc_id long, n_shingles long, digest binary, band array<int>, allowed array<long>"
    summaries = materialize(map_batches(texts, summarize_sets, schema))
    min_ids = summaries.groupBy("digest").agg(F.min("doc_id").alias("first"))
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    joined = join_aggregate(summaries, min_ids, ["digest"])
    return materialize(
        joined.withColumn("representative", representative).drop("digest", "first")
    )


def _iter_bands(
    sets: Ragged, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Yield each non-empty size band with the row indices and sets that belong to it."""
    bands = similarity.bands(sets.sizes)
    for band in np.unique(bands.values).tolist():
        rows = bands.rows[bands.values == band]
        yield band, rows, sets.take(rows)


def _find_candidates(
    texts: DataFrame, membership: DataFrame, similarity: Similarity
) -> _Candidates:
    prefiltered = materialize(_prefilter_representatives(texts, membership, similarity))

    def serialize_sets(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "shingles": _sets(batch, similarity).to_bytes(),
        }

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = Ragged.from_bytes(batch["shingles"], np.int64)
            for band, rows, band_sets in _iter_bands(sets, similarity):
                yield {
                    "doc_id": batch["doc_id"].take(rows),
                    "band": np.full(len(rows), band),
                    "size": band_sets.sizes,
                    "sketch": list(similarity.sketches(band_sets, band)),
                    "keys": list(similarity.block_keys(band_sets, band)),
                }

    sets = materialize(
        map_batches(
            filter_by_ids(texts, prefiltered),
            serialize_sets,
            "doc_id long, shingles binary",
        )
    )
    schema = "doc_id long, band int, size long, sketch array<long>, keys array<long>"
    sketches = materialize(
        map_tasks(sets, compute_sketches, schema, "shingles").join(
            prefiltered, _DOC_BAND_KEYS
        )
    )
    members = materialize(_group_by_pivot(sketches))
    return _Candidates(
        members, sketches.select(*_DOC_BAND_KEYS, "size", "sketch", "private"), sets
    )


def _prefilter_representatives(
    texts: DataFrame, membership: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (representative, band) pairs whose `private` key count is at most `allowed`.

    Duplicates are excluded only after the block keys are computed: if the anti join needs a
    shuffle, keys are cheaper to shuffle than texts.
    """

    def compute_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for band, rows, band_sets in _iter_bands(
                _sets(batch, similarity), similarity
            ):
                yield {
                    "doc_id": batch["doc_id"].take(rows),
                    "band": np.full(len(rows), band),
                    "keys": list(similarity.block_keys(band_sets, band)),
                }

    is_duplicate = F.col("doc_id") != F.col("representative")
    block_keys = map_tasks(
        texts, compute_block_keys, "doc_id long, band int, keys array<long>"
    )
    private_counts = (
        exclude_by_ids(block_keys, membership.where(is_duplicate))
        .select(*_DOC_BAND_KEYS, F.explode("keys").alias("key"))
        .groupBy("key", "band")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy(*_DOC_BAND_KEYS)
        .agg(F.count("*").alias("private"))
    )
    bands = membership.where(~is_duplicate).select(
        "doc_id", F.inline(F.arrays_zip("band", "allowed"))
    )
    return (
        bands.join(private_counts, _DOC_BAND_KEYS, "left")
        .fillna(0, "private")
        .where("private <= allowed")
    )


def _group_by_pivot(sketches: DataFrame) -> DataFrame:
    """Assign documents to candidate groups, keyed by `band` and `pivot`.

    A bucket's pivot is the member with the fewest private keys, which is likely the original that
    its near-duplicates derive from.
    """
    block_keys = sketches.select(
        *_DOC_BAND_KEYS, "allowed", "private", F.explode("keys").alias("key")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy(*_DOC_BAND_KEYS).orderBy("count", "key")
    )
    rarest_keys = materialize(
        join_aggregate(block_keys, block_keys.groupBy("key").count(), ["key"])
        .withColumn("rarity", rarity_rank)
        .where("rarity <= allowed + 1 AND count > 1")
        .select(*_DOC_BAND_KEYS, "private", "key")
    )
    pivot = F.min_by("doc_id", F.struct("private", "doc_id")).alias("pivot")
    buckets = (
        rarest_keys.groupBy("key")
        .agg(pivot, F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        join_aggregate(rarest_keys, buckets, ["key"])
        .select(*GROUP, "doc_id")
        .distinct()
    )


def _links_to_pivots(candidates: _Candidates, similarity: Similarity) -> DataFrame:
    """Verify each document against its most typical pivot that passes the sketch filter.

    Return the pairs that meet the similarity threshold.
    """

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        combined = Ragged.from_bytes(batch["both"], np.int64)
        is_match = similarity.allows(
            2 * combined.distinct().sizes - combined.sizes, combined.sizes
        )
        return {name: batch[name].filter(is_match) for name in ("doc_id", "other_id")}

    pivot_sketches = candidates.sketches.toDF(
        "pivot", "band", "pivot_size", "pivot_sketch", "pivot_private"
    )
    distance = _hamming_distance(F.col("sketch"), F.col("pivot_sketch"))
    best_pivots = (
        candidates.members.where("doc_id != pivot")
        .join(candidates.sketches, _DOC_BAND_KEYS)
        .join(pivot_sketches, GROUP)
        .where(similarity.allows(distance, F.col("size") + F.col("pivot_size")))
        .groupBy("doc_id")
        .agg(F.min_by("pivot", F.struct("pivot_private", "pivot")).alias("other_id"))
    )
    pairs = (
        best_pivots.join(candidates.sets, "doc_id")
        .join(candidates.sets.toDF("other_id", "other_shingles"), "other_id")
        .select(
            "doc_id", "other_id", F.concat("shingles", "other_shingles").alias("both")
        )
    )
    return map_batches(pairs, verify_pairs, "doc_id long, other_id long", "both")


def _hamming_distance(left: Column, right: Column) -> Column:
    bit_counts = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bit_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _links_to_edges(links: DataFrame) -> DataFrame:
    id_cols = ("doc_id", "other_id")
    return links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )


def _with_component_id(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("root", node_col)).drop("root")
