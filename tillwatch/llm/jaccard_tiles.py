"""Find Jaccard links within candidate groups, using tiles to bound the work per task.

Each group is split into chunks, and a tile consists of one or two chunks. Chunks of the same large
component are never paired. Tiles are filtered on sketches first, so full shingle sets are only sent
to a tile for the few documents that may have a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import materialize
from tillwatch.llm.parity import Similarity, hamming_distances
from tillwatch.llm.ragged import Ragged
from tillwatch.operators.core.frames import arrow_schema, repartition_and_group
from tillwatch.operators.core.joins import join_aggregate

GROUP = ["band", "pivot"]
CHUNK_SETS = 512
CHUNK_SHINGLES = 2**20

_TILE_KEYS = [*GROUP, "tile"]
_LINK_SCHEMA = "doc_id long, other_id long, jaccard double"


def links_within_groups(
    members: DataFrame,
    sketches: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    spanning: bool,
) -> DataFrame:
    """Return links between members of the same group with different `component_id` values.

    The result may contain duplicates. If `spanning` is true, each tile skips links between sets
    that it has already connected.
    """
    link_schema = arrow_schema(_LINK_SCHEMA)

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        tile_sketches = Ragged.from_lists(
            tile["sketch"].combine_chunks()
        ).values.reshape(len(tile), -1)
        sizes = tile["size"].to_numpy()
        labels = tile["component_id"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        for row, other_rows in _iter_sketch_candidates(
            tile_sketches, sizes, labels, similarity
        ):
            is_candidate[row] = is_candidate[other_rows] = True
        return tile.filter(is_candidate).select([*_TILE_KEYS, "doc_id", "component_id"])

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        labels = tile["component_id"].to_numpy().copy()
        shingles = Ragged.from_bytes(tile["shingles"].combine_chunks(), np.int64)
        tile_sketches = similarity.sketches(shingles, tile["band"][0].as_py())
        sizes = shingles.sizes
        links = []
        for row, other_rows in _iter_sketch_candidates(
            tile_sketches, sizes, labels, similarity
        ):
            overlaps = shingles.take(other_rows).overlaps(shingles[row])
            total_sizes = sizes[other_rows] + sizes[row]
            matches = np.flatnonzero(
                similarity.allows(total_sizes - 2 * overlaps, total_sizes)
            )
            if spanning:
                matched_labels, first_indices = np.unique(
                    labels[other_rows[matches]], return_index=True
                )
                matches = matches[first_indices]
                labels[np.isin(labels, matched_labels)] = labels[row]
            jaccard = (overlaps / (total_sizes - overlaps))[matches]
            columns = [
                np.full(len(matches), doc_ids[row]),
                doc_ids[other_rows[matches]],
                jaccard,
            ]
            links.append(pa.record_batch(columns, schema=link_schema))
        return pa.Table.from_batches(links, link_schema).combine_chunks()

    tiled_members = _replicate_to_tiles(_assign_chunks(members)).join(
        sketches, ["doc_id", "band"]
    )
    candidates = repartition_and_group(tiled_members, _TILE_KEYS).applyInArrow(
        prefilter_tile,
        "band int, pivot long, tile long, doc_id long, component_id long",
    )
    return repartition_and_group(
        candidates.join(sets, "doc_id"), _TILE_KEYS
    ).applyInArrow(verify_tile, _LINK_SCHEMA)


def _iter_sketch_candidates(
    sketches: np.ndarray, sizes: np.ndarray, labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the later rows that have a different label and pass the sketch filter.

    `labels` is read on every iteration, so in-place updates by the caller take effect.
    """
    for row in range(len(sizes) - 1):
        other_rows = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        distances = hamming_distances(sketches[other_rows], sketches[row])
        lower_bounds = np.maximum(distances, np.abs(sizes[other_rows] - sizes[row]))
        candidate_rows = other_rows[
            similarity.allows(lower_bounds, sizes[other_rows] + sizes[row])
        ]
        if len(candidate_rows):
            yield row, candidate_rows


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Assign a `chunk` to each member of the groups that span multiple components.

    A component large enough to fill a chunk gets dedicated chunks, with its id in `owner.id`.
    Small components share the remaining chunks, whose `owner.id` is null.
    """
    members = materialize(members)
    capacity = F.least(F.lit(CHUNK_SETS), F.ceil(CHUNK_SHINGLES / F.pow(2, "band")))
    is_large = F.col("count") >= capacity
    component_sizes = members.groupBy(*GROUP, "component_id").count()
    pooled_size = F.sum(F.when(~is_large, F.col("count"))).alias("mixed")
    group_stats = component_sizes.groupBy(*GROUP).agg(
        pooled_size, F.count("*").alias("components")
    )
    chunk_plan = join_aggregate(
        component_sizes, group_stats.where("components > 1"), GROUP
    ).select(
        *GROUP,
        "component_id",
        F.struct(F.when(is_large, F.col("component_id")).alias("id")).alias("owner"),
        F.ceil(F.coalesce(F.when(is_large, F.col("count")), "mixed") / capacity).alias(
            "chunks"
        ),
    )
    chunk_index = F.pmod(F.xxhash64("doc_id"), "chunks")
    chunk_id = F.xxhash64(chunk_index, F.col("owner.id").isNull(), "owner.id")
    joined = join_aggregate(members, chunk_plan, [*GROUP, "component_id"])
    return materialize(joined.withColumn("chunk", chunk_id).drop("chunks"))


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every `tile` that includes its chunk."""
    chunks = members.select(*GROUP, "chunk", "owner").distinct()
    owners = chunks.drop("chunk").distinct()
    needs_comparison = F.coalesce(F.col("owner.id") != F.col("other.id"), F.lit(True))
    chunk_cols = ("chunk", "other_chunk")
    tiles = (
        owners.join(owners.toDF(*GROUP, "other"), GROUP)
        .where(needs_comparison)
        .join(chunks, [*GROUP, "owner"])
        .join(chunks.toDF(*GROUP, "other_chunk", "other"), [*GROUP, "other"])
        .select(
            *GROUP,
            "chunk",
            F.xxhash64(F.least(*chunk_cols), F.greatest(*chunk_cols)).alias("tile"),
        )
    )
    return members.join(tiles, [*GROUP, "chunk"]).select(
        *_TILE_KEYS, "doc_id", "component_id"
    )
