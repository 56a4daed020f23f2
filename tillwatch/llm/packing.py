"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(g) be the number
of open sequences with g tokens of free space. Each piece is placed to minimize the sum of N(g)^2,
which keeps gaps of every size available for later pieces. Since all pieces are known in advance,
they are placed longest first, and a new sequence is opened only when no existing one has room.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.batches import Columns
from tillwatch.llm.documents import materialize, select_texts
from tillwatch.llm.ragged import Ragged, bounds_from_sizes, concat_ranges
from tillwatch.llm.subwords import Vocabulary, map_subwords
from tillwatch.operators.core.frames import repartition_and_group, require_columns

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARD_PIECES = 2**16


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. A null or empty text yields one
    piece containing only `end_id`. The result has `doc_id`, `piece` (zero-based), `start` (token
    offset in the document), `length`, and `ids` as little-endian unsigned 32-bit integers.
    """

    def split_batch(batch: pa.RecordBatch, token_ids: Ragged) -> Columns:
        counts = -(-token_ids.sizes // capacity)
        rows = np.repeat(np.arange(len(token_ids)), counts)
        piece_index = concat_ranges(0, counts)
        lengths = np.where(
            piece_index == 0, (token_ids.sizes[rows] - 1) % capacity + 1, capacity
        )
        pieces = Ragged(token_ids.values, bounds_from_sizes(lengths))
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_index,
            "start": pieces.bounds[:-1] - token_ids.bounds[rows],
            "length": lengths,
            "ids": pieces.to_bytes(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_subwords(select_texts(docs), vocabulary, end_id, split_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and a contiguous `offset`.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows. Each shard is packed
    independently using only piece lengths. The result does not depend on the input partitioning.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "pieces")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_count_expr = F.count_if(F.col("length").between(1, capacity))
    n_pieces, n_valid = pieces.agg(F.count("*"), valid_count_expr).first()
    if n_valid < n_pieces:
        raise InputError(f"pieces: every length must be from 1 to {capacity}")
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        local_ids, offsets = place_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        global_ids = local_ids * n_shards + shard["shard"].to_numpy()
        packed = shard.select(["doc_id", "piece"]).append_column(
            "sequence_id", pa.array(global_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    assignments = repartition_and_group(
        pieces.select(shard_id, "doc_id", "piece", "length"), ["shard"]
    ).applyInArrow(pack_shard, "doc_id long, piece int, sequence_id long, offset long")
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence ID and offset in input order, breaking ties by best fit."""
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, length in enumerate(lengths):
        residuals = gap_counts[length:].nonzero()[0]
        if len(residuals):
            # Decrementing N(g) changes its square by 1 - 2N(g); incrementing it, by 2N(g) + 1.
            cost_delta = (
                1
                - 2 * gap_counts[residuals + length]
                + (residuals > 0) * (2 * gap_counts[residuals] + 1)
            )
            gap = int(residuals[cost_delta.argmin()]) + length
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, offsets
