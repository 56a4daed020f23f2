"""Test sum-of-squares bin packing against its definition, and round-trip packed sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    make_dirty_docs,
)
from tillwatch.errors import InputError
from tillwatch.llm import queries
from tillwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    place_by_sum_of_squares,
)


def sum_of_squares(free_space: list[int]) -> int:
    return sum(
        count**2 for remaining, count in Counter(free_space).items() if remaining
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    free_space: list[int] = []
    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, 12)
    ):
        costs = {
            i: sum_of_squares(
                [*free_space[:i], remaining - length, *free_space[i + 1 :]]
            )
            for i, remaining in enumerate(free_space)
            if remaining >= length
        }
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            assert sequence_id == len(free_space)
            free_space.append(12)
        assert offset == 12 - free_space[sequence_id]
        free_space[sequence_id] -= length


def test_prefers_common_gap_size_over_best_fit():
    sequence_ids, _ = place_by_sum_of_squares([8, 7, 7, 7, 1], 10)
    assert sequence_ids[-1] != sequence_ids[0]


def test_packing_round_trips_every_document(spark, vocabulary, encode):
    corpus = {**EDGE_CASE_TEXTS, **{n: generate_text(n, n % 90) for n in range(300)}}
    corpus |= {1000 + size: " a" * (size - 1) for size in (127, 128, 129, 256)}
    pieces_df = split_into_pieces(
        make_dirty_docs(spark, corpus), vocabulary, capacity=128
    )
    packed_df = pack_pieces(pieces_df, capacity=128, shard_pieces=400)
    sequences = index_by_id(assemble_sequences(packed_df), "sequence_id")
    assert all(len(row.ids) == 4 * row.length <= 4 * 128 for row in sequences.values())

    restored = {doc_id: [] for doc_id in corpus}
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == 128
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {doc_id: [*encode(text), 2] for doc_id, text in corpus.items()}
    assert sum(row.length for row in sequences.values()) == sum(
        map(len, restored.values())
    )
    assert_same_rows(pack_pieces(packed_df.repartition(5), 128, 400), packed_df)
    with pytest.raises(InputError, match="from 1 to 100"):
        pack_pieces(packed_df, capacity=100)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_pieces(split_into_pieces(documents(spark, {}), vocabulary)).collect() == []
    )


def test_sequence_count_is_near_lower_bound(spark, larger_data_dir):
    plan = queries.packing_plan(spark, larger_data_dir).toPandas()
    assert plan["sequence_id"].nunique() <= 1.005 * math.ceil(
        plan["length"].sum() / 1024
    )
