"""Test the parity-sketch similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    build_shingle_set,
    make_dirty_docs,
)
from tillwatch.llm import jaccard_tiles, queries
from tillwatch.llm.jaccard import jaccard_components, jaccard_links
from tillwatch.llm.parity import Similarity, hamming_distances
from tillwatch.llm.ragged import Ragged, bounds_from_sizes
from tillwatch.llm.words import hash_integers


@pytest.fixture(scope="module")
def corpus() -> dict:
    """Near-duplicates around the threshold, a chain, a shared passage and band-boundary sizes."""
    chain = [f"w{n}" for n in range(400)]
    texts = [replace_random_words(generate_text(1, 150), n, n % 5) for n in range(70)]
    texts += [
        replace_random_words(generate_text(2, 200), n, 1 + n % 3) for n in range(30)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 150, 5)]
    texts += [
        " ".join(chain[260 : 260 + size])
        for size in (11, 12, 20, 24, 62, 66, 67, 71, 80)
    ]
    texts += [f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [
        "a b",
        "A  B",
        "a b c",
        "b a",
        "la la la la la",
        "la la la la la la",
        "",
        None,
    ]
    texts += [replace_random_words(EDGE_CASE_TEXTS[2**40], 0, 300)]
    doc_ids = np.random.default_rng(1).permutation(len(texts)).tolist()
    return {**EDGE_CASE_TEXTS, **dict(zip(doc_ids, texts))}


def brute_force_similar_pairs(sets: dict, min_percent: int) -> list[tuple]:
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    unions = [
        (a, b, shared, len(sets[a]) + len(sets[b]) - shared)
        for a, b, shared in overlaps
    ]
    return [(a, b, i / u) for a, b, i, u in unions if i and 100 * i >= min_percent * u]


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.integers(1, 300), st.integers(0, 30), st.integers(0, 30), st.integers(30, 100)
)
def test_similar_sets_share_a_band_with_bounded_key_differences(
    shared, left, right, min_percent
):
    similarity = Similarity(1, min_percent)
    hashes = hash_integers(np.arange(left + shared + right))
    pair = [np.sort(hashes[: left + shared]), np.sort(hashes[left:])]
    sets = Ragged(
        np.concatenate(pair),
        bounds_from_sizes(np.array([left + shared, shared + right])),
    )
    band = int(sets.sizes.max() - 1).bit_length()
    sketches = similarity.sketches(sets, band)
    keys = similarity.block_keys(sets, band)
    assert hamming_distances(sketches, sketches[0])[1] <= left + right
    assert np.count_nonzero(keys[0] != keys[1]) <= left + right
    if 100 * shared >= min_percent * len(hashes):
        for row in range(2):
            assert band in similarity.bands(sets.sizes)[row]
            assert (
                left + right
                <= similarity.max_difference(sets.sizes[row], band)
                < keys.shape[1]
            )


@pytest.mark.parametrize(
    ("similarity", "chunk"), [(Similarity(3, 90), 6), (Similarity(), 512)]
)
def test_connected_components_match_brute_force(
    spark, corpus, monkeypatch, similarity, chunk
):
    monkeypatch.setattr(jaccard_tiles, "CHUNK_SETS", chunk)
    sets = {
        doc_id: build_shingle_set(text, similarity.shingle_words)
        for doc_id, text in corpus.items()
    }
    roots = {doc_id: doc_id for doc_id in corpus}
    for left_id, right_id, _ in brute_force_similar_pairs(sets, similarity.min_percent):
        low, high = sorted((roots[left_id], roots[right_id]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    expected = [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in corpus]
    assert_same_rows(
        jaccard_components(make_dirty_docs(spark, corpus), similarity), expected
    )


def test_links_all_similar_pairs_of_distinct_sets(
    spark, corpus, monkeypatch, many_partitions
):
    monkeypatch.setattr(jaccard_tiles, "CHUNK_SETS", 16)
    sets = {doc_id: build_shingle_set(text, 3) for doc_id, text in corpus.items()}
    links_df, membership_df = jaccard_links(documents(spark, corpus), Similarity(3, 90))
    members = index_by_id(membership_df)
    for doc_id, shingles in sets.items():
        duplicate_ids = [
            other_id for other_id in sets if shingles and sets[other_id] == shingles
        ]
        assert members[doc_id].representative == min(duplicate_ids, default=doc_id)
    expected = brute_force_similar_pairs(
        {n: sets[n] for n in sets if members[n].representative == n}, 90
    )
    assert any(jaccard == 0.9 for *_, jaccard in expected)
    assert_same_rows(links_df, expected)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, {})).collect() == []


def test_near_duplicate_classes_match_sql(spark, larger_data_dir):
    actual_df = queries.near_duplicate_classes(spark, larger_data_dir)
    assert_matches_sql(actual_df, queries.NEAR_DUPLICATE_CLASSES_SQL, larger_data_dir)
