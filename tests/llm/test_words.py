"""Hashed words, shingles and subword ids against their plain definitions."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    ALPHANUMERIC_PATTERN,
    NON_WHITESPACE_PATTERN,
    EDGE_CASE_TEXTS,
    build_shingle_set,
    words_of,
)
from tillwatch.errors import InputError
from tillwatch.llm import subwords
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.subwords import SubwordEncoder, load_vocabulary
from tillwatch.llm.words import ALPHANUMERIC, NON_BLANK, build_shingle_sets, split_words

TEXT_FRAGMENTS = [
    *"aAb é\n\t\r.'s1\x00\x1c\x85  　漢😀",
    "abcdefgh",
    "  ",
    "'ll",
    "<|endoftext|>",
]
batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def column(texts: list[str]) -> pa.Array:
    """A slice of a longer column, as a task gets it."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@deterministic_settings
@given(
    batches,
    st.sampled_from(
        [(NON_BLANK, NON_WHITESPACE_PATTERN), (ALPHANUMERIC, ALPHANUMERIC_PATTERN)]
    ),
)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts, kind):
    hashes = split_words(column(texts), kind[0]).hashes()
    words = [words_of(text, kind[1]) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@deterministic_settings
@given(batches, st.integers(1, 5))
def test_shingle_sets_overlap_as_their_words_do(texts, width):
    sets = build_shingle_sets(column(texts), NON_BLANK, width)
    plain = [build_shingle_set(text, width) for text in texts]
    assert sets.sizes.tolist() == list(map(len, plain))
    for row in np.flatnonzero(sets.sizes):
        assert sets.overlaps(sets[row]).tolist() == [
            len(plain[row] & other) for other in plain
        ]


@deterministic_settings
@given(st.lists(st.lists(st.integers(-3, 3), max_size=6), min_size=1, max_size=5))
def test_ragged_rows_are_counted_summed_and_joined(rows):
    ragged = Ragged.from_lists(pa.array(rows, pa.list_(pa.int64())))
    assert ragged.sums().tolist() == list(map(sum, rows))
    assert Ragged.side_by_side([ragged] * 2).to_lists().to_pylist() == [
        row * 2 for row in rows
    ]
    distinct, counts = ragged.counted()
    expected = [pair for row in rows for pair in sorted(Counter(row).items())]
    assert list(zip(distinct.values, counts)) == expected


@pytest.fixture(scope="module")
def encoder(vocabulary) -> SubwordEncoder:
    return SubwordEncoder(vocabulary)


@deterministic_settings
@given(texts=batches)
def test_remembered_words_give_the_tokenizers_own_ids(encoder, encode, texts):
    assert encoder.encode(column(texts)).to_lists().to_pylist() == list(
        map(encode, texts)
    )


def test_every_early_character_is_cut_as_the_tokenizer_cuts_it(encoder, encode):
    texts = [
        f"{c}, a{c}b {c}'s\n{c}a\n\na{c}. {c}{c}!? \nb {c}"
        for c in map(chr, range(0x530))
    ]
    assert encoder.encode(column(texts)).to_lists().to_pylist() == list(
        map(encode, texts)
    )


def test_a_full_memory_is_cleared_without_changing_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 100)
    for text in EDGE_CASE_TEXTS.values():
        assert encoder.encode(column([text or ""]))[0].tolist() == encode(text)


def test_a_tokenizer_that_rewrites_its_text_is_refused():
    with pytest.raises(InputError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
