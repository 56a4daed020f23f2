"""Tests for the MinHash containment search against a brute-force all-pairs comparison."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    ALPHANUMERIC_PATTERN,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    build_shingle_set,
    make_dirty_docs,
)
from tillwatch.llm import queries
from tillwatch.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)

BENCHMARK_ITEMS = {
    n: generate_text(1000 + n, size)
    for n, size in enumerate((5, 6, 9, 14, 20, 21, 29, 54, 70, 300))
}


@pytest.mark.parametrize(
    "settings", [SearchSettings(), SearchSettings(3, 30, block_bytes=2000)]
)
def test_finds_all_contained_items_regardless_of_document_length(spark, settings):
    items = {
        **BENCHMARK_ITEMS,
        20: BENCHMARK_ITEMS[4],
        21: None,
        22: "?!",
        23: "One",
        24: BENCHMARK_ITEMS[9][:400],
    }
    corpus = {
        n: f"{generate_text(n, 7 * n)} {replace_random_words(BENCHMARK_ITEMS[n % 10], n, n // 10 % 4).title()}. {generate_text(-n, n)}"
        for n in range(120)
    }
    item_words = BENCHMARK_ITEMS[8].split()
    corpus[200] = (
        f"{' '.join(item_words[:30])} {generate_text(5, 9000)} {' '.join(item_words[30:])}"
    )
    corpus[201] = (
        f"{EDGE_CASE_TEXTS[2**40]} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[3].replace(' ', ', ')}"
    )
    corpus |= EDGE_CASE_TEXTS

    def get_shingles(text: str | None) -> set:
        return build_shingle_set(
            (text or "").lower(), settings.shingle_words, ALPHANUMERIC_PATTERN
        )

    item_shingles, doc_shingles = (
        {n: get_shingles(text) for n, text in texts.items()}
        for texts in (items, corpus)
    )
    expected = [
        (doc_id, item_id, len(shingles & doc_shingles[doc_id]) / len(shingles))
        for doc_id in corpus
        for item_id, shingles in item_shingles.items()
        if shingles
        and 100 * len(shingles & doc_shingles[doc_id])
        >= settings.min_percent * len(shingles)
    ]
    assert {(200, 8), (201, 0), (201, 3), (-4, 23)} < {row[:2] for row in expected}
    assert len(expected) > 40
    actual = find_leaks(
        make_dirty_docs(spark, corpus),
        make_dirty_docs(spark, items, "item_id"),
        settings,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "settings", [SearchSettings(13), SearchSettings(min_phrase_words=2)]
)
def test_items_shorter_than_a_shingle_match_as_phrases(spark, settings):
    words = [f"word{n}" for n in range(8)]
    items = {size: " ".join(words[:size]) for size in (0, 1, 2, 4, 5, 8)}
    corpus = {
        prefix_len: f"{generate_text(prefix_len, 3000)} {', '.join(words[:prefix_len])}. End"
        for prefix_len in range(9)
    }
    corpus |= {9: " ".join(reversed(words)), **EDGE_CASE_TEXTS}
    expected = [
        (prefix_len, size, 1.0)
        for prefix_len in range(9)
        for size in items
        if settings.min_phrase_words <= size <= prefix_len
    ]
    actual = find_leaks(
        make_dirty_docs(spark, corpus),
        make_dirty_docs(spark, items, "item_id"),
        settings,
    )
    assert_same_rows(actual, expected)


def test_three_and_four_word_items_match_by_default_and_in_sql(spark, tmp_path):
    items = {
        1: "red",
        2: "red fox",
        3: "Old grey wolf",
        4: "big brown bear cub",
        5: BENCHMARK_ITEMS[3],
    }
    corpus = {
        n: f"{generate_text(n, 50)} {item.upper()}, {generate_text(-n, 50)}"
        for n, item in items.items()
    }
    corpus |= {
        6: "Red fox!",
        7: "old grey wolf",
        8: "a big brown bear and its cub",
        9: None,
    }
    corpus |= {10: "old grey", 11: f"{items[4]}; {items[3]}"}
    docs = documents(spark, corpus)
    benchmark = documents(spark, items, "item_id")
    assert index_by_id(drop_contaminated(docs, benchmark)).keys() == {1, 2, 8, 9, 10}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    actual = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(actual, queries.BENCHMARK_CONTAMINATION_SQL, str(tmp_path))


def test_documents_are_flagged_by_highest_containment_and_dropped(spark):
    items = documents(
        spark,
        {5: BENCHMARK_ITEMS[3], 4: BENCHMARK_ITEMS[3], 3: BENCHMARK_ITEMS[2]},
        "item_id",
    )
    eight_words = " ".join(BENCHMARK_ITEMS[2].split()[:8])
    docs = make_dirty_docs(
        spark,
        {1: f"{BENCHMARK_ITEMS[3]} {eight_words}", 2: eight_words, 3: "clean", 4: None},
    )
    expected = [(1, True, 1.0, 3, 4), (2, True, 0.8, 1, 3)]
    expected += [(n, False, 0.0, 0, None) for n in (3, 4)]
    assert_same_rows(flag_contamination(docs, items), expected)
    filtered_df = drop_contaminated(docs, items)
    assert (filtered_df.columns, index_by_id(filtered_df).keys()) == (
        docs.columns,
        {3, 4},
    )


def test_handles_empty_corpus_or_benchmark(spark):
    empty, non_empty = ({}, {1: BENCHMARK_ITEMS[4]})
    for corpus, items in ((empty, non_empty), (non_empty, empty)):
        actual = flag_contamination(
            documents(spark, corpus), documents(spark, items, "item_id")
        )
        assert [row.contaminated for row in actual.collect()] == [False] * len(corpus)


def test_contamination_matches_sql_on_standard_dataset(spark, larger_data_dir):
    actual = queries.benchmark_contamination(spark, larger_data_dir)
    assert_matches_sql(actual, queries.BENCHMARK_CONTAMINATION_SQL, larger_data_dir)
