"""Tests for I-Match: the lexicon's IDF range, fingerprint invariance and similarity after edits."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_docs,
)
from tillwatch.llm.__main__ import main
from tillwatch.llm.fingerprints import (
    FingerprintSettings,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tillwatch.operators.core.frames import create_local_dataframe

SETTINGS = FingerprintSettings(min_idf=1, max_idf=4.5)
RETAINED_WORD_COUNTS = (300, 285, 200, 100, 5)
BACKGROUND_CORPUS = {n: generate_text(n, 300) for n in range(200)}


@pytest.fixture(scope="module")
def prints(spark) -> dict:
    words = BACKGROUND_CORPUS[0].split()
    corpus = {
        **BACKGROUND_CORPUS,
        **EDGE_CASE_TEXTS,
        1000: BACKGROUND_CORPUS[0],
        1001: "one",
    }
    corpus[1002] = "ka, ONCEONLY; " + "\n".join(reversed(words * 2)).upper()
    for n, num_retained in product(range(10), RETAINED_WORD_COUNTS):
        corpus[100 * num_retained + n] = (
            f"{generate_text(n, num_retained)} {generate_text(900 + n, 300 - num_retained)}"
        )
    rows_by_id = index_by_id(
        fingerprint_documents(make_dirty_docs(spark, corpus), SETTINGS)
    )
    assert rows_by_id.keys() == corpus.keys()
    return {doc_id: row.fingerprint for doc_id, row in rows_by_id.items()}


def mean_similarity(spark, corpus: dict, *groups) -> list[float]:
    """Return the mean similarity of consecutive documents per ID group, using default settings."""
    rows_by_id = index_by_id(fingerprint_documents(documents(spark, corpus)))
    pairs = [
        (group_index, rows_by_id[left_id].fingerprint, rows_by_id[right_id].fingerprint)
        for group_index, group in enumerate(groups)
        for left_id, right_id in pairwise(group)
    ]
    pairs_df = create_local_dataframe(spark, pairs, "number int, a string, b string")
    means = pairs_df.groupBy("number").agg(
        F.avg(fingerprint_similarity(F.col("a"), F.col("b")))
    )
    return [mean for _, mean in sorted(means.collect())]


def test_lexicon_contains_terms_within_idf_range(spark):
    doc_freqs = Counter(
        word for text in BACKGROUND_CORPUS.values() for word in set(text.split())
    )
    terms = [
        (word,)
        for word, count in doc_freqs.items()
        if 1 <= math.log(201 / count) <= 4.5
    ]
    assert 100 < len(terms) < len(doc_freqs) / 2
    expected = create_local_dataframe(spark, terms, "word string").select(
        F.xxhash64("word")
    )
    assert_same_rows(
        build_lexicon(make_dirty_docs(spark, BACKGROUND_CORPUS | {-1: None}), SETTINGS),
        expected,
    )


def test_fingerprint_ignores_order_case_and_words_outside_idf_range(prints):
    assert prints[0] == prints[1000] == prints[1002]
    assert len(prints[0].split("-")) == 1 + SETTINGS.families * SETTINGS.halvings
    assert len({prints[n] for n in BACKGROUND_CORPUS}) == len(BACKGROUND_CORPUS)


def test_texts_with_too_few_terms_match_only_duplicates(prints):
    assert prints[-7] == prints[-6] != prints[-5]
    assert prints[-4] == prints[1001] != prints[-2]


@pytest.mark.parametrize("count", [100, 600], ids=["a third", "three quarters"])
def test_near_duplicates_stay_similar_when_frequent_in_corpus(spark, count):
    words = generate_text(500, 300).split()
    near_duplicates = {
        1000
        + n: " ".join(
            [*words[: n % 300], generate_text(1000 + n, 1), *words[n % 300 + 1 :]]
        )
        for n in range(count)
    }
    duplicate_score, unrelated_score = mean_similarity(
        spark, BACKGROUND_CORPUS | near_duplicates, near_duplicates, BACKGROUND_CORPUS
    )
    assert duplicate_score > 0.6 and unrelated_score < 0.02


def test_heavily_duplicated_text_is_similar_to_its_rewrite(spark):
    near_duplicates = {
        1000 + n: replace_random_words(generate_text(500, 300), n, 1)
        for n in range(100)
    }
    rewritten = {2000: f"{generate_text(500, 270)} {generate_text(501, 30)}"}
    assert (
        mean_similarity(
            spark, BACKGROUND_CORPUS | near_duplicates | rewritten, [1000, 2000]
        )[0]
        > 0.2
    )


def test_texts_with_too_few_terms_fall_back_to_all_words(spark):
    short_texts = {
        1000: "red green blue",
        1001: "Blue, GREEN; red!",
        1002: "up down left",
    }
    assert mean_similarity(
        spark, BACKGROUND_CORPUS | short_texts, [1000, 1001], [1000, 1002]
    ) == [1, 0]


def test_similarity_decreases_as_more_words_are_replaced(spark, prints):
    pairs = [(0, -4), (-7, -6), (-4, -2)]
    pairs += [
        (n, 100 * num_retained + n)
        for n, num_retained in product(range(10), RETAINED_WORD_COUNTS)
    ]
    pairs_df = create_local_dataframe(
        spark, [(prints[a], prints[b]) for a, b in pairs], "a string, b string"
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert similarities[:3] == [0, 1, 0]
    means = np.reshape(similarities[3:], (10, -1)).mean(axis=0)
    assert means[0] == 1 and (np.diff(means) < 0).all() and means[-1] < 0.02


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    actual = fingerprint_documents(documents(spark, {}))
    assert (actual.columns, actual.collect()) == (["doc_id", "fingerprint"], [])
    fingerprint_documents(documents(spark, {1: "a"})).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_cli_assigns_same_fingerprint_to_duplicates_in_standard_dataset(
    spark, data_dir, folder
):
    main(["fingerprints", f"--data={data_dir}", f"--output={folder}"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    actual = docs.join(spark.read.parquet(folder), "doc_id").toPandas()
    assert len(actual) == docs.count() > actual["text"].nunique()
    assert actual.groupby("text")["fingerprint"].nunique().max() == 1
