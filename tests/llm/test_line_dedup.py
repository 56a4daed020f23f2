"""Test line deduplication against brute-force pairwise edit distances."""

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, make_dirty_docs
from tillwatch.llm.line_dedup import (
    LineSettings,
    dedup_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from tillwatch.operators.core import joins

FOOTER = "Posted on page 1 of this journal"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_finds_earliest_matching_line_within_max_edits(
    spark, many_partitions, max_edits
):
    rng, min_chars = random.Random(max_edits), 5
    lines = {
        (doc_id, line_no): "".join(
            rng.choices("aab😀", k=rng.randint(3, 6 + 4 * max_edits))
        )
        for doc_id in range(40)
        for line_no in range(6)
    }
    expected = []
    for line_key, line in lines.items():
        earlier_keys = [key for key in lines if key < line_key]
        fuzzy_keys = [
            key for key in earlier_keys if min(len(line), len(lines[key])) >= min_chars
        ]
        matches = [key for key in earlier_keys if lines[key] == line]
        matches += [
            key for key in fuzzy_keys if edit_distance(line, lines[key]) <= max_edits
        ]
        if matches:
            expected.append(
                (*line_key, *matches[0], edit_distance(line, lines[matches[0]]))
            )
    assert {row[-1] for row in expected} == set(range(max_edits + 1))

    corpus = {
        n: "\n".join(lines[n, line_no] for line_no in range(6)) for n in range(40)
    }
    actual_df = find_repeated_lines(
        documents(spark, corpus), LineSettings(max_edits, min_chars)
    )
    assert_same_rows(
        actual_df.select("doc_id", "line_no", "earlier.*", "edits"), expected
    )


def test_removes_only_duplicate_lines(spark):
    corpus = {
        **EDGE_CASE_TEXTS,
        1: f"Yes\n\n{FOOTER}\nYes\n",
        2: f"Yet\n\n  {FOOTER.replace('1', '2')}\r\n{FOOTER.replace('1', '34')}",
        3: "x" * 35_000 + "y" + "x" * 35_000,
        4: FOOTER.replace("page", "pgae"),
    }
    actual = index_by_id(dedup_lines(make_dirty_docs(spark, corpus)))
    assert actual.keys() == corpus.keys()
    assert actual.pop(1)[1:] == (f"Yes\n\n{FOOTER}\n", 5, 1, [3])
    assert actual.pop(2)[1:] == (f"Yet\n\n{FOOTER.replace('1', '34')}", 4, 1, [2])
    assert actual.pop(3)[1:] == ("", 1, 1, [0])
    assert all(
        (row.text, row.n_removed) == (corpus[n] or "", 0) for n, row in actual.items()
    )


def test_lines_of_at_least_ten_characters_match_within_one_edit(spark):
    # The lines and their misspellings are synthetic test data.
    corpus = {1: "Yes, we are at home.\nRead more!\nChapter 1"}
    corpus[2] = "Yes we are at home.\nRead mare!\nChapter 2"
    actual = index_by_id(dedup_lines(documents(spark, corpus)))
    assert {n: row.text for n, row in actual.items()} == {1: corpus[1], 2: "Chapter 2"}


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    docs_df = make_dirty_docs(
        spark, {1: FOOTER, 2: f"\n{FOOTER}!\n", 3: f"own\n{FOOTER}", 4: None, 5: ""}
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = index_by_id(deduped_df)
    assert {n: row.text for n, row in actual.items()} == {
        1: FOOTER,
        3: "own",
        4: None,
        5: "",
    }
    assert all(row.tags == {"k": 1} for row in actual.values())


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, {})).collect() == []
