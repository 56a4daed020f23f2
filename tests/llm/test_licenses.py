"""Test license scanning against a brute-force comparison of all blocks and templates."""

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
    words_of,
)
from tillwatch.errors import InputError
from tillwatch.llm import queries
from tillwatch.llm.license_notices import TEMPLATES
from tillwatch.llm.licenses import match_templates, scan_licenses

BSD_TEMPLATE = dict(TEMPLATES)["bsd"]


def brute_force_matches(corpus: dict, templates: list, min_percent: int) -> list[tuple]:
    stride = max(len(words_of(text, ALPHANUMERIC_PATTERN)) for _, text in templates)
    matches = []
    for doc_id, text in corpus.items():
        words = words_of(text, ALPHANUMERIC_PATTERN)
        for start in range(0, len(words), stride):
            block = build_shingle_set(
                " ".join(words[start : start + 2 * stride + 2]), 3
            )
            for index, (label, template_text) in enumerate(templates):
                template = build_shingle_set(template_text, 3, ALPHANUMERIC_PATTERN)
                if 100 * len(block & template) >= min_percent * len(template):
                    matches.append(
                        (
                            doc_id,
                            start,
                            index,
                            label,
                            len(block & template) / len(template),
                        )
                    )
    return matches


@pytest.mark.parametrize("min_percent", [35, 80])
def test_candidate_filters_keep_all_matching_blocks(spark, min_percent):
    templates = [
        ("a", generate_text(1, 22)),
        ("b", generate_text(1, 12) + " " + generate_text(2, 5)),
        ("c", generate_text(3, 7)),
    ]
    corpus = {
        n: f"{generate_text(n, n)} {replace_random_words(templates[n % 3][1], n, n % 4)} {generate_text(-n, 40 - n // 3)}"
        for n in range(4, 100)
    }
    expected = brute_force_matches(corpus, templates, min_percent)
    assert any(row[-1] == min_percent / 100 for row in expected)
    assert_same_rows(
        match_templates(documents(spark, corpus), templates, min_percent), expected
    )


def test_scan_reports_phrase_positions_and_template_labels(spark):
    corpus = {
        **EDGE_CASE_TEXTS,
        1: "MIT-License, mit license and the GNU General\nPublic LICENSE",
        2: f"{generate_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.",
        3: "/* "
        + BSD_TEMPLATE.replace(", ", ",\n * ").replace("are met", "are satisfied"),
        4: " and ".join(BSD_TEMPLATE.split()),
        5: "permit licenses, accc by, apache",
        6: "license",
    }
    actual = index_by_id(scan_licenses(make_dirty_docs(spark, corpus)))
    assert actual.keys() == corpus.keys()
    assert actual.pop(1)[1:] == (10, 3, 0, 6, "gpl,mit", "gpl,mit", 0.5)
    assert actual.pop(2)[1:] == (
        30_007,
        1,
        30_002,
        30_002,
        "cc-by",
        "cc-by,cc-by-nc",
        1.0,
    )
    assert actual.pop(3)[2:] == (0, None, None, "", "bsd", 18 / 19)
    for doc_id, row in actual.items():
        assert row.n_words == len(words_of(corpus[doc_id], ALPHANUMERIC_PATTERN))
        assert row[2:] == (0, None, None, "", "", 0)


def test_scan_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, {})).collect() == []
    with pytest.raises(InputError, match="3 or more words"):
        scan_licenses(documents(spark, {}), [("short", "two words")])


def test_license_mentions_match_sql(spark, data_dir):
    scanned_df = queries.license_scan(spark, data_dir).drop("labels", "score")
    assert_matches_sql(scanned_df, queries.LICENSE_MENTIONS_SQL, data_dir)
