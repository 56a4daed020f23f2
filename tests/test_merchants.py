"""Test merchant validation, fuzzy matching and clustering. All merchant names are fictional."""

import random

import pytest

from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows
from tests.making import make_transaction, make_transactions_df
from tillwatch.operators import spellings
from tillwatch.queries import merchants as queries

COMPANY_LINES = [
    "Corner Shop",
    " CORNER SHOP\t",
    "Corner Shop",
    "",
    "Fraud_Watch",
    "Café Zwölf",
    "Mill & Bake",
]


def make_merchant_transactions(spark, names):
    rows = [
        make_transaction(str(n), merchant=name, is_fraud=n % 2)
        for n, name in enumerate(names)
    ]
    return make_transactions_df(spark, rows)


def clean_name(name: str) -> str:
    return "".join(char if char.isalnum() else " " for char in name.lower()).strip()


def generate_misspellings(seed: int) -> tuple[list[str], list[str]]:
    """Return names of varying lengths and variants of them with up to four random edits."""
    rng = random.Random(seed)
    alphabet = "abcé\N{GRINNING FACE}"
    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 5, 6, 7, 11, 12, 17, 20, 28)
    ]
    variants = []
    for name in originals * 15:
        for _ in range(rng.randrange(5)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        variants.append(name)
    return originals, variants


def test_spot_check_is_subset_of_full_check(spark, data_dir):
    sample = set(queries.merchant_spot_check(spark, data_dir).collect())
    assert len(sample) == 3
    assert sample <= set(queries.merchant_check(spark, data_dir).collect())


def test_clusters_match_brute_force_pairwise_comparison(spark):
    names = generate_misspellings(2)[1] + ["x" * length for length in range(4, 16)]
    clusters = {name: {name} for name in names if name}
    for name in clusters:
        for other in clusters:
            is_candidate = len(name) >= 7 and len(name) - len(other) in (0, 1)
            if is_candidate and edit_distance(name, other) == 1:
                merged = clusters[name] | clusters[other]
                clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for name, members in clusters.items():
        labels = [n % 2 for n, other in enumerate(names) if other in members]
        expected.append((name, min(members), len(members), len(labels), sum(labels)))
    assert_same_rows(
        spellings.cluster_spellings(
            make_merchant_transactions(spark, [*names, None, " "])
        ),
        expected,
    )
