"""Small synthetic corpora and reference implementations of word tokenization and shingling."""

import random
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import create_local_dataframe

Corpus = Mapping[int, str | None]

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "row",
        "key",
        "line",
        "lines",
        "line_no",
        "removed",
        "remaining",
        "length",
    ),
    *(
        "grade",
        "toxic",
        "score",
        "labels",
        "component_id",
        "band",
        "item_id",
        "ids",
        "piece",
    ),
    *("fingerprint", "term", "offset", "a.b", "odd `name`"),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "é", "sha", "vo", "ñi", "dor", "pe", "wy")


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which short words repeat far more often than long ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS: Corpus = {
    -(2**63): "The Least Id",
    -7: None,
    -6: "",
    -5: " \t\r\n\x0b\x0c",
    -4: "one",
    -3: "ÄÖÜ İ ß 漢字 😀😀 nbsp em \x00nul\x1f unit",
    -2: "?! ... --",
    -1: "x" * 70_000,
    2**40: generate_text(-1, 40_000),
    2**63 - 1: "the greatest id\r\n",
}


def documents(spark: SparkSession, corpus: Corpus, id_col: str = "doc_id") -> DataFrame:
    """Create a DataFrame with one row per document."""
    return create_local_dataframe(spark, corpus.items(), f"{id_col} long, text string")


def make_dirty_docs(
    spark: SparkSession, corpus: Corpus, id_col: str = "doc_id"
) -> DataFrame:
    """Create documents with exact and null-text duplicates, null IDs and conflicting columns."""
    rows = list(corpus.items())
    rows += [*rows[::3], *((doc_id, None) for doc_id, _ in rows[::4])]
    rows += [(None, "no id"), (None, None)]
    df = create_local_dataframe(spark, rows, f"{id_col} long, text string").repartition(
        3
    )
    extra_cols = [
        F.lit(None).cast("int").alias(name)
        for name in CONFLICTING_COLUMNS
        if name != id_col
    ]
    return df.select(
        *extra_cols, "text", id_col, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def words_of(text: str | None, pattern: str = NON_WHITESPACE_PATTERN) -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def build_shingle_set(
    text: str | None, width: int, pattern: str = NON_WHITESPACE_PATTERN
) -> set[tuple]:
    """Return distinct word shingles: one for text under `width` words, none for empty text."""
    words = words_of(text, pattern)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by `id_col`, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
