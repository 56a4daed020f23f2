"""I-Match fingerprints with randomized lexicons, using only built-in Spark functions.

Based on Chowdhury et al. (2002) and Kolcz et al. (2004): a text is reduced to its sorted distinct
terms with mid-range inverse document frequency (IDF), which are then hashed. The hash is unaffected
by word order, case, and edits to very common or very rare words. Additional hashes over random
subsets of the lexicon tolerate edits to terms outside the subset. Each subset family repeatedly
halves the lexicon, so large subsets distinguish close near-duplicates while small subsets still
detect more distant ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.documents import quoted, materialize, select_texts
from tillwatch.operators.core.joins import join_with_size_check

_SEPARATOR = "-"


@dataclass(frozen=True)
class FingerprintSettings:
    """Settings for the lexicon's IDF range and the number of random subsets.

    IDF is ln(document count / document frequency). The defaults keep terms that occur in 0.01% to
    50% of documents, so words shared by a large cluster of near-duplicates stay in the lexicon.
    """

    min_idf: float = math.log(2)
    max_idf: float = math.log(10_000)
    families: int = 6
    halvings: int = 10
    min_terms: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.families * self.halvings <= 64:
            raise InputError("families times halvings must be from 1 to 64")


def build_lexicon(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Return each hashed `term` whose IDF over all documents is within the configured range."""
    texts = select_texts(docs)
    idf = F.log(F.lit(texts.count()) / F.col("count"))
    terms = texts.select(F.explode(_distinct_words("text")).alias("word"))
    doc_freqs = terms.groupBy(F.xxhash64("word").alias("term")).count()
    return materialize(
        doc_freqs.where(idf.between(settings.min_idf, settings.max_idf)).select("term")
    )


def fingerprint_documents(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Compute a `fingerprint` per `doc_id`, using a lexicon built from the same documents."""
    return fingerprint_texts(
        select_texts(docs), ["doc_id"], build_lexicon(docs, settings), settings
    )


def fingerprint_texts(
    df: DataFrame,
    key_cols: Sequence[str],
    lexicon: DataFrame,
    settings: FingerprintSettings = FingerprintSettings(),
) -> DataFrame:
    """Replace the `text` column with its `fingerprint`. `key_cols` must uniquely identify a row.

    A fingerprint is a dash-separated list of hexadecimal hashes: one for the full lexicon, then one
    per subset, left empty if the text has no term in that subset. If fewer than `min_terms` of a
    text's words are in the lexicon, all its distinct words are used as terms. A text with no words,
    such as a null or empty one, falls back to a single hash of the raw text.
    """
    other_cols = [
        quoted(name)
        for name in df.columns
        if name not in (*key_cols, "text", "fingerprint")
    ]
    df = df.withColumn("text", F.coalesce("text", F.lit("")))
    payload = F.struct(
        F.xxhash64("text").alias("verbatim"), F.struct(*other_cols).alias("of")
    )
    # One null sentinel row per text carries the other columns and preserves texts with no terms.
    word = F.explode(
        F.array_append(_distinct_words("text"), F.lit(None).cast("string"))
    )
    words = df.select(*key_cols, payload.alias("_rest"), "text").select(
        "*", word.alias("_word")
    )
    is_sentinel = F.col("_word").isNull()
    terms = words.select(
        *key_cols,
        F.when(is_sentinel, F.col("_rest")).alias("_rest"),
        F.when(~is_sentinel, F.xxhash64("_word")).alias("_term"),
    )
    lexicon_terms = lexicon.select(
        F.col("term").alias("_term"), F.lit(True).alias("_known")
    )
    terms_by_key = (
        join_with_size_check(terms, lexicon_terms, ["_term"], "left")
        .groupBy(*key_cols)
        .agg(
            F.first("_rest", ignorenulls=True).alias("_rest"),
            F.collect_list(F.when(F.col("_known"), F.col("_term"))).alias("_inside"),
            F.collect_list(F.when(F.col("_known").isNull(), F.col("_term"))).alias(
                "_outside"
            ),
        )
    )
    has_min_terms = F.size("_inside") >= settings.min_terms
    selected_terms = F.when(has_min_terms, F.col("_inside")).otherwise(
        F.concat("_inside", "_outside")
    )
    terms_by_key = terms_by_key.withColumn("_terms", F.sort_array(selected_terms))
    fingerprint = F.when(
        F.size("_terms") > 0,
        F.array_join(_fingerprint_hashes(F.col("_terms"), settings), _SEPARATOR),
    ).otherwise(F.hex("_rest.verbatim"))
    return terms_by_key.select(
        *key_cols, "_rest.of.*", fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring those empty in both; 1 for equal texts."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x.eqNullSafe(y)),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _distinct_words(text_col: str) -> Column:
    return F.array_remove(
        F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


def _fingerprint_hashes(terms: Column, settings: FingerprintSettings) -> Column:
    """Return the hash of all sorted terms, followed by one hash per lexicon subset.

    Terms are already hashes, so each bit gives an unbiased split for one halving of one family.
    """

    def halve_subsets(subsets: Column, level: Column) -> Column:
        def halve_subset(subset: Column, family: Column) -> Column:
            bit_index = (level * settings.families + family) % 64
            return F.filter(subset, lambda term: F.getbit(term, bit_index) == 0)

        return F.transform(subsets, halve_subset)

    def hash_subset(subset: Column) -> Column:
        short_hash = F.hex(F.shiftrightunsigned(F.xxhash64(subset), 32))
        return F.when(F.size(subset) > 0, short_hash).otherwise("")

    def make_state(subsets: Column, hashes: Column) -> Column:
        return F.struct(subsets.alias("subsets"), hashes.alias("hashes"))

    def update_state(acc: Column, level: Column) -> Column:
        hashes = F.concat(acc["hashes"], F.transform(acc["subsets"], hash_subset))
        return make_state(halve_subsets(acc["subsets"], level), hashes)

    initial_subsets = halve_subsets(F.array_repeat(terms, settings.families), F.lit(0))
    initial_state = make_state(initial_subsets, F.array(F.hex(F.xxhash64(terms))))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(settings.halvings)), initial_state, update_state
    )["hashes"]
