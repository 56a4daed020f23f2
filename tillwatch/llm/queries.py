"""Predefined jobs over a data directory with `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import flag_contamination
from tillwatch.llm.fingerprints import fingerprint_documents
from tillwatch.llm.jaccard import jaccard_components
from tillwatch.llm.language_model import held_out_tenth, score_corpus
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.packing import split_into_pieces, pack_pieces
from tillwatch.llm.parity import Similarity
from tillwatch.llm.quality import fit_quality, ratings_from_labels, score_quality
from tillwatch.llm.subwords import load_vocabulary
from tillwatch.llm.toxicity import fit_toxicity_from_flags, score_toxicity
from tillwatch.operators.core.frames import repartition_if_small
from tillwatch.queries.inputs import table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license mentions and license notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


LICENSE_MENTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM ahead JOIN (VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
                            ('cc by', 'cc-by'), ('mit license', 'mit')) AS phrases(phrase, label)
        ON starts_with(run || ' ', phrase || ' ')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with attention-based and count-based language models, using a 10% holdout."""
    return score_corpus(
        _read_documents(spark, data_dir), load_vocabulary(), held_out_tenth()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity and rejection flag."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity_from_flags(docs, table(spark, data_dir, "labels"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking texts with 3-word shingle Jaccard similarity >= 90%."""
    similarity = Similarity(shingle_words=3, min_percent=90)
    return jaccard_components(_read_documents(spark, data_dir), similarity)


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n + b.n - common)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM split
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n AS n_shingles, min(node) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected quality grade and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    ratings = ratings_from_labels(table(spark, data_dir, "labels"))
    return score_quality(docs, fit_quality(docs, ratings))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint."""
    return fingerprint_documents(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's 5-word shingles.

    Items of three or four words are matched as phrases; shorter items must match the entire text.
    """
    return flag_contamination(
        _read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sized AS (
    SELECT *, CASE WHEN len(words) IN (3, 4) THEN len(words) ELSE 5 END AS own_width FROM split
), placed AS (
    SELECT is_item, id, width, len(words) AS n, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM sized, (SELECT DISTINCT own_width AS width FROM sized WHERE is_item)
    WHERE NOT is_item OR width = own_width
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - width + 1, 1)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
       count(item_id) AS n_items, first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of any earlier line in the corpus.

    If either line is shorter than ten characters, only an exact match counts as a duplicate.
    """
    return dedup_lines(table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = split_into_pieces(_read_documents(spark, data_dir), load_vocabulary())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
