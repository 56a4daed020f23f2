"""Fuzzy matching of merchant names against company names and each other, by edit distance.

Both searches generate blocking keys such that every similar pair shares at least one, then find
candidates with an equi-join or a grouping. Neither produces false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.functions.numeric import is_one
from tillwatch.operators.core.components import find_connected_components
from tillwatch.operators.core.frames import with_pushdown_barrier
from tillwatch.operators.core.joins import join_aggregate
from tillwatch.operators.merchants import listed_names, with_merchant_name
from tillwatch.session import checkpoint_dataframe
from tillwatch.settings import MerchantSettings

# At this length, names one edit apart have a similarity of at least 85%.
MIN_LINKED_LENGTH = 7


def find_fuzzy_matches(
    transactions: DataFrame,
    companies: DataFrame,
    settings: MerchantSettings = MerchantSettings(),
) -> DataFrame:
    """Match unlisted merchant names to company names that meet the minimum edit similarity.

    A company name that allows k edits is split into k + 1 segments. By the pigeonhole principle,
    any match contains at least one segment unchanged, shifted by at most k positions.
    """
    min_similarity = settings.min_similarity
    max_edit_pct = 100 - settings.min_similarity
    segment_length = _get_segment_length(min_similarity)
    company_names = listed_names(companies).select("merchant_name")
    company = F.col("company_name")
    merchant = F.col("merchant_name")
    company_segments = (
        company_names.toDF("company_name")
        .withColumn(
            "reach",
            F.floor(F.length(company) * max_edit_pct / min_similarity).cast("int"),
        )
        .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("reach"))))
        .withColumn("from", 1 + segment_length * F.col("nth"))
        .withColumn("piece", F.substring(company, F.col("from"), segment_length))
    )
    merchant_ngrams = (
        _count_by_merchant_name(transactions)
        .join(company_names, "merchant_name", "left_anti")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(merchant))))
        .withColumn("piece", F.substring(merchant, F.col("at"), segment_length))
    )
    edits = F.col("edits")
    max_length = F.greatest(F.length(merchant), F.length(company))
    candidate_pairs = (
        merchant_ngrams.join(company_segments, "piece")
        .where(F.abs(F.col("at") - F.col("from")) <= F.col("reach"))
        .where(F.abs(F.length(merchant) - F.length(company)) <= F.col("reach"))
        .select(merchant, company, "reach", "transactions")
        .distinct()
    )
    bounded_distance = F.call_function("levenshtein", merchant, company, F.col("reach"))
    return (
        with_pushdown_barrier(candidate_pairs, "edits", bounded_distance)
        .where((edits >= 0) & (100 * edits <= max_edit_pct * max_length))
        .withColumn("similarity", 100 * (1 - edits / max_length))
        .select(merchant, company, edits, "similarity", "transactions")
    )


def cluster_spellings(transactions: DataFrame) -> DataFrame:
    """Cluster merchant names transitively connected by single edits, and add cluster totals."""
    # Checkpoint so the non-deterministic node IDs stay stable.
    with_ids = _count_by_merchant_name(transactions).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = checkpoint_dataframe(with_ids)
    components = find_connected_components(_build_single_edit_edges(nodes))
    clustered = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = clustered.groupBy("root").agg(
        F.min("merchant_name").alias("cluster_name"),
        F.count("*").alias("cluster_names"),
        F.sum("transactions").alias("cluster_transactions"),
        F.sum("fraud_rows").alias("cluster_fraud_rows"),
    )
    return join_aggregate(
        clustered.select("root", "merchant_name"), clusters, ["root"]
    ).drop("root")


def _count_by_merchant_name(transactions: DataFrame) -> DataFrame:
    return (
        with_merchant_name(transactions)
        .groupBy("merchant_name")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_one("is_fraud")).alias("fraud_rows"),
        )
    )


def _get_segment_length(min_similarity: int) -> int:
    """Return the largest segment length at which any name allowing k edits has k + 1 segments."""
    if not 50 < min_similarity < 100:
        raise InputError("lookalikes need a least similarity above 50 and below 100")
    max_edits = {
        length: length * (100 - min_similarity) // min_similarity
        for length in range(1, 2 * min_similarity)
    }
    return min(length // (edits + 1) for length, edits in max_edits.items() if edits)


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build graph edges that connect all names one edit apart.

    A pattern is a name with a wildcard substituted for one character or inserted between two.
    Names are one edit apart if and only if they share a pattern, so linking each to the pattern's
    minimum node ID connects them without enumerating pairs. A pattern matches at most one name
    per possible wildcard value, so its window partition is small.
    """
    name = F.col("merchant_name")
    position = F.col("at")
    replaced_chars = F.col("covered")
    patterns = (
        nodes.withColumn("covered", F.explode(F.lit([0, 1])))
        .where(F.length(name) + 1 - replaced_chars >= MIN_LINKED_LENGTH)
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(name) - replaced_chars))
        )
        .select(
            "node",
            *_fingerprint(
                F.left(name, position), F.substr(name, position + replaced_chars + 1)
            )
        )
    )
    min_node = F.min("node").over(Window.partitionBy("high_bits", "low_bits"))
    return patterns.select("node", min_node.alias("root")).where(
        F.col("root") < F.col("node")
    )


def _fingerprint(prefix: Column, suffix: Column) -> list[Column]:
    """Hash a pattern to 128 bits to avoid shuffling a long name once per character."""
    return [
        F.xxhash64(prefix, F.lit(0), suffix).alias("high_bits"),
        F.xxhash64(suffix, F.lit(1), prefix).alias("low_bits"),
    ]
