"""Convert raw documents into packed training sequences using the `tillwatch.llm` operators.

Each stage takes a session, the output of the previous stage, and the data directory containing
`labels` and `benchmark`. All stages but the last preserve their input columns. Edge cases are
handled as documented in `tillwatch.llm`; null and empty texts pass every filter.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jaccard import drop_near_duplicates
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillwatch.llm.subwords import load_vocabulary
from tillwatch.llm.toxicity import drop_toxic, fit_toxicity_from_flags
from tillwatch.queries.inputs import table
from tillwatch.session import build_session, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity_from_flags(docs, table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and any documents this empties.

    If either line is shorter than ten characters, an exact match is required.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles.

    Items of three or four words are matched as phrases; shorter items must match the whole text.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with token IDs and position in a 1,024-token sequence."""
    return pack_pieces(split_into_pieces(docs, load_vocabulary()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
