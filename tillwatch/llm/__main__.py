"""Run one corpus operator over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import queries
from tillwatch.session import build_session

JOBS = {
    "licenses": queries.license_scan,
    "language-model": queries.language_model_scores,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "near-duplicates": queries.near_duplicate_classes,
    "fingerprints": queries.document_fingerprints,
    "contamination": queries.benchmark_contamination,
    "lines": queries.deduplicated_lines,
    "packing": queries.packing_plan,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tillwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
