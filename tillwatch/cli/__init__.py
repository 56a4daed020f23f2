"""Run a fraud analytics job.

An input is a path ending in .parquet, .csv or (for accounts and evaluations) .json, or the output
directory of another job. The job's report and output path are printed as JSON.
"""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from tillwatch.cli.batch import BATCH_COMMANDS
from tillwatch.cli.call import CommandContext
from tillwatch.cli.queries import QUERY_COMMANDS
from tillwatch.cli.streams import STREAM_COMMANDS
from tillwatch.errors import TillwatchError
from tillwatch.settings import Settings
from tillwatch.sources.outputs import Output

COMMANDS = BATCH_COMMANDS | STREAM_COMMANDS | QUERY_COMMANDS


def _config_flag(override: str, help_text: str) -> dict:
    """Return argparse kwargs for a flag that is shorthand for a `--set` override."""
    return {
        "action": "append_const",
        "dest": "set",
        "const": override,
        "help": help_text,
    }


_OPTIONS = {
    "output": {"help": "folder for the results"},
    "transactions": {"help": "card transactions"},
    "accounts": {"help": "account records"},
    "companies": {
        "help": "known companies: a .txt file or a table with the column company"
    },
    "flags": {"help": "transactions with their rule flags"},
    "anomaly_scores": {"help": "results of the anomaly model"},
    "classifier_scores": {"help": "results of the classifier"},
    "assessment": {"help": "integrated risk assessment"},
    "evaluation": {"help": "output folder or JSON report of an evaluation"},
    "deliveries": {"help": "new and corrected transactions, with received_at"},
    "uploads": {"help": "raw account files, as upload_id, received_at and body"},
    "files": {"help": "raw CSV files, which may differ in layout"},
    "model": {
        "help": "folder of a saved model to use; by default a new one goes into the output"
    },
    "retrain": {
        "action": "store_true",
        "help": "fit anew even if a saved model exists",
    },
    "score_only": {
        "action": "store_true",
        "help": "apply the saved model even to labelled rows",
    },
    "name": {"help": "one merchant name to check"},
    "holdout_start": {"help": "first time that is held out"},
    "steps": {"nargs": "+", "help": "run only these"},
    "resume": {"action": "store_true", "help": "reuse the steps that have finished"},
    "detailed": _config_flag(
        "reports.detailed=true", "add the flag report's detailed sections"
    ),
    "curves": _config_flag(
        "reports.curves=true", "also store the precision-recall curves"
    ),
    "feed": {"help": "folder in which Parquet files land"},
    "feeds": {
        "nargs": 3,
        "help": "landing folders of flags, anomaly scores and classifier scores",
    },
    "anomaly_model": {"help": "folder of the saved anomaly model"},
    "classifier_model": {"help": "folder of the saved classifier"},
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "query": {"help": "name of a ready-made query, as the command queries lists them"},
    "data": {"help": "folder that holds the standard tables"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        settings = Settings().changed(args.set or [])
        result = COMMANDS[args.command].job(CommandContext(args, settings))
    except TillwatchError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Output):
        result = {"output": result.path, "report": result.report()}
    print(json.dumps(result, indent=2, ensure_ascii=False))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*required, *optional):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option in required, **_OPTIONS[option]
            )
        subparser.add_argument(
            "--set",
            action="append",
            metavar="GROUP.NAME=VALUE",
            help="change a setting, such as rules.max_amount=2000",
        )
    return parser
