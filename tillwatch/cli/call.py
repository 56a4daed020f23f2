"""CLI command definition and execution context."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import build_session
from tillwatch.settings import Settings
from tillwatch.sources.tables import load_available_tables, load_table


class CommandContext(NamedTuple):
    """Parsed arguments and settings for a single command invocation."""

    args: argparse.Namespace
    settings: Settings

    @property
    def spark(self) -> SparkSession:
        """The active SparkSession, created lazily if none exists."""
        return SparkSession.getActiveSession() or build_session()

    def tables(self, *names: str) -> list[DataFrame]:
        """Load the input tables for the given required options."""
        return [
            load_table(self.spark, getattr(self.args, name), name) for name in names
        ]

    def paths(self, *names: str) -> dict[str, str]:
        """Map option names to their paths, omitting unset options."""
        return {
            name: getattr(self.args, name) for name in names if getattr(self.args, name)
        }

    def model_folder(self) -> str:
        """Return the `--model` directory, defaulting to `<output>/model`."""
        return self.args.model or f"{self.args.output}/model"

    def history(self) -> tuple[DataFrame, DataFrame | None]:
        """Load transactions and accounts, returning None for accounts if unavailable."""
        accounts_df = load_available_tables(self.spark, self.paths("accounts")).get(
            "accounts"
        )
        return *self.tables("transactions"), accounts_df


class Command(NamedTuple):
    """A job function with its required and optional CLI options."""

    job: Callable[[CommandContext], Any]
    required: Sequence[str]
    optional: Sequence[str] = ()
