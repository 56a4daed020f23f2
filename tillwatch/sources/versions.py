"""Immutable, versioned outputs with atomic commits.

Each write goes to a new numbered subfolder and is committed by adding a marker file. Readers use
the latest committed version, so a failed run leaves the previous output intact and partial writes
are never visible. Versions are never deleted. Each output supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillwatch.sources.files import exists, list_paths_descending, write_text

COMMIT_MARKER = "_FINISHED"

_VERSION_DIGITS = 9
_VERSION_GLOB = f"v{'[0-9]' * _VERSION_DIGITS}"


class Version(NamedTuple):
    """An output version, with a monotonically increasing number and a label for its content."""

    path: str
    number: int
    label: str

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse a version from its path."""
        number, _, label = path.rpartition("/")[2].partition("-")
        return cls(path, int(number.removeprefix("v")), label)


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Iterate over committed versions, newest first, checking commit markers lazily."""
    return (
        version
        for version in _iter_all_versions(spark, folder)
        if exists(spark, f"{version.path}/{COMMIT_MARKER}")
    )


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(iter_committed_versions(spark, folder), None)


def has_committed_version(spark: SparkSession, folder: str, label: str) -> bool:
    """Return whether a version with the given label has been committed."""
    return exists(
        spark, f"{folder}/{_VERSION_GLOB}{_label_suffix(label)}/{COMMIT_MARKER}"
    )


@contextmanager
def new_version(spark: SparkSession, folder: str, label: str = "") -> Iterator[str]:
    """Yield a new version path to write to, and commit it if the block exits without error."""
    number = (
        next((version.number for version in _iter_all_versions(spark, folder)), 0) + 1
    )
    path = f"{folder}/v{number:0{_VERSION_DIGITS}d}{_label_suffix(label)}"
    yield path
    write_text(spark, f"{path}/{COMMIT_MARKER}", "")


def _iter_all_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    return map(
        Version.at, list_paths_descending(spark, f"{folder}/{_VERSION_GLOB}{{,-*}}")
    )


def _label_suffix(label: str) -> str:
    if not re.fullmatch(r"[\w.-]*", label):
        raise ValueError(
            f"a label may hold letters, digits, '_', '.' and '-' only: {label!r}"
        )
    return f"-{label}" if label else ""
