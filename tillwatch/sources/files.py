"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.errors import InputError


def count_matching_paths(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    return len(_glob_status(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return count_matching_paths(spark, pattern) > 0


def require_path(spark: SparkSession, pattern: str) -> None:
    """Raise `InputError` if nothing matches a path or glob pattern."""
    if not exists(spark, pattern):
        raise InputError(f"input not found: {pattern}")


def list_paths_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending order."""
    return (
        status.getPath().toString() for status in reversed(_glob_status(spark, pattern))
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def change_suffix(
    spark: SparkSession, pattern: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files matching the glob `pattern + old_suffix` to use `new_suffix` instead."""
    for path in list_paths_descending(spark, pattern + old_suffix):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if not fs.rename(
            hadoop_path,
            _get_filesystem_and_path(spark, path.removesuffix(old_suffix) + new_suffix)[
                1
            ],
        ):
            raise OSError(f"cannot rename {path}")


def write_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Write a string or an iterable of chunks to a new file; fail if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for chunks in batched([text] if isinstance(text, str) else text, 10_000):
            stream.write("".join(chunks).encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file; fail if it exists."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def iter_nested_json(entries: Iterable[tuple[Sequence[str], Any]]) -> Iterator[str]:
    """Yield nested JSON in chunks from (key path, value) pairs, which must be grouped by path."""
    key_stack: list[str] = []
    separator = ""
    yield "{"
    for (*parents, name), value in entries:
        while key_stack != parents[: len(key_stack)]:
            yield f"\n{'  ' * len(key_stack)}}}"
            key_stack.pop()
        for key in parents[len(key_stack) :]:
            key_stack.append(key)
            yield f"{separator}\n{'  ' * len(key_stack)}{json.dumps(key)}: {{"
            separator = ""
        member = json.dumps({name: value}, ensure_ascii=False)[1:-1]
        yield f"{separator}\n{'  ' * (len(key_stack) + 1)}{member}"
        separator = ","
    yield "".join(
        f"\n{'  ' * depth}}}" for depth in range(len(key_stack), -1, -1)
    ) + "\n"


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # The fully qualified name takes one JVM call, whereas dotted access takes one per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
