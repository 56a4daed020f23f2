"""Reading and writing web archives in the WARC format (ISO 28500).

A DataFrame of records has the columns in `HEADERS`, plus `concurrent_to` (a list of record IDs),
`http_head` (the HTTP start line and headers, null for other content) and `payload`.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import BATCH_BYTES, Columns, map_batches, map_tasks
from tillwatch.operators.core.frames import require_columns
from tillwatch.sources.files import change_suffix, require_path

# Maps column names to WARC header field names.
HEADERS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
RECORDS_PER_FILE = 30_000

_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MAX_BLOCK_BYTES = 2**31 - 1
_RAW_RECORD_COLUMNS = ("header", "http_head", "payload", "error")


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write `.warc.gz` files with one gzip member per record to `output_dir`, which must not exist.

    Null fields are omitted, a null payload is written as empty, and line breaks in a field are
    percent-encoded. Writes use Spark's output committer, so task retries do not create duplicates.
    """
    require_columns(
        records, [*HEADERS, "concurrent_to", "http_head", "payload"], "records"
    )
    http_head = F.concat(F.col("http_head").cast("binary"), F.lit(_BLANK_LINE))
    block = F.concat(
        F.coalesce(http_head, F.lit(b"")), F.coalesce("payload", F.lit(b""))
    )
    header = F.concat_ws(
        _LINE_END,
        F.lit("WARC/1.1"),
        *(
            _format_header_field(name, F.col(column))
            for column, name in HEADERS.items()
        ),
        F.transform(
            "concurrent_to",
            lambda record_id: _format_header_field(CONCURRENT_TO, record_id),
        ),
        _format_header_field("Content-Length", F.octet_length("block").cast("string")),
    )
    record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), "block", F.lit(_BLANK_LINE)
    )
    serialized = records.withColumn("block", block).select(record.alias("record"))

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "member": [
                _compress_gzip_member(record) for record in batch["record"].to_pylist()
            ]
        }

    members = map_batches(serialized, compress_batch, "member binary", "record")
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    change_suffix(records.sparkSession, f"{output_dir}/part-*", ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, each with its `file` and `position`.

    Each file is loaded by a single task and decompressed record by record. For a corrupt file, the
    records parsed so far are kept, followed by a row with only an `error` describing the failure.
    """
    require_path(spark, path)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                offset = 0
                for rows in _batch_records(_parse_records(content.as_py())):
                    locations = {
                        "file": [file] * len(rows),
                        "position": range(offset, offset + len(rows)),
                    }
                    yield locations | dict(zip(_RAW_RECORD_COLUMNS, zip(*rows)))
                    offset += len(rows)

    schema = "header string, http_head string, payload binary, error string"
    raw_records = map_tasks(
        files, parse_files, f"file string, position long, {schema}", "content"
    )
    return raw_records.select(
        "file",
        "position",
        *(
            F.get(_extract_header_values(name), 0).alias(column)
            for column, name in HEADERS.items()
        ),
        _extract_header_values(CONCURRENT_TO).alias("concurrent_to"),
        "http_head",
        "payload",
        "error",
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of `payload`, as it appears after `sha1:` in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_chunks, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def _format_header_field(name: str, value: Column) -> Column:
    escaped = F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(F.lit(f"{name}: "), escaped)


def _extract_header_values(name: str) -> Column:
    return F.regexp_extract_all("header", F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)"), 1)


def _compress_gzip_member(record: bytes) -> bytes:
    """Gzip a record, omitting the final zero byte that Spark's text writer adds as line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MB or more, so an empty gzip member is appended to provide the zero.
    """
    member = zlib.compress(record, level=3, wbits=31)
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def _parse_records(content: bytes) -> Iterator[tuple]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, None, None, str(error)


def _read_record(first_line: bytes, stream: BinaryIO) -> tuple:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    lines = [first_line]
    while (line := stream.readline()).strip():
        if line.startswith((b" ", b"\t")):
            line = lines.pop().rstrip() + b" " + line.lstrip()
        lines.append(line)
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH_RE.search(header)
    if not length_match or int(length_match[1]) > _MAX_BLOCK_BYTES:
        raise ValueError("a record has no usable Content-Length")
    http_head = None
    payload = stream.read(int(length_match[1]))
    if len(payload) < int(length_match[1]):
        raise ValueError("a record is cut short")
    if _HTTP_CONTENT_TYPE_RE.search(header):
        head_bytes, _, payload = payload.partition(_BLANK_LINE)
        http_head = head_bytes.decode(errors="replace")
    return header.decode(errors="replace"), http_head, payload, None


def _batch_records(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += sum(len(field) for field in record if field)
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
