"""Tests for the WARC format, revisit records and capture assembly. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from pyspark.sql import functions as F

from tests.llm.corpora import index_by_id
from tillwatch.llm.captures import assemble_captures, capture_records
from tillwatch.llm.warc import read_warc, write_warc
from tillwatch.operators.core.frames import create_local_dataframe

FETCH_SCHEMA = (
    "fetch_id long, url string, date string, request_head string, response_head string, "
    "payload binary, metadata string"
)
OK_RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nServer: test"


def make_fetch(
    fetch_id: int | None, payload: bytes | None, url: str | None = "http://example.org/"
):
    return (
        fetch_id,
        url,
        "2025-01-01T00:00:00Z",
        "GET / HTTP/1.1",
        OK_RESPONSE_HEAD,
        payload,
        f"n: {fetch_id}",
    )


def members(path: Path) -> list[bytes]:
    remaining, gzip_members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return gzip_members


def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, folder):
    warc_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\xff\x1f\x8b"
    payloads = {
        5: b"same",
        3: b"same",
        9: b"same",
        1: None,
        2: b"",
        4: warc_like_payload,
        6: b"z" * 2**24,
    }
    rows = [make_fetch(fetch_id, payload) for fetch_id, payload in payloads.items()]
    rows += [
        rows[0],
        make_fetch(None, b"no id"),
        make_fetch(7, b"7", "http://a/\r\nWARC-Type: forged"),
    ]
    rows += [(8, None, None, None, None, b"8", "n: 8")]
    payloads |= {7: b"7", 8: b"8"}
    fetches = create_local_dataframe(spark, rows, FETCH_SCHEMA).withColumn(
        "digest", F.lit("clash")
    )
    write_warc(capture_records(fetches), folder, records_per_file=4)

    files = list(Path(folder).glob("*.warc.gz"))
    raw_records = [member for file in files for member in members(file) if member]
    assert len(raw_records) == 3 * len(payloads) <= 4 * len(files)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in raw_records
    )

    captures = index_by_id(assemble_captures(read_warc(spark, folder)), "capture_id")
    captures_by_fetch_id = {
        int(row.metadata[0].payload[3:]): row for row in captures.values()
    }
    assert captures_by_fetch_id.keys() == payloads.keys()
    for fetch_id, (_, _, response, [request], _) in captures_by_fetch_id.items():
        payload, first_fetch_id = payloads[fetch_id] or b"", {5: 3, 9: 3, 2: 1}.get(
            fetch_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert response.payload_digest == f"sha1:{digest}"
        original_id = first_fetch_id and captures_by_fetch_id[first_fetch_id].capture_id
        expected = (
            ("revisit", original_id, b"")
            if first_fetch_id
            else ("response", None, payload)
        )
        assert (response.type, response.refers_to, response.payload) == expected
        expected_heads = (
            ("", "") if fetch_id == 8 else ("GET / HTTP/1.1", OK_RESPONSE_HEAD)
        )
        assert (request.http_head, response.http_head) == expected_heads
    assert (
        captures_by_fetch_id[7].response.target_uri
        == "http://a/%0D%0AWARC-Type: forged"
    )


def test_small_payloads_can_be_exempt_from_revisits(spark):
    rows = [
        make_fetch(n, payload)
        for n, payload in enumerate([b"ab", b"ab", b"abc", b"abc"])
    ]
    records = capture_records(
        create_local_dataframe(spark, rows, FETCH_SCHEMA), min_revisit_bytes=3
    )
    assert records.where("type = 'revisit'").count() == 1


def test_reads_valid_records_from_third_party_and_corrupt_files(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To:\r\n"
        b"\t<b>\r\ncontent-length:  2\r\n\r\nhi\r\n\r\n"
    )
    # Synthetic files; all but the first two are deliberately corrupt.
    contents = {
        "plain": record * 2,
        "whole": gzip.compress(record * 2),
        "short": record + record[:-5],
        "cut": gzip.compress(record) + gzip.compress(record)[:30],
        "junk": record + b"<html>",
        "endless": record + record.replace(b"  2", b"9" * 30),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * len(contents)
    for row in rows:
        if row.position == 0 or row.file.endswith(("plain", "whole")):
            actual = (
                row.type,
                row.concurrent_to,
                row.http_head,
                row.payload,
                row.error,
            )
            assert actual == ("resource", ["<a>", "<b>"], None, b"hi", None)
        else:
            assert row.error and row.payload is None


def test_links_are_bidirectional_and_oversized_captures_are_split(
    spark, many_partitions
):
    hot_key_rows = [(f"crowd{n:03}", "metadata", ["busy"]) for n in range(300)]
    rows = [
        ("r1", "response", ["q1"]),
        ("q1", "request", None),
        ("m1", "metadata", ["q1"]),
        ("r2", "revisit", []),
        *[("q2", "request", ["r2"])] * 3,
        ("shared", "metadata", ["r2", "r1", None]),
        ("q3", "request", ["gone"]),
        ("m3", "metadata", ["gone"]),
        ("info", "warcinfo", []),
        (None, "request", ["r1"]),
        ("untyped", None, ["r1"]),
        ("busy", "resource", []),
        *hot_key_rows,
    ]
    records = create_local_dataframe(
        spark, rows, "record_id string, type string, concurrent_to array<string>"
    )
    records = records.withColumns(
        {name: F.lit(7) for name in ("capture_id", "part", "record")}
    )
    captures = assemble_captures(records, companions_per_row=50).collect()

    def get_record_ids(row) -> list:
        companion_ids = [record.record_id for record in row.requests + row.metadata]
        return [row.response and row.response.record_id, *companion_ids]

    assert {
        row.capture_id: get_record_ids(row)
        for row in captures
        if row.capture_id != "busy"
    } == {
        "r1": ["r1", "q1", "m1", "shared"],
        "r2": ["r2", "q2"],
        "gone": [None, "q3", "m3"],
    }
    parts = {
        row.part: get_record_ids(row) for row in captures if row.capture_id == "busy"
    }
    assert [parts[part][0] for part in range(6)] == ["busy", *[None] * 5]
    assert sorted(record_id for part in parts.values() for record_id in part[1:]) == [
        row[0] for row in hot_key_rows
    ]
    assert all(row.response.part == 7 for row in captures if row.response)


def test_empty_input_produces_no_captures(spark, folder):
    write_warc(capture_records(create_local_dataframe(spark, [], FETCH_SCHEMA)), folder)
    assert assemble_captures(read_warc(spark, folder)).collect() == []
