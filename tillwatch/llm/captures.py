"""Convert fetches to WARC records, and group WARC records into one row per capture.

A capture is a response, revisit or resource record plus its companion request and metadata records.
These can appear in any order and in any file, and are linked only by `WARC-Concurrent-To`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import deduplicate_by_key, quoted, materialize
from tillwatch.llm.warc import HEADERS, payload_digest
from tillwatch.operators.core.frames import with_pushdown_barrier, require_columns
from tillwatch.operators.core.joins import join_with_size_check, join_aggregate

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FETCH_COLUMNS = (
    "fetch_id",
    "url",
    "date",
    "request_head",
    "response_head",
    "payload",
    "metadata",
)
COMPANIONS_PER_ROW = 100

# A metadata record may reference the request, which in turn links to the response.
_MAX_HOPS = 2


def capture_records(fetches: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Build a request, a response and a metadata record for each fetch, ready for `write_warc`.

    `fetches` must have `FETCH_COLUMNS`; `date` is an ISO string and `metadata` holds `name: value`
    lines. Identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the
    smallest `fetch_id` is stored, and the others become revisit records that refer to it. Null
    headers, payloads and metadata are treated as empty. Rows are deduplicated by `fetch_id`, and
    those with a null id are dropped.
    """
    require_columns(fetches, FETCH_COLUMNS, "fetches")
    fetches = deduplicate_by_key(fetches.select(*FETCH_COLUMNS), "fetch_id", "payload")
    fetches = fetches.fillna("", ["request_head", "response_head", "metadata"])
    fetches = fetches.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    fetches = with_pushdown_barrier(fetches, "digest", payload_digest(F.col("payload")))
    fetches = fetches.withColumn("response_id", _record_id("response"))
    originals = (
        fetches.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min_by("response_id", "fetch_id").alias("original_id"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    response_fields = {
        "record_id": F.col("response_id"),
        "payload_digest": F.concat(F.lit("sha1:"), "digest"),
        "content_type": F.lit("application/http; msgtype=response"),
        "http_head": F.col("response_head"),
    }
    revisit = _build_record(
        "revisit",
        **response_fields,
        refers_to=F.col("original_id"),
        profile=F.lit(REVISIT_PROFILE),
    )
    response = _build_record("response", **response_fields, payload=F.col("payload"))
    records = F.array(
        _build_companion_record(
            "request",
            "application/http; msgtype=request",
            http_head=F.col("request_head"),
        ),
        F.when(F.col("original_id") != F.col("response_id"), revisit).otherwise(
            response
        ),
        _build_companion_record(
            "metadata",
            "application/warc-fields",
            payload=F.col("metadata").cast("binary"),
        ),
    )
    return join_with_size_check(
        fetches, materialize(originals), ["digest"], "left"
    ).select(F.inline(records))


def assemble_captures(
    records: DataFrame, companions_per_row: int = COMPANIONS_PER_ROW
) -> DataFrame:
    """Return one nested row per capture: `capture_id`, `part`, `response`, `requests`, `metadata`.

    Each record is nested with all its columns; only `record_id`, `type` and `concurrent_to` are
    required. Links are followed in both directions, for up to two hops. A record linked to several
    responses is assigned to the nearest, with ties broken by the smallest id. Records whose
    response is missing form a capture with a null `response`. Records of other types or with a
    null id are dropped, and the rest are deduplicated by id.

    A capture with more than `companions_per_row` request and metadata records is split across rows
    numbered by `part`, with the response in part 0. Responses are shuffled only once.
    """
    require_columns(records, ["record_id", "type", "concurrent_to"], "records")
    supported_records = records.where(
        F.col("type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
    )
    record_struct = F.struct(*map(quoted, records.columns)).alias("record")
    records = deduplicate_by_key(
        materialize(supported_records), "record_id", "type"
    ).select("record_id", record_struct)
    is_response = F.col("record.type").isin(*RESPONSE_TYPES)
    responses = records.where(is_response).withColumn("capture_id", F.col("record_id"))

    capture_id = F.coalesce(
        "capture_id", F.array_min("record.concurrent_to"), "record_id"
    )
    joined_companions = records.where(~is_response).join(
        _assign_capture_ids(responses, records), "record_id", "left"
    )
    companions = materialize(joined_companions.withColumn("capture_id", capture_id))
    oversized_captures = (
        companions.groupBy("capture_id")
        .count()
        .where(F.col("count") > companions_per_row)
    )
    salt = F.pmod(F.xxhash64("record_id"), F.ceil(F.col("count") / companions_per_row))
    salted_companions = join_with_size_check(
        companions, materialize(oversized_captures), ["capture_id"], "left"
    ).withColumn("part", salt)

    def collect_sorted_records(kind: str) -> Column:
        matching_records = F.collect_list(
            F.when(F.col("record.type") == kind, F.col("record"))
        )
        return F.array_sort(
            matching_records,
            lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    return (
        responses.unionByName(salted_companions, allowMissingColumns=True)
        .groupBy("capture_id", F.zeroifnull("part").cast("int").alias("part"))
        .agg(
            F.first(F.when(is_response, F.col("record")), ignorenulls=True).alias(
                "response"
            ),
            collect_sorted_records("request").alias("requests"),
            collect_sorted_records("metadata").alias("metadata"),
        )
    )


def _assign_capture_ids(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Map each `record_id` to the `capture_id` of the nearest response within `_MAX_HOPS` links."""
    directed_edges = records.select(
        "record_id", F.explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    assignments = responses.select("record_id", F.lit(0).alias("hops"), "capture_id")
    for _ in range(_MAX_HOPS):
        neighbors = join_aggregate(edges, assignments, ["record_id"])
        assignments = (
            assignments.union(
                neighbors.select("other", F.col("hops") + 1, "capture_id")
            )
            .groupBy("record_id")
            .agg(F.min(F.struct("hops", "capture_id")).alias("best"))
            .select("record_id", "best.*")
        )
    return assignments.drop("hops")


def _record_id(kind: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = F.md5(
        F.concat_ws("\n", F.lit(kind), F.col("fetch_id").cast("string"), "url", "date")
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(kind: str, **fields: Column) -> Column:
    null_fields = {name: F.lit(None).cast("string") for name in (*HEADERS, "http_head")}
    defaults = {
        "type": F.lit(kind),
        "date": F.col("date"),
        "target_uri": F.col("url"),
        "concurrent_to": F.array().cast("array<string>"),
        "payload": F.lit(b""),
    }
    return F.struct(
        *(
            value.alias(name)
            for name, value in (null_fields | defaults | fields).items()
        )
    )


def _build_companion_record(kind: str, content_type: str, **fields: Column) -> Column:
    return _build_record(
        kind,
        record_id=_record_id(kind),
        concurrent_to=F.array("response_id"),
        content_type=F.lit(content_type),
        **fields,
    )
