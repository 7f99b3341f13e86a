"""Write web pages to WARC archives and read them back, reassembling segmented records.

Long records are split into segments, which may be spread across files. The reader groups segments by origin id, sorts
them by number and validates their total length before decoding the chunked HTTP body. Unsegmented records are
decoded in the task that reads them, without a shuffle.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    BATCH_BYTES,
    Columns,
    split_batches_by_bytes,
    map_batches,
)
from tillhouse.llm.warc_records import (
    RESPONSE_HEAD,
    MalformedRecordError,
    build_chunked_response,
    parse_int_field,
    pack_record,
    payload_digest,
    extract_response_payload,
    unpack_records,
)
from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import stage
from tillhouse.sources.files import Folder

# WARC extension field holding the id of the record's source row.
PAGE_ID_FIELD = "Tillhouse-Page-ID"

# Columns read directly from WARC header fields.
FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": PAGE_ID_FIELD.lower(),
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
RECORD_COLUMNS = dict.fromkeys(FIELD_COLUMNS, "string") | {
    "payload": "binary",
    "payload_digest": "string",
    "fault": "string",
}
SEGMENT_COLUMNS = dict.fromkeys(FIELD_COLUMNS, "string") | {
    "origin": "string",
    "number": "bigint",
    "total_length": "bigint",
    "block": "binary",
}

# Approximate memory overhead per record, excluding its block.
ROW_BYTES = 1_024

# Renames are I/O-bound, and require a copy on object stores.
MAX_CONCURRENT_RENAMES = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Limits on bytes per segment, bytes per HTTP chunk and records per file.

    Payloads of at least ``least_revisit_bytes`` bytes are deduplicated using revisit records.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    file_records: int = 8_192
    least_revisit_bytes: int = 0


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded html, with no size limit. Among pages with identical payloads, the one with the
    lowest id is written as a response and the rest as revisits. Null ids sort last, and the url breaks ties.

    Null html is treated as empty, and the field for a null id or url is omitted. Whitespace and control characters in
    urls are percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    dedup_candidates = pages.filter(F.length("payload") >= layout.least_revisit_bytes)
    payload_groups = dedup_candidates.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    originals = stage(payload_groups.filter("copies > 1").drop("copies"))

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "payload"):
            members = [
                member
                for row in batch.to_pylist()
                for member in _build_page_records(row, layout, date)
            ]
            yield {"member": [_strip_trailing_zero_byte(member) for member in members]}

    # Spark's text writer preserves raw bytes and commits each task's files exactly once, even with retries.
    members = map_batches(
        join_lookup(pages, originals, ["content"]), serialize_pages, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", layout.file_records
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    part_files = folder.glob("part-*.txt")
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.move,
                part_files,
                [f"{name.removesuffix('.txt')}.warc.gz" for name in part_files],
            )
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under a directory, returning one row per logical record.

    Rows include the ``FIELD_COLUMNS``, with nulls for missing fields. ``payload`` is the decoded body for HTTP messages
    and the raw block otherwise, and ``payload_digest`` is its Base32 SHA-1. Both are null for revisit records.

    Corrupt data never fails the read. A record with missing or conflicting segments, malformed chunks, or a length or
    digest mismatch has a ``fault`` and no payload. A file that fails to parse yields the records before the error, plus
    a row with only a fault. Duplicate records produce duplicate rows, but continuations are deduplicated.
    Each task loads one whole file at a time, so files must fit in task memory.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(path).select("path", "content")
    # Reading the files twice is cheaper than materializing all their records.
    unsegmented_records = _flat_map_rows(
        files, _read_unsegmented_records, RECORD_COLUMNS, "content"
    )
    segments = _flat_map_rows(files, _read_segments, SEGMENT_COLUMNS, "content")
    return unsegmented_records.unionByName(
        _flat_map_rows(
            _reassemble_segments(segments),
            lambda row: [_decode_record(row)],
            RECORD_COLUMNS,
            "block",
        )
    )


def build_catalogue(records: DataFrame) -> DataFrame:
    """Return the response, revisit and corrupt records, without their payloads.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. Revisits inherit them from the response
    identified by ``original_page_id``. A revisit whose response is missing or corrupt gets a ``fault``.
    """
    entries = records.filter(
        "record_type IN ('response', 'revisit') OR fault IS NOT NULL"
    )
    entries = stage(
        entries.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses = (
        entries.filter("record_type = 'response' AND fault IS NULL")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    revisits = join_lookup(
        entries.filter("record_type = 'revisit'"), responses, ["refers_to"]
    ).withColumns(
        {
            "original_page_id": F.col("response.page_id"),
            "payload_bytes": F.col("response.payload_bytes"),
            "payload_digest": F.col("response.payload_digest"),
            "fault": F.expr(
                "coalesce(fault, IF(response IS NULL, 'the revisited record is missing', NULL))"
            ),
        }
    )
    non_revisits = entries.filter("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits.unionByName(revisits.drop("response"), allowMissingColumns=True)


def _build_page_records(row: dict, layout: ArchiveLayout, date: str) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuations."""
    page = row["page"]
    original = row["original"] or row["page"]
    record_id = _record_id(page, row["content"])
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _target(page)}
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id} | common_fields
    fields |= {
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(row['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original != page:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, row["content"]),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": date,
        }
        yield pack_record(fields, RESPONSE_HEAD)
        return

    block = build_chunked_response(row["payload"], layout.chunk_bytes)
    segment_starts = range(0, len(block), layout.segment_bytes)
    yield pack_record(
        fields | {"WARC-Segment-Number": 1 if len(segment_starts) > 1 else None},
        block[: layout.segment_bytes],
    )
    for segment_number, start in enumerate(segment_starts[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, row["content"], segment_number),
        } | common_fields
        fields |= {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segment_starts) else None
            ),
        }
        yield pack_record(fields, block[start : start + layout.segment_bytes])


def _record_id(page: dict, content_hash: str, segment_number: int = 1) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], content_hash, segment_number))).urn}>"


def _target(page: dict) -> str | None:
    return page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If that byte is nonzero,
    an empty member is appended first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for record in _parse_physical_records(file["content"]):
            if record["number"] is None:
                yield _decode_record(record)
    except MalformedRecordError as error:
        yield {"fault": f"{file['path']}: {error}"}


def _read_segments(file: dict) -> Iterator[dict]:
    """Yield a file's segments. Parse errors are suppressed because ``_read_unsegmented_records`` reports them."""
    with suppress(MalformedRecordError):
        yield from (
            record
            for record in _parse_physical_records(file["content"])
            if record["number"] is not None
        )


def _parse_physical_records(archive: bytes) -> Iterator[dict]:
    for fields, block in unpack_records(archive):
        yield {column: fields.get(name) for column, name in FIELD_COLUMNS.items()} | {
            "origin": fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            ),
            "number": parse_int_field(fields, "warc-segment-number"),
            "total_length": parse_int_field(fields, "warc-segment-total-length"),
            "block": block,
        }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into records with the first segment's fields, the full ``block`` and any ``fault``.

    Segments are deduplicated and counted first, so each group holds at most one copy of a record.
    """
    header = F.when(F.col("number") == 1, F.struct(*FIELD_COLUMNS)).alias("head")
    distinct_segments = segments.groupBy(
        "origin", "number", "total_length", "block", header
    ).count()
    records = distinct_segments.groupBy("origin").agg(
        F.max("head").alias("head"),
        F.expr("coalesce(sum(count) FILTER (WHERE number = 1), 1) AS copies"),
        F.max("total_length").alias("total_length"),
        F.sort_array(
            F.collect_set(
                F.struct("number", F.col("block").cast("string").alias("block"))
            )
        ).alias("parts"),
    )
    fault_sql = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'segments with one number differ'
        WHEN parts.number != sequence(1L, size(parts)) OR total_length IS NULL THEN 'a segment is missing'
        WHEN total_length != length(block) THEN 'the total length is wrong' END"""
    return (
        records.withColumn("block", F.array_join("parts.block", "").cast("binary"))
        .select(
            "head.*",
            "origin",
            "block",
            F.expr(fault_sql).alias("fault"),
            F.explode(F.sequence(F.lit(1), "copies")),
        )
        .withColumn("record_id", F.col("origin"))
    )


def _decode_record(record: dict) -> dict:
    """Add the payload and its digest to a complete record, or a ``fault`` if decoding or digest validation fails."""
    if record.get("fault") or record["record_type"] == "revisit":
        return record
    try:
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = (
            extract_response_payload(record["block"]) if is_http else record["block"]
        )
    except MalformedRecordError as error:
        return record | {"fault": str(error)}
    digest = payload_digest(payload)
    stated_digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", (record["stated_digest"] or "").upper()
    )
    if stated_digest_match and stated_digest_match[1] != digest:
        return record | {"fault": "the payload digest is wrong"}
    return record | {"payload": payload, "payload_digest": digest}


def _flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    columns: Mapping[str, str],
    largest_column: str,
) -> DataFrame:
    """Map each row to zero or more rows, limiting input and output batches by byte size to bound memory use."""

    def flat_map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_rows, buffered_bytes = [], 0
        for batch in split_batches_by_bytes(batches, largest_column):
            for result in chain.from_iterable(map(func, batch.to_pylist())):
                buffered_rows.append(result)
                buffered_bytes += len(result.get("block", b"")) + ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield {
                        name: [row.get(name) for row in buffered_rows]
                        for name in columns
                    }
                    buffered_rows, buffered_bytes = [], 0
        yield {name: [row.get(name) for row in buffered_rows] for name in columns}

    return map_batches(
        df,
        flat_map_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
    )
