"""Tests for WARC reading and writing. All pages and archives built here, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, fetch_sql_rows
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import (
    ArchiveLayout,
    build_catalogue,
    read_archives,
    write_archives,
)
from tillhouse.llm.warc_records import MalformedRecordError, extract_response_payload
from tillhouse.session import create_literal_df

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, records):
    return create_literal_df(
        spark, records, "page_id bigint, url string, html string"
    ).coalesce(2)


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def make_warc_record(block, **fields):
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segment(name, number, block, **fields):
    id_fields = (
        {"Record_ID": name}
        if number == 1
        else {"Record_ID": f"{name}{number}", "Segment_Origin_ID": name}
    )
    return make_warc_record(
        block,
        Type="resource" if number == 1 else "continuation",
        Segment_Number=number,
        **id_fields,
        **fields,
    )


def test_payload_excludes_chunk_extensions_and_trailers():
    assert (
        extract_response_payload(
            CHUNKED_HTTP_HEADER
            + b"2;x=y\r\n\r\n\r\nA \r\n0123456789\r\n0\r\nA: b\r\n\r\n"
        )
        == b"\r\n0123456789"
    )
    assert extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na") == b"1\r\na"


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nab",
        b"1\r\nab\r\n0\r\n\r\n",
        b"x\r\n",
        b"1\r\na\r\n",
        b"%x\r\n" % 2**99,
    ],
)
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(MalformedRecordError):
        extract_response_payload(CHUNKED_HTTP_HEADER + body)


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        generate_text(1, 300),
    ]
    records = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    layout = ArchiveLayout(segment_bytes=97, chunk_bytes=7, file_records=5)
    write_archives(pages(spark, records), str(tmp_path / "crawl"), layout)
    actual = rows(
        read_archives(spark, str(tmp_path / "crawl")),
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "fault",
    )
    assert actual == [
        (str(page_id), url, text.encode(), sha1(text), None)
        for page_id, url, text in records
    ]

    archives = [path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.gz")]
    assert len(archives) > 5
    for remaining in archives:
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                b"Content-Length: %d" % (len(block) - 4)
            )
            remaining = decompressor.unused_data


def test_duplicate_payloads_become_revisits_of_lowest_id_with_edge_case_rows(
    spark, as_on_a_cluster, tmp_path
):
    long_text = generate_text(1, 300_000)
    records = [
        (9, "u", long_text),
        (3, "line\r\nbreak", long_text),
        (3, "line\r\nbreak", long_text),
        (None, None, long_text),
    ]
    records += [
        (5, None, None),
        (4, "", ""),
        *((page_id, "u", "hot") for page_id in range(10, 60)),
    ]
    write_archives(
        pages(spark, records).withColumn("payload", F.lit(1)), str(tmp_path / "crawl")
    )
    catalogue_df = build_catalogue(read_archives(spark, str(tmp_path / "crawl")))
    expected = [
        (None, "revisit", "3", long_text),
        *[("3", "response", None, long_text)] * 2,
        ("9", "revisit", "3", long_text),
    ]
    expected += [
        ("4", "response", None, ""),
        ("5", "revisit", "4", ""),
        ("10", "response", None, "hot"),
    ]
    expected += [(str(page_id), "revisit", "10", "hot") for page_id in range(11, 60)]
    assert rows(
        catalogue_df,
        "page_id",
        "record_type",
        "original_page_id",
        "payload_bytes",
        "payload_digest",
        "fault",
    ) == [
        (*row, len(text), sha1(text), None)
        for *row, text in sorted(expected, key=lambda row: row[0] or "")
    ]
    assert catalogue_df.filter("page_id = '3'").first().url == "line%0D%0Abreak"


def test_layout_supports_min_revisit_size_and_large_segments(spark, tmp_path):
    records = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (5, "u", "x" * 2**24),
    ]
    write_archives(
        pages(spark, records),
        str(tmp_path / "crawl"),
        ArchiveLayout(segment_bytes=2**25, least_revisit_bytes=3),
    )
    actual = rows(
        build_catalogue(read_archives(spark, str(tmp_path / "crawl"))),
        "page_id",
        "record_type",
        "payload_bytes",
    )
    assert actual == [
        (str(n), "revisit" if n == 4 else "response", len(html))
        for n, _, html in records
    ]


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    final_fields = {"Segment_Total_Length": 3}
    first_segments = [
        segment(name, 1, b"a") for name in ("good", "gap", "short", "open", "forked")
    ]
    continuations = [
        segment("good", 3, b"c", **final_fields),
        segment("good", 2, b"b"),
        segment("good", 2, b"b"),
    ]
    continuations += [
        segment("gap", 3, b"bc", **final_fields),
        segment("short", 2, b"b", **final_fields),
        segment("open", 2, b"b"),
    ]
    continuations += [
        segment("headless", 2, b"abc", **final_fields),
        segment("forked", 2, b"b"),
        segment("forked", 2, b"c", **final_fields),
    ]
    unsegmented = [
        make_warc_record(b"a", Record_ID="altered", Payload_Digest=f"sha1:{sha1('b')}"),
        make_warc_record(b"z", Record_ID="whole"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(continuations + unsegmented) + make_warc_record(b"cut off")[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(first_segments)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(make_warc_record(b"lost"))[:-30])
    assert rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        (None, None, f"file:{tmp_path}/a.warc: the archive ends inside a record"),
        (None, None, f"file:{tmp_path}/c.warc.gz: the compressed stream is broken"),
        ("altered", None, "the payload digest is wrong"),
        ("forked", None, "segments with one number differ"),
        ("gap", None, "a segment is missing"),
        ("good", b"abc", None),
        ("headless", None, "a segment is missing"),
        ("open", None, "a segment is missing"),
        ("short", None, "the total length is wrong"),
        ("whole", b"z", None),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "crawl"))
    assert build_catalogue(read_archives(spark, str(tmp_path / "crawl"))).isEmpty()


def test_archived_pages_match_recorded_pages(spark, recorded_data):
    records = fetch_sql_rows("SELECT page_id, html FROM pages", recorded_data)
    actual = rows(
        archived_pages(spark, recorded_data),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [
        (page_id, len(html.encode()), sha1(html)) for page_id, html in records
    ]
