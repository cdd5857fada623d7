"""Tests for WARC archives: exact round trips, and the on-disk format checked independently of the library's reader."""

import base64
import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from shoptide.llm.__main__ import main
from shoptide.llm.warc import read_archives, write_archives
from tests.llm.support import (
    generate_prose,
    records_of,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Page content crafted to look like a WARC record boundary.
FAKE_WARC_HEADER = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Each case is (input page, expected URL, expected record type, ID of the page the record refers to).
    cases = [
        ((7, "http://a.example/", FAKE_WARC_HEADER), "http://a.example/", "revisit", 3),
        ((3, None, FAKE_WARC_HEADER), None, "response", None),
        ((None, "", FAKE_WARC_HEADER), "", "revisit", 3),
        (
            (4, "http://b.example/a b\r\nX: é", None),
            "http://b.example/a%20b%0D%0AX:%20é",
            "response",
            None,
        ),
        ((5, "u", ""), "u", "revisit", 4),
        *[((6, "u", "twin"), "u", "response", None)] * 2,
        ((None, "u", generate_prose(0, 200_000)), "u", "response", None),
    ]
    output_dir = str(tmp_path / "with blank")
    write_archives(
        with_conflicting_columns(
            frame(spark, PAGE_SCHEMA, [page for page, *_ in cases])
        ),
        output_dir,
        bytes_per_file=1000,
    )
    expected = Counter()
    for (page_id, _, html), url, record_type, refers_to in cases:
        payload = (html or "").encode()
        expected[
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            compute_payload_digest(payload),
            None if refers_to else payload,
        ] += 1
    assert (
        Counter(
            tuple(row.values()) for row in records_of(read_archives(spark, output_dir))
        )
        == expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(0, "u", "ab"), (1, "u", "ab"), (2, "u", "abc"), (3, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = records_of(read_archives(spark, str(tmp_path)).orderBy("page_id"))
    assert [record["refers_to"] for record in records] == [None, None, None, 2]


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, samples, tmp_path
):
    pages = {
        row["page_id"]: row for row in read_sample_table(samples / "sf0.01", "pages")
    }
    write_archives(
        frame(spark, PAGE_SCHEMA, list(pages.values())),
        str(tmp_path),
        datetime(2024, 3, 1, tzinfo=UTC),
    )
    size_with_dict = size_without_dict = 0
    for entry in pq.read_table(tmp_path / "index.parquet").to_pylist():
        content = (tmp_path / entry["file"]).read_bytes()
        page = pages.pop(entry["page_id"])
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            content[entry["offset"] :][: entry["length"]]
        )
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert b"WARC-Date: 2024-03-01T00:00:00Z\r\n" in record and record.endswith(
            page["html"].encode() + b"\r\n\r\n"
        )
        size_with_dict = size_with_dict + entry["length"]
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert not pages and size_with_dict < 0.8 * size_without_dict


def test_rejects_corrupt_archive(spark, tmp_path):
    write_archives(
        frame(spark, PAGE_SCHEMA, [(1, "u", generate_prose(1, 500))]), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.warc.zst")
    content = bytearray(file.read_bytes())
    content[-50] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="zstd decompress error"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(frame(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_cli_archives_sample_pages_and_reports_payload_digests(
    spark, samples, tmp_path
):
    pages = read_sample_table(samples / "sf0.001", "pages")
    archive_dir = tmp_path / "files"
    report_dir = tmp_path / "report"
    main(
        [
            "archived_pages",
            "--input",
            str(samples / "sf0.001"),
            "--files",
            str(archive_dir),
            "--output",
            str(report_dir),
        ]
    )
    result = pq.read_table(report_dir).to_pylist()
    assert list(archive_dir.glob("*.warc.zst"))
    assert {row["page_id"]: row["payload_digest"] for row in result} == {
        page["page_id"]: compute_payload_digest(page["html"].encode()) for page in pages
    }
