"""Read and write WARC 1.1 web archives, compressed per record with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary, trained on that file's own
records. Each record is a separate frame, so it can be read from its offset using only the dictionary.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, length, sha1

from shoptide.llm.expressions import null_to_empty
from shoptide.llm.storage import open_file, published_file, resolve_empty_folder
from shoptide.llm.tasks import SLICE_BYTES, Columns, batch_by_size, map_partitions
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import configure

# Constants defined by the WARC standard and its Zstandard encoding.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary"
)
_FRAME_HEADER = struct.Struct("<II")
_UNKNOWN_URL = "urn:unknown"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_MAX_DICTIONARY_BYTES = 112_640
# A dictionary is worth its storage overhead when the records total about this many times its size.
_RECORD_BYTES_PER_DICTIONARY_BYTE = 50


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    bytes_per_file: int = 64 * 2**20,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record, and the rest become revisit records that reference it and store no payload. Each task
    buffers ``bytes_per_file`` of records at a time. ``index.parquet``, written last, locates each record.

    A null ``html`` is written as an empty payload. Spaces and control characters in ``url`` are
    percent-encoded, and a null ``url`` is read back as null. A null ``page_id`` sorts last. Rows tied for
    the smallest id all become responses. Empty input produces no archives, and extra columns are ignored.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    original = F.min(
        F.struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    ).alias("original")
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(original, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            (row["page_id"], _build_page_record(date, **row))
            for batch in batches
            for row in batch.to_pylist()
        )
        for file_number, chunk in enumerate(
            batch_by_size(records, lambda record: len(record[1]), bytes_per_file)
        ):
            name = f"pages-{TaskContext.get().partitionId():07d}-{file_number:05d}.warc.zst"
            page_ids, contents = map(list, zip(*chunk))
            yield [
                page_ids,
                [name] * len(chunk),
                *_write_file(f"{folder}/{name}", contents, level),
            ]

    # Sort deterministically so that a retried task writes the same files.
    sorted_rows = lookup_join(
        rows, broadcast_if_small(duplicates), "digest"
    ).sortWithinPartitions("page_id", "url", "digest")
    index = map_partitions(
        sorted_rows,
        write_partition,
        "page_id bigint, file string, offset bigint, length bigint",
    )
    index.write.parquet(f"{folder}/index.parquet")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of a folder's archives into a DataFrame with ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload, even for revisit
    records, whose ``payload`` is null. Files are streamed. A corrupt record raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        records = (record for path in paths for record in _read_file(path))
        rows = (
            _record_to_row(headers, block)
            for headers, block in records
            if headers["warc-type"] in ("response", "revisit")
        )
        for chunk in batch_by_size(
            rows, lambda row: 256 + len(row[-1] or b""), SLICE_BYTES
        ):
            yield list(map(list, zip(*chunk)))

    files = (
        configure(spark)
        .read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return map_partitions(files.select("path"), read_partition, RECORD_SCHEMA)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", warc_header.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def _write_file(
    path: str, records: list[bytes], level: int
) -> tuple[list[int], list[int]]:
    """Write one archive and return the offsets and lengths of its record frames."""
    dictionary = _train_dictionary(records, level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    offsets, lengths = [], []
    with published_file(path) as file:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        position = file.write(
            _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        for record in records:
            offsets.append(position)
            lengths.append(file.write(compressor.compress(record)))
            position += lengths[-1]
    return offsets, lengths


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    size = min(
        _MAX_DICTIONARY_BYTES,
        1024 + sum(map(len, records)) // _RECORD_BYTES_PER_DICTIONARY_BYTE,
    )
    # Training needs many samples, so split long records and repeat the samples if there are too few.
    samples = [
        record[start : start + 2**16]
        for record in records
        for start in range(0, len(record), 2**16)
    ]
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, accel=5, split_point=0.9, steps=1, level=level
    )


def _read_file(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record."""
    with open_file(path) as file:
        magic, size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary")
        dictionary = file.read(size)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True, closefd=False),
            2**18,
        )
        while version := stream.readline():
            headers = _read_headers(stream)
            block = stream.read(int(headers.get("content-length", 0)))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{path} has a damaged record")
            yield headers, block


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read header fields up to the next blank line, keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _record_to_row(headers: dict[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    declared_digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "revisit":
        size = _number(_read_headers(io.BytesIO(http_header)).get("content-length"))
        digest = declared_digest.removeprefix("sha1:")
        payload = None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"the payload of record {headers['warc-record-id']} does not match its digest"
            )
    url = (
        None
        if headers["warc-target-uri"] == _UNKNOWN_URL
        else headers["warc-target-uri"]
    )
    page_id = _number(headers.get("page-id"))
    refers_to = _number(headers.get("refers-to-page-id"))
    return page_id, url, headers["warc-type"], refers_to, size, digest, payload


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
