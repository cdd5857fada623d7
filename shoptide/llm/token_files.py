"""Read and write a tokenized corpus as entropy-coded files with independently decodable blocks.

A corpus folder contains ``tokens-*.rans`` files, whose names sort in document order, and
``index.parquet`` with one row per block. The index is written last and serves as the completion marker.

    file    = MAGIC, section(frequency table: u32 per token ID, deflated), section(block), section(block), ...
    section = u64 size, u32 CRC-32, payload
    block   = u32 document count, u32 lane count, i64 state per lane, entry per document, u32 words
    entry   = i64 doc_id, u8 null flag (1 if doc_id is null), u32 token count

All numbers are little-endian. The frequency table covers all tokens in a file and is shared by its blocks.
Documents never span blocks, and each block's lane states are the checkpoint from which decoding starts.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shoptide.llm.arrays import lengths_to_offsets
from shoptide.llm.expressions import sanitize_utf8
from shoptide.llm.rans import FrequencyTable
from shoptide.llm.storage import open_file, published_file, resolve_empty_folder
from shoptide.llm.tasks import Columns, to_binary_column, batch_by_size, map_partitions
from shoptide.llm.tokenizer import TOKEN, Vocabulary
from shoptide.operators.ordered import add_prefix_sum
from shoptide.session import materialize
from shoptide.sources.files import Folder

MAGIC = b"TOKRANS1"
_SECTION_HEADER = struct.Struct("<QI")
_BLOCK_HEADER = struct.Struct("<II")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = "file string, position bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_TOKENS_PER_READER = 2**23


class _Block(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 2**25,
) -> None:
    """Tokenize ``text`` and write the token IDs to a new or empty ``folder``, in ascending ``doc_id`` order.

    Each task buffers one file's tokens at a time. A null or empty text produces only the end-of-document
    token. Null ``doc_id``s sort first. Rows with duplicate IDs are all written, in deterministic order.
    Empty input produces an empty index, and extra columns are ignored.
    """
    folder = resolve_empty_folder(documents.sparkSession, folder)

    def tokenize_batch(batch: pa.RecordBatch) -> _Block:
        ids, offsets = vocabulary.encode(batch["text"])
        # Copy doc_id so that the batch's texts, which share its buffer, can be freed.
        return _Block(
            pa.concat_arrays([batch["doc_id"]]),
            np.diff(offsets),
            ids.astype(np.min_scalar_type(ids.max())),
        )

    def write_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks_by_file = batch_by_size(
            map(tokenize_batch, slices), lambda block: len(block.ids), tokens_per_file
        )
        for file_index, blocks in enumerate(blocks_by_file):
            yield _write_file(
                folder,
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.rans",
                blocks,
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(col("doc_id").cast("bigint"), sanitize_utf8("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    block_index = materialize(
        map_partitions(sorted_texts, write_partition, _BLOCK_INDEX_SCHEMA)
    )
    add_prefix_sum(
        block_index, ["file", "position"], "n_tokens", "start"
    ).write.parquet(f"{folder}/index.parquet")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed 32-bit ``ids``.

    If ``between`` is set, only blocks overlapping that ``doc_id`` range are read. A corrupt block raises an error.
    """
    block_index = spark.read.parquet(f"{folder}/index.parquet")
    if between:
        block_index = block_index.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    n_partitions = (
        block_index.agg(F.sum("n_tokens")).first()[0] or 0
    ) // _TOKENS_PER_READER + 1
    folder_uri = Folder(spark, folder).address

    def read_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_frequency_table = lru_cache(maxsize=1)(_read_frequency_table)
        for row in (row for batch in slices for row in batch.to_pylist()):
            path = f"{folder_uri}/{row['file']}"
            block = _decode_block(
                _read_section(path, row["position"]), get_frequency_table(path)
            )
            offsets = lengths_to_offsets(block.sizes)
            yield [
                block.doc_ids,
                row["start"] + offsets[:-1],
                block.sizes,
                to_binary_column(block.ids, offsets),
            ]

    sorted_index = block_index.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    documents = map_partitions(
        sorted_index,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
    return documents.where(col("doc_id").between(*between)) if between else documents


def _write_file(folder: str, filename: str, blocks: list[_Block]) -> Columns:
    """Write one token file and return the index columns for its blocks."""
    alphabet_size = max(int(block.ids.max()) for block in blocks) + 1
    table = FrequencyTable.of_counts(
        sum(np.bincount(block.ids, minlength=alphabet_size) for block in blocks)
    )
    index_rows = []
    with published_file(f"{folder}/{filename}") as file:
        file.write(
            MAGIC
            + _encode_section(
                zlib.compress(table.frequencies.astype("<u4").tobytes(), 1)
            )
        )
        for block in blocks:
            doc_id_range = pc.min_max(block.doc_ids).as_py()
            index_rows.append(
                (
                    filename,
                    file.tell(),
                    doc_id_range["min"],
                    doc_id_range["max"],
                    len(block.ids),
                )
            )
            file.write(_encode_section(_encode_block(block, table)))
    return list(map(list, zip(*index_rows)))


def _encode_block(block: _Block, table: FrequencyTable) -> bytes:
    states, words = table.encode(block.ids)
    entries = np.rec.fromarrays(
        [block.doc_ids.fill_null(0), block.doc_ids.is_null(), block.sizes],
        dtype=_ENTRY_DTYPE,
    )
    parts = states.astype("<i8"), entries, words.astype("<u4")
    return _BLOCK_HEADER.pack(len(entries), len(states)) + b"".join(
        part.tobytes() for part in parts
    )


def _decode_block(payload: bytes, table: FrequencyTable) -> _Block:
    n_documents, n_lanes = _BLOCK_HEADER.unpack_from(payload)
    states = np.frombuffer(payload, "<i8", n_lanes, _BLOCK_HEADER.size)
    entries = np.frombuffer(
        payload, _ENTRY_DTYPE, n_documents, _BLOCK_HEADER.size + states.nbytes
    )
    words = np.frombuffer(
        payload, "<u4", offset=_BLOCK_HEADER.size + states.nbytes + entries.nbytes
    )
    sizes = entries["n_tokens"].astype(np.int64)
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["is_null"].copy())
    return _Block(
        doc_ids,
        sizes,
        table.decode(states, words, int(sizes.sum())).astype(TOKEN, copy=False),
    )


def _encode_section(payload: bytes) -> bytes:
    return _SECTION_HEADER.pack(len(payload), zlib.crc32(payload)) + payload


def _read_section(path: str, position: int) -> bytes:
    with open_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        size, checksum = _SECTION_HEADER.unpack(
            file.read_at(_SECTION_HEADER.size, position)
        )
        payload = file.read_at(min(size, file.size()), position + _SECTION_HEADER.size)
    if zlib.crc32(payload) != checksum:
        raise ValueError(f"wrong checksum in {path} at byte {position}")
    return payload


def _read_frequency_table(path: str) -> FrequencyTable:
    return FrequencyTable(
        np.frombuffer(zlib.decompress(_read_section(path, len(MAGIC))), "<u4")
    )
