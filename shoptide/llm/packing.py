"""Pack tokenized documents into training sequences of near-equal length using Karmarkar-Karp differencing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptide.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from shoptide.llm.differencing import pack_windows
from shoptide.llm.expressions import sanitize_utf8
from shoptide.llm.tasks import Columns, to_binary_column, map_groups, map_slices
from shoptide.llm.tokenizer import TOKEN, Vocabulary
from shoptide.session import materialize_as_table

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, window_size: int
) -> DataFrame:
    """Tokenize each ``text`` and split it every ``window_size`` tokens. Documents that fit are not split.

    Each piece has its ``doc_id``, its token offset in the document (``start``), its ``length``, the
    document's token count (``doc_tokens``) and its ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only the end token. Rows are processed independently,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // window_size)
        doc_idx = lengths_to_row_indices(piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window_size
        offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
        return [
            batch["doc_id"].take(doc_idx),
            starts,
            np.diff(offsets),
            doc_lengths[doc_idx],
            to_binary_column(token_ids, offsets),
        ]

    return map_slices(
        documents.select("doc_id", sanitize_utf8("text")), split_batch, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, window_size: int, pool_size: int = 2048
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing those columns if present.

    Sequences are contiguous and hold at most ``window_size`` tokens. A full-length piece becomes its own
    sequence without a shuffle. The rest are distributed evenly, regardless of content, into pools of about
    ``pool_size`` pieces, and each pool is packed by ``pack_windows``. Larger pools cost more and save little
    padding. Sequence ids are unique but not consecutive. Empty input yields no rows.
    """
    piece = struct("*").alias("piece")
    indexed_df = pieces.drop("sequence_id", "offset").select(
        piece, monotonically_increasing_id().alias("number")
    )
    indexed_df = materialize_as_table(indexed_df)
    full_df, partial_df = (
        indexed_df.where(f"piece.length {op} {window_size}") for op in ("=", "<>")
    )
    num_pools = partial_df.count() // pool_size + 1

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by("number")
        lengths = pool["piece"].field("length").to_numpy()
        windows = pack_windows(lengths, window_size)
        piece_idx = np.concatenate(windows)
        piece_counts = np.array([len(window) for window in windows])
        first_idx = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
        offsets = lengths_to_offsets(lengths[piece_idx])[:-1]
        return [
            pool["piece"].take(piece_idx),
            pool["number"].take(piece_idx[first_idx]),
            offsets - offsets[first_idx],
        ]

    schema = StructType().add("piece", indexed_df.schema["piece"].dataType.toNullable())
    schema = schema.add("sequence_id", "long").add("offset", "long")
    packed_df = map_groups(
        partial_df.withColumn("pool", pmod(xxhash64("number"), num_pools)),
        "pool",
        pack_pool,
        schema,
    )
    return packed_df.union(full_df.select("piece", "number", lit(0))).select(
        "piece.*", "sequence_id", "offset"
    )


def build_padded_sequences(
    packed_df: DataFrame, window_size: int, pad_id: int
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, unpadded ``length`` and ``ids``.

    Sequences are padded to ``window_size``, except for power-of-two lengths, which can be batched as is.
    """
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = rpad(
        "ids", window_size * TOKEN.itemsize, lit(np.array(pad_id, TOKEN).tobytes())
    )
    return sequences.withColumn(
        "ids", when(bit_count("length") == 1, col("ids")).otherwise(padded_ids)
    )
