"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.session import resolve_warehouse
from shoptide.sources.files import Folder

SLICE_BYTES = 2 * 2**20
# Unless the user has already configured it, this is set so that Spark's batches need no further splitting.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_library_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of record batch slices.

    Each slice is at most ``SLICE_BYTES``, unless it is a single oversized row. ``func`` must yield lists
    of columns in ``schema`` order.
    """
    _ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES * 7 // 8)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_slices(batches)):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one slice at a time."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func`` to each group. The caller must bound the group size."""

    def apply_per_group(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        return (func(batch[start:end]) for start, end in zip(offsets[:-1], offsets[1:]))

    return map_groups_batched(df, key, apply_per_group, schema)


def map_groups_batched(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_groups``, but for small groups: ``func`` receives a batch of complete groups and their row offsets."""

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_slices_to_groups(slices, key):
            keys = batch[key].to_numpy()
            yield from func(
                batch, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            )

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def batch_by_size[Item](
    items: Iterable[Item], size_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each batch as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_func(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_column(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. Inverse of ``to_binary_column``."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _split_batch(batch)
        # Arrow's pool retains freed memory, making it unavailable to NumPy and to the worker's next task.
        pa.default_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: batch.num_rows // 2])
        yield from _split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


def _align_slices_to_groups(
    slices: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch slices sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in slices:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per SparkContext, so it need not be installed on them."""
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, resolve_warehouse(spark, None))
        archive_name = f"{Path(folder.path).name}.zip"
        folder.write(archive_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.address}/{archive_name}")
        _contexts_with_library.add(spark.sparkContext)
