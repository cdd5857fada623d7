"""Direct binary file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shoptide.sources.files import Folder


def resolve_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a directory, which must be empty or not exist yet."""
    folder = Folder(spark, path)
    if folder.find("*"):
        raise FileExistsError(f"{path} is not empty")
    return folder.address


@contextmanager
def published_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(address)
    parent_dir, filename = posixpath.split(path)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if urlparse(address).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(address.removeprefix("file:"))
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
