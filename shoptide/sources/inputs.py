"""Readers for input tables at ``<input_dir>/<table_name>.parquet``, each a single file or a directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptide.schemas import FEED_ORIGINS, INPUT_SCHEMAS, with_position
from shoptide.session import configure
from shoptide.sources.files import Folder

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[table_name])
        .parquet(f"{input_dir}/{table_name}.parquet")
    )


def read_feed(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a raw change feed and tag it with its origin."""
    return with_position(
        read_table(spark, input_dir, table_name), FEED_ORIGINS[table_name]
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream. ``input_dir`` must exist, but the table may be created later."""
    input_folder = Folder(spark, input_dir)
    if not input_folder.has(f"{table_name}.parquet"):
        if not input_folder.has(""):
            raise FileNotFoundError(f"the input folder {input_dir} does not exist")
        _log.warning("%s holds no table %s yet", input_dir, table_name)
    # The file stream source rejects a single file path but accepts a glob that matches it.
    return stream_reader(spark, INPUT_SCHEMAS[table_name], files_per_batch).parquet(
        f"{input_dir}/{{{table_name}.parquet}}"
    )


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. ``files_per_batch`` limits the micro-batch size on a large backlog."""
    reader = configure(spark).readStream.schema(schema)
    # By default, Spark skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
