"""Read corpus tables stored at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.session import configure


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table, inferring the schema from its Parquet files."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
