"""Long-term archive of raw logs, stored as UTF-8 JSON Lines for portability."""

import time
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from shoptide.frames import create_empty_df
from shoptide.functions.times import utc_date
from shoptide.sources.files import Folder

_SCHEMA = "seq bigint, body string, archive_date date, load string"
# Write modes: a load either appends to a date partition or overwrites it.
_ADDS, _REPLACES = "adds", "replaces"


class LogArchive:
    """Raw logs partitioned by arrival date. Each log is one JSON line, which preserves newlines in its body.

    Each write is a load with its own subdirectory in every affected partition. A load becomes visible once its
    commit marker exists, so a failed write leaves the archive unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.folder = Folder(spark, f"{warehouse}/archive/app_log")

    def append(self, logs_df: DataFrame, token: str) -> None:
        """Append logs, unless a load with the same idempotency ``token`` is already committed."""
        if not self.folder.find(f"_finished/{token}/*"):
            self._load(_to_archive_rows(logs_df), lit(_ADDS), token)

    def replace_days(self, logs_df: DataFrame) -> None:
        """Overwrite the arrival date partitions present in ``logs_df``.

        Logs that are already archived are skipped to avoid duplicates on disk. A partition is only
        rewritten when logs must be removed from it, which supersedes its earlier loads.
        """
        incoming_df = _to_archive_rows(logs_df)
        existing_df = self.read(
            [day for (day,) in incoming_df.select("archive_date").distinct().collect()]
        )
        rewrite_days = [
            day
            for (day,) in existing_df.exceptAll(incoming_df)
            .select("archive_date")
            .distinct()
            .collect()
        ]
        needs_rewrite = col("archive_date").isin(rewrite_days)
        new_df = (
            incoming_df.where(~needs_rewrite).exceptAll(existing_df)
            if existing_df.inputFiles()
            else incoming_df
        )
        self._load(
            new_df.union(incoming_df.where(needs_rewrite)),
            when(needs_rewrite, _REPLACES).otherwise(_ADDS),
            uuid.uuid4().hex,
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read committed logs as ``seq``, ``body`` and ``archive_date``, optionally limited to ``days``."""
        committed_load_ids = {
            name.rpartition("/")[2] for name in self.folder.find("_finished/*/*")
        }
        paths_by_partition: dict[str, list[str]] = {}
        for name in self.folder.find("archive_date=*/load=*"):
            partition, load = name.split("/load=")
            if load.partition("-")[0] in committed_load_ids and (
                days is None or date.fromisoformat(partition[-10:]) in days
            ):
                if load.endswith(_REPLACES):
                    paths_by_partition.pop(partition, None)
                paths_by_partition.setdefault(partition, []).append(
                    f"{self.folder.path}/{name}"
                )
        if not paths_by_partition:
            return create_empty_df(self.spark, _SCHEMA).drop("load")
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self.folder.path)
        return reader.json(
            [path for paths in paths_by_partition.values() for path in paths]
        ).drop("load")

    def _load(self, df: DataFrame, write_mode: Column, token: str) -> None:
        load_id = str(time.time_ns())
        df = df.withColumn("load", concat_ws("-", lit(load_id), write_mode))
        writer = df.hint("rebalance", "archive_date").write.mode("append")
        writer.partitionBy("archive_date", "load").json(self.folder.path)
        self.folder.create(f"_finished/{token}/{load_id}")


def _to_archive_rows(logs_df: DataFrame) -> DataFrame:
    return logs_df.select("seq", "body", utc_date("received_at").alias("archive_date"))
