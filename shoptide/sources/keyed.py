"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE INTO``."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import lru_cache
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from shoptide.frames import create_empty_df
from shoptide.operators.joins import filter_by_keys
from shoptide.operators.key_sets import KeySet
from shoptide.operators.versions import latest_per_key
from shoptide.schemas import get_column_names, struct_of
from shoptide.session import configure
from shoptide.sources.files import Folder
from shoptide.sources.table_versions import Segment, Version, VersionLog

MAX_COMMITS = 16
# Compaction skips a segment that is this many times larger than all newer segments combined.
SIZE_RATIO = 4
# Per-partition size limit for inline compaction; larger segments are left for ``KeyedTable.compact``.
MAX_MERGE_BYTES = 256 * 2**20
# Up to this size, a full table scan is cheaper than computing what to prune.
SMALL_TABLE_SETTING = "spark.shoptide.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 8 * 2**20


class KeyedTable:
    """A merge-on-read table with one row per key, supporting a single writer and concurrent readers.

    Each write stores only the changed rows in a new directory, which becomes visible once a new table
    version references it. Reads resolve each key to its latest commit. Writes are therefore atomic, a
    DataFrame is a snapshot of the table at the time it was created, and write cost scales with the
    batch rather than the table's size or age. Files are never overwritten or deleted.

    ``partition_by`` may name a non-null date column in ``key``. Other key columns use null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = get_column_names(schema)
        self.key = list(key)
        self.partition_by = self._within_key(partition_by)
        self._versions = VersionLog(self.folder)
        # Segments are immutable, so cache scans to avoid relisting the files of large base segments.
        self._scan = lru_cache(maxsize=4)(self._scan)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the layout in its version log."""
        layout = VersionLog(Folder(spark, path)).latest().layout
        if not layout:
            raise FileNotFoundError(f"{path} holds no keyed table")
        return cls(spark, path, **layout)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruning a date-partitioned table to ``days``."""
        base_segments, delta_segments = _split_base_and_deltas(self._segments(days))
        base_df = self._scan(*base_segments).where("NOT _deleted").select(*self.columns)
        if not delta_segments:
            return base_df
        # Base segments hold most of the table and are already unique by key, so only deltas are deduplicated.
        changed_keys_df = self._scan(*delta_segments).selectExpr(
            *(f"{name} AS _changed_{name}" for name in self.key)
        )
        # Plain equality on partition columns lets a reader's partition filter prune the deltas too.
        join_conditions = (
            f"{name} {'=' if name in self.partition_by else '<=>'} _changed_{name}"
            for name in self.key
        )
        unchanged_df = base_df.join(
            changed_keys_df, expr(" AND ".join(join_conditions)), "left_anti"
        )
        return unchanged_df.unionByName(self._current(self._scan(*delta_segments)))

    def matching(
        self, keys: DataFrame | KeySet, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys``, which has some or all of the key columns.

        A date-partitioned table is pruned to ``days`` if given, or otherwise to the dates in ``keys``.
        """
        self._within_key(keys.columns)
        segments = self._segments(days)
        if not segments:
            return create_empty_df(self.spark, self.schema)
        if isinstance(keys, DataFrame) and self._is_small(segments):
            df = filter_by_keys(self._history(segments), keys)
        else:
            keys = KeySet(keys) if isinstance(keys, DataFrame) else keys
            if self.partition_by and self.partition_by[0] in keys.columns:
                segments = self._on_days(segments, keys.days(self.partition_by[0]))
            df = keys.pick(self._history(segments))
        return (
            self._current(df)
            if _split_base_and_deltas(segments)[1]
            else df.where("NOT _deleted")[self.columns]
        )

    def covering(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``, for use in a join that does the exact filtering."""
        return self.read() if self._is_small(self._segments()) else self.matching(keys)

    def where(self, condition: Column) -> DataFrame:
        """Return the current rows that satisfy a selective ``condition``, using predicate pushdown."""
        segments = self._segments()
        if self._is_small(segments):
            return self.read().where(condition)
        return self.matching(
            self._history(segments).where(condition).select(*self.key)
        ).where(condition)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._versions.latest().number

    def has_applied(self, token: str) -> bool:
        """Return whether the latest write used the given idempotency ``token``."""
        return self._versions.latest().token == token

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, which must have one row per key."""
        self._commit(self._inserts(df), "")

    def replace(self, old: DataFrame, new: DataFrame, token: str = "") -> None:
        """Atomically replace the existing rows ``old`` with ``new``, skipping unchanged rows.

        Pass an idempotency ``token`` for a write that must not be repeated, and check it with ``has_applied``.
        """
        if self.is_new():
            self._commit(self._inserts(new), token)
            return
        changes_df = (
            self._packed(new, "_new")
            .join(self._packed(old, "_old"), "_key", "full")
            .where("NOT _new <=> _old")
            .selectExpr("coalesce(_new, _old) AS _row", "_new IS NULL AS _deleted")
            .select("_row.*", "_deleted")
        )
        self._commit(changes_df, token)

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with ``df``."""
        self._write(self._inserts(df), "", True)

    def compact(self) -> None:
        """Compact segments that are too large for inline compaction. Safe to run concurrently with the writer."""
        self._merge(more_than=1, max_bytes=math.inf)

    def _commit(self, changes_df: DataFrame, token: str) -> None:
        self._write(changes_df, token, False)
        self._merge(more_than=MAX_COMMITS, max_bytes=MAX_MERGE_BYTES)

    def _write(self, df: DataFrame, token: str, overwrite: bool) -> None:
        new_segments = self._store(
            df, f"commit={self._versions.latest().number + 1:010d}"
        )
        layout = {
            "schema": self.schema,
            "key": self.key,
            "partition_by": self.partition_by,
        }

        def apply_write(version: Version) -> Version:
            retained_segments = () if overwrite else version.segments
            return Version(
                version.number, token, (*retained_segments, *new_segments), layout
            )

        self._versions.advance(apply_write)

    def _merge(self, more_than: int, max_bytes: float) -> None:
        """Compact each partition's newest segments if the number that fit in ``max_bytes`` exceeds ``more_than``."""
        partitions = _group_by_partition(self._segments()[::-1])
        to_compact = {
            segment
            for segments in partitions
            for segment in _select_segments_to_compact(segments, more_than, max_bytes)
        }
        if not to_compact:
            return
        # A tombstone must be retained as long as an older segment may contain its key.
        base_segments, _ = _split_base_and_deltas(self._segments())
        purge_partitions = [
            segment.partition.partition("=")[2]
            for segment in base_segments
            if segment in to_compact
        ]
        partition_col = (
            col(self.partition_by[0]).cast("string") if self.partition_by else lit("")
        )
        df = self._newest(self._scan(*sorted(to_compact))).where(
            ~(col("_deleted") & partition_col.isin(purge_partitions))
        )
        if not self.partition_by:
            # Range-partition by key so lookups can skip entire files.
            df = df.repartitionByRange(*self.key)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in self.key
            if name not in self.partition_by
        }
        options = bloom_options | {"parquet.bloom.filter.adaptive.enabled": True}
        compacted = self._store(df, max(to_compact).commit.partition("_")[0], options)

        def apply_compaction(version: Version) -> Version:
            has_conflict = not to_compact <= set(version.segments)
            return (
                version
                if has_conflict
                else version._replace(
                    segments=(*set(version.segments) - to_compact, *compacted)
                )
            )

        self._versions.advance(apply_compaction)

    def _store(
        self, df: DataFrame, name: str, options: dict | None = None
    ) -> list[Segment]:
        """Write ``df`` to a new directory prefixed with ``name`` and return its uncommitted segments."""
        commit = f"{name}_{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            # Rebalance so each task writes to few partitions, while large partitions are still split across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.sortWithinPartitions(
            *dict.fromkeys(self.partition_by + self.key)
        ).write
        writer.options(**options or {}).partitionBy(*self.partition_by).parquet(
            f"{self.folder.path}/{commit}"
        )
        folders = self.folder.find(f"{commit}/*=*") if self.partition_by else [commit]
        return [
            Segment(commit, folder.partition("/")[2], self.folder.size(folder))
            for folder in folders
        ]

    def _segments(self, days: Iterable[date] | None = None) -> Sequence[Segment]:
        segments = self._versions.latest().segments
        return segments if days is None else self._on_days(segments, days)

    def _on_days(
        self, segments: Sequence[Segment], days: Iterable[date]
    ) -> Sequence[Segment]:
        partitions = {f"{self.partition_by[0]}={day}" for day in days}
        return [segment for segment in segments if segment.partition in partitions]

    def _scan(self, *segments: Segment) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, commit string"
        if not segments:
            return create_empty_df(self.spark, schema)
        paths = (f"{self.folder.path}/{segment.folder}" for segment in segments)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _history(self, segments: Sequence[Segment]) -> DataFrame:
        base, deltas = _split_base_and_deltas(segments)
        return (
            self._scan(*base).unionByName(self._scan(*deltas))
            if deltas
            else self._scan(*base)
        )

    def _is_small(self, segments: Sequence[Segment]) -> bool:
        threshold_bytes = int(
            self.spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
        )
        return sum(segment.size for segment in segments) <= threshold_bytes

    def _newest(self, history_df: DataFrame) -> DataFrame:
        return latest_per_key(history_df, self.key, ["commit"]).select(
            *self.columns, "_deleted"
        )

    def _current(self, history_df: DataFrame) -> DataFrame:
        return self._newest(history_df).where("NOT _deleted").drop("_deleted")

    def _inserts(self, df: DataFrame) -> DataFrame:
        return df.to(struct_of(self.schema)).selectExpr("*", "false AS _deleted")

    def _packed(self, df: DataFrame, name: str) -> DataFrame:
        return df.to(struct_of(self.schema)).select(
            struct(*self.key).alias("_key"), struct("*").alias(name)
        )

    def _within_key(self, columns: Sequence[str]) -> list[str]:
        if not set(columns) <= set(self.key):
            raise ValueError(
                f"{list(columns)} are not all among the key columns {self.key}"
            )
        return list(columns)


def list_commits(folder: Folder) -> list[str]:
    """List the table's active commit directories, newest first."""
    return sorted(
        {segment.commit for segment in VersionLog(folder).latest().segments},
        reverse=True,
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the commit directories that the latest version no longer references, for external cleanup.

    In-progress writes are never included, but an in-progress compaction can be, so keep recently modified directories.
    """
    folder = Folder(spark, path)
    active_commits = list_commits(folder)
    latest_prefix = active_commits[0].partition("_")[0] if active_commits else ""
    return [
        f"{folder.path}/{name}"
        for name in folder.find("commit=*")
        if name not in active_commits and name < latest_prefix
    ]


def store(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the new snapshot."""
    table = KeyedTable(df.sparkSession, path, df.schema.toNullable().toDDL(), key)
    table.overwrite(df)
    return table.read()


def overwrite_daily_partitions(
    df: DataFrame, path: str, key: Sequence[str]
) -> DataFrame:
    """Overwrite the ``dt`` partitions present in ``df`` and return the new snapshot of the table at ``path``."""
    table = KeyedTable(
        df.sparkSession, path, df.schema.toNullable().toDDL(), key, ["dt"]
    )
    table.replace(table.matching(df.select("dt")), df)
    return table.read()


def _group_by_partition(segments: Sequence[Segment]) -> Iterable[list[Segment]]:
    partitions: dict[str, list[Segment]] = {}
    for segment in segments:
        partitions.setdefault(segment.partition, []).append(segment)
    return partitions.values()


def _split_base_and_deltas(
    segments: Sequence[Segment],
) -> tuple[list[Segment], list[Segment]]:
    """Split segments into base segments (the oldest in each partition) and deltas (the rest)."""
    partitions = _group_by_partition(segments)
    return [group[0] for group in partitions], [
        segment for group in partitions for segment in group[1:]
    ]


def _select_segments_to_compact(
    newest_first: list[Segment], more_than: int, max_bytes: float
) -> list[Segment]:
    cumulative_sizes = [
        total
        for total in accumulate(segment.size for segment in newest_first)
        if total <= max_bytes
    ]
    if len(cumulative_sizes) <= more_than:
        return []
    cutoffs = (
        i
        for i in range(2, len(cumulative_sizes))
        if newest_first[i].size > SIZE_RATIO * cumulative_sizes[i - 1]
    )
    return newest_first[: next(cutoffs, len(cumulative_sizes))]
