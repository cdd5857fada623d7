"""File-based topics: append-only Parquet directories for passing messages between jobs."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptide.frames import create_empty_df, union_all
from shoptide.operators.key_sets import coalesce_ranges
from shoptide.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    get_column_names,
    with_position,
)
from shoptide.session import cached, configure, together
from shoptide.sources.files import Folder
from shoptide.sources.inputs import stream_reader

# Topic names come from the data, so hash any that are not safe directory names.
_TOPIC_FOLDER_EXPR = (
    r"if(topic RLIKE r'\A[a-z][a-z0-9_]{0,99}\z', topic, concat('sha-', sha1(topic)))"
)
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, tzinfo=UTC).timestamp())
# Bin widths in seconds, from about four minutes to more than the supported date range.
_BIN_SECONDS = [2**power for power in range(8, 44, 5)]


class Arrivals(NamedTuple):
    """The arrival time range of a batch of messages, in whole epoch seconds with inclusive bounds."""

    first: int
    last: int
    # The subranges that contain messages, if known.
    parts: Sequence[tuple[int, int]] = ()

    @classmethod
    def of(cls, messages_df: DataFrame) -> Self | None:
        """Compute the arrival range, or None for an empty batch. Collects one row per non-empty hour to the driver."""
        seconds_df = messages_df.selectExpr("unix_seconds(received_at) AS second")
        hourly_bounds_df = seconds_df.groupBy(expr("second div 3600")).agg(
            F.min("second"), F.max("second")
        )
        ranges = sorted((first, last) for _, first, last in hourly_bounds_df.collect())
        return (
            cls(ranges[0][0], ranges[-1][1], coalesce_ranges(ranges, 8))
            if ranges
            else None
        )

    @property
    def periods(self) -> Sequence[tuple[int, int]]:
        return self.parts or [(self.first, self.last)]

    def widened(self, seconds: int) -> "Arrivals":
        ranges = [(first - seconds, last + seconds) for first, last in self.periods]
        return Arrivals(self.first - seconds, self.last + seconds, ranges)

    def overlaps(self, start: int, end: int) -> bool:
        return any(first <= end and start <= last for first, last in self.periods)


class Topic:
    """An append-only message log with the given ``columns``, deduplicated by position.

    Each write creates its own directory, ``<bin>/<first>_<last>_<id>``, named after the arrival range
    of its messages. Duplicates share the same arrival time, so ``unseen`` detects them by reading
    only the directories that overlap the batch, usually at most one. This makes publishing idempotent
    across redeliveries, batch replays and partial writes without unbounded state.

    A write goes to the time bin containing the start of its range, using the smallest bin width that
    exceeds the range. Overlapping writes therefore fall in a few bins whose names can be computed,
    regardless of the topic's age. A bin's name starts with an upper bound on its messages' arrival date.

    Methods take the ``arrivals`` of their messages, or any enclosing range, so that a job computes
    it only once per batch. None indicates an empty batch.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str = ""):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = f"{ENVELOPE_SCHEMA}, {columns}" if columns else ENVELOPE_SCHEMA

    def read(self) -> DataFrame:
        """Read all messages in the topic."""
        return self._read(self._bins())

    def during(self, arrivals: Arrivals | None) -> DataFrame:
        """Read the messages that arrived within the given time ranges."""
        if arrivals is None:
            return self._read([])
        bin_ranges = [
            (width, range(first // width - 1, last // width + 1))
            for width in _BIN_SECONDS
            for first, last in arrivals.periods
        ]
        if sum(len(indices) for _, indices in bin_ranges) <= 4 * len(bin_ranges):
            bins = {
                _bin_name(width, index)
                for width, indices in bin_ranges
                for index in indices
            }
        else:
            bins = {name for name in self._bins() if _bin_in_ranges(name, bin_ranges)}
        write_dirs = (
            self.folder.find("{" + ",".join(f"{name}/*_*_*" for name in bins) + "}")
            if bins
            else []
        )
        candidates_df = self._read(
            [
                name
                for name in write_dirs
                if arrivals.overlaps(*_parse_write_period(name))
            ]
        )
        predicates = (
            f"received_at >= timestamp_seconds({first}) AND received_at < timestamp_seconds({last + 1})"
            for first, last in arrivals.periods
        )
        return candidates_df.where(" OR ".join(predicates))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the topic as a stream, even if nothing has been written to it yet."""
        return self._stream("*/*", files_per_batch)

    def publish(self, messages_df: DataFrame, arrivals: Arrivals | None) -> None:
        """Append the messages that are not already in the topic. ``messages_df`` must not contain duplicates."""
        self.append(self.unseen(messages_df, arrivals), arrivals)

    def unseen(self, messages_df: DataFrame, arrivals: Arrivals | None) -> DataFrame:
        """Return the messages whose position is not already in the topic."""
        return with_position(messages_df).join(
            self.during(arrivals), list(POSITION_COLUMNS), "left_anti"
        )

    def append(self, messages_df: DataFrame, arrivals: Arrivals | None) -> None:
        """Append messages without deduplicating."""
        if arrivals is not None:
            first, last, _ = arrivals
            width = next(width for width in _BIN_SECONDS if width > last - first)
            write_dir = f"{_bin_name(width, first // width)}/{first}_{last}_{uuid.uuid4().hex[:8]}"
            self._write(
                with_position(messages_df).select(*get_column_names(self.schema)),
                f"{self.folder.path}/{write_dir}",
            )

    def _write(self, messages_df: DataFrame, path: str) -> None:
        messages_df.write.parquet(path)

    def _bins(self) -> list[str]:
        return self.folder.find("????-??-??_*")

    def _read(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder.path}/{subdir}" for subdir in subdirs))

    def _stream(self, pattern: str, files_per_batch: int | None) -> DataFrame:
        reader = stream_reader(self.spark, self.schema, files_per_batch).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder.path}/{pattern}")


class TopicSet(Topic):
    """Multiple topics written in one pass, dynamically partitioned by the ``topic`` column."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        super().__init__(spark, path, f"topic string, {columns}")

    def subscribe(self, topic: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream one topic without reading other topics' files. Topics stored under a hashed name are not supported."""
        return self._stream(f"*/*/stream={topic}", files_per_batch)

    def _write(self, messages_df: DataFrame, path: str) -> None:
        messages_df.withColumn("stream", expr(_TOPIC_FOLDER_EXPR)).write.partitionBy(
            "stream"
        ).parquet(path)


class Quarantine(Topic):
    """A dead-letter topic that stores rejected messages with their rejection reason and raw body."""

    def __init__(self, spark: SparkSession, warehouse: str, name: str):
        super().__init__(
            spark, f"{warehouse}/quarantine/{name}", "reason string, body string"
        )

    def reject(self, messages_df: DataFrame, reason_expr: str) -> None:
        """Quarantine messages with a reason given as a SQL expression. Rows without a ``body`` are stored as JSON."""
        body_expr = (
            "body" if "body" in messages_df.columns else "to_json(struct(*)) AS body"
        )
        rejected_df = with_position(messages_df).selectExpr(
            *POSITION_COLUMNS, "received_at", f"{reason_expr} AS reason", body_expr
        )
        with cached(rejected_df.distinct()) as deduplicated_df:
            self.publish(deduplicated_df, Arrivals.of(deduplicated_df))


def store_validated(
    parsed_df: DataFrame, fields: Sequence[str], warehouse: str, name: str
) -> DataFrame:
    """Write parsed rows to the typed or quarantine table and return the union of both tables.

    Rows whose ``status`` is 'ok' go to ``typed/<name>``. Invalid rows go to
    ``quarantine/parse-<name>`` with their raw ``body`` and any ``fields`` that parsed successfully.
    """
    spark = parsed_df.sparkSession
    columns_ddl = parsed_df.select("status", *fields).schema.toNullable().toDDL()
    typed_topic = Topic(spark, f"{warehouse}/typed/{name}", columns_ddl)
    quarantine_topic = Topic(
        spark, f"{warehouse}/quarantine/parse-{name}", f"{columns_ddl}, body string"
    )
    output_df = with_position(parsed_df).withColumn(
        "body", expr("if(status = 'ok', NULL, body)")
    )
    with cached(
        output_df.select(*get_column_names(quarantine_topic.schema))
    ) as cached_df:
        arrivals = Arrivals.of(cached_df)
        together(
            spark,
            lambda: typed_topic.publish(cached_df.where("status = 'ok'"), arrivals),
            lambda: quarantine_topic.publish(
                cached_df.where("status <> 'ok'"), arrivals
            ),
        )
    return union_all([typed_topic.read(), quarantine_topic.read()])


def _bin_name(width: int, index: int) -> str:
    upper_bound = min(max((index + 2) * width, 0), _MAX_EPOCH_SECONDS)
    return f"{datetime.fromtimestamp(upper_bound, UTC).date()}_{width}_{index}"


def _bin_in_ranges(bin_name: str, bin_ranges: list[tuple[int, range]]) -> bool:
    bin_width, bin_index = map(int, bin_name.split("_")[1:])
    return any(
        width == bin_width and bin_index in indices for width, indices in bin_ranges
    )


def _parse_write_period(write_dir: str) -> tuple[int, int]:
    first, last, _ = write_dir.rpartition("/")[2].split("_")
    return int(first), int(last)
