"""Kafka source and sink. Requires the spark-sql-kafka connector on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_replace,
    sha1,
    split,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptide.schemas import POSITION_COLUMNS
from shoptide.session import configure

# Kafka's limits on partitions per topic and topic name length.
MAX_PARTITIONS = 100_000
MAX_TOPIC_LENGTH = 249
_DIGEST_LENGTH = 40


@dataclass(frozen=True)
class KafkaSource:
    """Configuration for a Kafka streaming source.

    Without a checkpoint, a job starts from the topic's per-partition ``offsets``, defaulting to the latest.
    ``records_per_batch`` limits the micro-batch size on a backlog.
    """

    servers: str
    group: str | None = None
    offsets: Mapping[str, Mapping[int, int]] = field(default_factory=dict)
    records_per_batch: int | None = None

    def options(self, topic: str) -> dict[str, str]:
        """Return the reader options for a topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": self.group,
            "subscribe": topic,
            "startingOffsets": (
                json.dumps({topic: dict(self.offsets[topic])})
                if topic in self.offsets
                else "latest"
            ),
            "maxOffsetsPerTrigger": self.records_per_batch,
            "includeHeaders": "true",
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def records(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream of Kafka records."""
        return (
            configure(spark)
            .readStream.format("kafka")
            .options(**self.options(topic))
            .load()
        )


def to_raw_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``seq``, ``received_at`` and ``body`` for the collector and the routers.

    ``seq`` is unique within the topic and increases within a partition, the only ordering Kafka guarantees.
    """
    return _with_message_columns(records_df).select("seq", "received_at", "body")


def to_routed_messages(records_df: DataFrame, origin: int) -> DataFrame:
    """Like ``to_raw_messages``, but add ``origin`` and ``pos``. Values from ``envelope_headers`` take precedence."""

    def get_header(name: str) -> Column:
        return get(
            F.filter("headers", lambda header: header.key == name), 0
        ).value.cast("string")

    defaults = {"origin": lit(origin), "seq": col("seq"), "pos": lit(0)}
    header_values = (
        get(split(get_header("position"), ":"), i).try_cast("bigint")
        for i in range(len(POSITION_COLUMNS))
    )
    position_cols = (
        coalesce(value, defaults[name])
        .cast("bigint" if name == "seq" else "int")
        .alias(name)
        for name, value in zip(POSITION_COLUMNS, header_values)
    )
    received_at = coalesce(
        timestamp_micros(get_header("received_at").try_cast("bigint")), "received_at"
    )
    return _with_message_columns(records_df).select(
        *position_cols, received_at.alias("received_at"), "body"
    )


def envelope_headers() -> Column:
    """Build Kafka headers for a message's ``position`` (suffixed with its ``revision``, if any) and arrival time."""
    values = {
        "position": concat_ws(":", *POSITION_COLUMNS, "revision"),
        "received_at": unix_micros("received_at"),
    }
    fields = (
        (lit(name), value.cast("string").cast("binary"))
        for name, value in values.items()
    )
    return array(
        *(struct(name.alias("key"), value.alias("value")) for name, value in fields)
    )


def sanitize_topic_name(name: Column) -> Column:
    """Return a valid Kafka topic name. Modified names get a hash suffix to avoid collisions."""
    sanitized = regexp_replace(name, "[^a-zA-Z0-9._-]", "_")
    suffixed = concat_ws(
        "-", substring(sanitized, 1, MAX_TOPIC_LENGTH - _DIGEST_LENGTH - 1), sha1(name)
    )
    return when(
        (sanitized == name) & (length(name) <= MAX_TOPIC_LENGTH), name
    ).otherwise(suffixed)


def write_kafka(records_df: DataFrame, bootstrap_servers: str) -> None:
    """Write each row's ``value``, with optional ``key`` and ``headers``, to the topic in its ``topic`` column.

    Blocks until every record has been acknowledged.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.enable.idempotence": "true",
    }
    records_df.withColumn("topic", sanitize_topic_name(col("topic"))).write.format(
        "kafka"
    ).options(**options).save()


def _with_message_columns(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "*",
        f"offset * {MAX_PARTITIONS} + partition AS seq",
        "timestamp AS received_at",
        "string(value) AS body",
    )
