"""Export the warehouse's topics to Kafka for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptide.frames import union_all
from shoptide.operators.messages import to_messages
from shoptide.schemas import ENVELOPE_SCHEMA, get_column_names
from shoptide.sources.kafka import envelope_headers, write_kafka
from shoptide.sources.topics import Topic
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.lines import enriched_lines
from shoptide.streaming.orders import enriched_orders
from shoptide.streaming.routing import ChangeRouter


class KafkaExport(StreamJob):
    """Publish routed logs, routed changes and enriched orders and lines to Kafka with at-least-once delivery.

    The source is the warehouse that holds these topics. Logs go to ``log_start`` and ``log_event``,
    changes to ``ods_<table>`` keyed by row ID, and orders and lines to ``dwd_order_info`` and
    ``dwd_order_detail`` keyed by order ID. Ordering within a batch is not guaranteed, so each message has
    a ``position`` header that lets consumers detect duplicates and stale versions. An order's position
    ends with its revision, so a correction is not treated as a duplicate and sorts after the original.
    """

    name = "export-kafka"
    inputs = ("logs", "changes", "orders", "lines")

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        servers: str = "localhost:9092",
    ):
        super().__init__(spark, warehouse)
        self._servers = servers

    def open(self, source: str, files_per_batch: int | None = None) -> list[DataFrame]:
        return [topic.stream(files_per_batch) for topic in self._topics(source)]

    def process(self, batch: Batch) -> None:
        write_kafka(_to_kafka_records(*batch.inputs), self._servers)

    def read(self) -> DataFrame:
        """Return the Kafka records for all exported topics in this job's own warehouse."""
        return _to_kafka_records(
            *(topic.read() for topic in self._topics(self.warehouse))
        )

    def _topics(self, warehouse: str) -> list[Topic]:
        return [
            LogCollector(self.spark, warehouse).topics,
            ChangeRouter(self.spark, warehouse).topics,
            enriched_orders(self.spark, warehouse),
            enriched_lines(self.spark, warehouse),
        ]


def _to_kafka_records(
    logs: DataFrame, changes: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    envelope_columns = get_column_names(ENVELOPE_SCHEMA)
    records = [
        logs.where("topic <> 'rejected'").selectExpr(
            *envelope_columns, "concat('log_', topic) AS topic", "body AS value"
        ),
        changes.selectExpr(
            *envelope_columns, "topic", "row_id AS key", "payload AS value"
        ),
        to_messages(orders, "id").withColumn("topic", lit("dwd_order_info")),
        to_messages(lines, "order_id").withColumn("topic", lit("dwd_order_detail")),
    ]
    return union_all(records).select(
        "topic", "key", "value", envelope_headers().alias("headers")
    )
