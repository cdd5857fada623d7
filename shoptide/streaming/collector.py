"""Ingest raw app logs into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.times import utc_date
from shoptide.operators.logs import route_logs
from shoptide.sources.archive import LogArchive
from shoptide.sources.topics import Arrivals, TopicSet
from shoptide.streaming.job import Batch, StreamJob


class LogCollector(StreamJob):
    """Archive every raw app log by arrival date and route it to the start or event topic.

    Bodies pass through unchanged. Any that are not a single JSON object are quarantined in the ``rejected`` topic.
    """

    name = "collect-logs"
    inputs = ("app_log",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        self.archive = LogArchive(spark, self.warehouse)
        self.topics = TopicSet(spark, f"{self.warehouse}/ods/logs", "body string")

    def process(self, batch: Batch) -> None:
        logs = batch.cache(batch.rows.distinct())
        arrivals = Arrivals.of(logs)
        new_logs = self.topics.unseen(logs, arrivals)
        self.archive.append(new_logs, batch.token)
        self.topics.append(route_logs(new_logs), arrivals)

    def read(self) -> DataFrame:
        return self.topics.read().select(
            "seq", "topic", utc_date("received_at").alias("archive_date"), "body"
        )
