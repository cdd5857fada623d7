"""Read job inputs from Kafka, using the same topic names as ``KafkaExport``."""

from pyspark.sql import DataFrame

from shoptide.operators.changes import parse_typed_rows
from shoptide.operators.logs import parse_logs
from shoptide.operators.messages import from_messages
from shoptide.schemas import OBJECT_FEED, RAW_LOG, SOURCE_TABLES
from shoptide.sources.kafka import KafkaSource, to_raw_messages, to_routed_messages
from shoptide.streaming.job import StreamJob
from shoptide.streaming.lines import enriched_lines
from shoptide.streaming.order_joins import WideOrderJob
from shoptide.streaming.orders import enriched_orders


def read_kafka_inputs(job: StreamJob, source: KafkaSource) -> list[DataFrame]:
    """Return one Kafka stream per job input.

    Raw inputs are read from the topic of the same name, app launch logs from ``log_start``, source tables from
    ``ods_<table>``, and the enriched orders and lines for ``WideOrderJob`` from ``dwd_<table>``.
    """

    def read_input(name: str) -> DataFrame:
        if isinstance(job, WideOrderJob):
            topic = (enriched_orders if name == "order_info" else enriched_lines)(
                job.spark, job.warehouse
            )
            return from_messages(
                source.records(job.spark, f"dwd_{name}").selectExpr("string(value)"),
                topic.schema,
            )
        if name in SOURCE_TABLES:
            messages = to_routed_messages(
                source.records(job.spark, f"ods_{name}"), OBJECT_FEED
            )
            return parse_typed_rows(messages.withColumnRenamed("body", "payload"), name)
        if name == "start_log":
            return parse_logs(
                to_routed_messages(source.records(job.spark, "log_start"), RAW_LOG)
            )
        return to_raw_messages(source.records(job.spark, name))

    return [
        read_input(name).select(*job.used_columns.get(name, ["*"]))
        for name in job.inputs
    ]
