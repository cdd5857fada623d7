"""Tests for the JDBC table (using an in-process database) and the parts of the Kafka connector that need no broker."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shoptide.cli import main
from shoptide.sources.kafka import KafkaSource, to_raw_messages, sanitize_topic_name
from shoptide.streaming import export
from shoptide.streaming.activity import FirstLaunchJob
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.dimensions import ProvinceJob
from shoptide.streaming.lines import LineEnricher
from shoptide.streaming.order_joins import WideOrderJob
from shoptide.streaming.orders import OrderEnricher
from shoptide.streaming.routing import ChangeRouter
from tests.support import (
    NOON,
    at,
    evaluate,
    frame,
    append_input_rows,
    collect_sorted_rows,
)

LINE_SCHEMA = "id bigint, name string, amount decimal(16,2)"
LINE_ROWS = [
    (1, "晴岚 😀" * 20_000, Decimal("0.01")),
    (2, None, None),
    (2**62, "", Decimal("99999999999999.99")),
]


def test_kafka_starting_offsets_default_to_latest():
    assert KafkaSource("broker").options("app_log")["startingOffsets"] == "latest"
    options = KafkaSource("broker", "readers", {"app_log": {0: 5, 1: 9}}).options(
        "app_log"
    )
    assert json.loads(options["startingOffsets"]) == {"app_log": {"0": 5, "1": 9}}
    assert options["kafka.group.id"] == "readers"


def test_kafka_sequence_numbers_are_unique_and_increase_within_partition(spark):
    records = [(0, 0, at(0), b"a"), (1, 0, at(1), "晴".encode()), (0, 1, at(2), None)]
    messages_df = to_raw_messages(
        frame(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            records,
        )
    )
    assert collect_sorted_rows(messages_df) == [
        (0, at(0), "a"),
        (1, at(1), "晴"),
        (100_000, at(2), None),
    ]


def test_export_sends_each_published_message_once(spark, tmp_path, monkeypatch):
    source = tmp_path / "input"
    warehouse = str(tmp_path / "warehouse")
    sent_records = []
    monkeypatch.setattr(
        export,
        "write_kafka",
        lambda records, servers: sent_records.extend(records.collect()),
    )
    append_input_rows(source, "app_log", [{"body": '{"start": {}}'}, {"body": "[]"}])
    append_input_rows(
        source, "order_detail", [{"id": 10, "order_id": 1, "create_time": NOON}]
    )
    LogCollector(spark, warehouse).run(source)
    LineEnricher(spark, warehouse).run(source)
    for _ in range(2):
        export.KafkaExport(spark, warehouse).run(warehouse)
    line, log = sorted(sent_records)
    headers = [("position", b"0:1:0"), ("received_at", b"1709294401000000")]
    assert tuple(log) == ("log_start", None, '{"start": {}}', headers)
    assert (line.topic, line.key) == ("dwd_order_detail", "1")
    assert (
        json.loads(line.value).items()
        >= {"id": 10, "create_time": "2024-03-01 12:00:00", "tm_id": None}.items()
    )


def test_sanitized_topic_names_do_not_collide(spark):
    names = ["ods_user_info", "ods_订单", "ods_用户", "ods___", "x" * 300, "x" * 301]
    sanitized = evaluate(
        spark,
        "topic string",
        [(name,) for name in names],
        sanitize_topic_name(col("topic")),
    )
    assert sanitized[0] == names[0] and len(set(sanitized)) == len(names)
    assert all(name.isascii() and len(name) <= 249 for name in sanitized)


def test_jobs_consume_exported_kafka_records_including_corrections(
    spark, tmp_path, monkeypatch
):
    source, producer_dir, consumer_dir, broker_dir = (
        str(tmp_path / name) for name in ("input", "sender", "receiver", "broker")
    )
    change = (
        '{"table": "base_province", "type": "update", "data": {"id": 1, "name": "%s"}}'
    )
    append_input_rows(
        tmp_path / "input",
        "change_feed_object",
        [{"body": change % name} for name in ("old", "new")],
    )
    append_input_rows(
        tmp_path / "input",
        "app_log",
        [{"body": '{"start": {}, "common": {"mid": "a"}, "ts": 1709294400000}'}],
    )
    append_input_rows(
        tmp_path / "input",
        "order_detail",
        [{"id": 10, "order_id": 1, "create_time": NOON}],
    )
    for order_id in (1, 2):
        append_input_rows(
            tmp_path / "input",
            "order_info",
            [{"id": order_id, "user_id": 1, "create_time": at(1 - order_id)}],
        )
        OrderEnricher(spark, producer_dir).run(source)
    for job_class in (ChangeRouter, LogCollector, LineEnricher):
        job_class(spark, producer_dir).run(source)
    exported_df = export.KafkaExport(spark, producer_dir).read()
    positions_df = exported_df.where("topic = 'dwd_order_info' AND key = 1").selectExpr(
        "string(headers[0].value)"
    )
    assert collect_sorted_rows(positions_df) == [("0:1:0:0",), ("0:1:0:1",)]

    # Fake the broker with a Parquet directory. All records have the same offset, so ordering relies on the headers.
    metadata_exprs = "0 AS partition", "0L AS offset", "now() AS timestamp"
    records_df = exported_df.selectExpr(
        "topic", "binary(value)", "headers", *metadata_exprs
    )
    records_df.write.parquet(broker_dir)
    options_by_topic = {}

    def read_from_fake_broker(self, spark, topic):
        options_by_topic[topic] = self.options(topic)
        return (
            spark.readStream.schema(records_df.schema)
            .parquet(broker_dir)
            .where(col("topic") == topic)
        )

    monkeypatch.setattr(KafkaSource, "records", read_from_fake_broker)
    options = [
        "--group",
        "shop",
        "--offsets",
        '{"ods_base_province": {"0": 7}}',
        "--records-per-batch",
        "500",
    ]
    for name in ("dim-province", "first-launches", "wide-orders"):
        main(
            [
                "job",
                name,
                "--kafka",
                "broker:9092",
                "--warehouse",
                consumer_dir,
                *options,
            ]
        )
    expected = {
        "kafka.group.id": "shop",
        "startingOffsets": options[3],
        "maxOffsetsPerTrigger": "500",
    }
    assert options_by_topic["ods_base_province"].items() >= expected.items()
    assert collect_sorted_rows(
        ProvinceJob(spark, consumer_dir).read().select("name")
    ) == [("new",)]
    assert collect_sorted_rows(
        FirstLaunchJob(spark, consumer_dir).read().select("mid")
    ) == [("a",)]
    assert collect_sorted_rows(
        WideOrderJob(spark, consumer_dir)
        .read()
        .select("order_detail_id", "if_first_order")
    ) == [(10, "0")]
