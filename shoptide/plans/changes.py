"""Route, parse and audit the two raw change data capture (CDC) feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, count_if, expr, to_json

from shoptide.frames import union_all
from shoptide.functions.json_fields import whole_number_at
from shoptide.functions.times import midnight
from shoptide.operators.changes import (
    filter_table_changes,
    classify_changes,
    validation_status,
    get_routed_images,
    with_fields,
)
from shoptide.schemas import ARRAY_FEED, FEED_ORIGINS, OBJECT_FEED
from shoptide.session import resolve_warehouse
from shoptide.sources.inputs import read_feed, read_table
from shoptide.sources.topics import store_validated
from shoptide.streaming.routing import ChangeRouter, ResumedRouter

_FEED_NAME = f"if(origin = {OBJECT_FEED}, 'object', 'array')"
_ORDER_FIELDS = (
    "id",
    "province_id",
    "user_id",
    "order_status",
    "final_total_amount",
    "original_total_amount",
    "create_time",
)
_LINE_FIELDS = (
    "id",
    "order_id",
    "sku_id",
    "order_price",
    "sku_num",
    "sku_name",
    "create_time",
)


def cdc_route_object_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Route the object feed's inserts, updates and bootstrap inserts to one topic per source table.

    Returns the topic contents: one row per routed record, with its row image as JSON ``payload``.
    Deletes and records with no table or no data are dropped.
    """
    routed_df = (
        ChangeRouter(spark, warehouse, ["change_feed_object"]).run(data_dir).read()
    )
    return routed_df.where(col("origin") == OBJECT_FEED).drop("origin", "pos")


def cdc_route_array_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Explode the array feed's inserts into individual rows and route them to one topic per source table.

    Returns the topic contents: one row per inserted row, with its array index in ``pos``.
    """
    routed_df = (
        ChangeRouter(spark, warehouse, ["change_feed_array"]).run(data_dir).read()
    )
    return routed_df.where(col("origin") == ARRAY_FEED).drop("origin", "op")


def cdc_merge_both_feeds(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Route both feeds to the same topics and report each topic's row counts by feed.

    A change present in both feeds is delivered twice; ``distinct_ids`` counts the distinct source rows.
    """
    routed_df = ChangeRouter(spark, warehouse).run(data_dir).read()
    return routed_df.groupBy("topic").agg(
        count_if(col("origin") == OBJECT_FEED).alias("object_rows"),
        count_if(col("origin") == ARRAY_FEED).alias("array_rows"),
        countDistinct("row_id").alias("distinct_ids"),
    )


def stream_resume_from_position(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    position: int | None = None,
    handed_over: date | str = "2024-03-16",
) -> DataFrame:
    """Resume routing after a previous consumer's offset and report the offset ranges processed.

    ``position`` defaults to the offset of the last record received before the cutover date ``handed_over``.
    One row per topic that received records; ``new_position`` is the offset for the next consumer to resume from.
    """
    if position is None:
        processed_df = read_table(spark, data_dir, "change_feed_object").where(
            col("received_at") < midnight(handed_over)
        )
        (position,) = processed_df.agg(F.max("seq")).first()
    return ResumedRouter(spark, warehouse, position).run(data_dir).coverage()


def cdc_parse_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse the object feed's order changes into typed rows and quarantine invalid ones.

    One row per routed record. Fields that fail type conversion are null, and ``status`` is the first
    match among 'no_id', 'no_create_time', 'bad_field' and 'ok'.
    """
    row_images_df = get_routed_images(
        filter_table_changes(
            "order_info", read_feed(spark, data_dir, "change_feed_object")
        )
    )
    orders_df = with_fields(row_images_df, "order_info", _ORDER_FIELDS)
    validated_df = orders_df.withColumn(
        "status", validation_status(_ORDER_FIELDS, ["id", "create_time"])
    )
    stored_df = store_validated(
        validated_df, _ORDER_FIELDS, resolve_warehouse(spark, warehouse), "order_info"
    )
    return stored_df.select("seq", "status", *_ORDER_FIELDS)


def cdc_parse_order_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse the array feed's string-valued order lines into typed rows and quarantine invalid ones.

    One row per inserted line, with ``status`` 'no_id', 'bad_field' or 'ok'. An invalid line does not
    affect other lines in the same record.
    """
    row_images_df = get_routed_images(
        filter_table_changes(
            "order_detail", read_feed(spark, data_dir, "change_feed_array")
        )
    )
    lines_df = with_fields(row_images_df, "order_detail", _LINE_FIELDS)
    validated_df = lines_df.withColumns(
        {"status": validation_status(_LINE_FIELDS, ["id"]), "body": to_json("doc")}
    )
    stored_df = store_validated(
        validated_df, _LINE_FIELDS, resolve_warehouse(spark, warehouse), "order_detail"
    )
    return stored_df.select("seq", "pos", "status", *_LINE_FIELDS)


def cdc_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inserted rows that appear in only one of the two feeds, to detect data loss in either.

    One row per ``source_table`` and numeric ``row_id``; ``only_in`` names the feed that contains it.
    """
    inserts_df = get_routed_images(
        _read_classified_feeds(spark, data_dir).where("op IN ('insert', 'INSERT')")
    )
    return (
        inserts_df.groupBy(
            "source_table", whole_number_at("doc", "$.id").alias("row_id")
        )
        .agg(
            F.min("origin").alias("origin"),
            F.max("origin").alias("other_origin"),
            F.min("received_at").alias("first_received"),
        )
        .where("row_id IS NOT NULL AND origin = other_origin")
        .selectExpr(
            "source_table", "row_id", f"{_FEED_NAME} AS only_in", "first_received"
        )
    )


def cdc_dropped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all change records by feed, table, operation and outcome (routed or the drop reason).

    ``outcome`` is the first match among 'bad_json', 'no_table', 'type_dropped', 'no_data' and 'routed'.
    """
    return (
        _read_classified_feeds(spark, data_dir)
        .groupBy(expr(_FEED_NAME).alias("feed"), "source_table", "op", "outcome")
        .agg(countDistinct("seq").alias("records"))
    )


def _read_classified_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_changes(
        union_all(read_feed(spark, data_dir, feed) for feed in FEED_ORIGINS)
    )
